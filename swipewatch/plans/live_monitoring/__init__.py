"""Streaming storage and monitoring plans, run against the stored messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.messages.alarms import flatten_alarms
from swipewatch.messages.routing import on_topic
from swipewatch.schemas import ALARM_TOPIC, TRANSACTION_TOPIC
from swipewatch.sources.datasets import (
    read_feed,
    read_history,
    read_card_register,
    stream_table,
)
from swipewatch.sources.folders import new_work_folder
from swipewatch.sources.replay import replay
from swipewatch.streaming.alarm_tables import AlarmWindowJob, CardRiskJob, IncidentJob
from swipewatch.streaming.attribution import AlarmAttribution
from swipewatch.streaming.monitor import LatestAlarms, LatestTransactions, LiveMonitor
from swipewatch.streaming.store import AlarmStore, HistoryView
from swipewatch.streaming.totals import (
    AlarmTypeCounts,
    CustomMetrics,
    UniqueCardEstimates,
    severity_metrics,
)


def alarm_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every parseable alarm message to a date-partitioned history table and return that table."""
    store = AlarmStore(new_work_folder(spark, "store")).catch_up(
        _stream_alarm_messages(spark, data_dir)
    )
    return flatten_alarms(store.history.read().drop("tx_id", "document", "stored_at"))


def history_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the 200 most recent alarms and the totals as incoming alarms are appended to the history."""
    job = HistoryView(
        new_work_folder(spark, "history-view"), read_history(spark, data_dir)
    )
    view_df = job.catch_up(_stream_alarm_messages(spark, data_dir)).view()
    return view_df.select(
        "row_no",
        "origin",
        "alarm_id",
        "alarm_type",
        "card_id",
        "ts",
        "type_total",
        "history_total",
    )


def live_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume both topics, publish metrics and the latest messages after each batch, and return the final metrics."""
    monitor = LiveMonitor(new_work_folder(spark, "monitor"))
    return monitor.catch_up(
        _stream_transaction_messages(spark, data_dir),
        _stream_alarm_messages(spark, data_dir),
    ).current()


def stream_alarms_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running alarm counts by type, sorted alphabetically."""
    return (
        AlarmTypeCounts(new_work_folder(spark, "type-counts"))
        .catch_up(_stream_alarm_messages(spark, data_dir))
        .current()
    )


def custom_running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain four custom metrics: amount over the limit, maximum speed, minimum z-score and burst transactions."""
    job = CustomMetrics(new_work_folder(spark, "metrics"), severity_metrics())
    return job.catch_up(stream_table(spark, data_dir, "alarm_history")).current()


def stream_approx_unique_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain approximate distinct counts of cards and cardholders in constant memory."""
    return (
        UniqueCardEstimates(new_work_folder(spark, "unique-cards"))
        .catch_up(_stream_transaction_messages(spark, data_dir))
        .current()
    )


def stream_latest_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live feed of the latest 20 alarms of each type."""
    job = LatestAlarms(new_work_folder(spark, "latest-alarms"))
    return (
        job.catch_up(_stream_alarm_messages(spark, data_dir))
        .feed.read()
        .drop("broker_time")
    )


def stream_latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live feed of the latest 100 transaction messages."""
    job = LatestTransactions(new_work_folder(spark, "latest-transactions"))
    return (
        job.catch_up(_stream_transaction_messages(spark, data_dir))
        .feed.read()
        .drop("broker_time")
    )


def stream_alarm_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alarm counts and money at risk by type over one-hour windows that slide every 15 minutes."""
    return (
        AlarmWindowJob(new_work_folder(spark, "windows"))
        .catch_up(_stream_alarm_messages(spark, data_dir))
        .windows.read()
    )


def stream_alarm_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each card's alarms into incidents. A gap of more than 30 minutes ends an incident."""
    incidents_df = (
        IncidentJob(new_work_folder(spark, "incidents"))
        .catch_up(_stream_alarm_messages(spark, data_dir))
        .current()
    )
    type_count = F.size("alarm_types").cast("bigint").alias("type_count")
    return incidents_df.select(
        "card_id", "first_ts", "last_ts", "alarm_count", type_count, "money_at_risk"
    )


def stream_card_risk_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current risk of every card that has alarms, along with its cardholder, and return the table."""
    job = CardRiskJob(
        new_work_folder(spark, "card-risk"), read_card_register(spark, data_dir)
    )
    return job.catch_up(_stream_alarm_messages(spark, data_dir)).cards.read()


def stream_alarm_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every streamed alarm, on card and event time, to the transactions received within an hour of it."""
    feed = replay(read_feed(spark, data_dir), "received_at", "message_id")
    transactions, alarms = (
        feed.transform(on_topic, topic) for topic in (TRANSACTION_TOPIC, ALARM_TOPIC)
    )
    return (
        AlarmAttribution(new_work_folder(spark, "attribution"))
        .catch_up(transactions, alarms)
        .finish()
        .attributed.read()
    )


def _stream_alarm_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "alarm_messages")


def _stream_transaction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "transaction_messages")
