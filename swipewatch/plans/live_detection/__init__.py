"""Streaming detection plans that run on a replay of the stored messages or transactions."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.detection.custom import build_sanity_rules, with_card_testing
from swipewatch.detection.detector import Detector
from swipewatch.detection.rules import build_limit_rule
from swipewatch.jobs.exports import publish_history, write_document_report
from swipewatch.messages.alarms import flatten_alarms
from swipewatch.messages.transactions import check_messages
from swipewatch.reports.alarm_metrics import alarm_count
from swipewatch.reports.documents import explode_document_values
from swipewatch.reports.listings import get_recent_alarms
from swipewatch.schemas import ENVELOPE_COLUMNS
from swipewatch.settings import IdleExpiry
from swipewatch.sources.datasets import (
    read_alarm_messages,
    read_history,
    read_transaction_messages,
    read_transactions,
)
from swipewatch.sources.folders import new_work_folder
from swipewatch.sources.replay import replay
from swipewatch.sources.topics import FolderTopic
from swipewatch.streaming.detection import (
    LiveDetector,
    StatelessDetector,
    ReorderingDetector,
)
from swipewatch.streaming.hygiene import LateRowReport, MessageDeduplicator
from swipewatch.streaming.latency import InstrumentedDetector
from swipewatch.streaming.store import AlarmStore
from swipewatch.streaming.system import FraudSystem, MonitoredSystem

# When a detector first subscribes to the pre-populated topic, and when a second producer takes over from the first.
ATTACHED_AT = datetime(2025, 3, 30, tzinfo=UTC)
HANDED_OVER_AT = datetime(2025, 4, 2, tzinfo=UTC)


def fraud_detection_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming detector on the raw transaction messages, and return the published alarms."""
    message_replay = replay(read_transaction_messages(spark, data_dir), "message_id")
    job = LiveDetector(new_work_folder(spark, "detector"))
    return flatten_alarms(
        job.catch_up(message_replay.transform(check_messages)).alarms.read()
    )


def backlog_detection_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a backlog in one batch to avoid micro-batch overhead, then continue streaming from the resulting state."""
    backlog_df, live_df = _split_by_arrival(
        read_transaction_messages(spark, data_dir), HANDED_OVER_AT
    )
    job = LiveDetector(new_work_folder(spark, "detector")).work_off(
        check_messages(backlog_df)
    )
    job.catch_up(replay(live_df, "message_id", min_batches=1).transform(check_messages))
    return flatten_alarms(job.alarms.read())


def detection_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the detector at a populated topic's latest offset, and count alarms on new messages from two producers."""
    work_dir = new_work_folder(spark, "latest")
    messages_df = read_transaction_messages(spark, data_dir)
    topic = FolderTopic(work_dir / "transactions")
    is_preexisting = F.col("received_at") < F.lit(ATTACHED_AT)
    batches = [
        messages_df.filter(is_preexisting),
        *_split_by_arrival(messages_df.filter(~is_preexisting), HANDED_OVER_AT),
    ]
    for producer_id, batch_df in enumerate(batches):
        topic.publish(batch_df, f"producer-{producer_id}", 0)
        job = LiveDetector(work_dir / "detector")
        job.catch_up(check_messages(topic.stream("latest", job.folder / "start")))
    return job.alarms.read().groupBy("alarm_type", "card_id", "ts").agg(alarm_count())


def fraud_system_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detection, storage and reporting as one pipeline, and return one row of metrics per alarm type."""
    message_replay = replay(read_transaction_messages(spark, data_dir), "message_id")
    return (
        FraudSystem(new_work_folder(spark, "system")).catch_up(message_replay).report()
    )


def monitored_fraud_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector, store and monitor on top of existing alarms, and return session and historical metrics."""
    work_dir = new_work_folder(spark, "system")
    transaction_topic = FolderTopic(work_dir / "transactions")
    alarm_topic = FolderTopic(work_dir / "alarms")
    alarm_topic.publish(read_alarm_messages(spark, data_dir), "earlier-detector", 0)
    detector = LiveDetector(work_dir / "detection", alarm_topic=alarm_topic)
    system = MonitoredSystem(
        work_dir, transaction_topic, detector, read_history(spark, data_dir)
    )
    transaction_topic.publish(
        read_transaction_messages(spark, data_dir), "terminals", 0
    )
    return system.catch_up(transaction_topic.stream()).dashboard()


def custom_details_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run custom rules, then store, list, report and export their alarms. Return one row per stored detail value."""
    work_dir = new_work_folder(spark, "custom-details")
    detector = StatelessDetector(
        work_dir / "detection", [build_limit_rule(), *build_sanity_rules()]
    )
    detector.catch_up(replay(read_transaction_messages(spark, data_dir), "message_id"))
    history_df = (
        AlarmStore(work_dir / "store")
        .catch_up(detector.alarms.topic.stream())
        .history.read()
    )
    write_document_report(get_recent_alarms(history_df), work_dir / "newest")
    write_document_report(history_df, work_dir / "report")
    publish_history(history_df, FolderTopic(work_dir / "export"), work_dir)
    json_type = F.col("json_kind")
    text = F.col("text")
    typed_columns = {
        "text_value": F.when(json_type == "string", text),
        "flag_value": F.when(json_type == "boolean", text == "true"),
    }
    return (
        explode_document_values(history_df, ENVELOPE_COLUMNS)
        .withColumns(typed_columns)
        .drop("json_kind", "text")
    )


def backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap card state from the archive to avoid a cold start, then run detection on the message stream."""
    message_replay = replay(read_transaction_messages(spark, data_dir), "message_id")
    job = LiveDetector(new_work_folder(spark, "detector")).warm_up(
        read_transactions(spark, data_dir)
    )
    return (
        job.catch_up(message_replay.transform(check_messages))
        .alarms.read()
        .select(*ENVELOPE_COLUMNS)
    )


def stream_custom_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming detection with a custom per-card detector for card testing: tiny charges before a large one."""
    transactions_df = Detector().narrow(read_transactions(spark, data_dir))
    job = LiveDetector(
        new_work_folder(spark, "detector"), with_card_testing(Detector())
    )
    return (
        job.catch_up(replay(transactions_df, "tx_id"))
        .alarms.read()
        .select(*ENVELOPE_COLUMNS)
    )


def stream_idle_card_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming detection, evicting the state of cards that have been idle for three days."""
    transactions_df = Detector().narrow(
        read_transactions(spark, data_dir), keep=["received_at"]
    )
    expiry = IdleExpiry(after=timedelta(hours=72), disorder=timedelta(hours=72))
    job = LiveDetector(new_work_folder(spark, "detector"), expiry=expiry)
    return (
        job.catch_up(replay(transactions_df, "tx_id"))
        .alarms.read()
        .select(*ENVELOPE_COLUMNS)
    )


def stream_reordered_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming detection in event-time order, waiting up to an hour for late transactions."""
    transaction_replay = replay(
        read_transactions(spark, data_dir), "received_at", "tx_id"
    )
    job = (
        ReorderingDetector(new_work_folder(spark, "reordering"))
        .catch_up(transaction_replay)
        .finish()
    )
    return job.alarms.read().select(*ENVELOPE_COLUMNS)


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-order transactions in the stream: those that arrive after a newer one for the same card."""
    transactions_df = read_transactions(spark, data_dir)
    job = LateRowReport(new_work_folder(spark, "late-rows"))
    return job.catch_up(replay(job.narrow(transactions_df), "tx_id")).late_rows.read()


def stream_deduplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transaction messages, dropping those whose payload was seen in the preceding hour."""
    message_replay = replay(
        read_transaction_messages(spark, data_dir), "received_at", "message_id"
    )
    deduplicated_df = (
        MessageDeduplicator(new_work_folder(spark, "resends"))
        .catch_up(message_replay)
        .topic.read()
    )
    return deduplicated_df.select(
        F.col("origin_id").alias("message_id"), "message_key", "received_at"
    )


def stream_latency_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector and store, and report throughput, backlog and alarm latency for each micro-batch."""
    work_dir = new_work_folder(spark, "latency")
    message_replay = replay(
        read_transaction_messages(spark, data_dir), "message_id", min_batches=3
    )
    detector = InstrumentedDetector(
        work_dir / "detection",
        lambda: message_replay.row_count,
        replayed_at=datetime.now(UTC),
    )
    system = FraudSystem(work_dir, detector).catch_up(message_replay)
    return detector.latency_report(system.store.history.read())


def _split_by_arrival(
    messages_df: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split on the lowest ``message_id`` received at or after ``cutoff``, returning earlier messages and the rest."""
    (split_id,) = (
        messages_df.filter(F.col("received_at") >= F.lit(cutoff))
        .agg(F.min("message_id"))
        .first()
    )
    is_later = (F.col("message_id") >= F.lit(split_id)).eqNullSafe(True)
    return messages_df.filter(~is_later), messages_df.filter(is_later)
