"""Plans for ingesting, routing and publishing messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.jobs.exports import publish_archive, publish_history
from swipewatch.jobs.ingest import (
    compute_daily_volumes,
    route_feed,
    quarantine_invalid_messages,
    store_transactions,
)
from swipewatch.sources.datasets import (
    read_archive,
    read_feed,
    read_history,
    read_transaction_messages,
)
from swipewatch.sources.folders import new_work_folder
from swipewatch.sources.topics import FolderTopic


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw transaction messages and write the valid ones to a typed table."""
    messages_df = read_transaction_messages(spark, data_dir)
    return store_transactions(messages_df, new_work_folder(spark, "ingest")).drop(
        "received_at"
    )


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid transaction messages, each with its raw payload and rejection reason."""
    return quarantine_invalid_messages(
        read_transaction_messages(spark, data_dir), new_work_folder(spark, "ingest")
    )


def route_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split a combined feed into its two topics and skipped messages, and report the daily volumes."""
    return compute_daily_volumes(
        route_feed(read_feed(spark, data_dir), new_work_folder(spark, "routed"))
    )


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive as JSON messages keyed by card, then read them back from the topic."""
    folder = new_work_folder(spark, "publish")
    topic = FolderTopic(folder / "topic")
    publish_archive(read_archive(spark, data_dir), topic, folder)
    tx_id = F.col("origin_id").alias("tx_id")
    return topic.read().select(
        tx_id, "message_key", "topic_partition", _timestamp_text(), "payload"
    )


def alarm_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored alarms as JSON messages in timestamp order, then read them back from the topic."""
    folder = new_work_folder(spark, "export")
    topic = FolderTopic(folder / "topic")
    publish_history(read_history(spark, data_dir), topic, folder)
    detail_keys = F.array_join(
        F.sort_array(F.json_object_keys(F.get_json_object("payload", "$.details"))), ","
    )
    return topic.read("alarm_id bigint").select(
        "alarm_id",
        F.col("origin_id").alias("row_no"),
        _timestamp_text(),
        detail_keys.alias("detail_keys"),
        "payload",
    )


def _timestamp_text() -> Column:
    return F.get_json_object("payload", "$.timestamp").alias("timestamp_text")
