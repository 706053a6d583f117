"""Alarm history maintenance. The deduplication key is the alarm type, card, timestamp and all built-in details.

Retained alarms keep their full ``document``, if present.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.jobs.ingest import quarantine
from swipewatch.jobs.runs import IncrementalJob
from swipewatch.messages.alarms import canonical_details, decode_alarms, with_alarm_date
from swipewatch.messages.routing import filter_unreadable_messages
from swipewatch.reports.alarm_metrics import summarize_by_day
from swipewatch.sources.folders import Folder
from swipewatch.sources.tables import UpsertTable, save_snapshot

FROM_HISTORY, FROM_TOPIC = "history", "topic"

_DAILY_SUMMARY_SCHEMA = "alarm_date date, alarm_type string, alarm_count bigint, card_count bigint, money_at_risk double"


def compact_history(history: DataFrame, folder: Folder) -> DataFrame:
    """Write a deduplicated, date-partitioned history with each alarm's lowest id and number of copies."""
    first_record = F.min(
        F.struct("alarm_id", *_get_passthrough_columns(history))
    ).alias("first")
    deduplicated_df = history.groupBy(*_identity()).agg(
        first_record, F.count("*").alias("copies")
    )
    return _save_history(deduplicated_df.select("*", "first.*").drop("first"), folder)


def merge_history(history: DataFrame, messages: DataFrame, folder: Folder) -> DataFrame:
    """Write a date-partitioned history with all stored alarms plus the deduplicated new alarms from ``messages``."""
    decoded_df = decode_alarms(messages)
    quarantine(filter_unreadable_messages(decoded_df), folder)
    # Unlike an anti join, aggregating the union of both sides combines duplicates before the shuffle.
    incoming_df = decoded_df.filter("is_readable").select(
        *_identity(), "message_id", "payload"
    )
    combined_df = incoming_df.unionByName(
        history.select(*_identity()), allowMissingColumns=True
    )
    deduplicated_df = combined_df.groupBy("alarm_type", "card_id", "ts", "details").agg(
        F.min("message_id").alias("alarm_id"),
        F.min_by("payload", "message_id").alias("document"),
        F.bool_or(F.col("message_id").isNull()).alias("is_stored"),
    )
    new_df = (
        deduplicated_df.filter(~F.col("is_stored"))
        .drop("is_stored")
        .withColumn("origin", F.lit(FROM_TOPIC))
    )
    stored_df = (
        history
        if "origin" in history.columns
        else history.withColumn("origin", F.lit(FROM_HISTORY))
    )
    stored_df = stored_df.select(
        "alarm_type",
        "card_id",
        "ts",
        "details",
        "alarm_id",
        *_get_passthrough_columns(stored_df)
    )
    return _save_history(
        stored_df.unionByName(new_df, allowMissingColumns=True), folder
    )


class DailyRollup(IncrementalJob):
    """Maintains a summary per day and alarm type. Each run upserts only the days that have new alarms.

    New rows are identified by ``id_column``. For an ``AlarmStore`` history, use ``version`` (the batch that stored the
    alarm), which is monotonic even when a partitioned topic's ids are not. If the history is partitioned by date, only
    the affected partitions are read.
    """

    def __init__(self, folder: Folder, id_column: str = "alarm_id"):
        super().__init__(folder)
        self.id_column = id_column
        self.summary = UpsertTable(
            folder / "summary", _DAILY_SUMMARY_SCHEMA, keys=["alarm_date"]
        )

    def process(self, df: DataFrame, first_id: int, last_id: int, run_id: int) -> None:
        self.summary.upsert(
            run_id, summarize_by_day(self.touched_days(df, first_id, last_id))
        )

    def touched_days(self, df: DataFrame, first_id: int, last_id: int) -> DataFrame:
        """Return all alarms for days with new alarms. Distinct card counts are not additive, so days are recomputed."""
        row_id = F.col(self.id_column)
        stored_df = (df if "alarm_date" in df.columns else with_alarm_date(df)).filter(
            row_id <= last_id
        )
        # Safe to collect: at most one integer per calendar day.
        affected_days = (
            stored_df.filter(row_id >= first_id)
            .select(F.unix_date("alarm_date"))
            .dropna()
            .distinct()
            .collect()
        )
        return stored_df.filter(
            F.unix_date("alarm_date").isin([day for (day,) in affected_days])
        )

    def is_finished(self, run_id: int) -> bool:
        return self.summary.has(run_id)


def _get_passthrough_columns(history: DataFrame) -> list[str]:
    return [name for name in ("origin", "tx_id", "document") if name in history.columns]


def _identity() -> list[Column]:
    return [F.col("alarm_type"), F.col("card_id"), F.col("ts"), canonical_details()]


def _save_history(alarms: DataFrame, folder: Folder) -> DataFrame:
    return save_snapshot(
        with_alarm_date(alarms), folder / "history", partition_by="alarm_date"
    )
