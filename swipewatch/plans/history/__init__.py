"""Reporting and maintenance plans for the alarm history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.analysis import clusters, investigations
from swipewatch.jobs.exports import write_alarm_report, write_document_report
from swipewatch.jobs.history import DailyRollup, compact_history, merge_history
from swipewatch.jobs.retention import HistoryRetentionJob
from swipewatch.messages.alarms import flatten_alarms
from swipewatch.reports import alarm_metrics, listings
from swipewatch.reports.documents import explode_document_values
from swipewatch.schemas import IMPOSSIBLE_TRAVEL
from swipewatch.sources.datasets import (
    read_alarm_messages,
    read_history,
    read_card_register,
    read_transactions,
)
from swipewatch.sources.folders import new_work_folder

# Cutoff timestamps for two weekly retention runs.
CUT_OFFS = (datetime(2025, 2, 22, tzinfo=UTC), datetime(2025, 3, 1, tzinfo=UTC))


def alarm_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alarm count, amount at risk and maximum z-score, as both raw values and display strings."""
    return alarm_metrics.compute_overview(read_history(spark, data_dir))


def history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alarm counts by type in alphabetical order, plus the total."""
    return alarm_metrics.counts_with_total(read_history(spark, data_dir))


def running_alarm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative overview metrics as of each stored alarm."""
    return alarm_metrics.compute_running_metrics(read_history(spark, data_dir))


def alarm_summary_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each alarm type: alarm and card counts, first and last timestamp, amount at risk and max z-score."""
    return alarm_metrics.summarize_by_type(read_history(spark, data_dir))


def latest_alarms_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently stored alarms of each type, with the details flattened."""
    return flatten_alarms(
        listings.get_latest_per_type(read_history(spark, data_dir), "alarm_id")
    )


def recent_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most recent alarms of any type, with the details flattened."""
    return flatten_alarms(listings.get_recent_alarms(read_history(spark, data_dir)))


def recent_alarms_of_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most recent impossible-travel alarms."""
    recent_df = flatten_alarms(
        listings.get_recent_alarms(
            read_history(spark, data_dir), alarm_type=IMPOSSIBLE_TRAVEL
        )
    )
    return recent_df.select(
        "alarm_id",
        "row_no",
        "card_id",
        "ts",
        "speed_kmh",
        "previous_lat",
        "previous_lon",
        "current_lat",
        "current_lon",
    )


def alarm_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all stored alarms as a flat CSV table of string columns."""
    return write_alarm_report(
        read_history(spark, data_dir), new_work_folder(spark, "report")
    )


def alarm_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a replayed alarm topic into the history, inserting only the alarms that are not already stored."""
    messages_df = read_alarm_messages(spark, data_dir)
    merged_df = merge_history(
        read_history(spark, data_dir), messages_df, new_work_folder(spark, "merge")
    )
    return merged_df.select("origin", "alarm_id", "alarm_type", "card_id", "ts")


def alarm_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and rewrite the alarm history."""
    compacted_df = compact_history(
        read_history(spark, data_dir), new_work_folder(spark, "compaction")
    )
    return compacted_df.select(
        "alarm_id", "alarm_type", "card_id", "ts", "alarm_date", "copies"
    )


def alarm_document_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge, compact and export the history as full documents, and list all stored values, including unknown fields."""
    work_dir = new_work_folder(spark, "upkeep")
    merged_df = merge_history(
        read_history(spark, data_dir),
        read_alarm_messages(spark, data_dir),
        work_dir / "merged",
    )
    compacted_df = compact_history(merged_df, work_dir / "compacted")
    write_document_report(compacted_df, work_dir / "report")
    text_value = F.when(F.col("json_kind").isin("string", "boolean"), F.col("text"))
    return (
        explode_document_values(compacted_df, ["origin", "alarm_id"])
        .withColumn("text_value", text_value)
        .drop("text")
    )


def alarm_history_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire old alarms from a working history in two weekly runs, and return retained and expired totals by type."""
    job = HistoryRetentionJob(new_work_folder(spark, "retention"))
    for cutoff in CUT_OFFS:
        job.run(read_history(spark, data_dir), cutoff)
    return job.totals_by_type()


def daily_alarm_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily rollup by alarm type in two incremental runs; the second updates days written by the first."""
    rollup = DailyRollup(new_work_folder(spark, "rollup"))
    rollup.run_in_steps(read_history(spark, data_dir), steps=2)
    return rollup.summary.read()


def alarm_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored alarm with its card's last transaction and its activity over the preceding day."""
    return investigations.get_card_activity_before_alarms(
        read_history(spark, data_dir), read_transactions(spark, data_dir)
    )


def user_alarm_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alarm count and amount at risk per cardholder."""
    return investigations.compute_holder_exposure(
        read_history(spark, data_dir), read_card_register(spark, data_dir)
    )


def alarm_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which an alarm type exceeded four times its rate over the preceding day."""
    return investigations.detect_alarm_surges(read_history(spark, data_dir))


def linked_card_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cards that raise location alarms at the same places on the same days and may have been cloned together."""
    return clusters.find_linked_cards(read_history(spark, data_dir))


def alarm_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas in which many cards raise location alarms."""
    return clusters.find_hotspots(read_history(spark, data_dir))
