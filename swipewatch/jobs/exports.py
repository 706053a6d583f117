"""Export stored data to external systems as messages or CSV reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.jobs.ingest import quarantine
from swipewatch.messages.alarms import encode_alarms
from swipewatch.messages.archive import (
    filter_invalid_transactions,
    filter_valid_transactions,
)
from swipewatch.messages.transactions import encode_transactions
from swipewatch.operators.ranking import with_row_number
from swipewatch.reports.documents import pivot_document_fields
from swipewatch.reports.listings import format_alarm_cells
from swipewatch.sources.folders import Folder
from swipewatch.sources.text_tables import write_text_table
from swipewatch.sources.topics import Topic, get_producer_name


def publish_archive(archive: DataFrame, topic: Topic, folder: Folder) -> None:
    """Publish the archive as transaction messages in arrival order, and quarantine invalid rows.

    ``folder`` identifies the export, which makes reruns idempotent when publishing to a folder-backed topic.
    """
    quarantine(filter_invalid_transactions(archive), folder)
    topic.publish(
        encode_transactions(filter_valid_transactions(archive)),
        get_producer_name(folder),
        0,
        ordered=True,
    )


def publish_history(history: DataFrame, topic: Topic, folder: Folder) -> None:
    """Publish stored alarms with their full documents, numbered from 1 in ascending timestamp order, nulls last."""
    numbered_df = with_row_number(
        history, [F.col("ts").isNull(), F.col("ts"), F.col("alarm_id")]
    )
    topic.publish(
        encode_alarms(numbered_df, "row_no", keep=["alarm_id"]),
        get_producer_name(folder),
        0,
        ordered=True,
    )


def write_alarm_report(history: DataFrame, folder: Folder) -> DataFrame:
    """Write the alarms' built-in fields as CSV without ``alarm_id``, and return the formatted rows including it."""
    report_df = format_alarm_cells(history)
    write_text_table(report_df.drop("alarm_id"), folder)
    return report_df


def write_document_report(history: DataFrame, folder: Folder) -> None:
    """Write the alarms as CSV with one column per document field, whether built-in or custom."""
    write_text_table(pivot_document_fields(history), folder)
