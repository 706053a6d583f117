"""Ingest raw messages: validate transactions or route a multi-topic feed. Malformed messages never fail a job."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.json_values import with_document
from swipewatch.functions.numbers import count_sum
from swipewatch.functions.times import utc_date
from swipewatch.messages.transactions import (
    select_accepted_transactions,
    check_messages,
    select_rejected_messages,
)
from swipewatch.sources.folders import Folder
from swipewatch.sources.tables import save_snapshot

logger = logging.getLogger(__name__)

SKIPPED_ROUTE = "skipped"


def quarantine(invalid_df: DataFrame, folder: Folder) -> DataFrame:
    """Write invalid rows to ``folder/quarantine``, log the row count, and return the saved snapshot."""
    quarantine_folder = folder / "quarantine"
    quarantined_df = save_snapshot(invalid_df, quarantine_folder)
    log_quarantined_rows(quarantined_df.count(), quarantine_folder)
    return quarantined_df


def log_quarantined_rows(row_count: int, folder: Folder) -> None:
    if row_count:
        logger.warning("Set aside %d rows in %s", row_count, folder.path)


def store_transactions(messages_df: DataFrame, folder: Folder) -> DataFrame:
    """Write valid messages to the typed table ``folder/transactions``."""
    return save_snapshot(
        select_accepted_transactions(check_messages(messages_df)),
        folder / "transactions",
    )


def quarantine_invalid_messages(messages_df: DataFrame, folder: Folder) -> DataFrame:
    """Quarantine invalid messages with their raw text and rejection reason."""
    return quarantine(select_rejected_messages(check_messages(messages_df)), folder)


def route_feed(feed_df: DataFrame, folder: Folder) -> DataFrame:
    """Write parseable messages to the ``route=<topic>`` partitions and the rest to ``route=skipped``, in one pass."""
    route = F.when(F.col("document").isNotNull(), F.col("topic")).otherwise(
        SKIPPED_ROUTE
    )
    with_route_df = with_document(feed_df, "card_id string").select(
        *feed_df.columns, route.alias("route")
    )
    routed_df = save_snapshot(with_route_df, folder, partition_by="route")
    log_quarantined_rows(
        routed_df.filter(F.col("route") == SKIPPED_ROUTE).count(), folder
    )
    return routed_df


def compute_daily_volumes(routed_df: DataFrame) -> DataFrame:
    """Aggregate payload bytes and message counts by ``route_feed`` outcome, per topic and received date."""
    is_null = F.col("payload").isNull()
    is_skipped = F.col("route") == SKIPPED_ROUTE
    return routed_df.groupBy(
        "topic", utc_date("received_at").alias("received_date")
    ).agg(
        F.count("*").alias("message_count"),
        F.count_if(is_null).alias("null_count"),
        F.count_if(~is_skipped).alias("routed_count"),
        F.count_if(is_skipped & ~is_null).alias("unreadable_count"),
        count_sum(F.octet_length("payload")).alias("payload_bytes"),
    )
