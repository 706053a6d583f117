"""Feed data quality checks: skew, late arrivals, duplicates, message keys, schemas and card register consistency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.json_values import json_kind, with_document, with_variant
from swipewatch.functions.numbers import finite_or_null, floor_div
from swipewatch.functions.times import (
    HOUR,
    SECOND,
    micros_between,
    seconds_between,
    utc_date,
)
from swipewatch.operators.sequences import (
    WindowFrame,
    Sequences,
    running_count,
    running_max,
    running_min,
    running_sum,
)
from swipewatch.settings import Thresholds
from swipewatch.sources.folders import checkpoint_dataframe


def rank_cards_by_volume(
    transactions: DataFrame, min_samples: int = Thresholds.min_samples
) -> DataFrame:
    """Rank cards by descending transaction count, with their cumulative share of all transactions."""
    count = F.col("transaction_count")
    cards = checkpoint_dataframe(
        transactions.groupBy("card_id").agg(F.count("*").alias("transaction_count"))
    )
    ranked = Sequences.of(
        cards.withColumn("quietness", -count), [], ["quietness", "card_id"]
    ).running(
        card_rank=running_count(),
        covered=running_sum(count),
        total=running_sum(count, WindowFrame.WHOLE),
    )
    share = (F.col("covered") / F.col("total")).alias("cumulative_share")
    return ranked.rows.select(
        "card_id", count, "card_rank", share, (count >= min_samples).alias("is_warm")
    )


def compute_daily_lateness(archive: DataFrame) -> DataFrame:
    """Compute out-of-order row counts and exact delay percentiles in seconds for each arrival date."""
    arrivals = _with_event_time_lag(
        archive.filter(F.col("ts").isNotNull()), "ts"
    ).select(
        "tx_id",
        "behind",
        utc_date("received_at").alias("received_date"),
        micros_between("ts", "received_at").alias("delay"),
    )
    ranked = Sequences.of(arrivals, ["received_date"], ["delay", "tx_id"]).running(
        rank=running_count(), day_count=running_count(extent=WindowFrame.WHOLE)
    )

    def delay_percentile(percentile: int) -> Column:
        is_percentile_rank = F.col("rank") == floor_div(
            F.col("day_count") * percentile + 99, 100
        )
        return F.max(F.when(is_percentile_rank, F.col("delay"))) / SECOND

    return ranked.rows.groupBy("received_date").agg(
        F.count("*").alias("transaction_count"),
        F.count_if(F.col("behind") > 0).alias("behind_count"),
        F.count_if(F.col("behind") > HOUR).alias("behind_1h_count"),
        delay_percentile(50).alias("delay_p50"),
        delay_percentile(99).alias("delay_p99"),
        delay_percentile(100).alias("delay_max"),
    )


def resends(transactions: DataFrame) -> DataFrame:
    """Return each delivery of a transaction after the first. Duplicates differ only in ``tx_id`` and ``received_at``."""
    dedup_keys = [
        name for name in transactions.columns if name not in ("tx_id", "received_at")
    ]
    deliveries = Sequences.of(transactions, dedup_keys, ["tx_id"]).running(
        copy_no=running_count(), original=running_min(F.struct("tx_id", "received_at"))
    )
    return deliveries.rows.filter(F.col("copy_no") > 1).select(
        "tx_id",
        F.col("original.tx_id").alias("original_tx_id"),
        "card_id",
        "copy_no",
        seconds_between("original.received_at", "received_at").alias("resend_seconds"),
    )


def audit_card_register(archive: DataFrame, register: DataFrame) -> DataFrame:
    """Reconcile the feed with the card register, returning each card's status and holder and limit mismatch counts."""
    feed_counts = checkpoint_dataframe(
        archive.filter(F.col("card_id").isNotNull())
        .groupBy(
            "card_id",
            "user_id",
            finite_or_null(F.col("card_limit")).alias("card_limit"),
        )
        .agg(F.count("*").alias("uses"), F.max("ts").alias("last_ts"))
    )
    registered_cards = register.select(
        "card_id",
        F.col("user_id").alias("holder"),
        finite_or_null(F.col("card_limit")).alias("registered_limit"),
    )
    joined = (
        Sequences.of(feed_counts, ["card_id"], ["user_id", "card_limit"])
        .attach(registered_cards)
        .rows
    )
    usage = joined.groupBy("card_id").agg(
        F.sum("uses").alias("transaction_count"),
        F.sum(F.when(F.col("user_id") != F.col("holder"), F.col("uses"))).alias(
            "user_mismatches"
        ),
        F.sum(
            F.when(F.col("card_limit") != F.col("registered_limit"), F.col("uses"))
        ).alias("limit_mismatches"),
        F.max("last_ts").alias("last_ts"),
    )
    status = (
        F.when(F.col("transaction_count").isNull(), "unused")
        .when(F.col("is_registered"), "active")
        .otherwise("unregistered")
    )
    count_cols = ["transaction_count", "user_mismatches", "limit_mismatches"]
    cards = usage.join(
        register.select("card_id", F.lit(True).alias("is_registered")),
        "card_id",
        "full",
    )
    return cards.select(
        "card_id", status.alias("card_status"), *count_cols, "last_ts"
    ).fillna(0, count_cols)


def find_misrouted_cards(messages: DataFrame) -> DataFrame:
    """Find cards whose messages are not keyed by ``card_id`` or span multiple partitions, which can break ordering."""
    key = F.col("message_key")
    card_id = F.col("card_id")
    parsed = (
        with_document(messages, "card_id string")
        .select("*", "document.card_id")
        .filter(card_id.isNotNull())
    )
    cards = parsed.groupBy(card_id).agg(
        F.count("*").alias("message_count"),
        F.count_if(key.isNull()).alias("unkeyed_count"),
        F.count_if(key != card_id).alias("miskeyed_count"),
        F.count_distinct("topic_partition").alias("partition_count"),
    )
    return cards.filter(
        (F.col("unkeyed_count") + F.col("miskeyed_count") > 0)
        | (F.col("partition_count") > 1)
    )


def profile_json_fields(feed: DataFrame) -> DataFrame:
    """Count messages per ``topic``, field and JSON type, covering the first two nesting levels."""

    def get_entries(value: Column) -> Column:
        return F.coalesce(
            F.map_entries(value.try_cast("map<string,variant>")), F.array()
        )

    def describe_field(name: Column, value: Column) -> Column:
        return F.struct(name.alias("field"), json_kind(value).alias("json_kind"))

    def describe_with_children(parent: Column) -> Column:
        children = F.transform(
            get_entries(parent["value"]),
            lambda child: describe_field(
                F.concat_ws(".", parent["key"], child["key"]), child["value"]
            ),
        )
        return F.array_append(children, describe_field(parent["key"], parent["value"]))

    # A literal key "a.b" and a key "b" nested in "a" share a field path, so deduplicate within each message.
    fields = F.array_distinct(
        F.flatten(F.transform(get_entries(F.col("document")), describe_with_children))
    )
    occurrences = with_variant(feed).select("topic", "message_id", F.inline(fields))
    return occurrences.groupBy("topic", "field", "json_kind").agg(
        F.count("*").alias("message_count"),
        F.min("message_id").alias("first_message_id"),
    )


def _with_event_time_lag(df: DataFrame, time_col: str) -> DataFrame:
    """Add ``behind``: the lag in microseconds between ``time_col`` and its running maximum in ``tx_id`` order."""
    arrivals = Sequences.of(df, [], ["tx_id"]).running(
        latest=running_max(F.col(time_col))
    )
    return arrivals.rows.withColumn("behind", micros_between(time_col, "latest"))
