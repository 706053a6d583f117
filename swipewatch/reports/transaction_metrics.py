"""Metrics on the raw transaction feed, including incomplete rows and duplicates. Null card IDs count as one card."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.numbers import (
    count_sum,
    finite_or_null,
    money_sum,
    ratio_or_zero,
)
from swipewatch.operators.sequences import Sequences, running_count, running_sum


def additive_aggregates() -> list[Column]:
    """Return the aggregates whose partial results can be summed across subsets of the feed."""
    return [
        F.count("*").alias("transaction_count"),
        money_sum(finite_or_null(F.col("amount"))).alias("total_amount"),
        F.count_if("is_anomaly").alias("anomaly_count"),
    ]


def report_metric_columns() -> list[Column]:
    """Return all report metrics, derived from the additive aggregates and ``unique_cards``."""
    transaction_count = F.col("transaction_count")
    return [
        transaction_count,
        F.col("unique_cards"),
        F.col("total_amount"),
        ratio_or_zero(F.col("total_amount"), transaction_count).alias("mean_amount"),
        F.col("anomaly_count"),
        (transaction_count - F.col("anomaly_count")).alias("normal_count"),
    ]


def totals(feed_df: DataFrame) -> DataFrame:
    """Aggregate the feed into one row of metrics, all 0 if the feed is empty."""
    per_card_df = feed_df.groupBy("card_id").agg(*additive_aggregates())
    return per_card_df.agg(
        count_sum("transaction_count").alias("transaction_count"),
        F.count("*").alias("unique_cards"),
        money_sum(F.col("total_amount")).alias("total_amount"),
        count_sum("anomaly_count").alias("anomaly_count"),
    ).select(*report_metric_columns())


def compute_running_totals(feed_df: DataFrame) -> DataFrame:
    """Compute cumulative metrics up to and including each transaction, in arrival order."""
    # Insert a marker row before each card's first transaction, so the distinct count becomes a plain running count.
    markers_df = (
        feed_df.groupBy("card_id")
        .agg(F.min("tx_id").alias("tx_id"))
        .select("tx_id", F.lit(False).alias("is_row"))
    )
    transactions_df = feed_df.select(
        "tx_id", F.lit(True).alias("is_row"), "amount", "is_anomaly"
    )
    sequence = Sequences.of(
        transactions_df.unionByName(markers_df, allowMissingColumns=True),
        [],
        ["tx_id", "is_row"],
    )
    cumulative = sequence.running(
        transaction_count=running_count(F.col("is_row")),
        unique_cards=running_count(~F.col("is_row")),
        total_amount=running_sum(finite_or_null(F.col("amount"))),
        anomaly_count=running_count(F.col("is_anomaly")),
    )
    return cumulative.rows.filter("is_row").select("tx_id", *report_metric_columns())
