"""Card spending analysis: velocity, daily limit breaches and amount distribution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions.numbers import money_sum, to_cents
from swipewatch.functions.times import DAY, HOUR, SECOND, utc_date
from swipewatch.messages.archive import label
from swipewatch.operators.sequences import (
    WindowFrame,
    Sequences,
    running_count,
    running_max,
    running_sum,
)
from swipewatch.operators.spans import with_trailing_aggregates

# Special histogram buckets. Every other bucket covers 10% of the card limit.
_NO_LIMIT_BUCKET = -2
_REFUND_BUCKET = -1
_TOP_BUCKET = 20


def compute_spending_velocity(transactions: DataFrame) -> DataFrame:
    """Compute per-card counts and spending over trailing 10-second, 1-hour and 24-hour windows for each transaction."""
    amount = F.col("amount")
    aggregates_by_window = {
        10 * SECOND: {"count_10s": running_count()},
        HOUR: {"count_1h": running_count(), "amount_1h": running_sum(amount)},
        DAY: {
            "count_24h": running_count(),
            "amount_24h": running_sum(amount),
            "max_amount_24h": running_max(amount),
        },
    }
    velocity_df = transactions.select("tx_id", "card_id", "ts")
    for duration, aggregates in aggregates_by_window.items():
        velocity_df = with_trailing_aggregates(
            velocity_df,
            transactions,
            ["card_id"],
            "ts",
            "tx_id",
            duration,
            **aggregates
        )
    return velocity_df.select(
        "tx_id",
        "card_id",
        "count_10s",
        "count_1h",
        "count_24h",
        "amount_1h",
        "amount_24h",
        "max_amount_24h",
    )


def find_daily_limit_breaches(transactions: DataFrame) -> DataFrame:
    """Find the days on which a card's cumulative spend, in whole cents and event-time order, exceeds its limit."""
    cents, spent = F.col("cents"), F.col("spent")
    is_over_limit = spent > to_cents(F.col("card_limit"))
    payments_df = transactions.withColumns(
        {"spend_date": utc_date("ts"), "cents": to_cents(F.col("amount"))}
    )
    daily_sequences = (
        Sequences.of(payments_df, ["card_id", "spend_date"], ["ts", "tx_id"])
        .running(
            spent=running_sum(cents),
            day_cents=running_sum(cents, WindowFrame.WHOLE),
            transaction_count=running_count(extent=WindowFrame.WHOLE),
        )
        .running(earlier_crossings=running_count(is_over_limit, WindowFrame.BEFORE))
    )
    return daily_sequences.rows.filter(
        is_over_limit & (F.col("earlier_crossings") == 0)
    ).select(
        "card_id",
        "spend_date",
        F.col("tx_id").alias("crossing_tx_id"),
        (spent / 100).alias("spent_at_crossing"),
        (F.col("day_cents") / 100).alias("day_total"),
        "transaction_count",
    )


def compute_amount_histogram(transactions: DataFrame) -> DataFrame:
    """Compute a histogram of amounts for each label, with a bucket width of 10% of the card limit."""
    amount = F.col("amount")
    limit = F.col("card_limit")
    bucket = (
        F.when(limit <= 0, _NO_LIMIT_BUCKET)
        .when(amount < 0, _REFUND_BUCKET)
        .otherwise(
            F.floor(F.least(F.try_divide(amount, limit) * 10, F.lit(_TOP_BUCKET)))
        )
    )
    histogram_df = transactions.groupBy(label(), bucket.alias("bucket_no")).agg(
        F.count("*").alias("transaction_count"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
        (money_sum(amount) / F.count("*")).alias("mean_amount"),
    )
    label_total = F.sum("transaction_count").over(Window.partitionBy("anomaly_type"))
    return histogram_df.withColumn(
        "label_share", F.col("transaction_count") / label_total
    )
