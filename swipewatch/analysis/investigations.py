"""Context for investigating stored alarms: prior card activity, holder exposure and alarm surges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions.numbers import count_sum, money_sum
from swipewatch.functions.times import DAY, HOUR, period_index
from swipewatch.operators.sequences import (
    Sequences,
    running_count,
    running_max,
    running_sum,
)
from swipewatch.operators.spans import with_trailing_aggregates
from swipewatch.reports.alarm_metrics import (
    alarm_count,
    card_count,
    money_at_risk,
    alarm_type_or_unknown,
)


def get_card_activity_before_alarms(
    history: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return the card's latest transaction and trailing 24-hour spending as of each stored alarm.

    Alarms and transactions are unioned into one timeline per card, which avoids the row explosion of a range join.
    """
    payments = transactions.select(
        "card_id", "ts", F.col("tx_id").alias("row_id"), "amount"
    )
    alarms = history.select(
        "card_id",
        "ts",
        F.col("alarm_id").alias("row_id"),
        F.lit(True).alias("is_alarm"),
    )
    timeline = payments.withColumn("is_alarm", F.lit(False)).unionByName(
        alarms, allowMissingColumns=True
    )
    last_tx = running_max(
        F.when(~F.col("is_alarm"), F.struct("ts", "row_id", "amount"))
    )
    with_last_tx = (
        Sequences.of(timeline, ["card_id"], ["ts", "is_alarm", "row_id"])
        .running(last=last_tx)
        .rows
    )
    # The window is one microsecond short of a day to exclude transactions exactly 24 hours earlier.
    aggregates = {
        "tx_count_24h": running_count(),
        "amount_24h": running_sum(F.col("amount")),
    }
    enriched = with_trailing_aggregates(
        with_last_tx.filter("is_alarm"),
        payments,
        ["card_id"],
        "ts",
        "row_id",
        DAY - 1,
        **aggregates,
    )
    return enriched.select(
        F.col("row_id").alias("alarm_id"),
        F.col("last.row_id").alias("last_tx_id"),
        F.col("last.amount").alias("last_amount"),
        *aggregates,
    )


def compute_holder_exposure(history: DataFrame, register: DataFrame) -> DataFrame:
    """Aggregate alarm counts and money at risk for each registered holder across all their cards."""
    per_card = history.groupBy("card_id").agg(
        alarm_count(), money_at_risk(), F.max("ts").alias("last_ts")
    )
    holder_cards = register.filter(F.col("user_id").isNotNull()).join(
        per_card, "card_id", "left"
    )
    return holder_cards.groupBy("user_id").agg(
        F.count("*").alias("card_count"),
        F.count("alarm_count").alias("alarmed_cards"),
        count_sum("alarm_count").alias("alarm_count"),
        money_sum(F.col("money_at_risk")).alias("money_at_risk"),
        F.max("last_ts").alias("last_alarm_ts"),
    )


def detect_alarm_surges(
    history: DataFrame, min_alarms: int = 5, factor: int = 4, baseline_hours: int = 24
) -> DataFrame:
    """Find clock hours in which an alarm type's count exceeds ``factor`` times its trailing hourly mean."""
    alarms = history.filter(F.col("ts").isNotNull())
    hourly_counts = alarms.groupBy(
        alarm_type_or_unknown(), period_index("ts", HOUR).alias("hour")
    ).agg(alarm_count(), card_count())
    baseline_window = (
        Window.partitionBy("alarm_type")
        .orderBy("hour")
        .rangeBetween(-baseline_hours, -1)
    )
    count = F.col("alarm_count")
    previous_count = F.col("previous_count")
    with_baseline = hourly_counts.withColumn(
        "previous_count", F.coalesce(F.sum(count).over(baseline_window), F.lit(0))
    )
    return with_baseline.filter(
        (count >= min_alarms) & (count * baseline_hours > previous_count * factor)
    ).select(
        "alarm_type",
        F.timestamp_micros(F.col("hour") * HOUR).alias("hour_start"),
        count,
        previous_count,
        "card_count",
    )
