"""Alarm metrics. Duplicate alarms are counted, and non-finite detail values are treated as null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.numbers import (
    count_sum,
    finite_or_null,
    money_sum,
    money_text,
    format_score,
)
from swipewatch.functions.times import utc_date
from swipewatch.operators.ranking import with_row_number
from swipewatch.operators.sequences import (
    Sequences,
    running_count,
    running_max,
    running_sum,
)
from swipewatch.schemas import UNKNOWN_TYPE, ZSCORE_ANOMALY
from swipewatch.sources.folders import checkpoint_dataframe


def alarm_type_or_unknown() -> Column:
    return F.coalesce("alarm_type", F.lit(UNKNOWN_TYPE)).alias("alarm_type")


def amount_at_risk() -> Column:
    """Return the amount in an alarm's details, or 0. A transaction that raises both amount alarms is counted twice."""
    amounts = (
        finite_or_null(F.col(f"details.{name}"))
        for name in ("attempted_amount", "amount")
    )
    return F.coalesce(*amounts, F.lit(0.0))


def abs_z() -> Column:
    """Return the absolute z-score of a z-score alarm, or 0."""
    z_score = F.when(
        F.col("alarm_type") == ZSCORE_ANOMALY, finite_or_null(F.col("details.z_score"))
    )
    return F.coalesce(F.abs(z_score), F.lit(0.0))


def alarm_count() -> Column:
    return F.count("*").alias("alarm_count")


def card_count() -> Column:
    return F.count_distinct("card_id").alias("card_count")


def money_at_risk() -> Column:
    return money_sum(amount_at_risk()).alias("money_at_risk")


def max_abs_z() -> Column:
    return F.coalesce(F.max(abs_z()), F.lit(0.0)).alias("max_abs_z")


def compute_overview(alarms_df: DataFrame) -> DataFrame:
    """Return one row with the alarm count, money at risk and maximum absolute z-score, plus their display strings.

    Only the last two metrics have a display string.
    """
    return with_formatted_metrics(
        alarms_df.agg(alarm_count(), money_at_risk(), max_abs_z())
    )


def with_formatted_metrics(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.withColumns(
        {
            "money_text": money_text(F.col("money_at_risk")),
            "z_text": format_score(F.col("max_abs_z")),
        }
    )


def counts_with_total(alarms_df: DataFrame) -> DataFrame:
    """Count alarms by raw type and add a total row. Rows are numbered alphabetically, null first and total last."""
    by_type_df = checkpoint_dataframe(
        alarms_df.groupBy("alarm_type").agg(alarm_count())
    ).withColumn("is_total", F.lit(False))
    total_df = by_type_df.agg(
        count_sum("alarm_count").alias("alarm_count"), F.lit(True).alias("is_total")
    )
    numbered_df = with_row_number(
        by_type_df.unionByName(total_df, allowMissingColumns=True),
        [F.col("is_total"), F.col("alarm_type")],
    )
    return numbered_df.select("row_no", "alarm_type", "is_total", "alarm_count")


def summarize_by_type(alarms_df: DataFrame) -> DataFrame:
    ts_bounds = F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    return alarms_df.groupBy("alarm_type").agg(
        alarm_count(), card_count(), *ts_bounds, money_at_risk(), max_abs_z()
    )


def summarize_by_day(alarms_df: DataFrame) -> DataFrame:
    """Aggregate metrics by UTC date and alarm type, excluding alarms with a null timestamp."""
    grouped = alarms_df.filter(F.col("ts").isNotNull()).groupBy(
        utc_date("ts").alias("alarm_date"), alarm_type_or_unknown()
    )
    return grouped.agg(alarm_count(), card_count(), money_at_risk())


def compute_running_metrics(history_df: DataFrame) -> DataFrame:
    """Compute cumulative metrics up to and including each stored alarm, ordered by ``alarm_id``."""
    alarms_df = history_df.select(
        "alarm_id",
        alarm_type_or_unknown(),
        amount_at_risk().alias("amount_at_risk"),
        abs_z().alias("abs_z"),
    )
    type_counts_df = (
        Sequences.of(alarms_df, ["alarm_type"], ["alarm_id"])
        .running(type_count=running_count())
        .rows
    )
    cumulative = Sequences.of(type_counts_df, [], ["alarm_id"]).running(
        alarm_count=running_count(),
        money_at_risk=running_sum(F.col("amount_at_risk")),
        max_abs_z=running_max(F.col("abs_z")),
    )
    return cumulative.rows.select(
        "alarm_id",
        "alarm_type",
        "amount_at_risk",
        "alarm_count",
        "type_count",
        "money_at_risk",
        "max_abs_z",
    )
