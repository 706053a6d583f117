"""Human-readable listings of alarms and transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.times import format_iso_timestamp
from swipewatch.messages.alarms import flat_detail_columns
from swipewatch.operators.ranking import top_n_rows
from swipewatch.reports.alarm_metrics import alarm_type_or_unknown

# Default row limits for the listings.
RECENT_ALARMS_LIMIT = 200
LATEST_ALARMS_PER_TYPE_LIMIT = 20
LATEST_TRANSACTIONS_LIMIT = 100


def newest_first() -> list[Column]:
    return [F.desc_nulls_last("ts"), F.desc("alarm_id")]


def get_recent_alarms(
    history_df: DataFrame,
    limit: int = RECENT_ALARMS_LIMIT,
    alarm_type: str | None = None,
) -> DataFrame:
    """Return the most recent stored alarms with row numbers, optionally filtered to an exact ``alarm_type``."""
    filtered_df = (
        history_df
        if alarm_type is None
        else history_df.filter(F.col("alarm_type") == alarm_type)
    )
    if "alarm_date" in history_df.columns:
        filtered_df = _prune_to_recent_days(history_df, filtered_df, limit)
    return top_n_rows(filtered_df, newest_first(), limit)


def _prune_to_recent_days(
    history_df: DataFrame, filtered_df: DataFrame, limit: int
) -> DataFrame:
    """Prune ``filtered_df`` to recent date partitions that hold at least ``limit`` alarms, if there are that many.

    Listing the dates uses only the partition column, so it reads no data columns.
    """
    epoch_day = F.unix_date("alarm_date")
    days = sorted(
        (day for (day,) in history_df.select(epoch_day).dropna().distinct().collect()),
        reverse=True,
    )
    n_days = 1
    while n_days <= len(days):
        recent_df = filtered_df.filter(epoch_day >= days[n_days - 1])
        if recent_df.count() >= limit:
            return recent_df
        n_days *= 4
    return filtered_df


def get_latest_per_type(
    alarms_df: DataFrame, *order_cols: str, limit: int = LATEST_ALARMS_PER_TYPE_LIMIT
) -> DataFrame:
    """Return the latest alarms of each type with row numbers, so a high-volume type cannot crowd out the others."""
    normalized_df = alarms_df.withColumn("alarm_type", alarm_type_or_unknown())
    return top_n_rows(
        normalized_df, [F.desc(name) for name in order_cols], limit, per=["alarm_type"]
    )


def get_latest_rows(
    df: DataFrame, *order_cols: str, limit: int = LATEST_TRANSACTIONS_LIMIT
) -> DataFrame:
    """Return the latest rows with row numbers, using ``order_cols`` as the arrival order."""
    return top_n_rows(df, [F.desc(name) for name in order_cols], limit)


def format_cell(value: Column) -> Column:
    """Cast a value to a display string. Nulls become empty strings, and numbers round-trip exactly."""
    return F.coalesce(value.cast("string"), F.lit(""))


def format_alarm_cells(history_df: DataFrame) -> DataFrame:
    """Return ``alarm_id`` and every other alarm field formatted as a display string."""
    columns = {
        "alarm_type": F.col("alarm_type"),
        "card_id": F.col("card_id"),
        "timestamp_text": format_iso_timestamp("ts"),
    }
    cells = (
        format_cell(column).alias(name)
        for name, column in (columns | flat_detail_columns()).items()
    )
    return history_df.select("alarm_id", *cells)


def format_text_cells(df: DataFrame) -> DataFrame:
    """Format every column of a flat DataFrame as a display string."""
    return df.select(*(format_cell(F.col(name)).alias(name) for name in df.columns))
