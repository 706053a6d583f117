"""Validation of the transaction archive, whose rows are decoded but not yet validated."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.numbers import is_finite
from swipewatch.schemas import NO_LABEL


def filter_valid_transactions(archive_df: DataFrame) -> DataFrame:
    """Return the rows with all fields the rules need, as ``schemas.TRANSACTION_SCHEMA``. Duplicates are kept."""
    return archive_df.filter(
        reduce(operator.and_, _validation_checks().values())
    ).select(
        "tx_id",
        "card_id",
        "user_id",
        "location.lat",
        "location.lon",
        "amount",
        "card_limit",
        "ts",
        "is_anomaly",
        "anomaly_type",
        "received_at",
    )


def filter_invalid_transactions(archive_df: DataFrame) -> DataFrame:
    """Return the rows that fail validation, unchanged except for an added ``reason`` column."""
    return archive_df.withColumn(
        "reason", first_failed_check(_validation_checks())
    ).filter(F.col("reason").isNotNull())


def first_failed_check(checks: dict[str, Column]) -> Column:
    """Return the name of the first check that is false or null, or null if all checks pass."""
    return F.coalesce(
        *(
            F.when(~condition.eqNullSafe(True), reason)
            for reason, condition in checks.items()
        )
    )


def label() -> Column:
    """Return the ``anomaly_type`` column, defaulting nulls to ``NO_LABEL`` (no anomaly)."""
    return F.coalesce("anomaly_type", F.lit(NO_LABEL)).alias("anomaly_type")


def _validation_checks() -> dict[str, Column]:
    return {
        "bad_card": F.col("card_id").isNotNull(),
        "bad_location": is_finite(F.col("location.lat"))
        & is_finite(F.col("location.lon")),
        "bad_amount": is_finite(F.col("amount")),
        "bad_limit": is_finite(F.col("card_limit")),
        "bad_timestamp": F.col("ts").isNotNull(),
    }
