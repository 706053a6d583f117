"""Numeric helpers for finiteness checks, rounding, monetary sums and formatting."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every double of at least this magnitude is an integer.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Uses a range check to allow Parquet filter pushdown."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest`` alone, this preserves nulls."""
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def floor_double(value: Column) -> Column:
    """Return the floor as a double, which stays correct beyond the bigint range."""
    return F.when(
        F.abs(value) < _INTEGRAL_DOUBLE_THRESHOLD, F.floor(value).cast("double")
    ).otherwise(value)


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer floor division, like Python's ``//``."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def to_cents(value: Column) -> Column:
    """Convert to cents, rounding half up. The 1e-6 epsilon corrects decimal ties that a double stores slightly low."""
    return floor_double(value * 100 + 0.500001)


def round_cents(value: Column) -> Column:
    return to_cents(value) / 100


def money_sum(value: Column) -> Column:
    """Return the unrounded sum, or 0 if there are no values. For whole cents, the result is order-independent.

    Whole cents sum exactly as doubles. Sub-cent remainders are summed separately.
    """
    cents = F.when(
        F.abs(value) < _INTEGRAL_DOUBLE_THRESHOLD / 100, F.rint(value * 100)
    ).otherwise(0.0)
    return F.coalesce(F.sum(cents) / 100 + F.sum(value - cents / 100), F.lit(0.0))


def count_sum(counts: Column | str) -> Column:
    """Sum partial counts, returning 0 if there are none."""
    return F.coalesce(F.sum(counts), F.lit(0))


def ratio_or_zero(dividend: Column, divisor: Column) -> Column:
    return F.coalesce(F.try_divide(dividend, divisor), F.lit(0.0))


def money_text(value: Column) -> Column:
    """Format a value as currency, e.g. ``$1,234.50`` or ``$-3.00``."""
    return F.format_string("$%,.2f", round_cents(value))


def format_score(value: Column) -> Column:
    """Format a value with two decimal places, e.g. ``1234.50``."""
    return F.format_string("%.2f", round_cents(value))
