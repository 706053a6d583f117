"""Microsecond-precision timestamp helpers, all independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipewatch.functions.numbers import floor_div

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The only accepted timestamp format. Spark's cast would also accept "2025" or a timestamp without a time zone.
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / SECOND


def period_index(ts: Column | str, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return floor_div(F.unix_micros(ts), period_micros)


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def format_iso_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS.ffffff+00:00``, omitting the fraction when it is zero."""

    def format_component(unit_micros: int, modulus: int, width: int) -> Column:
        return F.lpad(
            F.pmod(period_index(ts, unit_micros), F.lit(modulus)).cast("string"),
            width,
            "0",
        )

    time_of_day = F.concat_ws(
        ":",
        format_component(HOUR, 24, 2),
        format_component(MINUTE, 60, 2),
        format_component(SECOND, 60, 2),
    )
    fraction = F.replace(
        F.concat(F.lit("."), format_component(1, SECOND, 6)), F.lit(".000000")
    )
    return F.concat(
        utc_date(ts).cast("string"), F.lit("T"), time_of_day, fraction, F.lit("+00:00")
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset; return null for other formats and invalid dates."""
    as_utc = F.concat(F.left(text, F.length(text) - 6), F.lit("Z")).try_cast(
        "timestamp"
    )
    offset = (
        F.substring(text, -5, 2).try_cast("bigint") * HOUR
        + F.substring(text, -2, 2).try_cast("bigint") * MINUTE
    )
    offset_sign = F.when(F.substring(text, -6, 1) == "-", -1).otherwise(1)
    # Java only supports offsets up to 18 hours, so apply larger ones manually.
    shifted_ts = F.timestamp_micros(F.unix_micros(as_utc) - offset_sign * offset)
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        F.coalesce(text.try_cast("timestamp"), shifted_ts),
    )
