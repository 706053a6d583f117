"""Convert tracker state to and from ``schemas.CARD_STATE_SCHEMA``, the interchange format for external systems."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.geo import point
from swipewatch.functions.numbers import is_finite
from swipewatch.operators.tracking import STATE_COLUMN
from swipewatch.settings import Thresholds


def import_tracker_state(
    card_states: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Convert saved card states to the built-in trackers' ``memory`` column, dropping invalid and excess entries."""
    amounts = _take_last(
        F.filter(_array_or_empty("amounts"), is_finite), thresholds.window_size
    )
    recent_times = _take_last(
        F.array_compact(_array_or_empty("recent_times")), thresholds.max_transactions
    )
    valid_places = F.filter(
        _array_or_empty("places"),
        lambda place: _has_finite_coordinates(place) & place["visits"].isNotNull(),
    )
    places = F.slice(valid_places, 1, thresholds.max_places)
    last_tx = F.struct(
        F.unix_micros("last_ts").alias("micros"),
        "last_location.lat",
        "last_location.lon",
    )
    tracker_state = F.struct(
        F.struct(amounts.alias("amounts")).alias("baseline"),
        F.when(
            F.col("last_ts").isNotNull()
            & _has_finite_coordinates(F.col("last_location")),
            last_tx,
        ).alias("previous"),
        F.struct(F.transform(recent_times, F.unix_micros).alias("micros")).alias(
            "burst"
        ),
        F.struct(
            places["lat"].alias("lats"),
            places["lon"].alias("lons"),
            places["visits"].alias("visits"),
        ).alias("places"),
    )
    return card_states.select("card_id", tracker_state.alias(STATE_COLUMN))


def export_tracker_state(state_df: DataFrame) -> DataFrame:
    """Replace the ``memory`` column with the columns of a saved card state."""
    last_tx = F.col("memory.previous")
    places = F.col("memory.places")
    place_structs = F.arrays_zip(
        places["lats"].alias("lat"),
        places["lons"].alias("lon"),
        places["visits"].alias("visits"),
    )
    state_columns = {
        "amounts": F.col("memory.baseline.amounts"),
        "recent_times": F.transform("memory.burst.micros", F.timestamp_micros),
        "last_ts": F.timestamp_micros(last_tx["micros"]),
        "last_location": F.when(
            last_tx["micros"].isNotNull(), point(last_tx["lat"], last_tx["lon"])
        ),
        "places": place_structs,
    }
    return state_df.withColumns(state_columns).drop(STATE_COLUMN)


def _array_or_empty(name: str) -> Column:
    return F.coalesce(name, F.array())


def _take_last(items: Column, count: int) -> Column:
    return F.slice(items, F.greatest(F.size(items) - count + 1, F.lit(1)), count)


def _has_finite_coordinates(place: Column) -> Column:
    return is_finite(place["lat"]) & is_finite(place["lon"])
