"""Detect impossible travel. The ``previous`` signal has the prior transaction's ``lat``, ``lon`` and ``gap_seconds``."""

from itertools import pairwise

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from swipewatch.detection.rules import Rule
from swipewatch.functions.geo import distance_km, point, speed_kmh
from swipewatch.functions.numbers import round_cents
from swipewatch.functions.times import SECOND, seconds_between
from swipewatch.operators.trackers import TrackerState, Tracker
from swipewatch.schemas import IMPOSSIBLE_TRAVEL
from swipewatch.settings import Thresholds


def previous(window: WindowSpec) -> Column:
    """Build the signal as a window expression. The gap is absolute, so it is positive for out-of-order rows too."""
    return F.struct(
        F.lag("lat").over(window).alias("lat"),
        F.lag("lon").over(window).alias("lon"),
        F.abs(seconds_between(F.lag("ts").over(window), "ts")).alias("gap_seconds"),
    )


class PreviousTransactionTracker(Tracker):
    """Computes the signal from the last transaction held in state, for streaming and resumed runs."""

    inputs = ("ts", "lat", "lon")
    output_schema = "lat double, lon double, gap_seconds double"
    memory_schema = "micros bigint, lat double, lon double"
    empty = (None, None, None)
    reach = 1

    def scan(
        self, state: TrackerState, *columns: list
    ) -> tuple[TrackerState, list[tuple]]:
        records = [state, *zip(*columns)]
        return records[-1], [
            (
                lat,
                lon,
                (
                    None
                    if previous_micros is None
                    else abs(current[0] - previous_micros) / SECOND
                ),
            )
            for (previous_micros, lat, lon), current in pairwise(records)
        ]


def location() -> Column:
    return point(F.col("lat"), F.col("lon"))


def travel_distance_km() -> Column:
    """Return the distance from the card's previous transaction, or null for its first transaction."""
    return distance_km(F.col("previous"), location())


def travel_speed_kmh() -> Column:
    return speed_kmh(travel_distance_km(), F.col("previous.gap_seconds"))


def travel_rule(thresholds: Thresholds) -> Rule:
    distance = travel_distance_km()
    speed = speed_kmh(distance, F.col("previous.gap_seconds"))
    details = {
        "speed_kmh": round_cents(speed),
        "previous_location": point(F.col("previous.lat"), F.col("previous.lon")),
        "current_location": location(),
    }
    return Rule(
        IMPOSSIBLE_TRAVEL,
        (speed > thresholds.max_speed_kmh) & (distance >= thresholds.min_distance_km),
        details,
    )
