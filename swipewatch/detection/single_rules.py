"""Standalone rules and signals. Each computes only what it needs and processes transactions in arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.detection.amounts import baseline, zscore_rule
from swipewatch.detection.bursts import BurstTracker, burst_rule
from swipewatch.detection.detector import build_card_sequences
from swipewatch.detection.places import create_place_tracker, unusual_location_rule
from swipewatch.detection.rules import build_limit_rule, raise_alarms
from swipewatch.detection.travel import (
    travel_distance_km,
    travel_speed_kmh,
    previous,
    travel_rule,
)
from swipewatch.operators.tracking import select_final_state
from swipewatch.settings import Thresholds


def limit_alarms(transactions: DataFrame) -> DataFrame:
    return raise_alarms(transactions, [build_limit_rule()])


def with_baseline(
    transactions: DataFrame, window_size: int = Thresholds.window_size
) -> DataFrame:
    """Add the ``baseline`` signal: count, mean and sample standard deviation of the card's previous amounts."""
    sequences = build_card_sequences(transactions, reach=window_size)
    return sequences.look_back(
        window_size, lambda window: {"baseline": baseline(window, window_size)}
    ).rows


def zscore_alarms(
    transactions: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    return raise_alarms(
        with_baseline(transactions, thresholds.window_size), [zscore_rule(thresholds)]
    )


def with_travel_metrics(transactions: DataFrame) -> DataFrame:
    """Add the ``previous`` signal, ``previous_tx_id``, and ``distance_km`` and ``speed_kmh`` since that transaction."""
    sequences = build_card_sequences(transactions).look_back(
        1,
        lambda window: {
            "previous": previous(window),
            "previous_tx_id": F.lag("tx_id").over(window),
        },
    )
    return sequences.rows.withColumns(
        {"distance_km": travel_distance_km(), "speed_kmh": travel_speed_kmh()}
    )


def travel_alarms(
    transactions: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    return raise_alarms(with_travel_metrics(transactions), [travel_rule(thresholds)])


def burst_alarms(
    transactions: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    tracker = BurstTracker(thresholds.burst_seconds, thresholds.max_transactions)
    sequences = build_card_sequences(
        transactions.select("tx_id", "card_id", "ts")
    ).track({"burst": tracker})
    return raise_alarms(sequences.rows, [burst_rule(thresholds)])


def unusual_location_alarms(
    transactions: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    tracker = create_place_tracker(thresholds)
    sequences = build_card_sequences(
        transactions.select("tx_id", "card_id", "ts", "lat", "lon")
    ).track({"places": tracker})
    return raise_alarms(sequences.rows, [unusual_location_rule(thresholds)])


def build_location_profiles(
    transactions: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return one row per card and place in the final tracker state, numbered in list order."""
    tracker = create_place_tracker(thresholds, exact_visits=True)
    state_df = select_final_state(
        build_card_sequences(
            transactions.select("tx_id", "card_id", "lat", "lon")
        ).resume({"places": tracker})
    )
    places = F.arrays_zip(
        "memory.places.lats", "memory.places.lons", "memory.places.visits"
    )
    return state_df.select(
        "card_id", F.posexplode(places).alias("position", "place")
    ).select(
        "card_id",
        (F.col("position") + 1).cast("bigint").alias("place_no"),
        F.col("place.lats").alias("lat"),
        F.col("place.lons").alias("lon"),
        "place.visits",
        (F.col("place.visits") >= thresholds.min_visits).alias("is_frequent"),
    )
