"""Backtest detection rules over parameter grids. Each grid requires a single shuffle of the transactions.

Every sweep returns one row per setting with counts of flagged transactions (``alarm_count``), distinct flagged cards
(``card_count``), and true positives (``hit_count``) and false negatives (``missed_count``) for the rule's target label.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.analysis.rule_quality import has_label
from swipewatch.analysis.sketches import QUANTILE_ACCURACY
from swipewatch.detection.amounts import baseline, is_outlier, z_score
from swipewatch.detection.bursts import BurstTracker
from swipewatch.detection.detector import build_card_sequences
from swipewatch.detection.places import PlaceTracker
from swipewatch.detection.single_rules import with_travel_metrics
from swipewatch.detection.travel import travel_speed_kmh, previous
from swipewatch.functions.numbers import count_sum
from swipewatch.schemas import BURST_LABEL, LOCATION_LABEL, SPIKE_LABEL
from swipewatch.settings import Thresholds


def sweep_zscore(
    transactions: DataFrame,
    window_lengths: Sequence[int] = (15, 30, 60, 120),
    thresholds: Sequence[float] = (2.5, 3, 4, 5, 6),
    min_samples: int = Thresholds.min_samples,
) -> DataFrame:
    max_length = max(window_lengths)
    scored = build_card_sequences(
        _select_with_target_label(transactions, SPIKE_LABEL, "amount"), reach=max_length
    ).look_back(
        max_length,
        lambda window: {
            f"baseline_{length}": baseline(window, length) for length in window_lengths
        },
    )
    scores = {
        f"z_{length}": z_score(F.col(f"baseline_{length}"), min_samples)
        for length in window_lengths
    }
    flags = {
        (length, threshold): is_outlier(F.col(f"z_{length}"), threshold)
        for length, threshold in product(window_lengths, thresholds)
    }
    return _count_outcomes_by_setting(
        scored.rows.withColumns(scores), "window_length bigint, threshold double", flags
    )


def sweep_impossible_travel(
    transactions: DataFrame,
    speeds_kmh: Sequence[int] = (250, 500, 1000, 2000),
    distances_km: Sequence[int] = (0, 5, 50, 500),
) -> DataFrame:
    flags = {
        (speed, distance): (F.col("speed_kmh") > speed)
        & (F.col("distance_km") >= distance)
        for speed, distance in product(speeds_kmh, distances_km)
    }
    scored = with_travel_metrics(
        _select_with_target_label(transactions, LOCATION_LABEL, "ts", "lat", "lon")
    )
    return _count_outcomes_by_setting(
        scored, "max_speed_kmh bigint, min_distance_km bigint", flags
    )


def sweep_bursts(
    transactions: DataFrame,
    window_seconds: Sequence[int] = (2, 10, 60, 300),
    max_counts: Sequence[int] = (2, 4, 8),
) -> DataFrame:
    signals = {
        setting: f"burst_{index}"
        for index, setting in enumerate(product(window_seconds, max_counts))
    }
    trackers = {name: BurstTracker(*setting) for setting, name in signals.items()}
    flags = {
        (seconds, max_count): F.col(name)["size"] > max_count
        for (seconds, max_count), name in signals.items()
    }
    scored = build_card_sequences(
        _select_with_target_label(transactions, BURST_LABEL, "ts")
    ).track(trackers)
    return _count_outcomes_by_setting(
        scored.rows, "window_seconds bigint, max_transactions bigint", flags
    )


def sweep_location_anomalies(
    transactions: DataFrame,
    radii_km: Sequence[int] = (25, 50, 100),
    max_place_counts: Sequence[int] = (10, 20),
    min_visit_counts: Sequence[int] = (2, 3, 5),
) -> DataFrame:
    # The visit threshold does not affect which places are tracked, so all thresholds can share one tracker.
    signals = {
        setting: f"places_{index}"
        for index, setting in enumerate(product(radii_km, max_place_counts))
    }
    trackers = {
        name: PlaceTracker(*setting, max(min_visit_counts))
        for setting, name in signals.items()
    }
    flags = {
        (*setting, min_visits): (F.col(name)["top_visits"] >= min_visits)
        & (F.col(name)["nearby_visits"] < min_visits)
        for (setting, name), min_visits in product(signals.items(), min_visit_counts)
    }
    scored = build_card_sequences(
        _select_with_target_label(transactions, LOCATION_LABEL, "lat", "lon")
    ).track(trackers)
    return _count_outcomes_by_setting(
        scored.rows, "radius_km bigint, max_places bigint, min_visits bigint", flags
    )


def calibrate_thresholds(
    transactions: DataFrame,
    budgets_per_mille: Sequence[int] = (5, 10, 50),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Estimate the z-score and speed thresholds that would flag each given fraction of the scored transactions."""
    window_size = thresholds.window_size
    scored = build_card_sequences(transactions, reach=window_size).look_back(
        window_size,
        lambda window: {
            "baseline": baseline(window, window_size),
            "previous": previous(window),
        },
    )
    values = scored.rows.select(
        F.abs(z_score(F.col("baseline"), thresholds.min_samples)).alias("abs_z"),
        F.when(F.col("previous.gap_seconds").isNotNull(), travel_speed_kmh()).alias(
            "speed_kmh"
        ),
    ).unpivot([], ["abs_z", "speed_kmh"], "signal", "value")
    quantiles = F.percentile_approx(
        "value", [1 - budget / 1000 for budget in budgets_per_mille], QUANTILE_ACCURACY
    )
    by_budget = F.map_from_arrays(
        F.lit(list(budgets_per_mille)).cast("array<bigint>"), quantiles
    )
    stats = (
        values.dropna()
        .groupBy("signal")
        .agg(F.count("*").alias("scored_count"), by_budget.alias("thresholds"))
    )
    exploded = stats.select(
        "signal",
        "scored_count",
        F.explode("thresholds").alias("budget_per_mille", "threshold"),
    )
    return exploded.select("signal", "budget_per_mille", "scored_count", "threshold")


def _select_with_target_label(
    transactions: DataFrame, target_label: str, *columns: str
) -> DataFrame:
    return transactions.select(
        "tx_id", "card_id", has_label(target_label).alias("is_target"), *columns
    )


def _count_outcomes_by_setting(
    scored: DataFrame, setting_fields: str, flags: Mapping[tuple, Column]
) -> DataFrame:
    """Count alarms, cards, hits and misses per setting, including settings that flag nothing."""
    is_target = F.col("is_target")
    # Index 0 is a synthetic rule that flags exactly the targets, so their total is computed in the same pass.
    indices = F.array(
        *(
            F.when(flag, index)
            for index, flag in enumerate([is_target, *flags.values()])
        )
    )
    flagged = scored.select(
        "card_id", is_target, F.explode(indices).alias("number")
    ).dropna(subset="number")
    per_card = flagged.groupBy("number", "card_id").agg(
        F.count("*").alias("alarms"), F.count_if(is_target).alias("hits")
    )
    counts = F.struct(
        count_sum("alarms").alias("alarms"),
        F.count("*").alias("cards"),
        count_sum("hits").alias("hits"),
    )
    # The collected map is small: at most one entry per setting, plus index 0.
    outcomes = (
        per_card.groupBy("number")
        .agg(counts.alias("counts"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("number", "counts"))).alias(
                "outcomes"
            )
        )
    )

    def get_count(index: Column, field: str) -> Column:
        return F.coalesce(F.try_element_at("outcomes", index)[field], F.lit(0))

    settings = F.array(
        *(
            F.struct(*map(F.lit, setting)).cast(f"struct<{setting_fields}>")
            for setting in flags
        )
    )
    setting_index = F.col("position") + 1
    return outcomes.select(
        "outcomes", F.posexplode(settings).alias("position", "setting")
    ).select(
        "setting.*",
        get_count(setting_index, "alarms").alias("alarm_count"),
        get_count(setting_index, "cards").alias("card_count"),
        get_count(setting_index, "hits").alias("hit_count"),
        (get_count(F.lit(0), "hits") - get_count(setting_index, "hits")).alias(
            "missed_count"
        ),
    )
