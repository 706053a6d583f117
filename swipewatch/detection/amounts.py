"""Amount outlier detection. The ``baseline`` signal has the ``size``, ``mean`` and ``std`` of a card's recent amounts."""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from swipewatch.detection.rules import Rule
from swipewatch.functions.numbers import round_cents
from swipewatch.operators.trackers import TrackerState, Tracker
from swipewatch.schemas import ZSCORE_ANOMALY
from swipewatch.settings import Thresholds

# Relative tolerance, so that floating-point error cannot trigger an alarm for a z-score exactly at the threshold.
_TIE_MARGIN = 1 + 1e-13


def baseline(window_spec: WindowSpec, window_size: int) -> Column:
    """Build the ``baseline`` signal as a window expression.

    Spark recomputes each frame from scratch, so amounts that have left the window leave no rounding error behind.
    """
    trailing_window = window_spec.rowsBetween(-window_size, -1)
    return F.struct(
        F.count("amount").over(trailing_window).alias("size"),
        F.avg("amount").over(trailing_window).alias("mean"),
        F.stddev_samp("amount").over(trailing_window).alias("std"),
    )


class BaselineTracker(Tracker):
    """Computes the ``baseline`` signal from the amounts held in state, for streaming and resumed runs."""

    inputs = ("amount",)
    output_schema = "size bigint, mean double, std double"
    memory_schema = "amounts array<double>"
    empty = ([],)

    def __init__(self, window_size: int):
        self.reach = window_size

    def scan(
        self, state: TrackerState, amounts: list[float]
    ) -> tuple[TrackerState, list[tuple]]:
        series = [*state[0], *amounts]
        windows = (
            series[max(0, end - self.reach) : end]
            for end in range(len(state[0]), len(series))
        )
        return (series[-self.reach :],), [
            _compute_window_stats(window) for window in windows
        ]

    def remember(self, state: TrackerState, amounts: list[float]) -> TrackerState:
        return ([*state[0], *amounts][-self.reach :],)


def z_score(baseline_stats: Column, min_samples: int) -> Column:
    """Return the z-score of ``amount``, or null if the baseline has too few samples or zero variance."""
    z = F.nanvl(
        F.try_divide(F.col("amount") - baseline_stats["mean"], baseline_stats["std"]),
        F.lit(None),
    )
    return F.when(baseline_stats["size"] >= min_samples, z)


def is_outlier(z: Column, max_abs_z: float) -> Column:
    return F.abs(z) > outlier_bound(max_abs_z)


def outlier_bound(max_abs_z: float) -> float:
    return max_abs_z * _TIE_MARGIN


def zscore_rule(thresholds: Thresholds) -> Rule:
    stats = F.col("baseline")
    z = z_score(stats, thresholds.min_samples)
    metrics = {
        "amount": F.col("amount"),
        "window_mean": stats["mean"],
        "window_std": stats["std"],
        "z_score": z,
    }
    details = {name: round_cents(value) for name, value in metrics.items()} | {
        "window_size": stats["size"]
    }
    return Rule(ZSCORE_ANOMALY, is_outlier(z, thresholds.max_abs_z), details)


def _compute_window_stats(
    window: list[float],
) -> tuple[int, float | None, float | None]:
    size = len(window)
    if size < 2:
        return size, window[0] if window else None, None
    if window.count(window[0]) == size:
        return size, window[0], 0.0
    mean = sum(window) / size
    return size, mean, math.dist(window, [mean] * size) / math.sqrt(size - 1)
