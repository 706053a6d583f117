"""Estimate each card's home as the geometric median of its transactions, which is robust to trips and remote fraud."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.detection.detector import build_card_sequences
from swipewatch.functions.geo import cartesian_km
from swipewatch.sources.folders import cached, checkpoint_dataframe

_AXES = ("x", "y", "z")

# Together these tolerances keep a home's mean distance within 1 percent plus 10 metres of the optimum.
# A gradient norm below p bounds it by (1 + p) / (1 - p) times the optimum, for distances smoothed by a few metres.
_MAX_RESIDUAL_GRADIENT = 0.002
_SMOOTHING_KM = 0.005
# Maximum underestimate of the mean distance allowed when merging a hot card's points into grid cells.
_MERGE_RELATIVE_TOLERANCE = 0.005
_MERGE_TOLERANCE_KM = 0.004


def estimate_homes(transactions: DataFrame) -> DataFrame:
    """Return the 3D point that approximately minimizes the mean Euclidean distance to each card's transactions."""
    points = transactions.withColumns(cartesian_km(F.col("lat"), F.col("lon"))).select(
        "tx_id", "card_id", *_AXES
    )
    small_df, hot_df = build_card_sequences(points).split_by_size()
    homes = _compute_geometric_medians(small_df.withColumn("weight", F.lit(1)))
    if hot_df is not None:
        homes = homes.unionByName(_approximate_hot_card_medians(hot_df.drop("tx_id")))
    x, y, z = (F.col("home")[axis] for axis in _AXES)
    return homes.select(
        "card_id",
        "transaction_count",
        F.degrees(F.atan2(z, F.hypot(x, y))).alias("home_lat"),
        F.degrees(F.atan2(y, x)).alias("home_lon"),
        F.hypot(F.hypot(x, y), z).alias("radius_km"),
        "home.mean_km",
    )


def _compute_geometric_medians(points: DataFrame) -> DataFrame:
    """Compute each card's weighted geometric median in one task. ``points`` must have a bounded row count per card."""

    @F.pandas_udf("x double, y double, z double, mean_km double")
    def solve(cards: pd.Series) -> pd.DataFrame:
        rows = np.concatenate([np.empty(0), *cards]).reshape(-1, 4)
        sizes = np.array([len(values) // 4 for values in cards], dtype=int)
        return pd.DataFrame(
            _weiszfeld(rows[:, :3], rows[:, 3], sizes), columns=[*_AXES, "mean_km"]
        )

    cards = points.groupBy("card_id").agg(
        F.sum("weight").alias("transaction_count"),
        F.flatten(F.collect_list(F.array(*_AXES, "weight"))).alias("points"),
    )
    return cards.select("card_id", "transaction_count", solve("points").alias("home"))


def _weiszfeld(
    points: np.ndarray, weights: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Run Weiszfeld's algorithm vectorized across cards. Each card's points must be contiguous in ``points``."""

    def sum_per_card(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(sizes) - sizes)

    results = np.empty((len(sizes), 4))
    active_cards = np.arange(len(sizes))
    normalized_weights = (weights / np.repeat(sum_per_card(weights), sizes))[:, None]
    medians = sum_per_card(normalized_weights * points)
    while len(active_cards):
        offsets = points - np.repeat(medians, sizes, axis=0)
        distances = np.linalg.norm(offsets, axis=1, keepdims=True)
        inverse_distance_weights = normalized_weights / np.hypot(
            distances, _SMOOTHING_KM
        )
        negative_gradient = sum_per_card(inverse_distance_weights * offsets)
        results[active_cards] = np.hstack(
            [medians, sum_per_card(normalized_weights * distances)]
        )
        is_active = np.linalg.norm(negative_gradient, axis=1) > _MAX_RESIDUAL_GRADIENT
        medians = (
            medians + negative_gradient / sum_per_card(inverse_distance_weights)
        )[is_active]
        point_mask = np.repeat(is_active, sizes)
        active_cards, sizes, points, normalized_weights = (
            active_cards[is_active],
            sizes[is_active],
            points[point_mask],
            normalized_weights[point_mask],
        )
    return results


def _approximate_hot_card_medians(hot_df: DataFrame) -> DataFrame:
    """Approximate hot cards' medians from grid cell centroids, using finer cells near the current home estimate.

    Merging points can only reduce the mean distance, so the centroids give a lower bound to check the true mean
    distance against. Cards outside the tolerance are retried with a finer grid around the updated estimate.
    """
    home = F.col("home")
    distance = F.sqrt(sum(F.pow(F.col(axis) - home[axis], 2) for axis in _AXES))

    def join_homes(homes: DataFrame) -> DataFrame:
        # Safe to broadcast: one row per hot card, and there are at most MAX_CUTS hot cards.
        return hot_df.join(F.broadcast(homes), "card_id")

    with cached(hot_df):
        initial_home = F.struct(
            *(F.percentile_approx(axis, 0.5, 100).alias(axis) for axis in _AXES)
        )
        estimates = hot_df.groupBy("card_id").agg(initial_home.alias("home"))
        converged: list[DataFrame] = []
        while not converged or not estimates.isEmpty():
            centroids = _compute_cell_centroids(
                join_homes(estimates), distance, fineness=4 + len(converged)
            )
            grouped = join_homes(_compute_geometric_medians(centroids)).groupBy(
                "card_id", "transaction_count", "home"
            )
            evaluated = checkpoint_dataframe(
                grouped.agg(F.avg(distance).alias("mean_km"))
            )
            is_converged = (
                F.col("mean_km")
                <= home["mean_km"] * (1 + _MERGE_RELATIVE_TOLERANCE)
                + _MERGE_TOLERANCE_KM
            )
            converged.append(
                evaluated.where(is_converged).withColumn(
                    "home", home.withField("mean_km", F.col("mean_km"))
                )
            )
            estimates = evaluated.where(~is_converged).select("card_id", "home")
    return reduce(DataFrame.unionByName, converged).drop("mean_km")


def _compute_cell_centroids(
    points: DataFrame, distance: Column, fineness: int
) -> DataFrame:
    """Merge points into weighted centroids of cubic cells whose side is at most ``distance / 2 ** fineness``."""
    level = (
        F.floor(F.log2(F.greatest(distance, F.lit(2 * _MERGE_TOLERANCE_KM)))) - fineness
    )
    with_cell_size = points.withColumn("side", F.pow(2.0, level))
    cell_indices = [
        F.floor(F.col(axis) / F.col("side")).alias(f"cell_{axis}") for axis in _AXES
    ]
    centroids = [F.avg(axis).alias(axis) for axis in _AXES]
    return with_cell_size.groupBy("card_id", "side", *cell_indices).agg(
        *centroids, F.count("*").alias("weight")
    )
