"""Per-card spending baselines computed by sigma clipping (iteratively removing outliers until none remain)."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.detection.amounts import outlier_bound
from swipewatch.detection.detector import build_card_sequences
from swipewatch.settings import Thresholds
from swipewatch.sources.folders import cached, checkpoint_dataframe

_BASELINE_FIELDS = {
    "kept_count": "bigint",
    "removed_count": "bigint",
    "round_count": "bigint",
    "kept_mean": "double",
    "kept_std": "double",
}


def compute_sigma_clipped_baselines(
    transactions: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return clipped statistics and the iteration count (``round_count``) for each card with enough samples.

    Each iteration removes all amounts more than ``max_abs_z`` sample standard deviations from the current mean.
    """
    if thresholds.max_abs_z < 1:
        raise ValueError(
            "Clipping at less than one deviation could remove every amount"
        )
    z_threshold = outlier_bound(thresholds.max_abs_z)
    small_df, hot_df = build_card_sequences(
        transactions.select("tx_id", "card_id", "amount")
    ).split_by_size()
    clipped = _clip_small_cards(small_df, z_threshold)
    if hot_df is not None:
        clipped = clipped.unionByName(_clip_hot_cards(hot_df, z_threshold))
    return clipped.where(
        F.col("kept_count") + F.col("removed_count") >= thresholds.min_samples
    )


def _clip_small_cards(small_df: DataFrame, z_threshold: float) -> DataFrame:
    """Sigma-clip cards that fit in one slice, running all of a card's iterations in a single task."""

    @F.pandas_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _BASELINE_FIELDS.items())
    )
    def clip(cards: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_sigma_clip(amounts, z_threshold) for amounts in cards],
            columns=list(_BASELINE_FIELDS),
        )

    cards = small_df.groupBy("card_id").agg(F.collect_list("amount").alias("amounts"))
    return cards.select("card_id", clip("amounts").alias("clipped")).select(
        "card_id", "clipped.*"
    )


def _sigma_clip(
    amounts: np.ndarray, z_threshold: float
) -> tuple[int, int, int, float, float]:
    inliers, iterations = np.sort(amounts), 0
    while True:
        mean, std = (
            (inliers[0], 0.0)
            if inliers[0] == inliers[-1]
            else (inliers.mean(), inliers.std(ddof=1))
        )
        is_outlier = np.abs(inliers - mean) > z_threshold * std
        if not is_outlier.any():
            return len(inliers), len(amounts) - len(inliers), iterations, mean, std
        inliers = inliers[~is_outlier]
        iterations = iterations + 1


def _clip_hot_cards(hot_df: DataFrame, z_threshold: float) -> DataFrame:
    """Sigma-clip hot cards. Inliers always form a contiguous range, so each iteration is one filtered aggregation."""
    amount = F.col("amount")
    mean = F.col("kept_mean")
    low = F.col("low")
    high = F.col("high")
    margin = z_threshold * F.col("kept_std")
    with cached(hot_df.select("card_id", "amount")) as amounts:
        ranges = amounts.groupBy("card_id").agg(
            F.count("*").alias("total"),
            F.min(amount).alias("low"),
            F.max(amount).alias("high"),
        )
        converged: list[DataFrame] = []
        while not converged or not ranges.isEmpty():
            # Safe to broadcast: one row per hot card, and there are at most MAX_CUTS hot cards.
            inliers = amounts.join(F.broadcast(ranges), "card_id").where(
                amount.between(low, high)
            )
            aggregated = inliers.groupBy("card_id", "total").agg(
                F.count("*").alias("kept_count"),
                (F.col("total") - F.count("*")).alias("removed_count"),
                F.lit(len(converged)).cast("bigint").alias("round_count"),
                F.avg(amount).alias("kept_mean"),
                F.coalesce(F.stddev_samp(amount), F.lit(0.0)).alias("kept_std"),
                F.min(amount).alias("low"),
                F.max(amount).alias("high"),
            )
            stats = checkpoint_dataframe(aggregated)
            has_outliers = (
                (low < high)
                & ~F.isnan(mean - margin)
                & ((low < mean - margin) | (high > mean + margin))
            )
            converged.append(
                stats.where(~has_outliers).select("card_id", *_BASELINE_FIELDS)
            )
            new_bounds = F.greatest(low, mean - margin).alias("low"), F.least(
                high, mean + margin
            ).alias("high")
            ranges = stats.where(has_outliers).select("card_id", "total", *new_bounds)
    return reduce(DataFrame.unionByName, converged)
