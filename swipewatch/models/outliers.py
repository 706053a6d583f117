"""Unsupervised outlier scores, based on how rare a transaction's combination of amount, location and timing is.

The model is a joint histogram over a few coarsely binned features. Its counts are exact, so it is deterministic.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.detection.amounts import z_score
from swipewatch.detection.detector import Detector
from swipewatch.detection.travel import travel_distance_km
from swipewatch.sources.folders import Folder
from swipewatch.sources.tables import save_snapshot

# Bin edges for each feature. Nulls fall into the lowest bin.
_BIN_EDGES = {
    "share_of_limit": (0.25, 0.5, 1),
    "deviation": (2, 4, 8),
    "km_into_the_unknown": (50, 500, 5000),
    "per_minute": (0.1, 1, 10, 60),
}
MAX_CELLS = math.prod(len(edges) + 1 for edges in _BIN_EDGES.values())


def traits(transactions_df: DataFrame, detector: Detector = Detector()) -> DataFrame:
    """Return each transaction with its bin index for each feature."""
    feature_values = {
        "share_of_limit": F.abs(F.try_divide("amount", "card_limit")),
        "deviation": F.abs(z_score(F.col("baseline"), detector.thresholds.min_samples)),
        "km_into_the_unknown": F.when(
            F.col("places.nearby_visits") == 0, travel_distance_km()
        ),
        "per_minute": 60 / (F.col("previous.gap_seconds") + 0.001),
    }
    bin_columns = (
        _bin_index(feature_values[name], edges).alias(name)
        for name, edges in _BIN_EDGES.items()
    )
    return detector.signals(transactions_df).rows.select(
        "tx_id", "card_id", *bin_columns
    )


def fit_rarity_model(binned_df: DataFrame) -> DataFrame:
    """Return one row per observed combination of bins, with its ``score``.

    The score is the negative log of the joint probability plus that of each feature's upper-tail probability, so that
    more extreme combinations rank higher among equally rare ones.
    """
    # The unpartitioned windows process at most MAX_CELLS rows.
    histogram_df = binned_df.groupBy(*_BIN_EDGES).count()
    total = F.sum("count").over(Window.partitionBy())
    tail_counts = (
        F.sum("count").over(Window.orderBy(F.desc(name))) for name in _BIN_EDGES
    )
    return histogram_df.withColumn(
        "score", sum(F.log(total / count) for count in (F.col("count"), *tail_counts))
    )


def score_outliers(transactions_df: DataFrame, folder: Folder) -> DataFrame:
    """Fit the model on all transactions, save it in ``folder/model``, and score each transaction."""
    binned_df = save_snapshot(traits(transactions_df), folder / "traits")
    model_df = save_snapshot(fit_rarity_model(binned_df), folder / "model")
    # Safe to broadcast: the model has at most MAX_CELLS rows.
    return binned_df.join(F.broadcast(model_df), list(_BIN_EDGES)).select(
        "tx_id", "card_id", "score"
    )


def _bin_index(value: Column, edges: Sequence[float]) -> Column:
    return F.coalesce(sum((value > edge).cast("int") for edge in edges), F.lit(0))
