"""Behavioural segmentation of cards using k-means clustering."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.numbers import floor_double, money_sum
from swipewatch.models.forests import save_model
from swipewatch.settings import Thresholds
from swipewatch.sources.folders import Folder, checkpoint_dataframe

FEATURES = ("log_count", "log_amount", "log_cells")

_MAX_KMEANS_ATTEMPTS = 10


def behaviour(
    transactions_df: DataFrame, min_transactions: int = Thresholds.min_samples
) -> DataFrame:
    """Return the log-scaled count, mean absolute amount and one-degree cell count of each card with enough rows."""
    card_stats_df = transactions_df.groupBy("card_id").agg(
        F.count("*").alias("uses"),
        money_sum(F.abs("amount")).alias("turnover"),
        F.count_distinct(floor_double(F.col("lat")), floor_double(F.col("lon"))).alias(
            "cells"
        ),
    )
    return card_stats_df.filter(F.col("uses") >= min_transactions).select(
        "card_id",
        F.log("uses").alias("log_count"),
        F.log1p(F.col("turnover") / F.col("uses")).alias("log_amount"),
        F.log("cells").alias("log_cells"),
    )


def segment_cards(
    transactions_df: DataFrame, folder: Folder, num_segments: int = 5
) -> DataFrame:
    """Return each card's features and ``segment``. The scaler and cluster centres are saved in ``folder/model``."""
    features_df = checkpoint_dataframe(behaviour(transactions_df))
    expected_clusters = (
        features_df.select(*FEATURES).distinct().limit(num_segments).count()
    )
    if not expected_clusters:
        return features_df.withColumn("segment", F.lit(0))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="unscaled")
    scaler = StandardScaler(
        inputCol="unscaled", outputCol="features", withMean=True
    ).fit(assembler.transform(features_df))
    kmeans_model = _fit_clusters(
        scaler.transform(assembler.transform(features_df)),
        num_segments,
        expected_clusters,
    )
    model = PipelineModel([assembler, scaler, kmeans_model])
    save_model(model, folder / "model")
    return model.transform(features_df).select(*features_df.columns, "segment")


def _fit_clusters(
    scaled_df: DataFrame, num_segments: int, expected_clusters: int
) -> KMeansModel:
    """Fit k-means, retrying with a new seed if fewer than ``expected_clusters`` clusters are non-empty."""
    for seed in range(_MAX_KMEANS_ATTEMPTS):
        model = KMeans(
            k=num_segments,
            predictionCol="segment",
            initSteps=4,
            maxIter=100,
            tol=0.005,
            seed=seed,
        ).fit(scaled_df)
        if sum(size > 0 for size in model.summary.clusterSizes) >= expected_clusters:
            return model
    raise RuntimeError(
        f"k-means left a segment empty from each of {_MAX_KMEANS_ATTEMPTS} starts; ask for fewer segments"
    )
