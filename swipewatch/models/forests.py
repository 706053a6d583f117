"""Training, saving and evaluation of the random forests used by all supervised models."""

from collections.abc import Sequence

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.models.features import missing_feature_vector
from swipewatch.sources.folders import Folder, cached
from swipewatch.sources.tables import next_version, publish_version

Forest = RandomForestClassificationModel

_NUM_TREES = 24
_MAX_DEPTH = 7


def train_forest(
    examples_df: DataFrame, target: Column, classes: Sequence, balanced: bool = False
) -> Forest:
    """Train a forest to predict the index of ``target`` in ``classes`` from ``features``, ignoring other targets.

    ``balanced`` gives every class the same total weight, to compensate for class imbalance.
    """
    class_index = F.array_position(F.lit(list(classes)), target) - 1
    labelled_df = examples_df.select(
        "tx_id", "features", class_index.alias("label")
    ).filter(F.col("label") >= 0)
    weight = F.lit(1.0)
    if balanced:
        class_counts = dict(labelled_df.groupBy("label").count().collect())
        class_weights = [
            sum(class_counts.values()) / class_counts.get(label, 1)
            for label in range(len(classes))
        ]
        weight = F.get(F.lit(class_weights), F.col("label").cast("int"))
    # Laplace prior: add one row per class with all features missing, so classes are equally likely without evidence.
    prior_df = examples_df.sparkSession.range(0, len(classes), numPartitions=1).select(
        missing_feature_vector().alias("features"),
        F.col("id").alias("label"),
        F.lit(1.0).alias("weight"),
    )
    # Bagging depends on partitioning and row order, so make both deterministic for reproducible training.
    num_partitions = int(
        examples_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned_df = (
        labelled_df.repartition(num_partitions, "tx_id")
        .sortWithinPartitions("tx_id")
        .drop("tx_id")
    )
    train_df = repartitioned_df.withColumn("weight", weight).unionByName(prior_df)
    train_with_metadata_df = train_df.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
    )
    classifier = RandomForestClassifier(
        numTrees=_NUM_TREES,
        maxDepth=_MAX_DEPTH,
        featureSubsetStrategy="0.5",
        weightCol="weight",
        seed=1,
    )
    # Cache the input: fitting runs four queries on it, each of which would otherwise re-read and shuffle the examples.
    with cached(train_with_metadata_df):
        return classifier.fit(train_with_metadata_df)


def train_anomaly_forest(examples_df: DataFrame) -> Forest:
    return train_forest(examples_df, F.col("is_anomaly"), [False, True])


def with_score(model: Forest, examples_df: DataFrame) -> DataFrame:
    """Add ``score``: the predicted probability that the transaction is an anomaly."""
    return model.transform(examples_df).select(
        *examples_df.columns, vector_to_array("probability")[1].alias("score")
    )


def save_model(model: MLWritable, folder: Folder, version: int | None = None) -> Folder:
    """Publish a model as the given or the next version, and return the folder to load it from."""
    version = next_version(folder) if version is None else version
    return publish_version(
        folder, version, lambda staging_folder: model.save(staging_folder.path)
    )


def area_under_roc(scored_df: DataFrame) -> float | None:
    """Return the ROC AUC of ``score`` on the labelled rows, or None unless both classes are present."""
    with cached(scored_df.select("score", "is_anomaly")) as cached_df:
        labelled_df = cached_df.select(
            "score", F.col("is_anomaly").cast("double").alias("label")
        ).dropna()
        if tuple(labelled_df.agg(F.min("label"), F.max("label")).first()) != (0, 1):
            return None
        return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
            labelled_df
        )
