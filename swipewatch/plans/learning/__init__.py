"""Plans that train machine learning models on the transaction archive."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from swipewatch.messages.transactions import check_messages
from swipewatch.models import classifiers, features, outliers, segments
from swipewatch.sources.datasets import (
    read_card_register,
    read_transaction_messages,
    read_transactions,
)
from swipewatch.sources.folders import new_work_folder
from swipewatch.sources.replay import replay

# Train/test split: transactions received before this timestamp are used for training, and the rest are held out.
CUT_OFF = datetime(2025, 3, 22, tzinfo=UTC)


def anomaly_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled transactions and predict a fraud score for those after the cutoff."""
    scored_df = classifiers.score_anomalies(
        _load_examples(spark, data_dir), CUT_OFF, new_work_folder(spark, "classifier")
    )
    return scored_df.select("tx_id", "card_id", "is_anomaly", "score")


def anomaly_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled transactions and predict the anomaly type for those after the cutoff."""
    return classifiers.classify_anomaly_types(
        _load_examples(spark, data_dir),
        CUT_OFF,
        new_work_folder(spark, "type-classifier"),
    )


def alarm_triage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank flagged transactions after the cutoff by how likely they are to be true anomalies."""
    queue_df = classifiers.triage_alarms(
        _load_examples(spark, data_dir), CUT_OFF, new_work_folder(spark, "triage")
    )
    return queue_df.select("tx_id", "alarm_count", "is_anomaly", "score", "queue_no")


def unsupervised_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction by the rarity of its amount, location and timing, without using labels."""
    return outliers.score_outliers(
        read_transactions(spark, data_dir), new_work_folder(spark, "outliers")
    )


def card_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cards into five segments by activity, amounts and geographic range."""
    return segments.segment_cards(
        read_transactions(spark, data_dir), new_work_folder(spark, "segments")
    )


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.examples(
        read_transactions(spark, data_dir), read_card_register(spark, data_dir)
    )
