"""Supervised learning jobs. Each trains on transactions received before a cutoff and predicts on the held-out rest.

The jobs take the output of ``features.examples`` and write the ``model`` and a ``quality`` report to their folder.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.models.forests import (
    Forest,
    area_under_roc,
    save_model,
    train_anomaly_forest,
    train_forest,
    with_score,
)
from swipewatch.operators.ranking import with_row_number
from swipewatch.schemas import LABELS
from swipewatch.sources.folders import Folder
from swipewatch.sources.tables import save_snapshot

logger = logging.getLogger(__name__)


def score_anomalies(
    examples_df: DataFrame, cutoff: datetime, folder: Folder
) -> DataFrame:
    """Add a ``score`` from 0 to 1 to each transaction at or after the cutoff, using the saved and reloaded model."""
    train_df, test_df = _split(examples_df, cutoff, folder)
    model = Forest.load(
        save_model(train_anomaly_forest(train_df), folder / "model").path
    )
    scored_df = save_snapshot(
        with_score(model, test_df).drop("features"), folder / "scores"
    )
    auc = area_under_roc(scored_df)
    logger.info("Area under the ROC curve from %s on: %s", cutoff, auc)
    quality_df = scored_df.agg(
        F.count("is_anomaly").alias("labelled_count"),
        F.count_if("is_anomaly").alias("anomaly_count"),
        F.lit(auc).cast("double").alias("area_under_roc"),
    )
    save_snapshot(quality_df, folder / "quality")
    return scored_df


def triage_alarms(
    examples_df: DataFrame, cutoff: datetime, folder: Folder
) -> DataFrame:
    """Write the ``queue`` of transactions with alarms at or after the cutoff, ranked by descending anomaly score."""
    scored_df = score_anomalies(
        examples_df.filter(F.col("alarm_count") > 0), cutoff, folder
    )
    return save_snapshot(
        with_row_number(scored_df, [-F.col("score"), F.col("tx_id")], "queue_no"),
        folder / "queue",
    )


def classify_anomaly_types(
    examples_df: DataFrame, cutoff: datetime, folder: Folder
) -> DataFrame:
    """Add a ``predicted_type`` to each transaction at or after the cutoff. The quality report is a confusion matrix."""
    train_df, test_df = _split(examples_df, cutoff, folder)
    model = train_forest(train_df, F.col("anomaly_type"), LABELS, balanced=True)
    save_model(model, folder / "model")
    predicted_type = F.get(F.lit(list(LABELS)), F.col("prediction").cast("int")).alias(
        "predicted_type"
    )
    predictions_df = model.transform(test_df).select(
        "tx_id", "card_id", "anomaly_type", predicted_type
    )
    saved_predictions_df = save_snapshot(predictions_df, folder / "predictions")
    labelled_df = saved_predictions_df.filter(F.col("anomaly_type").isin(*LABELS))
    save_snapshot(
        labelled_df.groupBy("anomaly_type", "predicted_type").count(),
        folder / "quality",
    )
    return saved_predictions_df


def _split(
    examples_df: DataFrame, cutoff: datetime, folder: Folder
) -> tuple[DataFrame, DataFrame]:
    """Split the examples into train and test sets at the cutoff, saving them first as training reads them repeatedly."""
    snapshot_df = save_snapshot(examples_df, folder / "examples")
    is_before_cutoff = F.col("received_at") < F.lit(cutoff)
    return snapshot_df.filter(is_before_cutoff), snapshot_df.filter(~is_before_cutoff)
