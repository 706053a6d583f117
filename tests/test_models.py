"""Test model accuracy on held-out transactions and guard against data leakage."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from swipewatch import schemas
from swipewatch.models import classifiers, features, forests
from swipewatch.models.outliers import score_outliers
from swipewatch.models.segments import FEATURES, segment_cards
from swipewatch.plans import learning, sql
from swipewatch.sources.datasets import read_card_register, read_transactions
from swipewatch.sources.tables import current_version_folder
from tests.support import (
    at,
    create_df,
    collect_records,
    run_duckdb_query,
    transaction,
    create_transactions_df,
)


def area_under_roc(rows):
    """Return the ROC AUC: the probability that an anomaly outscores a normal transaction, counting ties as half."""
    normal_scores = sorted(row["score"] for row in rows if row["is_anomaly"] is False)
    anomaly_scores = [row["score"] for row in rows if row["is_anomaly"]]
    u_statistic = (
        sum(
            bisect_left(normal_scores, score) + bisect_right(normal_scores, score)
            for score in anomaly_scores
        )
        / 2
    )
    return u_statistic / (len(normal_scores) * len(anomaly_scores))


def saved(spark, folder):
    return spark.read.parquet(current_version_folder(folder).path)


@pytest.fixture(scope="module")
def held_out_ids(small_dir):
    usable_rows = run_duckdb_query(small_dir, sql.build_statement("usable"))
    return sorted(
        row["tx_id"] for row in usable_rows if row["received_at"] >= learning.CUT_OFF
    )


def test_classifier_meets_min_auc_on_held_out_data(
    spark, folder, small_dir, held_out_ids
):
    examples_df = features.examples(
        read_transactions(spark, small_dir), read_card_register(spark, small_dir)
    )
    scored_rows = collect_records(
        classifiers.score_anomalies(examples_df, learning.CUT_OFF, folder)
    )
    assert sorted(row["tx_id"] for row in scored_rows) == held_out_ids
    assert all(0 <= row["score"] <= 1 for row in scored_rows)
    assert area_under_roc(scored_rows) >= 0.85
    assert saved(spark, folder / "quality").first().area_under_roc == pytest.approx(
        area_under_roc(scored_rows), abs=0.005
    )


def test_type_classifier_predicts_all_labels_and_meets_min_macro_recall(
    spark, small_dir, held_out_ids
):
    predictions = collect_records(learning.anomaly_type_classifier(spark, small_dir))
    assert sorted(row["tx_id"] for row in predictions) == held_out_ids
    assert {row["predicted_type"] for row in predictions} == set(schemas.LABELS)
    hits_by_label = [
        [
            row["predicted_type"] == label
            for row in predictions
            if row["anomaly_type"] == label
        ]
        for label in schemas.LABELS
    ]
    assert np.mean([np.mean(hits) for hits in hits_by_label]) >= 0.65


def test_triage_queue_ranks_alarmed_transactions_by_score(
    spark, small_dir, held_out_ids
):
    queue = collect_records(
        learning.alarm_triage_model(spark, small_dir).orderBy("queue_no")
    )
    alarmed_ids = [
        row["tx_id"]
        for row in run_duckdb_query(
            small_dir, sql.build_statement("fraud_detection_backfill")
        )
    ]
    assert {row["tx_id"]: row["alarm_count"] for row in queue} == {
        tx_id: alarmed_ids.count(tx_id)
        for tx_id in set(held_out_ids) & set(alarmed_ids)
    }
    assert [row["queue_no"] for row in queue] == list(range(1, len(queue) + 1))
    assert queue == sorted(queue, key=lambda row: (-row["score"], row["tx_id"]))
    assert area_under_roc(queue) >= 0.75


def test_features_do_not_leak_labels_or_future_rows(spark, tiny_dir):
    transactions_df = read_transactions(spark, tiny_dir)
    register_df = read_card_register(spark, tiny_dir)
    median_tx_id = transactions_df.agg(F.percentile_approx("tx_id", 0.5)).first()[0]
    null_labels = {
        "is_anomaly": F.lit(None).cast("boolean"),
        "anomaly_type": F.lit(None).cast("string"),
    }
    full_features, masked_features = (
        dict(features.examples(df, register_df).select("tx_id", "features").collect())
        for df in (
            transactions_df,
            transactions_df.filter(F.col("tx_id") <= median_tx_id).withColumns(
                null_labels
            ),
        )
    )
    assert masked_features and all(
        full_features[tx_id] == vector for tx_id, vector in masked_features.items()
    )


def test_classifier_scores_without_labelled_training_rows(spark, folder):
    df = create_transactions_df(
        spark,
        [
            transaction(1, is_anomaly=None),
            transaction(30, amount=1e308, card_limit=0.0),
        ],
    )
    examples_df = features.examples(df, create_df(spark, [], schemas.CARD_SCHEMA))
    (scored_row,) = classifiers.score_anomalies(
        examples_df, at(10**6), folder
    ).collect()
    assert 0 <= scored_row.score <= 1


def test_outlier_scores_detect_anomalies_without_labels(spark, folder, small_dir):
    transactions_df = read_transactions(spark, small_dir)
    scores_df = score_outliers(
        transactions_df.drop("is_anomaly", "anomaly_type"), folder
    )
    scored_rows = collect_records(
        scores_df.join(transactions_df, "tx_id", "full").select("score", "is_anomaly")
    )
    assert (
        len(scored_rows) == transactions_df.count()
        and np.isfinite([row["score"] for row in scored_rows]).all()
    )
    assert area_under_roc(scored_rows) >= 0.75


def test_segmentation_builds_compact_clusters_and_saves_model(spark, folder, small_dir):
    segmented_df = segment_cards(read_transactions(spark, small_dir), folder)
    cards = collect_records(segmented_df.orderBy("card_id"))
    points = np.array([[card[name] for name in FEATURES] for card in cards])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([card["segment"] for card in cards])
    assert set(segments) == {0, 1, 2, 3, 4}
    squared_distances = np.stack(
        [
            ((points - points[segments == i].mean(axis=0)) ** 2).sum(axis=1)
            for i in range(5)
        ]
    )
    assert (squared_distances.argmin(axis=0) == segments).mean() >= 0.98
    assert (
        squared_distances[segments, range(len(cards))].sum() <= 0.6 * (points**2).sum()
    )
    predictions_df = PipelineModel.load(
        current_version_folder(folder / "model").path
    ).transform(segmented_df.drop("segment"))
    assert [
        row.segment for row in predictions_df.orderBy("card_id").collect()
    ] == segments.tolist()


def test_identical_cards_share_one_segment(spark, folder):
    rows = [transaction(index, card_id=f"C{index % 3}") for index in range(36)]
    assert (
        segment_cards(create_transactions_df(spark, rows), folder)
        .groupBy("segment")
        .count()
        .first()[1]
        == 3
    )


def with_read_counter(df):
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_training_reads_each_example_once(spark):
    df, rows_read = with_read_counter(
        spark.range(100).selectExpr("id AS tx_id", "id > 80 AS is_anomaly")
    )
    forests.train_anomaly_forest(
        df.withColumn("features", features.missing_feature_vector())
    )
    assert rows_read.value == 100


def test_evaluation_scores_each_row_once(spark):
    scored_df, rows_read = with_read_counter(
        spark.range(100).selectExpr("id / 100 AS score", "id > 80 AS is_anomaly")
    )
    assert (
        forests.area_under_roc(scored_df) == pytest.approx(1) and rows_read.value == 100
    )
