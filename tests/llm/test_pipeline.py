"""Tests for each corpus pipeline stage on targeted synthetic inputs, and for all operators on empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from swipewatch.llm.fingerprints import with_fingerprints
from swipewatch.llm.licenses import scan_licenses
from swipewatch.llm.sentence_dedup import remove_repeated_sentences
from swipewatch.llm.sharding import assign_shards
from swipewatch.llm.skew import salted_join
from swipewatch.llm.staging import materialize
from swipewatch.llm.warc import RECORD_SCHEMA
from swipewatch.llm.warc_derivatives import derive_records
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    document,
    create_documents_df,
    replace_random_words,
    edge_case_documents,
    generate_text,
    words,
)
from tests.support import create_df, collect_records, setting


def test_each_stage_produces_expected_output(spark):
    passage = generate_text(90, "passage")
    clean_rows = [
        document(seed, generate_text(150, seed), source="abc"[seed % 3])
        for seed in range(60)
    ]
    dirty_rows = [
        # Deliberately corrupted text.
        document(100, generate_text(150, 100).replace(" ", "$$$ ")),
        document(101, replace_random_words(clean_rows[0]["text"], 1, 0)),
        document(102, f"{generate_text(150, 102)}<{passage}"),
        document(103, f"{passage}>{generate_text(150, 103)}"),
    ]
    input_df = docs_df = create_documents_df(
        spark, clean_rows + dirty_rows + edge_case_documents()
    )
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, ""), name)
        stage_outputs.append(collect_records(docs_df))
    filtered, near_deduped, substring_deduped, mixed, packed = stage_outputs

    assert Counter(row["doc_id"] for row in filtered) == Counter(
        [*range(60), 101, 102, 103, None, -4, -4, -5, -5]
    )
    assert Counter(row["doc_id"] for row in near_deduped) == Counter(
        [*range(60), 102, 103, None, -4, -5, -5]
    )
    changed_texts = {
        row["doc_id"]: row["text"]
        for row in substring_deduped
        if row not in near_deduped
    }
    assert changed_texts == {
        102: f"{generate_text(150, 102)}<",
        103: f">{generate_text(150, 103)}",
    }
    assert all(row["n_chars"] == len(row["text"]) for row in substring_deduped) and all(
        row in substring_deduped for row in mixed
    )
    source_counts = Counter(row["source"] for row in mixed)
    assert source_counts["c"] > source_counts["a"] > source_counts["b"] > 0
    assert Counter(row["text"] for row in packed) == Counter(
        row["text"] for row in mixed
    )
    assert all(row["n_words"] == len(words(row["text"])) for row in packed)


def test_pipeline_handles_empty_table(spark, tmp_path):
    create_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.count() == 0 and "bin_id" in packed_df.columns


@pytest.mark.parametrize(
    "operator",
    [
        remove_repeated_sentences,
        with_fingerprints,
        assign_shards,
        scan_licenses,
        derive_records,
    ],
)
def test_standalone_operators_handle_empty_table(spark, operator):
    assert (
        collect_records(
            operator(
                create_df(
                    spark,
                    [],
                    f"{DOCUMENT_SCHEMA}, repo string, path string, {RECORD_SCHEMA}",
                )
            )
        )
        == []
    )


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 10 < 9, 0, id) AS key")
    lookup_df = spark.range(0, 30_000, 3).selectExpr("id AS key", "-id AS value")
    with setting(spark, "spark.sql.adaptive.enabled", False):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], ["id"], "left")
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
            result = collect_records(
                joined_df.selectExpr("*", "spark_partition_id() AS task")
            )
    assert sorted(row["id"] for row in result) == list(range(30_000))
    assert all(
        row["value"] == (None if row["key"] % 3 else -row["key"]) for row in result
    )
    assert max(Counter(row["task"] for row in result).values()) < 12_000
