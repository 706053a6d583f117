"""Tests comparing threshold-scaled sketches with the exact shingle sets they approximate."""

import pytest
from pyspark.sql import functions as F

from swipewatch.llm import fingerprints
from swipewatch.llm.fingerprints import (
    containment,
    estimate_jaccard,
    sketch,
    with_fingerprints,
)
from tests.llm.corpus import (
    document,
    create_documents_df,
    collect_in_input_order,
    edge_case_documents,
    generate_text,
    shingles,
)
from tests.support import create_df, collect_records


def test_sketch_keeps_shingle_hashes_below_threshold(spark):
    rows = [
        *edge_case_documents(),
        document(1, "a b c d e " * 50),
        document(2, generate_text(200_000, "long")),
    ]
    sketches_df = with_fingerprints(create_documents_df(spark, rows)).withColumn(
        "every", sketch(scale=1)
    )
    derived_columns = {
        "coarse": fingerprints.downsample_sketch("every", 8),
        "parsed": fingerprints.deserialize_sketch("fingerprint"),
    }
    result = collect_in_input_order(sketches_df.withColumns(derived_columns))
    for row, actual in zip(rows, result, strict=True):
        assert (
            len(set(actual["every"]))
            == len(actual["every"])
            == len(shingles(row["text"]))
        )
        low_hashes = sorted(value for value in actual["every"] if value < 2**60)
        assert (
            actual["sketch"]
            == actual["coarse"]
            == actual["parsed"]
            == (low_hashes or sorted(actual["every"])[:1])
        )
    assert (
        result[7]["fingerprint"]
        == result[8]["fingerprint"]
        != ""
        == result[0]["fingerprint"]
    )
    assert len(result[-1]["sketch"]) == pytest.approx(25_000, rel=0.03)


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    quote = generate_text(1000, "quote")
    book = generate_text(100_000, "book")
    pairs = [
        (quote, f"{book} {quote}"),
        (f"{quote} {generate_text(1000, 1)}", f"{quote} {book}"),
        (quote, book),
    ]
    pairs += [("", quote), ("", None)]
    pairs_df = create_df(
        spark, [{"a": left, "b": right} for left, right in pairs], "a string, b string"
    )
    scores = pairs_df.select(
        containment(sketch("a"), sketch("b")),
        estimate_jaccard(sketch("a"), sketch("b")),
    ).collect()
    assert [score[0] for score in scores] == [
        1,
        pytest.approx(0.5, abs=0.1),
        pytest.approx(0, abs=0.01),
        0,
        1,
    ]
    assert scores[0][1] == pytest.approx(0.01, abs=0.004) and scores[4][1] == 1


def test_merged_sketches_estimate_containment_in_corpus(spark):
    first, second, unrelated = (generate_text(800, seed) for seed in range(3))
    corpus_df = with_fingerprints(
        create_documents_df(
            spark, [document(1, first), document(2, second, source=None)] * 2
        )
    )
    merged_df = fingerprints.merge_sketches(corpus_df, ["source"])
    assert merged_df.count() * 2 == corpus_df.agg(F.sum(F.size("sketch"))).first()[0]
    query_rows = [
        document(1, f"{first} {second}"),
        document(2, f"{first} {unrelated}"),
        document(None, None),
    ]
    result_df = fingerprints.estimate_containment(
        with_fingerprints(create_documents_df(spark, query_rows)), merged_df
    )
    containment_by_id = {
        row["doc_id"]: row["containment"] for row in collect_records(result_df)
    }
    assert containment_by_id == pytest.approx({1: 1, 2: 0.5, None: 0}, abs=0.1)
