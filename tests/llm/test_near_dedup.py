"""Tests for BagMinHash estimates and near-duplicate clustering, checked against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from swipewatch.llm.bag_minhash import Bags, signatures
from swipewatch.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    collect_in_input_order,
    make_documents,
    edge_case_documents,
    generate_text,
    shingles,
    weighted_jaccard,
)
from tests.support import collect_records


def brute_force_clusters(texts):
    bags, cluster_ids = [shingles(text) for text in texts], list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if (
            cluster_ids[left] != cluster_ids[right]
            and weighted_jaccard(bags[left], bags[right]) >= 0.8
        ):
            min_id, max_id = sorted([cluster_ids[left], cluster_ids[right]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def assert_matches_brute_force(spark, texts, config):
    expected = brute_force_clusters(texts)
    result_df = near_duplicate_classes(
        create_documents_df(spark, make_documents(texts)), config
    )
    assert [
        tuple(row.values()) for row in collect_records(result_df.orderBy("doc_id"))
    ] == [
        (doc_id, cluster_id, expected.count(cluster_id), doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(expected)
    ]
    return expected


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ("a", "a a"),
        ("a " * 5, "a " * 7),
        ("a " * 1000 + "b", "a " * 600 + "b " * 90),
        ("a b c d", "c d e"),
        ("a", "b"),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    left_signature, right_signature = signatures(
        Bags.of(pa.array([left, right]), shingle_words=1), slots=10_000
    )
    assert (left_signature == right_signature).mean() == pytest.approx(
        weighted_jaccard(shingles(left, 1), shingles(right, 1)), abs=0.02
    )


def test_signatures_are_independent_of_batching():
    texts = [generate_text(size, size) for size in (1, 7, 300)] + [""]
    unbatched_signatures = [
        signatures(Bags.of(pa.array([text]), 5), 125)[0] for text in texts
    ]
    assert (
        signatures(Bags.of(pa.array(texts), 5), 125) == np.array(unbatched_signatures)
    ).all()


def test_clusters_match_brute_force_near_similarity_threshold(spark):
    unique_words = [f"w{i}" for i in range(104)]
    texts = [
        " ".join(unique_words),
        " ".join(unique_words[:84]),
        " ".join(unique_words[21:]),
        "a b c d e " * 9,
        "a b c d e " * 30,
    ]
    texts += [
        replace_random_words(generate_text(200, seed % 8), seed % 7, seed)
        for seed in range(60)
    ] + [generate_text(80, "copied")] * 300
    texts += [
        generate_text(180_000, "long"),
        replace_random_words(generate_text(180_000, "long"), 50, 0),
    ]
    assert assert_matches_brute_force(spark, texts, SimilarityConfig())[:5] == [
        0,
        0,
        2,
        3,
        4,
    ]


def test_finds_all_matches_in_oversized_buckets(spark):
    rng = random.Random(5)
    base_text = generate_text(150, "base")
    boilerplate = generate_text(100, "boilerplate")
    texts = [
        replace_random_words(base_text, rng.choice([1, 1, 2, 3, 4]), seed)
        for seed in range(70)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng.choice([10, 14, 18, 40]), seed)}"
        for seed in range(60)
    ]
    cluster_ids = assert_matches_brute_force(
        spark, texts, SimilarityConfig(block_shingles=2000)
    )
    assert 10 < len(set(cluster_ids)) < 100


def test_keeps_exactly_one_row_per_cluster(spark):
    rows = edge_case_documents() + make_documents(
        [replace_random_words(generate_text(120, "no id"), 1, 0), " one\n"]
    )
    deduplicated = collect_in_input_order(
        drop_near_duplicates(create_documents_df(spark, rows))
    )
    assert [row["a.b"] for row in deduplicated] == [2, 3, 5, 6, 7, 9, 10, 11]
    assert all(row.items() >= rows[row["a.b"]].items() for row in deduplicated)
