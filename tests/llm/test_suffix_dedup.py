"""Tests for hash-based suffix sorting and byte-level deduplication, checked against brute-force window counts."""

import os.path
import random
from collections import Counter
from itertools import groupby, pairwise
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swipewatch.llm import suffix_dedup
from swipewatch.llm.suffix_dedup import remove_repeated_bytes
from swipewatch.llm.suffix_sort import HashedSuffixes, sort_suffixes
from tests.llm.corpus import (
    create_documents_df,
    collect_in_input_order,
    make_documents,
    edge_case_documents,
    generate_text,
)


def assert_suffixes_sorted(data, split_index, **options):
    starts = np.arange(len(data))
    group_sizes = np.array([split_index, len(data) - split_index])
    result = sort_suffixes(
        data, starts, np.full(len(data), len(data)), group_sizes, **options
    )
    for group in (slice(split_index), slice(split_index, None)):
        suffixes = sorted(data[start:] for start in starts[group])
        assert [data[start:] for start in result.order[group]] == suffixes
        assert list(result.common[group][1:]) == [
            len(os.path.commonprefix(pair)) for pair in pairwise(suffixes)
        ]


def assert_matches_brute_force(spark, rows, window_size, **options):
    contents = [(row["text"] or "").encode() for row in rows]
    window_counts = Counter(
        content[i : i + window_size]
        for content in contents
        for i in range(len(content) - window_size + 1)
    )
    result = collect_in_input_order(
        remove_repeated_bytes(create_documents_df(spark, rows), window_size, **options)
    )
    for row, content, actual in zip(rows, contents, result, strict=True):
        removed_mask = np.zeros(len(content), bool)
        for i in range(len(content) - window_size + 1):
            if window_counts[content[i : i + window_size]] > 1:
                removed_mask[i : i + window_size] = True
        expected_bytes = np.frombuffer(content, np.uint8)[~removed_mask].tobytes()
        assert (actual["kept_bytes"], actual["n_bytes"], actual["n_removed"]) == (
            expected_bytes,
            len(content),
            removed_mask.sum(),
        )
        assert len(actual["removed_spans"]) == sum(
            is_removed for is_removed, _ in groupby(removed_mask.tolist())
        )
        assert actual["text"] == (
            None if row["text"] is None else expected_bytes.decode(errors="ignore")
        )


@settings(deadline=None)
@given(st.text(alphabet="ab\0", min_size=1, max_size=60), st.integers(0, 60))
def test_suffixes_are_sorted_within_their_groups(text, split_index):
    assert_suffixes_sorted(text.encode(), min(split_index, len(text)))


def test_detects_hash_collisions_and_retries_sort():
    rng = random.Random(3)
    verify_results = []
    original_verify = HashedSuffixes.verify

    def verify_spy(*args):
        verify_results.append(original_verify(*args))
        return verify_results[-1]

    with patch.object(HashedSuffixes, "verify", verify_spy):
        for _ in range(20):
            assert_suffixes_sorted(bytes(rng.choices(b"abc", k=40)), 15, modulus=1009)
    assert verify_results.count(True) == 20 and False in verify_results


def test_removes_long_duplicates_at_default_window_size(spark):
    passage = generate_text(120, "passage").encode("ascii", "ignore").decode()
    texts = [
        f"<{passage[:400]}>",
        f"({passage[:400]})",
        f"[{passage[:399]}]",
        f"{generate_text(30_000, 'long')}é{passage[200:]}ä",
        f"©{passage[200:]}ö",
        "a" * 400,
        "b" * 401,
        "start " + "cde" * 40_000 + " end",
        generate_text(90, "own") * 2,
        # Concatenated, these two would duplicate the first text, but matches must not cross document boundaries.
        passage[:200],
        passage[200:400],
    ]
    assert_matches_brute_force(
        spark, make_documents(texts) + edge_case_documents(), 400
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_splits_oversized_groups_without_missing_duplicates(spark, broadcast_rows):
    rng = random.Random(broadcast_rows)
    window_size = 100 if broadcast_rows else 12
    shared_substring = "".join(rng.choices("abcdef", k=window_size - 4))

    def generate_noise():
        return "".join(rng.choices("xy", k=rng.randrange(window_size)))

    texts = [
        generate_noise() + shared_substring + generate_noise() for _ in range(150)
    ] + [shared_substring * 2] * 300
    with patch.object(suffix_dedup, "MAX_BROADCAST_ROWS", broadcast_rows):
        assert_matches_brute_force(
            spark, make_documents(texts), window_size, max_group=6
        )
