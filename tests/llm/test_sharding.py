"""Tests that shards stay within the size limit and that only oversized buckets are split."""

import json
import random
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest

from swipewatch.llm import sharding
from swipewatch.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    document,
    create_documents_df,
    collect_in_input_order,
    make_documents,
    edge_case_documents,
)
from tests.support import create_df, collect_records


def assert_minimal_sharding(rows, max_bytes):
    row_sizes_by_shard = defaultdict(list)
    bytes_by_prefix = Counter()
    for row in rows:
        prefix = row["shard"].partition("-")[0]
        assert len(prefix) == 1 + row["depth"]
        row_sizes_by_shard[row["shard"]].append(row["n_bytes"])
        bytes_by_prefix.update(
            {prefix[:stop]: row["n_bytes"] for stop in range(1, len(prefix))}
        )
    assert all(
        sum(sizes) <= max_bytes or len(sizes) == 1
        for sizes in row_sizes_by_shard.values()
    )
    assert all(size > max_bytes for size in bytes_by_prefix.values())
    assert not bytes_by_prefix.keys() & row_sizes_by_shard.keys()


def test_splits_only_oversized_buckets_and_preserves_prefixes_as_data_grows(spark):
    rng = random.Random(4)
    rows = make_documents(["x" * rng.randrange(200) for _ in range(400)])
    before, after = (
        collect_in_input_order(
            assign_shards(create_documents_df(spark, input_rows), 9000)
        )
        for input_rows in (rows[:300], rows)
    )
    assert_minimal_sharding(after, 9000)
    assert len({row["depth"] for row in after}) > 1
    assert all(new["shard"].startswith(old["shard"]) for old, new in zip(before, after))


@pytest.mark.parametrize("broadcast_pages", [0, 4096])
def test_handles_hot_keys_duplicates_and_oversized_rows(spark, broadcast_pages):
    rows = [document(7, f"version {i}") for i in range(300)] + [
        document(8, "same")
    ] * 300
    rows += [*edge_case_documents(), document(9, "giant " * 300_000)]
    with patch.object(sharding, "_MAX_BROADCAST_PAGES", broadcast_pages):
        result = collect_records(
            assign_shards(create_df(spark, rows, DOCUMENT_SCHEMA), 4000)
        )
    assert_minimal_sharding(result, 4000)
    actual, expected = (
        Counter((row["doc_id"], row["text"]) for row in records)
        for records in (result, rows)
    )
    assert actual == expected


def test_written_shards_respect_size_limit_and_contain_all_rows(spark, tmp_path):
    rows = make_documents([f'é "{i}"\n' * (i % 30) for i in range(200)])
    write_shards(
        create_df(spark, rows, DOCUMENT_SCHEMA), str(tmp_path / "shards"), 8000
    )
    files = list(tmp_path.glob("shards/shard=*/part-*"))
    assert len(files) == len({file.parent for file in files}) > 4
    assert max(file.stat().st_size for file in files) <= 8000
    records = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert sorted((record["doc_id"], record["text"]) for record in records) == [
        (row["doc_id"], row["text"]) for row in rows
    ]
