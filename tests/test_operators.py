"""Test that the hot-key operators return the same results as their unsliced equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from swipewatch.operators import components, slicing
from swipewatch.operators.components import connected_components
from swipewatch.operators.ranking import with_row_number, top_n_rows
from swipewatch.operators.sequences import (
    WindowFrame,
    Sequences,
    running_count,
    running_max,
    running_min,
    running_sum,
)
from swipewatch.operators.slicing import SLICE_COLUMN
from swipewatch.operators.spans import with_trailing_aggregates
from swipewatch.operators.trackers import Tracker
from swipewatch.settings import SLICE_ROWS_CONF
from tests.support import assert_same_rows, at, create_df, collect_records, setting

SCHEMA = "key string, id bigint, ts timestamp, value double"


@pytest.fixture(scope="module")
def rows():
    """Generate rows with three hot keys (one null), many small keys, many tied timestamps and some null values."""
    rng = random.Random(0)
    return [
        {
            "key": rng.choice(["hot", 'also "hot"\n', None, f"k{rng.randrange(30)}"]),
            "id": row_id,
            "ts": at(rng.choice([50, rng.randrange(-100, 100), -2e9])),
            "value": rng.choice([None, float(rng.randrange(-50, 50))]),
        }
        for row_id in rng.sample(range(-(2**61), 2**61), 700)
    ]


@pytest.fixture
def table(spark, rows, short_slices):
    return create_df(spark, rows, SCHEMA)


def test_hot_key_is_split_into_balanced_contiguous_slices(spark):
    skewed_df = spark.range(300_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    )
    with setting(spark, SLICE_ROWS_CONF, 5000):
        sliced_df = Sequences.of(skewed_df, ["key"], ["id"]).sliced
    slices = (
        sliced_df.groupBy("key", SLICE_COLUMN)
        .agg(F.count("*").alias("size"), F.min("id"), F.max("id"))
        .collect()
    )
    hot_slices = sorted(tuple(row)[1:] for row in slices if row.key == -1)
    assert max(row.size for row in slices) < 10_000
    assert len(slices) == 5000 + len(hot_slices)
    assert all(
        prev[0] + 1 == curr[0] and prev[3] < curr[2]
        for prev, curr in zip(hot_slices, hot_slices[1:])
    )


def test_slice_size_grows_to_keep_slice_count_bounded(table, monkeypatch):
    monkeypatch.setattr(slicing, "MAX_CUTS", 4)
    sequences = Sequences.of(table, [], ["id"])
    assert 1 <= sequences.slicing.cut_count <= 4
    counts_df = (
        sequences.running(count=running_count()).rows.orderBy("id").select("count")
    )
    assert [count for (count,) in counts_df.collect()] == list(range(1, 701))


@pytest.mark.parametrize("keys", [["key"], []], ids=["keyed", "global"])
def test_running_aggregates_match_native_window_functions(table, keys):
    value = F.col("value")
    ordered_window = Window.partitionBy(*keys).orderBy("ts", "id")
    frame_bounds = {
        WindowFrame.BEFORE: (Window.unboundedPreceding, -1),
        WindowFrame.THROUGH: (Window.unboundedPreceding, 0),
        WindowFrame.ONWARD: (0, Window.unboundedFollowing),
        WindowFrame.WHOLE: (Window.unboundedPreceding, Window.unboundedFollowing),
    }
    aggregates, native_columns = {}, {}
    for frame, bounds in frame_bounds.items():
        window = ordered_window.rowsBetween(*bounds)
        aggregates |= {
            f"sum_{frame.name}": running_sum(value, frame),
            f"min_{frame.name}": running_min(value, frame),
        }
        native_columns[f"sum_{frame.name}"] = F.coalesce(
            F.sum(value).over(window), F.lit(0.0)
        )
        native_columns[f"min_{frame.name}"] = F.min(value).over(window)
    sequences = Sequences.of(table, keys, ["ts", "id"])
    assert sequences.slicing.cut_count > 5
    assert_same_rows(
        collect_records(sequences.running(**aggregates).rows),
        collect_records(table.withColumns(native_columns)),
    )


def test_look_back_crosses_slice_boundaries(table):
    def build_columns(window):
        return {
            "far": F.lag("id", 55).over(window),
            "recent": F.sum("value").over(window.rowsBetween(-9, -1)),
        }

    sliced_df = (
        Sequences.of(table, ["key"], ["id"], reach=55).look_back(55, build_columns).rows
    )
    assert_same_rows(
        collect_records(sliced_df),
        collect_records(
            table.withColumns(build_columns(Window.partitionBy("key").orderBy("id")))
        ),
    )


def test_look_back_beyond_configured_limit_raises(table):
    with pytest.raises(ValueError):
        Sequences.of(table, ["key"], ["id"]).look_back(500, lambda window: {})


def test_attach_matches_left_join(spark, table):
    lookup_rows = [{"key": key, "name": key.upper()} for key in ("hot", "k1", "unused")]
    lookup_df = create_df(spark, lookup_rows, "key string, name string")
    joined_df = Sequences.of(table, ["key"], ["id"]).attach(lookup_df).rows
    assert_same_rows(
        collect_records(joined_df),
        collect_records(table.join(lookup_df, "key", "left")),
    )


def test_full_history_tracker_matches_sequential_scan(spark, table, rows):
    class Checksum(Tracker):
        inputs, output_schema, memory_schema, empty = (
            ("id",),
            "value bigint",
            "value bigint",
            (1,),
        )

        def scan(self, state, ids):
            outputs = []
            for row_id in ids:
                state = ((state[0] * 31 + row_id) % 1_000_003,)
                outputs.append(state)
            return state, outputs

    expected = {}
    for key in {row["key"] for row in rows}:
        ids = sorted(row["id"] for row in rows if row["key"] == key)
        expected |= dict(zip(ids, Checksum().scan(Checksum.empty, ids)[1]))
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        tracked_df = (
            Sequences.of(table, ["key"], ["id"])
            .track({"checksum": Checksum()})
            .rows.select("id", "checksum")
        )
        assert {row.id: tuple(row.checksum) for row in tracked_df.collect()} == expected


@pytest.mark.parametrize("seconds", [1, 30])
def test_trailing_window_bounds_are_inclusive(table, rows, seconds):
    def build_expected_row(probe):
        key_rows = (row for row in rows if row["key"] == probe["key"])
        window_rows = [
            row
            for row in key_rows
            if 0 <= (probe["ts"] - row["ts"]).total_seconds() <= seconds
        ]
        values = [row["value"] for row in window_rows if row["value"] is not None]
        return {
            **probe,
            "count": len(window_rows),
            "total": float(sum(values)),
            "top": max(values, default=None),
        }

    value = F.col("value")
    aggregates = {
        "count": running_count(),
        "total": running_sum(value),
        "top": running_max(value),
    }
    aggregated_df = with_trailing_aggregates(
        table, table, ["key"], "ts", "id", seconds * 1_000_000, **aggregates
    )
    assert_same_rows(
        collect_records(aggregated_df), [build_expected_row(row) for row in rows]
    )


def test_row_number_and_top_n_follow_sort_order(table, rows):
    ids = sorted(row["id"] for row in rows)
    assert sorted(
        with_row_number(table, [F.col("id")]).select("row_no", "id").collect()
    ) == list(enumerate(ids, start=1))
    assert sorted(
        top_n_rows(table, [F.asc("id")], 3).select("row_no", "id").collect()
    ) == list(enumerate(ids[:3], 1))


def test_connected_components_handles_long_chain_star_and_isolated_pairs(
    spark, short_slices, monkeypatch
):
    rng = random.Random(1)
    chain = rng.sample(range(1000), 300)
    star_edges = [(5000, leaf) for leaf in range(4900, 5100)]
    edges = [*zip(chain, chain[1:]), *star_edges, (-1, -2), (-2, -1), (7000, 7000)]
    rng.shuffle(edges)
    edges_df = create_df(
        spark,
        [{"node": src, "other": dst} for src, dst in edges],
        "node bigint, other bigint",
    )
    expected = (
        dict.fromkeys(chain, min(chain))
        | dict.fromkeys(range(4900, 5100), 4900)
        | {-1: -2, -2: -2}
    )
    monkeypatch.setattr(components, "_LOCAL_EDGES", 20)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 20):
        assert sorted(map(tuple, connected_components(edges_df).collect())) == sorted(
            expected.items()
        )
