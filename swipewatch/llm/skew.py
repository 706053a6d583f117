"""Skew-resistant joins, ranking and row replication for data in which one key holds a large share of the rows."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.arrays import sizes_to_offsets
from swipewatch.llm.staging import materialize

# Each key gets one salt per ROWS_PER_SALT rows, up to MAX_SALTS.
ROWS_PER_SALT = 250
MAX_SALTS = 50_000
# Only the most frequent keys are salted, which bounds the broadcast size. Any key beyond this limit holds less than
# 1 / MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 50_000
# Maximum row count for broadcasting a narrow table with a few numeric columns.
MAX_BROADCAST_ROWS = 500_000
# Maximum size for broadcasting a table of any width, measured as serialized JSON.
MAX_BROADCAST_BYTES = 32 * 2**20

_REPLICAS_PER_CHUNK = 4096


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, salting hot keys to spread them across tasks.

    The salt is a hash of ``salt_cols``, which should distinguish rows that share a key. ``counts`` provides the row
    ``count`` per key and must cover at least the hot keys; if omitted, it is computed from ``df``.
    """
    counts = df.groupBy(*keys).count() if counts is None else counts
    top_counts = (
        counts.filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    required_salts = F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(MAX_SALTS))
    # Collect the hot keys eagerly, since a long aggregation inside the broadcast would time out.
    hot_keys = top_counts.select(*keys, required_salts.alias("_salts")).toArrow()
    if not hot_keys.num_rows:
        return df.join(lookup_df, list(keys), how)
    hot_keys_df = F.broadcast(df.sparkSession.createDataFrame(hot_keys))
    n_salts = F.coalesce("_salts", F.lit(1))
    salted_df = df.join(hot_keys_df, list(keys), "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), n_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, list(keys), "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    counts: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join to avoid shuffling ``df`` if ``lookup_df`` is small enough, otherwise a ``salted_join``."""
    (n_bytes,) = lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    if (n_bytes or 0) <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, salt_cols, how, counts)


def with_global_rank(df: DataFrame, rank: str, *order: Column) -> DataFrame:
    """Add a zero-based global rank in the column named by ``rank``. The ``order`` must have no ties.

    Range partitions are sorted independently; only their sizes and first ids are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    position_cols = {
        "_range": F.spark_partition_id(),
        rank: F.monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(position_cols), "sorted-ranges")
    partition_ids, sizes, first_ids = (
        indexed_df.groupBy("_range")
        .agg(F.count("*"), F.min(rank))
        .toArrow()
        .sort_by("_range")
        .columns
    )
    offsets = pa.table(
        {
            "_range": partition_ids,
            "_shift": sizes_to_offsets(sizes.to_numpy())[:-1] - first_ids.to_numpy(),
        }
    )
    joined_df = indexed_df.join(
        F.broadcast(df.sparkSession.createDataFrame(offsets)), "_range"
    )
    return joined_df.withColumn(rank, F.col(rank) + F.col("_shift")).drop(
        "_range", "_shift"
    )


def replicate_rows(df: DataFrame, count: str, number: str) -> DataFrame:
    """Repeat each row as many times as its ``count`` column specifies, which must be at least 1.

    Each copy gets a zero-based index in the ``number`` column. Large counts are spread across tasks in chunks.
    """
    last_idx = F.col(count) - 1
    chunks_df = df.withColumn(
        "_run", F.explode(F.sequence(F.lit(0), last_idx, F.lit(_REPLICAS_PER_CHUNK)))
    ).hint("rebalance")
    replica_indices = F.sequence(
        "_run", F.least(F.col("_run") + _REPLICAS_PER_CHUNK - 1, last_idx)
    )
    return chunks_df.withColumn(number, F.explode(replica_indices)).drop("_run")
