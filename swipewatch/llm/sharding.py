"""Size-bounded sharding using extendible hashing.

A shard holds the rows whose hash starts with its prefix. All rows start in one bucket, and a bucket is split on the
next bit only while it exceeds the size limit, so a shard's name and contents stay stable when other shards grow.

The directory that maps hash prefixes to buckets is stored in pages covering ``PAGE_BITS`` bits each. A child page is
created only for an entry that is still too large, so one deep bucket does not double the whole directory. Each level
of pages takes one aggregation over hashes and sizes, and two levels can address 16 million shards.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.documents import pack_row_struct
from swipewatch.llm.skew import replicate_rows, salted_join
from swipewatch.llm.staging import materialize

PAGE_BITS = 12
# The high bits hash the key. The low bits hash the whole row, so that a key too large for one shard can be split.
KEY_BITS, ROW_BITS = 36, 24
HASH_BITS = KEY_BITS + ROW_BITS
SHARD_BYTES = 64 * 2**20

# At 4 KiB per page this limits a broadcast to 16 MiB, and the first two levels always qualify.
_MAX_BROADCAST_PAGES = 2**PAGE_BITS
# Directory entries are local depths. _DEEPER is a sentinel that points to the next level. _OVERFLOW is added to the
# depth of an oversized bucket that cannot be split.
_DEEPER, _OVERFLOW = -1, 64


@dataclass(frozen=True)
class _DirectoryLevel:
    """Directory pages that extend prefixes of ``depth`` bits, each with a ``prefix``, ``entries`` and row ``count``."""

    depth: int
    pages: DataFrame
    n_pages: int

    def look_up(self, df: DataFrame) -> DataFrame:
        """Look up the next directory ``entry`` for rows whose current entry points to this level."""
        is_pending = F.col("entry") == _DEEPER
        # Resolved rows get a negative join key derived from their hash, which matches no page and avoids skew.
        df = df.withColumn(
            "prefix",
            F.when(is_pending, _hash_prefix(self.depth)).otherwise(-1 - F.col("hash")),
        )
        pages = self.pages.select("prefix", "entries")
        if self.n_pages <= _MAX_BROADCAST_PAGES:
            joined_df = df.join(F.broadcast(pages), "prefix", "left")
        else:
            joined_df = salted_join(df, pages, ["prefix"], ["hash"], "left", self.pages)
        slot = (_hash_prefix(self.depth + PAGE_BITS) % 2**PAGE_BITS).cast("int")
        return joined_df.withColumn(
            "entry", F.coalesce(F.get("entries", slot), "entry")
        ).drop("prefix", "entries")


def assign_shards(
    df: DataFrame, max_bytes: int = SHARD_BYTES, key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard``, the shard's ``depth`` in bits, and ``n_bytes``, the size of the row as a JSON line.

    No shard exceeds ``max_bytes`` unless it consists of a single oversized row. A shard's name is ``b`` followed by its
    prefix bits. Rows with the same key, including null, stay in one shard as long as they fit. Identical rows cannot be
    split by hash, so if they exceed the limit they go to overflow shards, whose names have an extra suffix. Null and
    empty texts get no special treatment. See ``swipewatch.llm`` for column name conflicts and empty tables.
    """
    return _compute_shard_assignments(
        df.drop("shard", "depth", "n_bytes"), max_bytes, key
    ).select("row.*", "shard", "depth", "n_bytes")


def write_shards(
    df: DataFrame, path: str, max_bytes: int = SHARD_BYTES, key: str = "doc_id"
) -> None:
    """Write each shard from ``assign_shards`` as a JSON Lines file in ``shard=<name>`` under a new folder, ``path``."""
    lines = _compute_shard_assignments(df, max_bytes, key).select(
        "shard", "hash", F.to_json("row").alias("line")
    )
    lines.repartition("shard").sortWithinPartitions("shard", "hash").drop(
        "hash"
    ).write.partitionBy("shard").text(path)


def _compute_shard_assignments(df: DataFrame, max_bytes: int, key: str) -> DataFrame:
    if max_bytes < 1:
        raise ValueError("A shard must be allowed at least one byte")
    row_json = F.to_json("row")
    key_hash = F.shiftrightunsigned(F.xxhash64(F.col("row")[key]), 64 - KEY_BITS)
    hashed_df = df.select(pack_row_struct()).select(
        "row",
        (
            F.shiftleft(key_hash, ROW_BITS)
            + F.shiftrightunsigned(F.xxhash64(row_json), 64 - ROW_BITS)
        ).alias("hash"),
        (F.octet_length(row_json) + 1).cast("long").alias("n_bytes"),
        F.lit(_DEEPER).alias("entry"),
    )
    levels, has_overflow = _directory(
        materialize(hashed_df.drop("row"), "row-hashes"), max_bytes
    )
    for level in levels:
        hashed_df = level.look_up(hashed_df)
    depth = F.col("entry") % _OVERFLOW
    shard_name = F.concat(
        F.lit("b"), F.substring(F.lpad(F.bin("hash"), HASH_BITS, "0"), 1, depth)
    )
    assigned_df = hashed_df.withColumns({"shard": shard_name, "depth": depth})
    if not has_overflow:
        return assigned_df
    is_overflow = F.col("entry") >= _OVERFLOW
    return assigned_df.where(~is_overflow).unionByName(
        _assign_overflow_shards(assigned_df.where(is_overflow), max_bytes)
    )


def _directory(hashes: DataFrame, max_bytes: int) -> tuple[list[_DirectoryLevel], bool]:
    """Build the directory, returning its levels and whether any bucket overflows."""
    levels, has_overflow = [], False
    for depth in range(0, HASH_BITS, PAGE_BITS):
        slots = hashes.groupBy(
            _hash_prefix(depth).alias("prefix"),
            _hash_prefix(depth + PAGE_BITS).alias("slot"),
        ).agg(
            F.sum("n_bytes").alias("n_bytes"),
            F.count("*").alias("count"),
            F.when(F.min("hash") == F.max("hash"), 1).otherwise(2).alias("n_hashes"),
        )
        pages = materialize(
            _build_directory_pages(slots, depth, max_bytes), "directory"
        )
        entry_bounds = F.min(F.array_min("entries")), F.max(F.array_max("entries"))
        n_pages, min_entry, max_entry = pages.agg(F.count("*"), *entry_bounds).first()
        levels.append(_DirectoryLevel(depth, pages, n_pages))
        has_overflow |= (max_entry or 0) >= _OVERFLOW
        if min_entry != _DEEPER:
            break
        hashes = levels[-1].look_up(hashes).where(F.col("entry") == _DEEPER)
    return levels, has_overflow


def _build_directory_pages(slots: DataFrame, depth: int, max_bytes: int) -> DataFrame:
    """Split each oversized bucket one bit at a time. ``n_hashes`` is a slot's distinct hash count, capped at two."""

    def build_page(pdf: pd.DataFrame) -> pd.DataFrame:
        slot_stats = np.zeros((2, 2**PAGE_BITS), np.int64)
        slot_stats[:, pdf["slot"] % 2**PAGE_BITS] = (
            pdf[["n_bytes", "n_hashes"]].to_numpy().T
        )
        entries = np.full(2**PAGE_BITS, _DEEPER, np.int8)
        for bits in range(PAGE_BITS + 1):
            n_bytes, n_hashes = (
                slot_stats.reshape(2, 2**bits, -1)
                .sum(axis=2)
                .repeat(2 ** (PAGE_BITS - bits), axis=1)
            )
            entries[(entries == _DEEPER) & (n_bytes <= max_bytes)] = depth + bits
            entries[(entries == _DEEPER) & (n_hashes == 1)] = depth + bits + _OVERFLOW
        return pd.DataFrame(
            {
                "prefix": pdf["prefix"].iloc[:1],
                "entries": [entries],
                "count": pdf["count"].sum(),
            }
        )

    return slots.groupBy("prefix").applyInPandas(
        build_page, "prefix long, entries array<byte>, count long"
    )


def _assign_overflow_shards(df: DataFrame, max_bytes: int) -> DataFrame:
    """Assign each distinct row to its own overflow shards.

    Duplicates are counted and then regenerated, so they are never collected in a single task.
    """
    duplicate_groups = df.groupBy(
        F.sha2(F.to_json("row"), 256).alias("digest"), *df.drop("row").columns
    )
    replicated_df = replicate_rows(
        duplicate_groups.agg(F.first("row").alias("row"), F.count("*").alias("count")),
        "count",
        "copy",
    )
    overflow_idx = F.floor(
        F.col("copy") / F.greatest(F.floor(max_bytes / F.col("n_bytes")), F.lit(1))
    )
    shard_name = F.concat_ws("-", "shard", F.col("digest").substr(1, 16), overflow_idx)
    return replicated_df.withColumn("shard", shard_name).select(df.columns)


def _hash_prefix(depth: int) -> Column:
    return F.shiftright("hash", HASH_BITS - depth)
