"""Pack documents into training sequences using best-fit decreasing bin packing with conflicts.

Only documents longer than a sequence are split, into full-length pieces plus a remainder. The pieces are
hash-partitioned into packing groups (``lot``) of a few thousand, which spreads each source and duplicate cluster evenly.
Each group is packed by a single task, longest piece first. Planning the layout shuffles only sizes, not texts.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.arrays import (
    blocks,
    expand_runs,
    find_run_boundaries,
    to_utf8_bytes,
    rebatch_by_group,
)
from swipewatch.llm.documents import DOCUMENT_KEY, to_valid_utf8, keyed
from swipewatch.llm.skew import replicate_rows, salted_join
from swipewatch.llm.staging import materialize
from swipewatch.llm.words import word_count

_LAYOUT_COLUMNS = [
    "bin_id",
    "bin_offset",
    "doc_id",
    "copy",
    "piece",
    "n_words",
    "source",
    "cluster",
]
_BINS_PER_PACKING_GROUP = 2**24
# Bytes treated as word delimiters.
_WHITESPACE_BYTES = list(b" \t\n\v\f\r")


@dataclass(frozen=True)
class PackingConstraints:
    """Per-bin limits: ``capacity`` words, one piece per duplicate cluster and ``max_per_source`` pieces per source.

    ``cluster`` names the cluster ID column, such as ``class_id`` from ``near_dedup``. If it is unset or the value is
    null, identical texts form a cluster. ``lot_pieces`` is the target number of pieces per packing group; larger groups
    pack slightly more tightly but take longer.
    """

    capacity: int = 2048
    max_per_source: int = 4
    cluster: str | None = None
    lot_pieces: int = 4096

    def __post_init__(self):
        if (
            min(self.capacity, self.max_per_source, self.lot_pieces) < 1
            or self.lot_pieces > _BINS_PER_PACKING_GROUP // 2
        ):
            raise ValueError(
                f"All limits must be positive, and a lot at most {_BINS_PER_PACKING_GROUP // 2} pieces"
            )


@dataclass
class _Bin:
    """State of one bin, with bitmasks of the sources that have reached their quota and the clusters already present."""

    sources: int = 0
    clusters: int = 0
    pieces_by_source: Counter = field(default_factory=Counter)


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[int],
    clusters: Sequence[int],
    constraints: PackingConstraints,
) -> list[tuple[int, int]]:
    """Place each piece, in order, in the compatible bin with the least free space, or open a new bin.

    Returns a (bin index, offset) pair per piece. Sources and clusters are small integer IDs. Ties go to the oldest bin.
    """
    bins, open_bins, placements = [], [], []
    for size, source, cluster in zip(sizes, sources, clusters):
        source_bit = 1 << source
        cluster_bit = 1 << cluster
        for position in range(bisect_left(open_bins, (size,)), len(open_bins)):
            candidate = bins[open_bins[position][1]]
            if not (candidate.sources & source_bit or candidate.clusters & cluster_bit):
                free_space, bin_index = open_bins.pop(position)
                break
        else:
            free_space = constraints.capacity
            bin_index = len(bins)
            bins.append(_Bin())
        target_bin = bins[bin_index]
        target_bin.clusters |= cluster_bit
        target_bin.pieces_by_source[source] += 1
        if target_bin.pieces_by_source[source] == constraints.max_per_source:
            target_bin.sources |= source_bit
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
        placements.append((bin_index, constraints.capacity - free_space))
    return placements


def plan_packing(
    docs: DataFrame, constraints: PackingConstraints = PackingConstraints()
) -> DataFrame:
    """Return one row per piece with its ``bin_id``, ``bin_offset`` in words, ``doc_id``, ``copy``, index within the
    document (``piece``), ``n_words``, ``source`` and hashed ``cluster``.

    Every word is placed exactly once, and the result is deterministic regardless of partitioning. Duplicate rows are
    packed once per occurrence and distinguished by ``copy``. Null and empty texts produce no pieces. A null source is
    treated as a separate source, and null IDs stay null. Other columns are ignored; empty input gives an empty layout.
    """
    return _layout(docs, constraints).select(_LAYOUT_COLUMNS)


def pack_documents(
    docs: DataFrame, constraints: PackingConstraints = PackingConstraints()
) -> DataFrame:
    """Return the ``plan_packing`` layout with each piece's ``text``. A document's pieces concatenate to its full text."""
    split_docs = keyed(docs).mapInArrow(
        partial(_split_texts, constraints.capacity),
        "doc long, variant long, piece long, text string",
    )
    pieces = split_docs.dropDuplicates([*DOCUMENT_KEY, "piece"])
    layout = materialize(_layout(docs, constraints), "packing-layout")
    return salted_join(layout, pieces, [*DOCUMENT_KEY, "piece"], ["copy"]).select(
        *_LAYOUT_COLUMNS, "text"
    )


def _layout(docs: DataFrame, constraints: PackingConstraints) -> DataFrame:
    cluster_col = F.col(constraints.cluster) if constraints.cluster else F.lit(None)
    cluster_hash = F.when(cluster_col.isNotNull(), F.xxhash64(cluster_col)).otherwise(
        F.xxhash64(to_valid_utf8())
    )
    metadata_cols = [
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        cluster_hash.alias("cluster"),
    ]
    rows = keyed(docs, *metadata_cols, word_count().alias("size")).drop("text")
    distinct_docs = materialize(
        rows.groupBy(rows.columns).count(), "packing-sizes"
    ).filter(F.col("size") > 0)

    n_pieces = F.ceil(F.col("size") / constraints.capacity)
    n_groups = (
        distinct_docs.agg(F.sum(n_pieces * F.col("count"))).first()[0] or 0
    ) // constraints.lot_pieces + 1
    pieces = replicate_rows(distinct_docs, "count", "copy").withColumn(
        "piece", F.explode(F.sequence(F.lit(0), n_pieces - 1))
    )
    piece_key = [*DOCUMENT_KEY, "doc_id", "source", "cluster", "copy", "piece"]
    assigned_pieces = pieces.select(
        *piece_key,
        F.least(
            F.col("size") - F.col("piece") * constraints.capacity,
            F.lit(constraints.capacity),
        ).alias("n_words"),
        F.pmod(F.xxhash64(*piece_key), F.lit(n_groups)).alias("lot"),
    )
    sorted_pieces = assigned_pieces.repartition("lot").sortWithinPartitions(
        "lot", F.desc("n_words"), *piece_key
    )
    return sorted_pieces.mapInArrow(
        partial(_pack_groups, constraints),
        f"{assigned_pieces.schema.toDDL()}, bin_id long, bin_offset long",
    )


def _pack_groups(
    constraints: PackingConstraints, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in rebatch_by_group(batches, "lot"):
        for begin, end in pairwise(
            find_run_boundaries(rows["lot"].to_numpy()).tolist()
        ):
            group = rows[begin:end]
            encoded_cols = (
                group[name].dictionary_encode(null_encoding="encode")
                for name in ("source", "cluster")
            )
            sources, clusters = (column.indices.to_pylist() for column in encoded_cols)
            bin_indices, offsets = np.array(
                pack_best_fit(
                    group["n_words"].to_pylist(), sources, clusters, constraints
                )
            ).T
            packed_group = group.append_column(
                "bin_id",
                pa.array(
                    group["lot"].to_numpy() * _BINS_PER_PACKING_GROUP + bin_indices
                ),
            )
            yield packed_group.append_column("bin_offset", pa.array(offsets))


def _split_texts(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (batch[block] for batch in batches for block in blocks(batch["text"])):
        chunks_by_text = [
            _split_into_chunks(content, capacity)
            for content in to_utf8_bytes(rows["text"])
        ]
        row_indices, piece_indices = expand_runs(
            np.array([len(chunks) for chunks in chunks_by_text])
        )
        texts = pa.array(
            [text for chunks in chunks_by_text for text in chunks], pa.string()
        )
        yield pa.record_batch(
            {
                **{name: rows[name].take(row_indices) for name in DOCUMENT_KEY},
                "piece": piece_indices,
                "text": texts,
            }
        )


def _split_into_chunks(content: bytes, capacity: int) -> list[bytes]:
    if len(content) <= 2 * capacity:
        return [content]
    is_word_byte = ~np.isin(np.frombuffer(b" " + content, np.uint8), _WHITESPACE_BYTES)
    split_offsets = np.flatnonzero(is_word_byte[1:] & ~is_word_byte[:-1])[
        capacity::capacity
    ].tolist()
    return [
        content[begin:end] for begin, end in pairwise([0, *split_offsets, len(content)])
    ]
