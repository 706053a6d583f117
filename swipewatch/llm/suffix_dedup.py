"""Exact substring deduplication using a sparse, distributed suffix array.

A window is a substring of ``min_bytes`` bytes. Sorting the suffix at every byte would shuffle many times the corpus
size, so the suffix array is partitioned and pruned without losing any repeated window:

1. The anchor (minimizer) of a window is its quarter-length substring with the smallest hash, so equal windows have
   equal anchors. Consecutive windows with the same anchor form a segment. Content is fetched only for segments whose
   anchor occurs at least twice in the corpus, after deduplicating them by a cryptographic digest.
2. Segments are grouped by anchor. A duplicated segment enters the sort twice, and all its copies share the result.
   Oversized groups are split on progressively longer substrings around the anchor, which bounds the group size per task.
3. Within each group, the suffixes at which a match can start are sorted (see ``suffix_sort``). If the longest common
   prefix (LCP) of a suffix and its neighbour is at least one window long, the suffix starts a repeat of that length.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.arrays import (
    BLOCK_BYTES,
    blocks,
    expand_runs,
    sizes_to_offsets,
    find_run_boundaries,
    splitmix64,
    to_utf8_bytes,
    rebatch_by_group,
)
from swipewatch.llm.cutting import (
    covered,
    merge_ranges_into_spans,
    with_spans,
    remove_spans,
)
from swipewatch.llm.documents import (
    DOCUMENT_KEY,
    to_valid_utf8,
    join_document_results,
    keyed,
    pack_row_struct,
)
from swipewatch.llm.skew import MAX_BROADCAST_ROWS, salted_join
from swipewatch.llm.staging import materialize_and_clean_up, materialize
from swipewatch.llm.suffix_sort import sort_suffixes

_RESULT_COLUMNS = ["kept_bytes", "removed_spans", "n_bytes", "n_removed"]
# Maximum windows per segment after the first, second and third split of an oversized group.
_BAND_WIDTHS = (64, 8, 1)
_ROLLING_HASH_BASE = 0xD1342543DE82EF95
# Windows per chunk of the anchor scan, sized so that the arrays fit in the CPU cache.
_SCAN_WINDOWS = 2**15
_DIGEST_BYTES = 16
_POSITION_MASK = np.uint64(2**24 - 1)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, max_group: int = 1024
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a document; matches never span documents. Every row
    is returned with its original size ``n_bytes``, the maximal ``removed_spans``, their total size ``n_removed`` and
    the remaining ``kept_bytes``. ``text`` is replaced by those bytes, minus any character split by a removal.
    ``max_group`` limits how many distinct segments are sorted together and does not affect the result.

    A null text stays null and has no kept bytes; a text shorter than ``min_bytes`` is unchanged. Duplicate rows count
    as repeats of each other, and ids, null or not, are ignored. See ``swipewatch.llm`` for the handling of column name
    conflicts and empty input.
    """
    if not 4 <= min_bytes <= BLOCK_BYTES:
        raise ValueError(f"min_bytes must lie between 4 and {BLOCK_BYTES}")
    spans = materialize_and_clean_up(
        lambda: merge_ranges_into_spans(
            _find_repeated_ranges(docs, min_bytes, max_group)
        ),
        "byte-cuts",
    )
    docs_with_spans = with_spans(
        keyed(docs.drop(*_RESULT_COLUMNS), pack_row_struct()), spans
    )
    content = to_valid_utf8("row.text").cast("binary")
    kept_bytes = remove_spans(content, "spans", "binary")
    text = F.when(
        F.col("row.text").isNotNull(),
        F.arrow_udf(_decode_valid_utf8, "string")(kept_bytes),
    )
    return docs_with_spans.select(
        F.col("row").withField("text", text).alias("row"),
        kept_bytes.alias("kept_bytes"),
        F.col("spans").alias("removed_spans"),
        F.octet_length(content).cast("long").alias("n_bytes"),
        covered("spans").alias("n_removed"),
    ).select("row.*", *_RESULT_COLUMNS)


def _decode_valid_utf8(contents: pa.Array) -> pa.Array:
    return pa.array(
        (content.as_py().decode(errors="ignore") for content in contents), pa.string()
    )


def _find_repeated_ranges(docs: DataFrame, window: int, max_group: int) -> DataFrame:
    texts = keyed(docs).filter(F.octet_length("text") >= window)
    segments = _find_shared_segments(texts, window)
    band_widths = [width for width in _BAND_WIDTHS if width <= window - window // 4]
    return _find_segment_repeats(
        segments,
        DOCUMENT_KEY,
        _deduplicate_segments(segments, texts),
        window,
        max_group,
        band_widths,
    )


def _find_shared_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return the segments whose anchor hash ``key`` occurs more than once.

    ``offset`` is the segment's position in its text, and ``anchor`` is the anchor's position in the segment.
    """
    segment_schema = "key long, digest binary, offset int, anchor int, length int, copies long, tail int"
    segments = materialize(
        texts.mapInArrow(
            partial(_extract_segments, window),
            f"doc long, variant long, {segment_schema}",
        ),
        "segments",
    )
    anchor_counts = segments.groupBy("key").agg(F.sum("copies").alias("count"))
    shared_anchors = materialize(
        anchor_counts.filter(F.col("count") > 1), "shared-anchors"
    )
    shared_segments = salted_join(
        segments,
        shared_anchors.drop("count"),
        ["key"],
        [*DOCUMENT_KEY, "offset"],
        counts=shared_anchors,
    )
    return materialize(shared_segments, "shared-segments")


def _deduplicate_segments(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct segment with its ``count`` and its ``content``, read from the first text containing it."""
    grouped = segments.groupBy("digest", "key", "anchor", "length")
    distinct = grouped.agg(
        F.sum("copies").alias("count"),
        F.min(F.struct(*DOCUMENT_KEY, "offset")).alias("first"),
    )
    segment_list = F.collect_list(
        F.struct("digest", "key", "anchor", "count", "offset", "length")
    ).alias("wanted")
    segments_by_doc = (
        distinct.select("*", "first.*").groupBy(*DOCUMENT_KEY).agg(segment_list)
    )
    schema = "digest binary, key long, anchor int, count long, content binary"
    return join_document_results(texts, segments_by_doc).mapInArrow(
        _extract_segment_contents, schema
    )


def _find_segment_repeats(
    segments: DataFrame,
    parent_key: list[str],
    distinct: DataFrame,
    window: int,
    max_group: int,
    band_widths: list[int],
) -> DataFrame:
    """Return the byte range covered by each segment's repeated windows.

    ``start`` and ``end`` are relative to the document or parent segment identified by the ``parent_key`` columns.
    """
    distinct = materialize(distinct, "distinct-segments")
    within_limit, oversized = (
        _separate_oversized_groups(distinct, max_group)
        if band_widths
        else (distinct, None)
    )
    grouped = within_limit.repartition("key").sortWithinPartitions("key")
    repeats = materialize(
        grouped.mapInArrow(
            partial(_find_repeats_in_groups, window),
            "digest binary, start int, end int",
        ),
        "repeats",
    )
    if oversized is not None:
        bands = _split_into_bands(oversized, window, band_widths[0])
        distinct_bands = bands.groupBy("digest", "key", "anchor", "content").agg(
            F.sum("copies").alias("count")
        )
        repeats = repeats.union(
            _find_segment_repeats(
                bands, ["parent"], distinct_bands, window, max_group, band_widths[1:]
            )
        )
    repeats = repeats.groupBy("digest").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    occurrences = segments.select(*parent_key, "digest", "offset", "tail")
    ranges = salted_join(
        occurrences, repeats, ["digest"], [*parent_key, "offset"], counts=distinct
    )
    end = F.col("offset") + F.col("end") + F.col("tail")
    return ranges.select(
        *parent_key, (F.col("offset") + F.col("start")).alias("start"), end.alias("end")
    )


def _separate_oversized_groups(
    segments: DataFrame, max_group: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the segments in groups of at most ``max_group``, and those in larger groups (None if there are none)."""
    hot_keys = materialize(
        segments.groupBy("key").count().filter(F.col("count") > max_group),
        "crowded-anchors",
    )
    n_hot_keys = hot_keys.count()
    if not n_hot_keys:
        return segments, None
    flags = hot_keys.select("key", F.lit(True).alias("crowded"))
    if n_hot_keys <= MAX_BROADCAST_ROWS:
        flagged = segments.join(F.broadcast(flags), "key", "left")
    else:
        flagged = materialize(
            salted_join(segments, flags, ["key"], ["digest"], "left", hot_keys),
            "marked-segments",
        )
    return flagged.filter(F.col("crowded").isNull()), flagged.filter("crowded")


def _split_into_bands(segments: DataFrame, window: int, width: int) -> DataFrame:
    """Split segments into bands of ``width`` windows, counting backwards from the anchor.

    The new key hashes the substring shared by all windows of a band, so equal windows still land in the same group.
    """
    max_anchor_offset = F.col("anchor")
    min_anchor_offset = max_anchor_offset - (F.octet_length("content") - window)
    bands = segments.withColumn(
        "band",
        F.explode(
            F.sequence(
                min_anchor_offset - min_anchor_offset % width,
                max_anchor_offset,
                F.lit(width),
            )
        ),
    )
    band = F.col("band")
    anchor = F.least(band + width - 1, max_anchor_offset)
    length = window + anchor - F.greatest(band, min_anchor_offset)
    content = F.substring("content", max_anchor_offset - anchor + 1, length)
    return bands.select(
        F.col("digest").alias("parent"),
        F.unhex(F.sha2(content, 256)).substr(1, _DIGEST_BYTES).alias("digest"),
        F.xxhash64(
            band,
            F.substring("content", max_anchor_offset - band + 1, window - width + 1),
        ).alias("key"),
        (max_anchor_offset - anchor).alias("offset"),
        anchor.alias("anchor"),
        F.least("count", F.lit(2)).alias("copies"),
        F.lit(0).alias("tail"),
        content.alias("content"),
    )


def _extract_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the segments of all texts.

    Consecutive equal segments, as in periodic text, are run-length encoded as one row: ``copies`` is the run length
    and ``tail`` is the number of bytes the run extends past its first segment.
    """
    scanner = _AnchorScanner(window)
    for rows in (batch[block] for batch in batches for block in blocks(batch["text"])):
        data = b"".join(to_utf8_bytes(rows["text"]))
        text_offsets = sizes_to_offsets(pc.binary_length(rows["text"]).to_numpy())
        change_points, anchors, keys = scanner.scan(data)
        # Also split segments at text boundaries, and drop windows that extend into the next text.
        boundaries = np.unique(
            np.concatenate([change_points, text_offsets, text_offsets[1:] - window + 1])
        )
        text_idx = np.searchsorted(text_offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] + window <= text_offsets[text_idx + 1]
        text_idx, starts, ends = (
            text_idx[in_bounds],
            boundaries[:-1][in_bounds],
            boundaries[1:][in_bounds] + window - 1,
        )
        anchor_idx = np.searchsorted(change_points, starts, "right") - 1
        ranges = zip(starts.tolist(), ends.tolist())
        digests = np.array(
            [
                blake2b(data[start:end], digest_size=_DIGEST_BYTES).digest()
                for start, end in ranges
            ],
            object,
        )
        run_boundaries = find_run_boundaries(text_idx, digests)
        first, last = run_boundaries[:-1], run_boundaries[1:] - 1
        yield pa.record_batch(
            {
                **{name: rows[name].take(text_idx[first]) for name in DOCUMENT_KEY},
                "key": keys[anchor_idx[first]].view(np.int64),
                "digest": pa.array(digests[first], pa.binary()),
                "offset": (starts - text_offsets[text_idx])[first].astype(np.int32),
                "anchor": (anchors[anchor_idx] - starts)[first].astype(np.int32),
                "length": (ends - starts)[first].astype(np.int32),
                "copies": np.diff(run_boundaries),
                "tail": (ends[last] - ends[first]).astype(np.int32),
            }
        )


class _AnchorScanner:
    """Finds each window's anchor using a rolling hash and a sliding-window minimum. Ties go to the leftmost position."""

    def __init__(self, window: int):
        self._window = window
        self._anchor_bytes = window // 4
        max_chunk_bytes = _SCAN_WINDOWS + window
        self._powers = np.cumprod(
            np.full(max_chunk_bytes, _ROLLING_HASH_BASE, np.uint64)
        )
        self._inverses = np.cumprod(
            np.full(max_chunk_bytes, pow(_ROLLING_HASH_BASE, -1, 2**64), np.uint64)
        )
        self._positions = np.arange(max_chunk_bytes, dtype=np.uint64)

    def scan(self, data: bytes) -> list[np.ndarray]:
        """Return the window offsets at which the anchor changes, with the position and hash of each new anchor."""
        content = np.frombuffer(data, np.uint8)
        chunk_results = (
            self._scan(content, offset)
            for offset in range(0, len(data) - self._window + 1, _SCAN_WINDOWS)
        )
        change_points, anchors, keys = map(np.concatenate, zip(*chunk_results))
        run_starts = find_run_boundaries(anchors)[:-1]
        return [change_points[run_starts], anchors[run_starts], keys[run_starts]]

    def _scan(
        self, content: np.ndarray, offset: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        chunk = content[offset : offset + _SCAN_WINDOWS + self._window - 1]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * self._powers[: len(chunk)], out=prefix_sums[1:])
        sums = prefix_sums[self._anchor_bytes :] - prefix_sums[: -self._anchor_bytes]
        hashes = splitmix64(sums * self._inverses[: len(sums)])
        minima = (hashes & ~_POSITION_MASK) | self._positions[: len(hashes)]
        width = 1
        target_width = self._window - self._anchor_bytes + 1
        while width < target_width:
            step = min(width, target_width - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        change_points = find_run_boundaries(minima)[:-1]
        anchors = (minima[change_points] & _POSITION_MASK).astype(np.int64)
        return change_points + offset, anchors + offset, hashes[anchors]


def _extract_segment_contents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Slice the segments listed in the ``wanted`` column out of their texts."""
    for rows in (batch[block] for batch in batches for block in blocks(batch["text"])):
        texts = to_utf8_bytes(rows["text"])
        text_idx, _ = expand_runs(rows["wanted"].value_lengths().to_numpy())
        segments = pa.RecordBatch.from_struct_array(rows["wanted"].flatten())
        locations = zip(
            text_idx.tolist(),
            segments["offset"].to_numpy().tolist(),
            segments["length"].to_numpy().tolist(),
        )
        contents = pa.array(
            [texts[i][offset : offset + length] for i, offset, length in locations],
            pa.binary(),
        )
        yield segments.drop_columns(["offset", "length"]).append_column(
            "content", contents
        )


def _find_repeats_in_groups(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find the range covered by each segment's repeated windows. It is contiguous because they all contain the anchor."""
    for rows in rebatch_by_group(batches, "key"):
        row_idx, _ = expand_runs(np.minimum(rows["count"].to_numpy(), 2))
        contents = rows["content"].take(row_idx)
        data = b"".join(to_utf8_bytes(contents))
        offsets = sizes_to_offsets(pc.binary_length(contents).to_numpy())
        segment_starts = offsets[:-1]
        segment_ends = offsets[1:]
        anchors = segment_starts + rows["anchor"].to_numpy()[row_idx]

        # Read backwards from their anchors, a group's segments diverge exactly where a match can start.
        group_sizes = np.diff(find_run_boundaries(rows["key"].to_numpy()[row_idx]))
        reverse_sorted = sort_suffixes(
            data[::-1], len(data) - anchors, len(data) - segment_starts, group_sizes
        )
        node_starts, node_sizes, node_depths = _find_trie_internal_nodes(
            reverse_sorted.common, group_sizes
        )
        node_idx, rank_in_node = expand_runs(node_sizes)
        segment_idx = reverse_sorted.order[node_starts[node_idx] + rank_in_node]
        suffix_starts = anchors[segment_idx] - node_depths[node_idx]

        in_bounds = suffix_starts + window <= segment_ends[segment_idx]
        segment_idx = segment_idx[in_bounds]
        suffix_starts = suffix_starts[in_bounds]
        forward_sorted = sort_suffixes(
            data,
            suffix_starts,
            segment_ends[segment_idx],
            np.diff(find_run_boundaries(node_idx[in_bounds])),
        )
        match_lengths = np.maximum(
            forward_sorted.common, np.roll(forward_sorted.common, -1)
        )
        suffix_idx = forward_sorted.order[match_lengths >= window]
        match_lengths = match_lengths[match_lengths >= window]

        start = np.full(rows.num_rows, 2 * window)
        end = np.zeros(rows.num_rows, np.int64)
        match_offsets = (suffix_starts - segment_starts[segment_idx])[suffix_idx]
        np.minimum.at(start, row_idx[segment_idx[suffix_idx]], match_offsets)
        np.maximum.at(
            end, row_idx[segment_idx[suffix_idx]], match_offsets + match_lengths
        )
        repeats = {
            "digest": rows["digest"],
            "start": start.astype(np.int32),
            "end": end.astype(np.int32),
        }
        yield pa.record_batch(repeats).filter(pa.array(end > 0))


def _find_trie_internal_nodes(lcp: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Return the internal nodes of each group's trie as three arrays: first leaf in sort order, leaf count and depth."""
    nodes, depths = [], lcp.tolist()
    has_multiple = group_sizes > 1
    for start, size in zip(
        sizes_to_offsets(group_sizes)[:-1][has_multiple].tolist(),
        group_sizes[has_multiple].tolist(),
    ):
        stack = []
        for i, depth in enumerate([*depths[start + 1 : start + size], -1], start + 1):
            first_leaf = i - 1
            while stack and stack[-1][1] > depth:
                first_leaf, node_depth = stack.pop()
                nodes.append((first_leaf, i - first_leaf, node_depth))
            if not stack or stack[-1][1] < depth:
                stack.append((first_leaf, depth))
    return np.array(nodes, np.int64).reshape(-1, 3).T
