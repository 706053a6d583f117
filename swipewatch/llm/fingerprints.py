"""FracMinHash (scaled MinHash) sketches of texts.

A sketch contains every shingle hash in the lowest ``1 / scale`` of the hash range. Unlike a fixed-length signature, it
grows with the text, so the containment of a short text in a much longer one is still estimated without bias. The
sketch of a union is the union of the sketches, and a coarser sketch is a subset of a finer one.

Sketching and comparison are column expressions and require no shuffle. Merged sketches are unbounded in size, so they
are stored as one row per hash.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.arrays import blocks, build_list_array, find_run_boundaries
from swipewatch.llm.documents import to_valid_utf8
from swipewatch.llm.skew import salted_join
from swipewatch.llm.words import SHINGLE_WORDS, TokenizedTexts

SCALE = 8

_HASH_RANGE = 2**63


def sketch(
    text: Column | str = "text", scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's sketch as a sorted array of distinct shingle hashes.

    A text with fewer than ``shingle_words`` words forms a single shingle. If no hash is below the threshold, the
    minimum hash is retained so that short texts do not all get the same sketch. Only null texts and texts without
    words have an empty sketch.
    """
    threshold = _max_retained_hash(scale)

    def sketch_block(texts: pa.Array) -> pa.Array:
        text_idx, hashes = TokenizedTexts(texts).shingles(shingle_words)
        hashes = (hashes >> np.uint64(1)).view(np.int64)
        min_hashes = np.full(len(texts), _HASH_RANGE - 1)
        np.minimum.at(min_hashes, text_idx, hashes)
        retained_idx = np.flatnonzero(
            hashes <= np.maximum(min_hashes, threshold)[text_idx]
        )
        retained_idx = retained_idx[
            np.lexsort((hashes[retained_idx], text_idx[retained_idx]))
        ]
        distinct_idx = retained_idx[
            find_run_boundaries(text_idx[retained_idx], hashes[retained_idx])[:-1]
        ]
        return build_list_array(
            np.bincount(text_idx[distinct_idx], minlength=len(texts)),
            hashes[distinct_idx],
        )

    def sketch_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([sketch_block(texts[block]) for block in blocks(texts)])

    return F.arrow_udf(sketch_batch, "array<long>")(to_valid_utf8(text))


def with_fingerprints(
    docs_df: DataFrame, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a ``sketch`` column and its string serialisation, ``fingerprint``.

    Both are empty for null or empty text. Ids are ignored, and duplicate rows get identical results. See
    ``swipewatch.llm`` for how column name collisions and empty input are handled.
    """
    sketched_df = docs_df.drop("sketch", "fingerprint").withColumn(
        "sketch", sketch("text", scale, shingle_words)
    )
    return sketched_df.withColumn("fingerprint", serialize_sketch("sketch"))


def serialize_sketch(hashes: Column | str) -> Column:
    """Serialise a sketch as a comma-separated string of hashes."""
    return F.array_join(F.transform(hashes, lambda value: value.cast("string")), ",")


def deserialize_sketch(fingerprint: Column | str) -> Column:
    return F.array_remove(F.split(fingerprint, ","), "").cast("array<long>")


def downsample_sketch(hashes: Column | str, scale: int) -> Column:
    """Downsample a sketch to a larger ``scale``, equivalent to sketching the text at that scale."""
    return F.filter(
        hashes, lambda value, idx: (value <= _max_retained_hash(scale)) | (idx == 0)
    )


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate, from their sketches, the fraction of the ``query`` text's shingles found in the ``reference`` text.

    An empty query sketch is no evidence of containment and returns 0. If both are empty, they are equal and it is 1.
    """
    fraction = F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))
    return F.coalesce(fraction, (F.size(reference) == 0).cast("double"))


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Return 1 if both sketches are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    return F.coalesce(
        F.try_divide(
            intersection_size, F.size(left) + F.size(right) - intersection_size
        ),
        F.lit(1.0),
    )


def merge_sketches(sketched_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Union each group's sketches into distinct rows of ``group_cols`` and ``hash``. Nulls form their own group."""
    return sketched_df.select(*group_cols, F.explode("sketch").alias("hash")).distinct()


def estimate_containment(sketched_df: DataFrame, merged_df: DataFrame) -> DataFrame:
    """Estimate the ``containment`` of each ``doc_id``'s texts in a merged sketch, or 0 if they have no hashes."""
    hashes_df = sketched_df.select("doc_id", F.explode_outer("sketch").alias("hash"))
    reference_df = merged_df.select("hash", F.lit(1).alias("found")).distinct()
    joined_df = salted_join(
        hashes_df.fillna({"hash": -1}), reference_df, ["hash"], ["doc_id"], "left"
    )
    return joined_df.groupBy("doc_id").agg(
        (F.count("found") / F.count("*")).alias("containment")
    )


def _max_retained_hash(scale: int) -> int:
    if scale < 1:
        raise ValueError("The scale must be at least 1")
    return _HASH_RANGE // scale - 1
