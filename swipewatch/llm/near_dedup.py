"""Cluster near-duplicate documents using BagMinHash, LSH banding and exact weighted Jaccard verification.

Identical texts are first collapsed into one node. Nodes whose signatures match in a band share a bucket, and buckets
with the same minimum member (the ``hub``) form a candidate group. Candidate pairs are never materialized: each task
receives a tile of a few hundred texts, computes all pairwise overlaps with a matrix product, and emits only the edges
needed to connect the similar ones.

Almost all candidate groups fit in one tile. An oversized group is first linked block by block, which merges large sets
of near duplicates in linear time. After that, edges can only be missing between different components. Texts with too
many shingles exclusive to their own component cannot have such an edge and are pruned, which eliminates groups that
only share boilerplate. The remaining texts outside the largest component are compared with the whole group, tile by
tile, so no candidate is ever dropped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.llm.arrays import (
    blocks,
    build_list_array,
    sizes_to_offsets,
    find_run_boundaries,
    splitmix64,
    rebatch_by_group,
)
from swipewatch.llm.bag_minhash import Bags, signatures
from swipewatch.llm.documents import (
    DOCUMENT_KEY,
    join_document_results,
    keyed,
    pack_row_struct,
)
from swipewatch.llm.skew import ROWS_PER_SALT, salted_join
from swipewatch.llm.staging import materialize_and_clean_up, materialize
from swipewatch.llm.words import SHINGLE_WORDS
from swipewatch.operators.components import connected_components

# Minimum shingle count per text when sizing blocks, which also bounds the number of texts per block.
_MIN_TEXT_WEIGHT = 1000
# One in this many members of an oversized group is also assigned to a second block, to connect the blocks.
_OUTSIDER_BLOCK_DIVISOR = 8
_MATRIX_COLUMNS = 4096
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Configuration for near-duplicate detection.

    Two texts are linked if the weighted Jaccard similarity of their shingle multisets is at least ``threshold``. With
    the default bands, the false negative rate is 1 in 20,000 at similarity 0.8 and 1 in 5 billion at 0.9.
    ``block_shingles`` is the block size, in shingles, used to verify large candidate groups.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    bands: int = 25
    band_slots: int = 5
    block_shingles: int = 250_000

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_slots, self.block_shingles)
            < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and all sizes must be positive"
            )


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and a ``kept`` flag for each input row.

    A class is a connected component of the similarity graph, identified by the ID of its first document, which is the
    one kept. Identical texts, including null and empty ones, always share a class. A text shorter than one shingle is
    treated as a single shingle. Duplicate rows each count toward the class size and get the same result. See
    ``swipewatch.llm`` for null IDs, tie-breaking and empty inputs.
    """
    classes = materialize_and_clean_up(
        lambda: _assign_duplicate_classes(docs, config), "near-duplicate-classes"
    )
    return classes.select("doc_id", "class_id", "class_size", "kept")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unchanged row per class of ``near_duplicate_classes``, even if that row has exact duplicates."""
    kept_keys = materialize_and_clean_up(
        lambda: _assign_duplicate_classes(docs, config)
        .filter("kept")
        .select(*DOCUMENT_KEY),
        "kept-documents",
    )
    dedup_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    unique_rows = (
        keyed(docs, pack_row_struct())
        .withColumn("copy", F.row_number().over(dedup_window))
        .filter(F.col("copy") == 1)
    )
    return join_document_results(unique_rows, kept_keys, "left_semi").select("row.*")


def _assign_duplicate_classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    rows = keyed(docs, F.col("doc_id").cast("long")).withColumn(
        "node", F.sha2("text", 256).substr(1, 32)
    )
    schema = "doc long, variant long, doc_id long, node string, weight long, buckets array<long>"
    doc_buckets = materialize(
        rows.mapInArrow(partial(_compute_lsh_buckets, config), schema), "signatures"
    )
    by_text = doc_buckets.groupBy("node", "variant", "weight", "buckets")
    nodes = by_text.agg(F.min("doc").alias("doc"))
    components = _find_duplicate_components(
        keyed(docs), materialize(nodes, "distinct-texts"), config
    )

    doc_components = salted_join(
        doc_buckets.select(*DOCUMENT_KEY, "doc_id", "node"),
        components,
        ["node"],
        DOCUMENT_KEY,
        "left",
    )
    members = materialize(
        doc_components.select(
            *DOCUMENT_KEY, "doc_id", F.coalesce("component", "node").alias("component")
        ),
        "members",
    )
    member_key = F.struct(*DOCUMENT_KEY, "doc_id")
    classes = members.groupBy("component").agg(
        F.count("*").alias("count"), F.min(member_key).alias("first")
    )
    classes = materialize(classes.filter(F.col("count") > 1), "classes")
    representative = F.coalesce("first", member_key)
    return salted_join(
        members, classes, ["component"], DOCUMENT_KEY, "left", classes
    ).select(
        *DOCUMENT_KEY,
        "doc_id",
        representative["doc_id"].alias("class_id"),
        F.coalesce("count", F.lit(1)).alias("class_size"),
        (representative == member_key).alias("kept"),
    )


def _find_duplicate_components(
    documents: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of each linked ``node``. Until verification, texts are keyed by the 64-bit hash ``variant``."""
    bucket_entries = nodes.select(
        "variant", "weight", F.explode("buckets").alias("bucket")
    )
    buckets = bucket_entries.groupBy("bucket").agg(
        F.count("*").alias("count"), F.min("variant").alias("hub")
    )
    shared_buckets = materialize(buckets.filter(F.col("count") > 1), "shared-buckets")
    bucket_members = salted_join(
        bucket_entries, shared_buckets, ["bucket"], ["variant"], counts=shared_buckets
    )
    group_members = materialize(
        bucket_members.select("hub", "variant", "weight").distinct(), "neighbours"
    )
    group_sizes = group_members.groupBy("hub").agg(
        F.count("*").alias("count"), _block_count_expr(config).alias("blocks")
    )
    group_members = materialize(
        salted_join(
            group_members, group_sizes, ["hub"], ["variant"], counts=group_sizes
        ),
        "neighbourhoods",
    )

    # Attach tile assignments in the join that fetches the texts, to avoid shuffling the texts again.
    candidates = nodes.drop("buckets").join(
        _assign_initial_tiles(group_members), "variant"
    )
    texts = materialize(
        join_document_results(documents, candidates)
        .dropDuplicates([*DOCUMENT_KEY, "node"])
        .drop("doc"),
        "candidate-texts",
    )
    components = materialize(
        connected_components(_find_verified_links(texts, config)), "components"
    )

    oversized_groups = group_members.filter(F.col("blocks") > 1).select(
        "hub", "variant"
    )
    if oversized_groups.isEmpty():
        return components
    oversized_group_texts = texts.filter("in_crowd").drop("tiles", "in_crowd")
    # Force a sort-merge join: near duplicates compress so well that file sizes are misleading, so never broadcast them.
    tiled_texts = oversized_group_texts.join(
        _assign_outsider_tiles(
            oversized_groups, oversized_group_texts, components, config
        ).hint("merge"),
        "variant",
    )
    return _merge_components(components, _find_verified_links(tiled_texts, config))


def _assign_initial_tiles(group_members: DataFrame) -> DataFrame:
    """Assign each text its ``tiles`` (at most two per band) and set ``in_crowd`` if it is in any oversized group."""
    primary_hash, alternate_hash, sample_hash = (
        F.xxhash64("hub", "variant", F.lit(seed)) for seed in range(3)
    )
    secondary_hash = F.when(
        F.pmod(sample_hash, F.lit(_OUTSIDER_BLOCK_DIVISOR)) == 0, alternate_hash
    ).otherwise(primary_hash)
    tiles = F.array(
        *(
            F.xxhash64("hub", F.pmod(block_hash, "blocks"))
            for block_hash in (primary_hash, secondary_hash)
        )
    )
    return group_members.groupBy("variant").agg(
        F.array_distinct(F.flatten(F.collect_list(tiles))).alias("tiles"),
        (F.max("blocks") > 1).alias("in_crowd"),
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Update the connected components with additional edges."""
    if edges.isEmpty():
        return components
    return connected_components(
        edges.unionByName(components.withColumnRenamed("component", "other"))
    )


def _block_count_expr(
    config: SimilarityConfig, condition: Column | None = None
) -> Column:
    """Return an aggregate for the number of blocks a group's texts need, optionally filtered by ``condition``."""
    weight = F.greatest("weight", F.lit(_MIN_TEXT_WEIGHT))
    return F.ceil(
        F.sum(weight if condition is None else weight * condition.cast("int"))
        / config.block_shingles
    )


def _assign_outsider_tiles(
    oversized_groups: DataFrame,
    texts: DataFrame,
    components: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Assign ``tiles`` that pair each member of an oversized group with all members outside its largest component."""
    labeled_texts = texts.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    members = materialize(
        oversized_groups.join(
            _filter_link_candidates(labeled_texts, config), "variant"
        ),
        "linkable-members",
    )

    component_sizes = members.groupBy("hub", "component").count()
    largest_component = F.max(F.struct("count", "component"))["component"]
    main_components = component_sizes.groupBy("hub").agg(
        F.sum("count").alias("count"), largest_component.alias("main")
    )
    # Merge groups that have the same largest component, since they mostly contain the same texts.
    merged_members = (
        salted_join(
            members, main_components, ["hub"], ["variant"], counts=main_components
        )
        .drop("hub", "count")
        .distinct()
    )
    members = materialize(
        merged_members.withColumn("outside", F.col("component") != F.col("main")),
        "crowd-members",
    )

    is_outside = F.col("outside")
    group_sizes = members.groupBy("main").agg(
        F.count("*").alias("count"),
        _block_count_expr(config, is_outside).alias("outer"),
        _block_count_expr(config, ~is_outside).alias("inner"),
    )
    members_with_sizes = salted_join(
        members,
        group_sizes.filter(F.col("outer") > 0),
        ["main"],
        ["variant"],
        counts=group_sizes,
    )
    block = F.when(is_outside, F.pmod("variant", "outer")).otherwise(
        F.col("outer") + F.pmod("variant", "inner")
    )
    paired_blocks = F.sequence(
        F.lit(0), F.col("outer") + F.when(is_outside, F.col("inner")).otherwise(0) - 1
    )
    tiles = F.transform(
        paired_blocks,
        lambda other: F.xxhash64(
            "main", F.least(block, other), F.greatest(block, other)
        ),
    )
    return members_with_sizes.select("variant", tiles.alias("tiles"))


def _filter_link_candidates(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Keep only texts that share enough tokens with other components to possibly reach the similarity threshold."""
    schema = "token long, lowest long, highest long, holders array<long>"
    labeled_texts = texts.select(
        "variant", F.xxhash64("component").alias("class"), "text"
    )
    tokens = materialize(
        labeled_texts.mapInArrow(partial(_summarize_token_ownership, config), schema),
        "token-holders",
    )
    is_single_class = F.col("lowest") == F.col("highest")
    count = F.col("count")
    token_stats = tokens.groupBy("token").agg(
        F.count_if(is_single_class).alias("count"),
        (F.min("lowest") != F.max("highest")).alias("mixed"),
    )
    # Flag tokens that look exclusive to one class within a block but are not globally, and hot keys that need salting.
    flagged_tokens = materialize(
        token_stats.filter((F.col("mixed") & (count > 0)) | (count > ROWS_PER_SALT)),
        "notable-tokens",
    )
    cross_class_tokens = flagged_tokens.filter("mixed").select("token")
    exclusive_tokens = salted_join(
        tokens.filter(is_single_class),
        cross_class_tokens,
        ["token"],
        ["holders"],
        "left_anti",
        flagged_tokens,
    )
    exclusive_counts = (
        exclusive_tokens.select(F.explode("holders").alias("variant"))
        .groupBy("variant")
        .count()
    )
    text_stats = texts.select("variant", "weight", "component").join(
        exclusive_counts, "variant", "left"
    )
    shared_weight = F.col("weight") - F.coalesce("count", F.lit(0))
    return text_stats.filter(
        shared_weight >= config.threshold * F.col("weight") - _FLOAT_TOLERANCE
    ).drop("count")


def _find_verified_links(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the edges needed to connect the similar texts within each of their ``tiles``."""
    tile_members = texts.select(F.explode("tiles").alias("tile"), "node", "text")
    sorted_members = tile_members.repartition("tile").sortWithinPartitions(
        "tile", "node"
    )
    return materialize(
        sorted_members.mapInArrow(
            partial(_link_tiles, config), "node string, other string"
        ),
        "links",
    )


def _compute_lsh_buckets(
    config: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its shingle count (``weight``) and one LSH bucket per band."""
    for rows in (batch[block] for batch in batches for block in blocks(batch["text"])):
        bags = Bags.of(rows["text"], config.shingle_words)
        is_nonempty = bags.weights > 0
        minhashes = signatures(bags, config.bands * config.band_slots)[is_nonempty]
        buckets = splitmix64(np.arange(config.bands, dtype=np.uint64))
        for slot_hashes in np.split(minhashes, config.band_slots, axis=1):
            buckets = splitmix64(buckets ^ slot_hashes)
        weighted_rows = rows.drop_columns("text").append_column(
            "weight", pa.array(bags.weights)
        )
        yield weighted_rows.append_column(
            "buckets",
            build_list_array(
                is_nonempty * config.bands, buckets.view(np.int64).reshape(-1)
            ),
        )


def _summarize_token_ownership(
    config: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per token and block: the min and max class containing it and, if equal, the texts containing it."""
    for rows in (batch[block] for batch in batches for block in blocks(batch["text"])):
        text_indices, tokens = Bags.of(rows["text"], config.shingle_words).tokens()
        order = np.argsort(tokens)
        text_indices = text_indices[order]
        tokens = tokens[order]
        run_bounds = find_run_boundaries(tokens)
        classes = rows["class"].to_numpy()[text_indices]
        min_class = np.minimum.reduceat(classes, run_bounds[:-1])
        max_class = np.maximum.reduceat(classes, run_bounds[:-1])
        postings = rows["variant"].take(
            text_indices[np.repeat(min_class == max_class, np.diff(run_bounds))]
        )
        columns = {
            "token": tokens[run_bounds[:-1]],
            "lowest": min_class,
            "highest": max_class,
        }
        yield pa.record_batch(
            {
                **columns,
                "holders": build_list_array(
                    np.diff(run_bounds) * (min_class == max_class), postings
                ),
            }
        )


def _link_tiles(
    config: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each non-root text to the first text of its connected component within the tile."""
    for rows in rebatch_by_group(batches, "tile"):
        bags = Bags.of(rows["text"], config.shingle_words)
        text_indices, tokens = bags.tokens()
        token_offsets = sizes_to_offsets(bags.weights)
        roots = np.arange(rows.num_rows)
        for begin, end in pairwise(
            find_run_boundaries(rows["tile"].to_numpy()).tolist()
        ):
            token_slice = slice(token_offsets[begin], token_offsets[end])
            weights = bags.weights[begin:end]
            overlaps = _count_shared_tokens(
                text_indices[token_slice] - begin, tokens[token_slice], end - begin
            )
            unions = weights[:, None] + weights - overlaps
            roots[begin:end] = begin + _find_component_roots(
                overlaps >= config.threshold * unions - _FLOAT_TOLERANCE
            )
        edges = pa.record_batch(
            {"node": rows["node"], "other": rows["node"].take(roots)}
        )
        yield edges.filter(pa.array(roots != np.arange(rows.num_rows)))


def _count_shared_tokens(
    text_indices: np.ndarray, tokens: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return a matrix of shared token counts for each pair of texts. Only the off-diagonal entries are exact."""
    order = np.argsort(tokens)
    doc_freqs = np.diff(find_run_boundaries(tokens[order]))
    row_indices = text_indices[order][np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    col_indices = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    col_offsets = sizes_to_offsets(doc_freqs)
    overlaps = np.zeros((n_texts, n_texts))
    for start in range(0, len(doc_freqs), _MATRIX_COLUMNS):
        stop = min(start + _MATRIX_COLUMNS, len(doc_freqs))
        entries = slice(col_offsets[start], col_offsets[stop])
        incidence = np.zeros((n_texts, stop - start), np.float32)
        incidence[row_indices[entries], col_indices[entries] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.minimum(
            roots, np.where(adjacency, roots, len(roots)).min(axis=1)
        )
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]
