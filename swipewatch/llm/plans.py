"""Entry points of the form ``(spark, data_dir)`` that run the corpus operators on ``documents`` with default settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.llm.documents import read_documents
from swipewatch.llm.mixing import MixConfig, plan_mix, round_robin_weights
from swipewatch.llm.near_dedup import near_duplicate_classes
from swipewatch.llm.packing import plan_packing
from swipewatch.llm.quality import assess_quality
from swipewatch.llm.sentence_dedup import remove_repeated_sentences
from swipewatch.llm.sharding import assign_shards
from swipewatch.llm.suffix_dedup import remove_repeated_bytes

TIERED_MIX = MixConfig(round_robin_weights(5, 2, 1))


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen sentence spans removed."""
    return remove_repeated_sentences(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def divergence_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, distances from its reference language, and ``kept`` flag."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored_docs = assess_quality(read_documents(spark, data_dir))
    return scored_docs.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "reference_lang",
        "char_distance",
        "word_distance"
    )


def entropy_balanced_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights 5, 2 and 1 assigned round-robin."""
    plan = plan_mix(read_documents(spark, data_dir), TIERED_MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def bag_minhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and whether it is kept as the class representative."""
    return near_duplicate_classes(read_documents(spark, data_dir))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document lies in repeated 400-byte substrings, with a hash of the remaining bytes."""
    return remove_repeated_bytes(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def extendible_hash_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a shard of at most 64 MiB."""
    return assign_shards(read_documents(spark, data_dir))


def conflict_free_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece when packed into 2,048-word sequences."""
    return plan_packing(read_documents(spark, data_dir))
