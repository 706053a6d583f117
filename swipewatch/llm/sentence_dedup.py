"""Passage deduplication using sliding windows (spans) of sentences.

Each span is hashed and joined to the first occurrence of its hash in the corpus, and the sentences of all other
occurrences are removed. The texts are shuffled only once, to join them with the ranges to remove.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.arrays import blocks, sizes_to_offsets
from swipewatch.llm.cutting import (
    covered,
    merge_ranges_into_spans,
    with_spans,
    remove_spans,
)
from swipewatch.llm.documents import DOCUMENT_KEY, to_valid_utf8, keyed, pack_row_struct
from swipewatch.llm.skew import salted_join
from swipewatch.llm.staging import materialize_and_clean_up, materialize

# A sentence ends at a line break, at terminal punctuation followed by whitespace, or at full-width terminal
# punctuation. It includes any closing quotes or brackets and trailing whitespace.
_CLOSING_PUNCTUATION = r"""["'”’»」)\]]*"""
_SENTENCE_PATTERN = re.compile(
    rf"(?=[\s\S])\s*(?:[^.!?。！？\n]+|[.!?](?!{_CLOSING_PUNCTUATION}\s))*+(?:[.!?。！？]+{_CLOSING_PUNCTUATION})?\s*",
    re.ASCII,
)
_HASH_COLUMNS = ["high", "low"]
_SPAN_SCHEMA = "high long, low long, doc long, variant long, start int, end int"


@dataclass(frozen=True)
class SpanRule:
    """Thresholds that determine which runs of consecutive sentences count as spans.

    A run of ``sentences`` sentences is a span if it has at least ``min_words`` words; raise that to exclude short runs.
    A run of ``enough_words`` words is a span regardless of sentence count, so unpunctuated passages are also detected.
    """

    sentences: int = 3
    min_words: int = 1
    enough_words: int = 40

    def __post_init__(self):
        if min(self.sentences, self.min_words, self.enough_words) < 1:
            raise ValueError("A span needs at least one sentence and one word")

    def shortest_from(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the length, in sentences, of the shortest span starting at each sentence."""
        word_offsets = sizes_to_offsets(word_counts)
        sentence_idx = np.arange(len(word_counts))
        length_for_min_words = (
            np.searchsorted(word_offsets, word_offsets[:-1] + self.min_words)
            - sentence_idx
        )
        length_for_enough_words = (
            np.searchsorted(word_offsets, word_offsets[:-1] + self.enough_words)
            - sentence_idx
        )
        return np.minimum(
            np.maximum(length_for_min_words, self.sentences), length_for_enough_words
        )


def sentences(text: str) -> list[str]:
    """Split a text into sentences. Concatenating them reproduces the original text."""
    return _SENTENCE_PATTERN.findall(text)


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove the sentences of every span that duplicates an earlier span in the same or another document.

    Spans are compared by a 128-bit hash of their whitespace-normalized words. Every row is returned with its remaining
    ``text``, the ``removed_spans`` as code point ranges in the original text, and their length ``n_removed_chars``.

    Null texts stay null, and texts with no spans are unchanged. Rows with the same id and text are treated as a single
    document: they are not deduplicated against each other and get the same result. See ``swipewatch.llm`` for how null
    ids, ties, column name conflicts and empty tables are handled.
    """
    spans_to_remove = materialize_and_clean_up(
        lambda: merge_ranges_into_spans(_find_duplicate_spans(docs, rule)),
        "sentence-cuts",
    )
    joined_df = with_spans(
        keyed(docs.drop("removed_spans", "n_removed_chars"), pack_row_struct()),
        spans_to_remove,
    )
    deduplicated_text = F.when(
        F.col("row.text").isNotNull(),
        remove_spans(to_valid_utf8("row.text"), "spans", "string"),
    )
    return joined_df.withColumn(
        "row", F.col("row").withField("text", deduplicated_text)
    ).select(
        "row.*",
        F.col("spans").alias("removed_spans"),
        covered("spans").alias("n_removed_chars"),
    )


def _find_duplicate_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    spans = materialize(
        keyed(docs).mapInArrow(partial(_hash_spans, rule), _SPAN_SCHEMA),
        "sentence-spans",
    )
    position = F.struct(*DOCUMENT_KEY, "start")
    occurrences = spans.groupBy(*_HASH_COLUMNS).agg(
        F.count("*").alias("count"), F.min(position).alias("first")
    )
    duplicate_hashes = materialize(
        occurrences.filter(F.col("count") > 1), "repeated-spans"
    )
    duplicate_spans = salted_join(
        spans,
        duplicate_hashes,
        _HASH_COLUMNS,
        [*DOCUMENT_KEY, "start"],
        counts=duplicate_hashes,
    ).filter(position != F.col("first"))
    return duplicate_spans.select(*DOCUMENT_KEY, "start", "end")


def _hash_spans(
    rule: SpanRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (batch[block] for batch in batches for block in blocks(batch["text"])):
        sentences_per_text = [sentences(text) for text in chunk["text"].to_pylist()]
        all_sentences = [
            sentence
            for text_sentences in sentences_per_text
            for sentence in text_sentences
        ]
        sentence_counts = np.array(
            [len(text_sentences) for text_sentences in sentences_per_text]
        )
        text_idx = np.repeat(np.arange(len(sentence_counts)), sentence_counts)
        normalized = [
            b" ".join(sentence.encode().split()) for sentence in all_sentences
        ]
        word_counts = np.array(
            [sentence.count(b" ") + bool(sentence) for sentence in normalized], np.int64
        )
        starts, ends = _find_covering_spans(rule, word_counts, text_idx)

        buffer = b"\n".join(normalized) + b"\n"
        byte_offsets = sizes_to_offsets(np.fromiter(map(len, normalized), np.int64) + 1)
        span_bytes = (
            buffer[start:end]
            for start, end in zip(
                byte_offsets[starts].tolist(), byte_offsets[ends].tolist()
            )
        )
        hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, span_bytes)), "<i8")
        char_offsets = sizes_to_offsets(np.fromiter(map(len, all_sentences), np.int64))
        text_offsets = char_offsets[sizes_to_offsets(sentence_counts)[text_idx[starts]]]
        yield pa.record_batch(
            {
                "high": hashes[0::2],
                "low": hashes[1::2],
                **{name: chunk[name].take(text_idx[starts]) for name in DOCUMENT_KEY},
                "start": (char_offsets[starts] - text_offsets).astype(np.int32),
                "end": (char_offsets[ends] - text_offsets).astype(np.int32),
            }
        )


def _find_covering_spans(
    rule: SpanRule, word_counts: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the shortest span starting and the shortest ending at each sentence. These cover all longer spans."""
    n_sentences = len(word_counts)
    sentence_idx = np.arange(n_sentences)
    starts = np.concatenate(
        [sentence_idx, sentence_idx + 1 - rule.shortest_from(word_counts[::-1])[::-1]]
    )
    ends = np.concatenate(
        [sentence_idx + rule.shortest_from(word_counts), sentence_idx + 1]
    )
    in_bounds = (starts >= 0) & (ends <= n_sentences)
    starts, ends = np.divmod(
        np.unique(starts[in_bounds] * (n_sentences + 1) + ends[in_bounds]),
        n_sentences + 1,
    )
    in_same_text = text_idx[starts] == text_idx[ends - 1]
    return starts[in_same_text], ends[in_same_text]
