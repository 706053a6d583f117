"""Word tokenization and shingling for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from swipewatch.llm.arrays import blocks, sizes_to_offsets, splitmix64, to_utf8_bytes
from swipewatch.llm.documents import to_valid_utf8

SHINGLE_WORDS = 5

_ODD_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


class TokenizedTexts:
    """The words of a batch of texts, in order, dictionary-encoded as ``ids`` into a ``vocabulary``.

    ``owner`` holds the index of the text each word belongs to, and ``counts`` holds the word count of each text.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces an empty token.
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
        self.vocabulary = encoded.dictionary
        self.ids = ids[is_word].astype(np.int64)
        self.owner = np.repeat(
            np.arange(len(texts)), tokens.value_lengths().to_numpy()
        )[is_word]
        self.counts = np.bincount(self.owner, minlength=len(texts))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and 64-bit hash of every ``width``-word shingle.

        A non-empty text with fewer than ``width`` words produces a single shingle.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_utf8_bytes(self.vocabulary)), np.uint64
        )[self.ids]
        text_offsets = sizes_to_offsets(self.counts)
        words_remaining = text_offsets[1:][self.owner] - np.arange(len(word_hashes))
        shingle_hashes = word_hashes.copy()
        for step in range(1, width):
            shingle_hashes *= _ODD_MULTIPLIER
            shingle_hashes[:-step] += word_hashes[step:] * (
                words_remaining[:-step] > step
            )
        is_shingle_start = words_remaining >= width
        is_shingle_start[text_offsets[:-1][self.counts > 0]] = True
        return self.owner[is_shingle_start], splitmix64(
            shingle_hashes[is_shingle_start]
        )


def word_count(text: Column | str = "text") -> Column:
    """Return the number of words in a text, or 0 if it is null."""

    def count(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                len(text.split())
                for block in blocks(texts)
                for text in to_utf8_bytes(texts[block])
            ],
            pa.int64(),
        )

    return F.arrow_udf(count, "long")(to_valid_utf8(text))
