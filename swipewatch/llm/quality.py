"""Quality filtering by the divergence of a document's histograms from those of its language.

A language's reference is two histograms over all its documents. One has the median share of each character class, which
junk in the corpus does not shift; symbol spam and shouting stray from it. The other has the commonest words, with one
more bin for all the rest; keyword lists, which lack function words, stray from that. Fitting takes one pass with
pre-aggregated counts and gives a table with a row for every language. Judging joins that table on the language; only
the documents that this leaves in doubt are then compared with the other languages.
"""

import json
import string
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.llm.arrays import (
    BLOCK_BYTES,
    blocks,
    expand_runs,
    find_run_boundaries,
    to_utf8_bytes,
)
from swipewatch.llm.documents import to_valid_utf8, pack_row_struct
from swipewatch.llm.skew import lookup_join
from swipewatch.llm.staging import materialize_and_clean_up, materialize
from swipewatch.llm.words import TokenizedTexts

REFERENCE_SCHEMA = "lang string, class_shares array<double>, words array<string>, word_shares array<double>"

# The character classes, by Unicode general category. Sentence punctuation and white space have their own.
CHARACTER_CLASSES = (
    "lower",
    "upper",
    "other letter",
    "digit",
    "space",
    "punctuation",
    "symbol",
)
# The classes of which no script needs many.
_NOISY_CLASSES = ("upper", "digit", "symbol")
_CLASS_OF_CATEGORY = {
    "Ll": 0,
    "Lu": 1,
    "Lt": 1,
    "Lm": 2,
    "Lo": 2,
    "Mn": 2,
    "Mc": 2,
    "Nd": 3,
}
_PUNCTUATION = ".,;:?!'\"()-‘’“”«»–—…¿¡。、，！？"
# The characters that ``n_symbols`` counts.
_SYMBOLS = b"#*$%&|<>"

_REPEAT_WINDOW = 3
# In the medians a document has one vote for each word, up to this many, so that no single long one decides.
_MAX_VOTES = 200
_BLOCKS_PER_AGGREGATION = 8
_AGGREGATION_KEYS = ["lang", "word", "char_class", "per_mille"]
# Documents in doubt meet all references in groups: one tile of about so many texts with one page of references.
_TEXTS_PER_TILE = 256
_REFERENCES_PER_PAGE = 512
_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_DISTANCE_COLUMNS = ["reference_lang", "char_distance", "word_distance"]
# The ``misfit`` is the larger of the distances as a share of its limit, so a text passes at up to 1.
_FIT_SCHEMA = "struct<misfit: double, reference_lang: string, char_distance: double, word_distance: double>"
_METRICS_SCHEMA = ", ".join(
    [*(f"{name} long" for name in _COUNT_COLUMNS), f"fit {_FIT_SCHEMA}"]
)
_RESULT_COLUMNS = [*_COUNT_COLUMNS, *_DISTANCE_COLUMNS, "base_failed", "kept"]


@dataclass(frozen=True)
class LanguageReference:
    """The shares of the ``CHARACTER_CLASSES``, and those of the ``words`` followed by that of all other words.

    A language that is too small for a histogram of words has neither ``words`` nor ``word_shares``.
    """

    lang: str | None
    class_shares: Sequence[float]
    words: Sequence[str] | None
    word_shares: Sequence[float] | None


@dataclass(frozen=True)
class QualityRules:
    """The guards on length and repetition, and the largest Jensen-Shannon distances, which lie between 0 and 1.

    The word histogram of a short text diverges by chance alone, by about ``word_noise / n_words``; that much is added
    to the square of ``max_word_distance``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.18
    max_word_distance: float = 0.25
    word_noise: float = 6.0


def fit_references(
    docs: DataFrame, common_words: int = 32, min_words: int = 2000
) -> DataFrame:
    """A table of ``REFERENCE_SCHEMA`` with the ``LanguageReference`` of every value of ``lang`` that has a word.

    A language of fewer than ``min_words`` words has only the histogram of characters. Its shares of capitals, digits
    and symbols are at most those of the whole corpus, so that a lone piece of junk is not its own standard.

    All documents count, repeated rows each time. A null ``lang`` is a language of its own. Words are compared in lower
    case and without outer punctuation; ties between words go by code point.
    """
    return materialize_and_clean_up(
        lambda: _build_references(docs, common_words, min_words), "language-references"
    )


def assess_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add to every row its measures and the verdict ``kept``. The references default to those of ``docs`` themselves.

    - ``n_words``, their code points ``word_chars``, and ``n_symbols``, the characters among ``#*$%&|<>``.
    - ``n_dup_lines``: lines with a word that equal an earlier line.
    - ``n_repeat_words``: words in any run of three words that the text has more than once.
    - ``base_failed``: the text is too short to judge, or too much of it repeats.
    - ``char_distance`` and ``word_distance`` to the reference of ``reference_lang``. That is the document's own
      language if it passes there, and otherwise the one that it fits best, since labels can be wrong or missing.

    Foreign words never count against a document whose language has no histogram of words. Unless it passes as another
    language, its ``word_distance`` is null, and the base rules and its ``char_distance`` decide.

    Null and empty texts have counts of 0, null distances and are not kept. Without any reference the distances are null
    and the base rules decide alone. Repeated rows get equal results, and ids play no part. For clashing columns and
    empty tables see ``swipewatch.llm``.
    """
    return _apply_quality_rules(docs.drop(*_RESULT_COLUMNS), references, rules).select(
        "row.*", *_RESULT_COLUMNS
    )


def filter_by_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """The rows, unchanged, that ``assess_quality`` keeps."""
    return _apply_quality_rules(docs, references, rules).filter("kept").select("row.*")


def jensen_shannon_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The distance, in base 2, between distributions along the last axis."""

    def entropy(shares: np.ndarray) -> np.ndarray:
        return -(shares * np.log2(np.where(shares > 0, shares, 1))).sum(axis=-1)

    return np.sqrt(
        np.clip(
            entropy((left + right) / 2) - (entropy(left) + entropy(right)) / 2, 0, 1
        )
    )


def _build_references(docs: DataFrame, common_words: int, min_words: int) -> DataFrame:
    texts = docs.select(
        F.col("lang").cast("string").alias("lang"), to_valid_utf8().alias("text")
    )
    tallies = texts.mapInArrow(
        _compute_partial_counts,
        "lang string, word string, char_class long, per_mille long, count long",
    )
    counts = materialize(
        tallies.groupBy(*_AGGREGATION_KEYS).agg(F.sum("count").alias("count")),
        "word-counts",
    )
    medians = [
        F.percentile(
            F.when(F.col("char_class") == number, F.col("per_mille")),
            0.5,
            F.col("count"),
        ).alias(name)
        for number, name in enumerate(CHARACTER_CLASSES)
    ]
    n_words = F.sum(F.when(F.col("word").isNotNull(), F.col("count")))
    totals = (
        counts.groupBy("lang")
        .agg(n_words.alias("n_words"), *medians)
        .filter(F.col("n_words") > 0)
    )
    overall = counts.filter(F.col("char_class").isNotNull()).agg(*medians).first()
    small = F.col("n_words") < min_words
    totals = totals.withColumns(
        {
            name: F.least(name, F.when(small, overall[name] or 0.0))
            for name in _NOISY_CLASSES
        }
    )

    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    commonest = (
        counts.filter(F.col("word") != "")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= common_words)
    )
    listed = F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias(
        "common"
    )
    vocabularies = commonest.groupBy(F.col("lang").alias("of")).agg(
        listed, F.sum("count").alias("n_common")
    )
    word_counts = F.array_append("common.count", F.col("n_words") - F.col("n_common"))
    class_total = F.greatest(sum(map(F.col, CHARACTER_CLASSES)), F.lit(1))
    return totals.join(
        vocabularies, F.col("lang").eqNullSafe(F.col("of")), "left"
    ).select(
        "lang",
        F.array(*(F.col(name) / class_total for name in CHARACTER_CLASSES)).alias(
            "class_shares"
        ),
        F.when(~small, F.col("common.word")).alias("words"),
        F.when(
            ~small, F.transform(word_counts, lambda count: count / F.col("n_words"))
        ).alias("word_shares"),
    )


def _apply_quality_rules(
    docs: DataFrame, references: DataFrame | None, rules: QualityRules
) -> DataFrame:
    """Every ``row`` with the ``_RESULT_COLUMNS``."""
    references = fit_references(docs) if references is None else references
    # The prefix keeps the null language, which must find its row too, apart from the empty one.
    language = F.coalesce(
        F.concat(F.lit(":"), F.col("lang").cast("string")), F.lit("")
    ).alias("language")
    packed = F.to_json(
        F.struct("lang", "class_shares", "words", "word_shares"),
        {"ignoreNullFields": "false"},
    )
    table = references.select(
        language,
        packed.alias("reference"),
        F.col("words").isNotNull().alias("has_words"),
    )
    rows = docs.select(pack_row_struct(), language, to_valid_utf8().alias("text"))
    joined = lookup_join(rows, table, ["language"], ["text"], how="left")
    with_measures = joined.select(
        "row", _metrics_for_own_reference(rules).alias("measures")
    ).select("row", "measures.*")
    measured = materialize(
        with_measures.withColumn("number", F.monotonically_increasing_id()),
        "quality-measures",
    )

    n_words = F.col("n_words")
    own = F.col("fit")
    best = F.col("best")
    by_words = own["word_distance"].isNotNull()
    settled = (n_words == 0) | (by_words & (own["misfit"] <= 1))
    doubtful = measured.filter(~settled)
    compared = doubtful.join(
        _find_best_fits(doubtful, table.filter("has_words"), rules).hint("merge"),
        "number",
        "left",
    )
    chosen = (
        F.when(by_words | (best["misfit"] <= 1), best)
        .when(own["misfit"].isNotNull(), own)
        .otherwise(best.withField("word_distance", F.lit(None).cast("double")))
    )
    fitted = measured.filter(settled).unionByName(
        compared.withColumn("fit", chosen).drop("best")
    )

    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    kept = ~base_failed & F.coalesce(F.col("fit.misfit") <= 1, F.lit(True))
    distances = (f"fit.{name}" for name in _DISTANCE_COLUMNS)
    return fitted.select(
        "row",
        *_COUNT_COLUMNS,
        *distances,
        base_failed.alias("base_failed"),
        kept.alias("kept"),
    )


def _metrics_for_own_reference(rules: QualityRules) -> Column:
    """The counts of each ``text``, and its ``fit`` to the ``reference`` beside it."""

    def measure(texts: pa.Array, references: pa.Array) -> pa.Array:
        language = references.dictionary_encode(
            null_encoding="encode"
        ).indices.to_numpy()
        order = np.argsort(language, kind="stable")
        parts = []
        for begin, end in pairwise(find_run_boundaries(language[order]).tolist()):
            alike, own = texts.take(order[begin:end]), _deserialize_references(
                references.take([order[begin]])
            )
            parts += [
                _compute_metrics(alike[block], own, rules).to_struct_array()
                for block in blocks(alike)
            ]
        return pa.concat_arrays(parts).take(np.argsort(order))

    # Marked as non-deterministic so that it is not evaluated anew for each of its fields.
    return F.arrow_udf(measure, _METRICS_SCHEMA).asNondeterministic()(
        "text", "reference"
    )


def _find_best_fits(
    rows: DataFrame, table: DataFrame, rules: QualityRules
) -> DataFrame:
    """By ``number``, each row's ``best`` fit among all references of the table. Ties go by the language's name."""

    def compare(tile: pa.Table, page: pa.Table) -> pa.Table:
        texts = tile["text"].combine_chunks()
        references = _deserialize_references(page["reference"].combine_chunks())
        parts = [texts[block] for block in blocks(texts)] or [texts]
        fits = pa.concat_arrays(
            [
                _match_best_reference(part, TokenizedTexts(part), references, rules)
                for part in parts
            ]
        )
        return pa.table({"number": tile["number"], "fit": fits})

    def one_of(count: int, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(count)).cast("int")

    def each_of(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    n_texts, n_chars = rows.agg(F.count("*"), F.sum("word_chars")).first()
    n_tiles = max(n_texts // _TEXTS_PER_TILE, (n_chars or 0) // BLOCK_BYTES) + 1
    n_pages = table.count() // _REFERENCES_PER_PAGE + 1
    tiles = rows.select(
        "number",
        to_valid_utf8("row.text").alias("text"),
        one_of(n_tiles, "number").alias("tile"),
    )
    pages = table.select("reference", one_of(n_pages, "language").alias("page"))
    of_tiles = tiles.withColumn("page", each_of(n_pages)).groupBy("tile", "page")
    of_pages = pages.withColumn("tile", each_of(n_tiles)).groupBy("tile", "page")
    fits = of_tiles.cogroup(of_pages).applyInArrow(
        compare, f"number long, fit {_FIT_SCHEMA}"
    )
    return (
        fits.filter(F.col("fit.misfit").isNotNull())
        .groupBy("number")
        .agg(F.min("fit").alias("best"))
    )


def _deserialize_references(references: pa.Array) -> list[LanguageReference]:
    """References from their JSON, in the order of their languages."""
    parsed = (
        LanguageReference(**json.loads(packed))
        for packed in references.drop_null().to_pylist()
    )
    return sorted(
        parsed, key=lambda reference: (reference.lang is not None, reference.lang)
    )


def _compute_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """By language, the count of each word and the votes for each share of a class, summed over a few blocks."""
    by_block = (
        _compute_block_counts(batch[block])
        for batch in batches
        for block in blocks(batch["text"])
    )
    while tables := list(islice(by_block, _BLOCKS_PER_AGGREGATION)):
        summed = (
            pa.concat_tables(tables)
            .group_by(_AGGREGATION_KEYS, use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from summed.select([*_AGGREGATION_KEYS, "count_sum"]).rename_columns(
            [*_AGGREGATION_KEYS, "count"]
        ).to_batches()


def _compute_block_counts(rows: pa.RecordBatch) -> pa.Table:
    langs = rows["lang"].dictionary_encode(null_encoding="encode")
    lang_of = langs.indices.to_numpy().astype(np.int64)
    words = TokenizedTexts(rows["text"])
    n_known = max(len(words.vocabulary), 1)
    pairs, counts = np.unique(
        lang_of[words.owner] * n_known + words.ids, return_counts=True
    )
    of_words = {
        "lang": langs.dictionary.take(pairs // n_known),
        "word": _normalize_words(words.vocabulary).take(pairs % n_known),
        "count": counts,
    }
    text, char_class = expand_runs(np.full(rows.num_rows, len(CHARACTER_CLASSES)))
    of_classes = {
        "lang": rows["lang"].take(text),
        "char_class": char_class,
        "per_mille": np.rint(
            1000 * _to_proportions(_count_character_classes(rows["text"]))
        )
        .astype(np.int64)
        .reshape(-1),
        "count": np.minimum(words.counts, _MAX_VOTES)[text],
    }
    return pa.concat_tables(
        [pa.table(of_words), pa.table(of_classes)], promote_options="default"
    )


def _compute_metrics(
    texts: pa.Array, references: Sequence[LanguageReference], rules: QualityRules
) -> pa.RecordBatch:
    words = TokenizedTexts(texts)
    contents = to_utf8_bytes(texts)
    word_chars = np.bincount(
        words.owner, pc.utf8_length(words.vocabulary).to_numpy()[words.ids], len(texts)
    )
    lines = (
        [line for line in content.split(b"\n") if line.strip()] for content in contents
    )
    return pa.record_batch(
        {
            "n_words": words.counts,
            "word_chars": word_chars.astype(np.int64),
            "n_symbols": [
                len(content) - len(content.translate(None, _SYMBOLS))
                for content in contents
            ],
            "n_dup_lines": [len(own) - len(set(own)) for own in lines],
            "n_repeat_words": _count_repeated_words(words),
            "fit": _match_best_reference(texts, words, references, rules),
        }
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    last = _REPEAT_WINDOW - 1
    starts = np.flatnonzero(words.owner[:-last] == words.owner[last:])
    # Numbering the windows anew after each word keeps the comparison exact within 64 bits.
    window = words.owner[starts]
    for step in range(_REPEAT_WINDOW):
        extended = pa.array(window * len(words.vocabulary) + words.ids[starts + step])
        window = extended.dictionary_encode().indices.to_numpy().astype(np.int64)
    in_repeat = np.zeros(len(words.ids), bool)
    in_repeat[
        starts[np.bincount(window)[window] > 1, None] + np.arange(_REPEAT_WINDOW)
    ] = True
    return np.bincount(words.owner[in_repeat], minlength=len(words.counts))


def _match_best_reference(
    texts: pa.Array,
    words: TokenizedTexts,
    references: Sequence[LanguageReference],
    rules: QualityRules,
) -> pa.Array:
    """Each text's ``_FIT`` to the reference that suits it best."""
    class_shares = _to_proportions(_count_character_classes(texts))
    vocabulary = _normalize_words(words.vocabulary)
    word_limit = np.sqrt(
        rules.max_word_distance**2 + rules.word_noise / np.maximum(words.counts, 1)
    )
    least_misfit = np.full(len(texts), np.inf)
    chosen = np.full(len(texts), None)
    distances = np.full((2, len(texts)), np.nan)
    for reference in references:
        of_words = np.full(len(texts), np.nan)
        if reference.words is not None:
            n_bins = len(reference.word_shares)
            bins = (
                pc.index_in(vocabulary, pa.array(reference.words, vocabulary.type))
                .fill_null(n_bins - 1)
                .to_numpy()
            )
            by_word = np.bincount(
                words.owner * n_bins + bins[words.ids], minlength=len(texts) * n_bins
            )
            of_words = jensen_shannon_distance(
                _to_proportions(by_word.reshape(-1, n_bins)),
                np.array(reference.word_shares),
            )
        of_chars = jensen_shannon_distance(
            class_shares, np.array(reference.class_shares)
        )
        misfit = np.fmax(of_chars / rules.max_char_distance, of_words / word_limit)
        better = (misfit < least_misfit) & (words.counts > 0)
        least_misfit[better], chosen[better] = misfit[better], reference.lang
        distances[:, better] = of_chars[better], of_words[better]
    fields = {
        "misfit": pa.array(least_misfit, mask=np.isinf(least_misfit)),
        "reference_lang": pa.array(chosen, pa.string()),
        "char_distance": pa.array(distances[0], mask=np.isnan(distances[0])),
        "word_distance": pa.array(distances[1], mask=np.isnan(distances[1])),
    }
    return pa.record_batch(fields).to_struct_array()


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    code_points = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), np.int32
    )
    present = np.flatnonzero(np.bincount(code_points))
    class_of = np.zeros(code_points.max(initial=0) + 1, np.int8)
    class_of[present] = [_classify_character(chr(code_point)) for code_point in present]
    n_bins = len(CHARACTER_CLASSES)
    first_bin = np.repeat(
        np.arange(len(texts)) * n_bins, pc.utf8_length(texts).to_numpy()
    )
    return np.bincount(
        first_bin + class_of[code_points], minlength=len(texts) * n_bins
    ).reshape(-1, n_bins)


def _classify_character(character: str) -> int:
    if character.isspace():
        return CHARACTER_CLASSES.index("space")
    if character in _PUNCTUATION:
        return CHARACTER_CLASSES.index("punctuation")
    return _CLASS_OF_CATEGORY.get(
        unicodedata.category(character), CHARACTER_CLASSES.index("symbol")
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION + string.punctuation)


def _to_proportions(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    return counts / np.maximum(np.sum(counts, axis=-1, keepdims=True), 1)
