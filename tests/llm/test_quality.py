"""Tests that quality metrics match their definitions and that filter decisions agree with held-out labels."""

from collections import Counter

import numpy as np
import pytest

from swipewatch.llm import skew
from swipewatch.llm.plans import divergence_quality
from swipewatch.llm.quality import (
    REFERENCE_SCHEMA,
    assess_quality,
    fit_references,
    jensen_shannon_distance,
    filter_by_quality,
)
from tests.llm.corpus import (
    document,
    create_documents_df,
    collect_in_input_order,
    make_documents,
    edge_case_documents,
    generate_text,
    words,
)
from tests.support import create_df, collect_records


def compute_expected_metrics(text):
    tokens = words(text)
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 50
        or 100 * len(repeated_positions) > 50 * len(tokens),
    }


def test_jensen_shannon_distance_matches_known_values():
    left = np.array([[1, 0], [1, 0], [0.5, 0.5]])
    right = np.array([[1, 0], [0, 1], [1, 0]])
    assert jensen_shannon_distance(left, right) == pytest.approx(
        [0, 1, 0.557923], abs=1e-6
    )


def test_uses_only_base_metrics_without_references(spark):
    half_repeated = " ".join(
        [*(f"r{n}" for n in range(13))] * 2 + [f"u{n}" for n in range(26)]
    )
    texts = [
        "a a a a",
        "a b c",
        "x\n \nx\n \nx\r\n#<é>|",
        generate_text(49, 1),
        generate_text(50, 2),
        generate_text(200_000, 3),
    ]
    rows = (
        make_documents([*texts, half_repeated, half_repeated.rpartition(" ")[0]])
        + edge_case_documents()
    )
    assessed_df = assess_quality(
        create_documents_df(spark, rows), create_df(spark, [], REFERENCE_SCHEMA)
    )
    for row, actual in zip(rows, collect_in_input_order(assessed_df), strict=True):
        assert actual.items() >= (row | compute_expected_metrics(row["text"])).items()
        assert (
            actual["kept"] != actual["base_failed"] and actual["char_distance"] is None
        )


def test_drops_corrupted_documents_in_heavily_contaminated_corpus(spark):
    clean_rows = [
        document(seed, generate_text(300, seed, lang), lang)
        for seed in range(12)
        for lang in ("en", "de")
    ]
    clean_rows += [
        document(20, generate_text(200, 20, "de"), "en"),
        document(21, generate_text(200, 21), None),
    ]
    # Deliberately corrupted texts: symbol spam, all caps, and a keyword list.
    corrupted_texts = [
        generate_text(300, seed).replace(" ", "### ") for seed in range(30, 36)
    ]
    corrupted_texts += [
        generate_text(300, 40).upper(),
        generate_text(300, 41, function_share=0),
    ]
    docs_df = create_documents_df(
        spark, clean_rows + make_documents(corrupted_texts, 100)
    )
    references_df = fit_references(docs_df)
    common_words = {
        reference["lang"]: reference["words"]
        for reference in collect_records(references_df)
    }
    assert (
        common_words.keys() == {"en", "de", None}
        and common_words[None] is None
        and "der" in common_words["de"][:9]
    )
    result = collect_in_input_order(assess_quality(docs_df, references_df))
    assert [row["kept"] for row in result] == [True] * len(clean_rows) + [False] * len(
        corrupted_texts
    )
    assert [row["reference_lang"] for row in result[22:26]] == ["en", "de", "de", "en"]
    assert (
        collect_in_input_order(filter_by_quality(docs_df, references_df))
        == collect_in_input_order(docs_df)[: len(clean_rows)]
    )


def test_keeps_clean_rare_language_documents_in_imbalanced_corpus(spark):
    english_rows = [document(seed, generate_text(300, seed)) for seed in range(12)]
    cjk_text = "".join(
        chr(0x4E00 + ord(char)) if char.isalpha() else char
        for char in generate_text(300, 21)
    )
    rare_lang_rows = [
        document(20, generate_text(300, 20, "de"), "de"),
        document(21, cjk_text, "zh"),
    ]
    # Synthetic corrupted texts, each the only document in its language.
    corrupted_rows = [
        document(30, generate_text(300, 30).replace(" ", "### "), "xx"),
        document(31, generate_text(300, 31).upper(), None),
    ]
    docs_df = create_documents_df(spark, english_rows + rare_lang_rows + corrupted_rows)
    result = collect_in_input_order(assess_quality(docs_df))[len(english_rows) :]
    decisions = [
        (row["reference_lang"], row["word_distance"], row["kept"]) for row in result
    ]
    assert decisions == [
        ("de", None, True),
        ("zh", None, True),
        ("xx", None, False),
        (None, None, False),
    ]
    assert (
        collect_in_input_order(filter_by_quality(docs_df))
        == collect_in_input_order(docs_df)[: -len(corrupted_rows)]
    )


def test_checks_character_distribution_in_small_corpus(spark):
    # The last text is synthetic symbol spam.
    texts = [
        *(generate_text(100, seed) for seed in range(3)),
        generate_text(100, 3).replace(" ", "### "),
    ]
    result = collect_in_input_order(
        assess_quality(create_documents_df(spark, make_documents(texts)))
    )
    assert [row["kept"] for row in result] == [True, True, True, False]


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 0])
def test_fits_reference_per_language_at_high_cardinality(
    spark, monkeypatch, broadcast_bytes
):
    def generate_lang_text(n_words, seed, lang_index):
        suffix = "".join(chr(ord("a") + int(digit)) for digit in f"{lang_index:03}")
        return " ".join(
            word.strip(".,") + suffix for word in words(generate_text(n_words, seed))
        )

    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    langs = [f"l{i:03}" for i in range(520)]
    rows = [
        document(i, generate_lang_text(2000, 0, i), lang)
        for i, lang in enumerate(langs)
    ]
    mislabelled = document(1000, generate_lang_text(300, 1, 519), langs[0])
    result = collect_in_input_order(
        assess_quality(create_documents_df(spark, [*rows, mislabelled]))
    )
    assert [row["reference_lang"] for row in result] == [*langs, langs[-1]] and all(
        row["kept"] for row in result
    )


def test_filter_decisions_agree_with_labels(spark, small_dir):
    assessed_df = divergence_quality(spark, small_dir).filter("NOT base_failed")
    rows = collect_records(
        assessed_df.join(spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id")
    )
    pass_rates = {
        label: np.mean([row["kept"] for row in rows if row["quality"] == label])
        for label in (0, 1)
    }
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.05
