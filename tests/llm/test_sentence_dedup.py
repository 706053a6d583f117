"""Tests for sentence-span deduplication, checked against a brute-force implementation."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from swipewatch.llm.sentence_dedup import SpanRule, remove_repeated_sentences, sentences
from tests.llm.corpus import (
    document,
    create_documents_df,
    collect_in_input_order,
    make_documents,
    edge_case_documents,
    generate_text,
    words,
)


def brute_force_dedup(texts, rule):
    """Deduplicate texts by checking every span of consecutive sentences, not just the minimal ones."""
    seen, results = set(), []
    for text in texts:
        doc_sentences, removed_indices = sentences(text), set()
        for start in range(len(doc_sentences)):
            for stop in range(start + 1, len(doc_sentences) + 1):
                span = tuple(
                    tuple(words(sentence)) for sentence in doc_sentences[start:stop]
                )
                n_words = sum(map(len, span))
                if n_words >= rule.enough_words or (
                    len(span) >= rule.sentences and n_words >= rule.min_words
                ):
                    removed_indices.update(range(start, stop) if span in seen else [])
                    seen.add(span)
        results.append(
            "".join(
                sentence
                for i, sentence in enumerate(doc_sentences)
                if i not in removed_indices
            )
        )
    return results


@given(st.text(alphabet='ab .!?\n"。)\t'))
def test_sentence_splitting_is_lossless(text):
    assert "".join(sentences(text)) == text and "" not in sentences(text)


def test_detects_sentence_boundaries():
    text = ' Pi is 3.14. "Really?!" Yes\n\nsee a.example。次'
    assert sentences(text) == [
        " Pi is 3.14. ",
        '"Really?!" ',
        "Yes\n\n",
        "see a.example。",
        "次",
    ]


def test_matches_brute_force_on_random_texts(spark):
    rng = random.Random(1)
    rule = SpanRule(sentences=3, min_words=6, enough_words=9)
    sentence_pool = [
        "A.",
        "B b!",
        "Ç c c?",
        "D d d d d.",
        "E e e e e e e e e e.",
        "F",
        "G g 💳.",
    ]
    separators = [" ", "  ", "\n"]
    texts = [
        "".join(
            rng.choice(sentence_pool) + rng.choice(separators)
            for _ in range(rng.randrange(14))
        )
        for _ in range(80)
    ]
    texts += ["A. B b! D d d d d."] * 600
    result_df = remove_repeated_sentences(
        create_documents_df(spark, make_documents(texts)[::-1]), rule
    )
    assert [row["text"] for row in collect_in_input_order(result_df)][
        ::-1
    ] == brute_force_dedup(texts, rule)


def test_removes_duplicate_passages_and_preserves_edge_case_rows(spark):
    passage = generate_text(60, "passage") + "\n"
    without_periods = " ".join(words(generate_text(55, 0))).replace(".", "") + "\n"
    long_text = generate_text(200_000, "long") + "\n"
    overlapping_rows = [
        document(1, passage + without_periods),
        document(2, f"{long_text}{passage}Tail."),
        document(3, f"Head.\n{without_periods}Tail."),
        document(None, passage),
    ]
    result = collect_in_input_order(
        remove_repeated_sentences(
            create_documents_df(spark, overlapping_rows + edge_case_documents())
        )
    )
    expected = [passage + without_periods, long_text + "Tail.", "Head.\nTail.", ""]
    assert [row["text"] for row in result] == expected + [
        row["text"] for row in edge_case_documents()
    ]
    assert result[2]["removed_spans"] == [{"start": 6, "end": 6 + len(without_periods)}]
    assert [row["n_removed_chars"] for row in result[:5]] == [
        0,
        len(passage),
        len(without_periods),
        len(passage),
        0,
    ]


def deduplicate_texts(spark, texts):
    result_df = remove_repeated_sentences(
        create_documents_df(spark, make_documents(texts))
    )
    return [row["text"] for row in collect_in_input_order(result_df)]


def test_keeps_only_first_occurrence_of_three_short_sentences(spark):
    bodies = [generate_text(60, seed) + "\n" for seed in range(4)]
    three_sentences = "Like this. Share. Subscribe now."
    two_sentences = "Like this. Share."
    texts = [
        body + footer
        for body, footer in zip(
            bodies, [three_sentences, three_sentences, three_sentences, two_sentences]
        )
    ]
    assert deduplicate_texts(spark, texts) == [texts[0], bodies[1], bodies[2], texts[3]]


def test_removes_only_complete_sentences_from_duplicate_passage(spark):
    head, tail = (" ".join(f"{letter}{n}" for n in range(21)) for letter in "ht")
    passage = f"{head}. One two three. Four five six. Seven eight nine. {tail}"
    assert len(words(passage)) == 51
    texts = [f"First {passage} here.", f"Second {passage} there."]
    assert deduplicate_texts(spark, texts) == [
        texts[0],
        f"Second {head}. {tail} there.",
    ]


def test_span_rule_rejects_zero_sentences():
    with pytest.raises(ValueError):
        SpanRule(sentences=0)
