"""Synthetic documents and helpers for testing the corpus operators."""

import random
import re
from collections import Counter

from tests.support import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that collide with the operators' temporary columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = [
    "doc",
    "variant",
    "row",
    "count",
    "key",
    "hash",
    "spans",
    "node",
    "entry",
    "file",
    "a.b",
]

_FUNCTION_WORDS = {
    "en": "the of and to a in is that it for".split(),
    "de": "der die und in den von zu das mit".split(),
}
_SYLLABLES = "ba ke li mo nu pä re si tö vu wa ze chi dro fle gna".split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, width=5):
    tokens = words(text)
    return Counter(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def weighted_jaccard(left, right):
    smaller, larger = sorted([left, right], key=len)
    intersection = (smaller & larger).total()
    return intersection and intersection / (left.total() + right.total() - intersection)


def generate_text(n_words, seed, lang="en", function_share=0.35):
    """Generate sentences and lines of synthetic words. Texts with different seeds share no long passages."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < function_share:
            return rng.choice(_FUNCTION_WORDS[lang])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return (
        "".join(
            generate_word() + rng.choice([" "] * 20 + [", ", ". ", ".\n"])
            for _ in range(n_words - 1)
        )
        + generate_word()
        + "."
    )


def replace_random_words(text, n_edits, seed):
    """Replace ``n_edits`` randomly chosen words with random tokens."""
    rng, tokens = random.Random(seed), words(text)
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = f"x{rng.randrange(10**9)}"
    return " ".join(tokens)


def document(doc_id, text, lang="en", source="web"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def make_documents(texts, first_id=0):
    return [document(doc_id, text) for doc_id, text in enumerate(texts, first_id)]


def edge_case_documents():
    """Return rows covering nulls in every column, empty and blank text, unusual characters, and duplicate rows and IDs."""
    return [
        document(None, None, None, None),
        document(None, generate_text(120, "no id")),
        document(-(2**63), ""),
        document(2**63 - 2, " \t\n\x0b\x0c\r "),
        document(-1, None),
        document(-2, "one"),
        document(-3, "💳 é\x00 a b c 端末。終わり", None, None),
        document(-4, generate_text(130, "twice")),
        document(-4, generate_text(130, "twice")),
        document(-5, generate_text(110, "first with this id"), source=""),
        document(-5, generate_text(115, "second with this id"), lang="xx"),
    ]


def create_documents_df(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a DataFrame from ``rows``, adding the ``CONFLICTING_COLUMN_NAMES`` columns, each set to the row index."""
    extra_schema = ", ".join(f"`{name}` bigint" for name in CONFLICTING_COLUMN_NAMES)
    indexed_rows = [
        row | dict.fromkeys(CONFLICTING_COLUMN_NAMES, index)
        for index, row in enumerate(rows)
    ]
    return create_df(spark, indexed_rows, f"{schema}, {extra_schema}")


def collect_in_input_order(df):
    """Collect records in input order and assert that the ``CONFLICTING_COLUMN_NAMES`` columns were preserved."""
    rows = sorted(df.toArrow().to_pylist(), key=lambda row: row["a.b"])
    assert all(
        row[name] == row["a.b"] for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
    return rows
