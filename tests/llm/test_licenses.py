"""Tests for license match scores (checked against dense cosine similarity) and inheritance in synthetic file trees."""

import math
import re
from collections import Counter
from itertools import pairwise

import pytest

from swipewatch.llm.license_templates import ALL_RIGHTS_RESERVED, builtin_templates
from swipewatch.llm.licenses import UNKNOWN, scan_licenses
from tests.llm.corpus import create_documents_df, collect_in_input_order, generate_text

FILE_SCHEMA = "repo string, path string, text string"
LICENSE_TEMPLATES = dict(builtin_templates())


def run_license_scan(spark, files, *scan_args):
    rows = [dict(zip(("repo", "path", "text"), file)) for file in files]
    return collect_in_input_order(
        scan_licenses(create_documents_df(spark, rows, FILE_SCHEMA), *scan_args)
    )


def format_as_block_comment(text):
    return "".join(f" * {line}\n" for line in re.findall(r".{1,70}(?: |$)", text))


def test_uses_own_license_or_inherits_from_nearest_ancestor(spark):
    bsd_terms = format_as_block_comment(LICENSE_TEMPLATES["BSD-3-Clause"])
    bsd_source = f"/*\n * Copyright 2025 Jo Example. All rights reserved.\n *\n{bsd_terms} */\n\nint x;"
    cases = [
        (
            (
                "r",
                "LICENSE",
                f"Copyright 2025 Jo Example\n\n{LICENSE_TEMPLATES['MIT']}",
            ),
            ("MIT", "own", "LICENSE"),
        ),
        (("r", "a/b/c/deep.py", "print(1)"), ("MIT", "inherited", "LICENSE")),
        (("r", "a/b/c/deep.py", "print(1)"), ("MIT", "inherited", "LICENSE")),
        (("r", "a/license.py", None), ("MIT", "inherited", "LICENSE")),
        (
            ("r", "lib/copying.txt", LICENSE_TEMPLATES["GPL-2.0"]),
            ("GPL-2.0", "own", "lib/copying.txt"),
        ),
        (("r", "./lib//x/y.c", ""), ("GPL-2.0", "inherited", "lib/copying.txt")),
        (
            ("r", "library/y.c", "We discuss who gets a licence."),
            ("MIT", "inherited", "LICENSE"),
        ),
        (("r", "lib/own.c", bsd_source), ("BSD-3-Clause", "own", "lib/own.c")),
        (
            ("r", "lib/less.c", format_as_block_comment(LICENSE_TEMPLATES["LGPL-3.0"])),
            ("LGPL-3.0", "own", "lib/less.c"),
        ),
        (
            ("r", "lib/tag.c", "// SPDX-License-Identifier: MPL-2.0\nint y;"),
            ("MPL-2.0", "own", "lib/tag.c"),
        ),
        (("r", "odd/LICENSE", "Ask us first."), (UNKNOWN, "own", "odd/LICENSE")),
        (("r", "odd/z", "z"), (UNKNOWN, "inherited", "odd/LICENSE")),
        (("r", "two/LICENSE-B", "MIT License"), ("MIT", "own", "two/LICENSE-B")),
        (("r", "two/LICENSE-A", "ISC License"), ("ISC", "own", "two/LICENSE-A")),
        (("r", "two/z", "z"), ("ISC", "inherited", "two/LICENSE-A")),
        (("r", None, "z"), (None, None, None)),
        (("s", "a/z", "z"), (None, None, None)),
        (
            ("s", "long", f"{generate_text(200_000, 1)}\nLicensed under CC BY-NC 4.0."),
            ("CC-BY-NC-4.0", "own", "long"),
        ),
        (
            (None, "LICENSE.md", "All rights reserved."),
            (ALL_RIGHTS_RESERVED, "own", "LICENSE.md"),
        ),
        ((None, "a/z", "z"), (ALL_RIGHTS_RESERVED, "inherited", "LICENSE.md")),
        (("", "a/z", "z"), (None, None, None)),
    ]
    result = run_license_scan(spark, [file for file, _ in cases])
    assert [
        (row["license"], row["license_origin"], row["license_path"]) for row in result
    ] == [expected for _, expected in cases]


def test_scores_match_dense_cosine_similarity(spark):
    templates = {
        "A": "license to use use and share",
        "B": "license to sell",
        "C": "no license at all",
    }
    texts = ["License to USE and sell, to sell", "at all times no license", "license"]

    def count_terms(text):
        tokens = re.findall(r"\w+", text.lower())
        return Counter([*tokens, *pairwise(tokens)])

    def compute_normalized_tfidf(text):
        doc_freq = {
            term: sum(term in count_terms(template) for template in templates.values())
            or 3
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(3 / doc_freq[term]))
            for term, n in count_terms(text).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    templates_df = spark.createDataFrame(
        list(templates.items()), "license string, text string"
    )
    for text, row in zip(
        texts,
        run_license_scan(
            spark, [("r", "f", text) for text in texts], templates_df, 0.0
        ),
        strict=True,
    ):
        vector = compute_normalized_tfidf(text)
        similarities = {
            name: sum(
                vector[t] * w for t, w in compute_normalized_tfidf(template).items()
            )
            for name, template in templates.items()
        }
        assert row["license"] == max(similarities, key=similarities.get)
        assert row["license_score"] == pytest.approx(max(similarities.values()))
