"""Tests for source mixing: per-source targets, balanced sampling rates and rounding to copy counts."""

import math
import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from swipewatch.llm import skew
from swipewatch.llm.entropy_balancing import STRATUM_TOLERANCE, Cells, minimise_dual
from swipewatch.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    round_robin_weights,
    compute_source_targets,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    document,
    create_documents_df,
    collect_in_input_order,
    edge_case_documents,
    words,
)
from tests.support import create_df, collect_records, setting


def totals(rows, group_key, value_fn):
    sums = Counter()
    for row in rows:
        sums[row[group_key]] += value_fn(row)
    return sums


def test_redistributes_excess_from_capped_targets(spark):
    sizes = {"a": 10, "b": 100, "B": 890, None: 0, "é": 1000}
    rows = [
        {"source": {"name": name}, "source_size": size} for name, size in sizes.items()
    ]
    sources_df = create_df(
        spark, rows, "source struct<name:string>, source_size bigint"
    )

    def collect_targets(config):
        return dict(
            compute_source_targets(sources_df, config)
            .select("source.name", "target")
            .collect()
        )

    targets = collect_targets(MixConfig(round_robin_weights(5, 2, 1)))
    assert targets == pytest.approx(
        {"B": 1970 * 5 / 11, "a": 30, "b": 1970 / 11, "é": 1970 * 5 / 11, None: 0}
    )
    assert collect_targets(MixConfig({"a": 1, "b": 1}, max_copies=2)) == dict.fromkeys(
        sizes, 0
    ) | {"a": 20, "b": 200}


def test_global_ranks_are_consecutive_across_range_partitions(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("key"))
    with setting(spark, "spark.sql.adaptive.enabled", False):
        ranks = dict(skew.with_global_rank(df, "rank", F.desc("key")).collect())
    assert ranks == {key: 999 - key for key in range(1000)}


def test_newton_solver_converges_to_dual_minimum():
    rng = np.random.default_rng(0)
    source, stratum = np.divmod(np.arange(200), 4)
    sizes = rng.integers(1, 1000, 200)
    targets = np.bincount(source, sizes) * rng.uniform(0.1, 2.9, 50)
    cells = Cells(targets, source, stratum, rng.lognormal(stratum, 1), sizes, 3)
    multipliers = minimise_dual(cells.sums, 4)
    stratum_shares = cells.sums(multipliers)[1] / targets.sum()
    assert stratum_shares == pytest.approx(
        np.bincount(stratum, sizes)
        / sizes.sum()
        * (1 - STRATUM_TOLERANCE * multipliers),
        rel=1e-5,
    )


@pytest.mark.parametrize("first_seed", range(0, 300, 100))
def test_newton_solver_meets_source_targets_despite_conflicting_strata(first_seed):
    for seed in range(first_seed, first_seed + 100):
        rng = np.random.default_rng(seed)
        cell_mask = rng.random((rng.integers(1, 9), rng.integers(1, 6))) < 0.4
        cell_mask[0, 0] = True
        source, stratum = np.nonzero(
            cell_mask[cell_mask.any(axis=1)][:, cell_mask.any(axis=0)]
        )
        sizes = np.ceil(10 ** rng.uniform(0, 7, len(source)))
        targets = np.bincount(source, sizes) * rng.choice(
            [1e-4, 0.3, 1, 2, 2.9999], source.max() + 1
        )
        cells = Cells(targets, source, stratum, np.ones(len(sizes)), sizes, 3)
        multipliers = minimise_dual(cells.sums, stratum.max() + 1)
        rates = np.minimum(
            np.exp(multipliers[stratum]) * cells.scales(multipliers)[source], 3
        )
        assert np.bincount(source, sizes * rates) == pytest.approx(targets, rel=1e-9)


def test_sampling_rates_preserve_language_mix_and_round_close_to_targets(spark):
    rng, rows = random.Random(2), []
    for doc_id in range(900):
        source = rng.choice(["hot", "hot", "hot", "small", None])
        lang = "de" if rng.random() < (0.2 if source == "hot" else 0.6) else "en"
        text = "w " * int(rng.lognormvariate(4, 1.2))
        rows.append(
            document(doc_id, text, lang, source)
            | {"score": rng.choice([1.0, 2.0, None, math.nan])}
        )
    docs_df = create_documents_df(spark, rows, f"{DOCUMENT_SCHEMA}, score double")
    config = MixConfig({"hot": 1, "small": 1, None: 1}, volume=0.5, prior="score")
    plan = collect_in_input_order(plan_mix(docs_df, config))

    lang_sizes = totals(plan, "lang", lambda row: row["size"])
    source_targets = dict.fromkeys(config.weights, lang_sizes.total() / 6)
    assert totals(
        plan, "source", lambda row: row["rate"] * row["size"]
    ) == pytest.approx(source_targets, rel=1e-5)
    assert totals(plan, "source", lambda row: row["taken"]) == pytest.approx(
        source_targets, rel=0.005
    )
    lang_targets = {lang: size / 2 for lang, size in lang_sizes.items()}
    assert totals(plan, "lang", lambda row: row["rate"] * row["size"]) == pytest.approx(
        lang_targets, rel=0.02
    )
    hot_en_rows = [
        row
        for row in plan
        if row["size"] and (row["source"], row["lang"]) == ("hot", "en")
    ]
    rates = {row["score"] == 2: row["rate"] for row in hot_en_rows}
    assert rates[True] == pytest.approx(2 * rates[False])
    assert all(
        math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"])
        for row in plan
    )

    mixed_df = mix_sources(docs_df.repartition(7), config)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row["doc_id"] for row in collect_in_input_order(mixed_df)) == totals(
        plan, "doc_id", lambda row: row["copies"]
    )


def test_handles_edge_case_rows_and_capped_sources(spark):
    rows = [
        *edge_case_documents(),
        document(1, "long " * 400_000, source="books"),
        document(2, "", source="empty"),
    ]
    plan = collect_in_input_order(
        plan_mix(
            create_documents_df(spark, rows), MixConfig(round_robin_weights(5, 2, 1))
        )
    )
    source_sizes = totals(rows, "source", lambda row: len(words(row["text"])))
    for row, actual in zip(rows, plan, strict=True):
        assert (actual["size"], actual["source_size"]) == (
            len(words(row["text"])),
            source_sizes[row["source"]],
        )
        assert actual["taken"] == actual["size"] * (
            1 if row["source"] == "books" else 3
        )


def test_high_cardinality_mix_is_unchanged_without_broadcast(spark):
    docs_df = spark.range(33_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', if(id % 3 = 0, 200 + id % 50, 1)) AS text",
        "cast(id % 1201 AS string) AS lang",
        "if(id % 3 = 0, 'hot', concat('host', id)) AS source",
    )
    config = MixConfig(round_robin_weights(5, 2, 1))
    plan = collect_records(
        plan_mix(docs_df, config).drop("text", "rate").orderBy("doc_id")
    )
    with patch.object(skew, "MAX_BROADCAST_BYTES", 0), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", -1
    ):
        assert (
            collect_records(
                plan_mix(docs_df, config).drop("text", "rate").orderBy("doc_id")
            )
            == plan
        )
    sampled_sizes = totals(plan, "source", lambda row: row["taken"])
    assert sampled_sizes.pop("hot") == pytest.approx(
        sum(row["size"] for row in plan) - 3 * 22_000, rel=0.001
    )
    assert Counter(sampled_sizes.values()) == {3: 22_000}
