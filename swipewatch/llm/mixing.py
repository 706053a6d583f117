"""Resample sources to target weights using entropy balancing.

Each source is assigned a target word count. ``entropy_balancing`` finds per-document sampling rates that meet these
targets while preserving the corpus's distribution of languages, or other strata, as closely as possible. Each rate is
then rounded to an integer number of copies. The documents are scanned twice. High-cardinality sources, such as the hosts
of a crawl, are supported: per-source data stays in DataFrames, and the documents are shuffled only if that data is too
large to broadcast.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.documents import to_valid_utf8, pack_row_struct
from swipewatch.llm.entropy_balancing import source_scale, fit_stratum_tilts
from swipewatch.llm.skew import lookup_join, with_global_rank
from swipewatch.llm.staging import materialize
from swipewatch.llm.words import word_count

WeightFunction = Callable[[DataFrame], DataFrame]

# Number of largest strata whose shares are preserved individually. The rest are pooled into one stratum.
MAX_DEDICATED_STRATA = 500

_RESULT_COLUMNS = ["size", "source_size", "target", "rate", "copies", "taken"]
_PRIORITY_LEVELS = 4096
# Priors are quantized to this grid. Together with ``MAX_DEDICATED_STRATA``, this bounds the number of cells per source.
_PRIOR_RANGE = (1e-6, 1e6)
_PRIOR_STEPS_PER_DOUBLING = 32


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` is either a mapping from source to weight (omitted sources get 0) or a function that adds a ``weight``
    column to a DataFrame of ``source.name`` and ``source_size``. The mix has ``volume`` times the corpus word count and
    at most ``max_copies`` copies of any document. ``preserve`` names the column whose distribution is preserved.
    ``prior`` names a column of relative sampling weights within a source, quantized to about one percent; a null or NaN
    prior defaults to 1. ``seed`` controls which documents have their rates rounded up.
    """

    weights: Mapping[str | None, float] | WeightFunction
    volume: float = 1.0
    max_copies: int = 3
    preserve: str | None = "lang"
    prior: str | None = None
    seed: int = 0

    def __post_init__(self):
        if self.volume < 0 or self.max_copies < 1:
            raise ValueError(
                "The volume must not be negative, and at least one copy must be allowed"
            )


def round_robin_weights(*pattern: float) -> WeightFunction:
    """Return a function that assigns the ``pattern`` weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked_sources = with_global_rank(
            sources, "turn", F.col("source.name").asc_nulls_last()
        )
        weight = F.get(F.lit(list(pattern)), (F.col("turn") % len(pattern)).cast("int"))
        return ranked_sources.withColumn("weight", weight).drop("turn")

    return assign_weights


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count to a DataFrame of ``source.name`` and ``source_size``.

    The volume is allocated in proportion to weight by water-filling. Each target is capped by ``max_copies`` and the
    excess is redistributed: each iteration raises the words per unit of weight until no more sources reach their cap.
    """
    weighted_sources = materialize(
        _with_source_weights(sources, config), "source-weights"
    )
    capacity = F.col("source_size") * config.max_copies
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= weight * words_per_weight
        totals = weighted_sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        n_words, capped_words, uncapped_weight = (value or 0 for value in totals)
        next_words_per_weight = (
            uncapped_weight
            and (config.volume * n_words - capped_words) / uncapped_weight
        )
        if next_words_per_weight <= words_per_weight:
            return weighted_sources.withColumn(
                "target", F.least(weight * words_per_weight, capacity)
            ).drop("weight")
        words_per_weight = next_words_per_weight


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add the sampling plan to each row: its word count (``size``), its source's ``source_size`` and ``target``, its
    sampling ``rate``, that rate rounded to ``copies``, and the resulting number of words (``taken``).

    The result is deterministic regardless of partitioning. A null source or stratum is treated as a separate group.
    Null and empty texts have size 0 and get no copies. Duplicate rows are each counted and get the same number of
    copies. See ``swipewatch.llm`` for column name collisions and empty inputs.
    """
    rows = _with_mix_attributes(docs, config)
    doc_sizes = materialize(rows.drop("row"), "document-sizes")
    stratum_id, n_strata = _assign_stratum_ids(doc_sizes)
    sources = compute_source_targets(
        materialize(_aggregate_cells_by_source(doc_sizes, stratum_id), "mixing-cells"),
        config,
    )
    tilts = fit_stratum_tilts(sources, n_strata, config.max_copies)
    source_scales = materialize(
        sources.withColumn("scale", source_scale(tilts, config.max_copies)).drop(
            "cells"
        ),
        "source-scales",
    )
    uncapped_rate = (
        F.col("prior")
        * F.exp(F.get(F.lit(tilts.tolist()), stratum_id))
        * F.col("scale")
    )

    def add_rates(doc_attributes: DataFrame, source_params: DataFrame) -> DataFrame:
        joined = lookup_join(
            doc_attributes,
            source_params,
            ["source"],
            ["draw"],
            doc_sizes.groupBy("source").count(),
        )
        return _with_sampling_rates(
            joined, F.least(uncapped_rate, F.lit(float(config.max_copies)))
        )

    source_thresholds = materialize(
        source_scales.join(
            _compute_rounding_thresholds(add_rates(doc_sizes, source_scales)),
            "source",
            "left",
        ),
        "rounding-thresholds",
    )
    is_rounded_up = F.coalesce(
        F.col("priority") < F.try_element_at("thresholds", "size_class"), F.lit(False)
    )
    rows_with_copies = add_rates(rows, source_thresholds).withColumn(
        "copies", F.floor("rate") + is_rounded_up.cast("long")
    )
    plan = rows_with_copies.withColumn("taken", F.col("copies") * F.col("size"))
    return plan.withColumn("row", F.col("row").dropFields(*_RESULT_COLUMNS)).select(
        "row.*", *_RESULT_COLUMNS
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the resampled corpus, with each row repeated unchanged according to its ``copies`` in ``plan_mix``."""
    required_cols = {"doc_id", "text", "source", config.preserve, config.prior} - {None}
    plan = plan_mix(
        docs.select(*sorted(required_cols), F.struct("*").alias("_original")), config
    )
    return plan.select(
        F.inline(F.array_repeat("_original", F.col("copies").cast("int")))
    )


def _with_mix_attributes(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Derive the columns used for sampling. The source is wrapped in a struct to make it a null-safe join key."""
    raw_prior = (
        F.nanvl(F.col(config.prior).cast("double"), F.lit(1.0))
        if config.prior
        else F.lit(1.0)
    )
    min_prior, max_prior = map(F.lit, _PRIOR_RANGE)
    log2_prior = F.log2(
        F.least(F.greatest(F.coalesce(raw_prior, F.lit(1.0)), min_prior), max_prior)
    )
    return docs.select(
        pack_row_struct(),
        F.struct(F.col("source").cast("string").alias("name")).alias("source"),
        F.xxhash64(F.col(config.preserve) if config.preserve else F.lit(0)).alias(
            "stratum"
        ),
        word_count().alias("size"),
        (
            2
            ** (
                F.round(log2_prior * _PRIOR_STEPS_PER_DOUBLING)
                / _PRIOR_STEPS_PER_DOUBLING
            )
        ).alias("prior"),
        (
            F.shiftrightunsigned(
                F.xxhash64("doc_id", to_valid_utf8(), F.lit(config.seed)), 11
            )
            / 2**53
        ).alias("draw"),
    )


def _assign_stratum_ids(doc_sizes: DataFrame) -> tuple[Column, int]:
    """Return a stratum ID expression and the number of IDs. All but the largest strata share ID 0."""
    strata_by_size = (
        doc_sizes.groupBy("stratum")
        .agg(F.sum("size").alias("size"))
        .orderBy(F.desc("size"), "stratum")
    )
    top_strata = [row.stratum for row in strata_by_size.take(MAX_DEDICATED_STRATA)]
    return (
        F.array_position(F.lit(top_strata).cast("array<long>"), F.col("stratum")).cast(
            "int"
        ),
        len(top_strata) + 1,
    )


def _aggregate_cells_by_source(doc_sizes: DataFrame, stratum_id: Column) -> DataFrame:
    cells = doc_sizes.groupBy("source", stratum_id.alias("stratum"), "prior").agg(
        F.sum("size").alias("size")
    )
    sorted_cells = F.sort_array(F.collect_list(F.struct("stratum", "prior", "size")))
    return cells.groupBy("source").agg(
        F.sum("size").alias("source_size"), sorted_cells.alias("cells")
    )


def _with_source_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``weight``, treating missing, negative and NaN weights as 0."""
    if callable(config.weights):
        weighted_sources = config.weights(sources)
    else:
        names = pa.array(list(config.weights), pa.string())
        weights = pa.array(config.weights.values(), pa.float64())
        weight_lookup = sources.sparkSession.createDataFrame(
            pa.table({"name": names, "weight": weights})
        )
        weighted_sources = sources.join(
            weight_lookup.select(F.struct("name").alias("source"), "weight"),
            "source",
            "left",
        )
    return weighted_sources.withColumn(
        "weight",
        F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0)),
    )


def _with_sampling_rates(rows: DataFrame, rate_expr: Column) -> DataFrame:
    """Add the sampling ``rate`` and, for non-integer rates, a ``priority``. Lower priorities are rounded up first.

    The priority follows Pareto sampling: it falls below the midpoint with probability equal to the rate's fractional part.
    """
    rows_with_rates = rows.withColumn(
        "rate", F.when(F.col("size") > 0, F.round(rate_expr, 9)).otherwise(0.0)
    )
    fraction = F.col("rate") - F.floor("rate")
    draw = F.col("draw")
    odds_numerator = draw * (1 - fraction)
    odds_denominator = fraction * (1 - draw)
    priority = F.when(
        fraction > 0,
        F.floor(
            _PRIORITY_LEVELS * odds_numerator / (odds_numerator + odds_denominator)
        ),
    )
    return rows_with_rates.withColumns(
        {"priority": priority, "size_class": F.length(F.bin("size"))}
    )


def _compute_rounding_thresholds(rows_with_rates: DataFrame) -> DataFrame:
    """Compute the priority below which rates are rounded up, per source and size class, from a bounded-size histogram."""
    fractional_rows = rows_with_rates.where(F.col("priority").isNotNull())
    expected_words = (F.col("size") * (F.col("rate") - F.floor("rate"))).cast(
        "decimal(28,6)"
    )
    histogram = fractional_rows.groupBy(
        F.col("source.name"), "size_class", "priority"
    ).agg(
        F.sum("size").alias("size"), F.sum(expected_words).cast("double").alias("owed")
    )
    thresholds = histogram.groupBy("name").applyInPandas(
        _choose_thresholds, "name string, size_class int, threshold long"
    )
    threshold_map = F.map_from_entries(
        F.collect_list(F.struct("size_class", "threshold"))
    )
    return thresholds.groupBy(F.struct("name").alias("source")).agg(
        threshold_map.alias("thresholds")
    )


def _choose_thresholds(histogram: pd.DataFrame) -> pd.DataFrame:
    """Choose a threshold per size class, longest documents first, so shorter ones can offset the rounding error."""
    histogram = histogram.sort_values(
        ["size_class", "priority"], ascending=[False, True]
    )
    remaining_budget = remaining_expected_words = histogram["owed"].sum()
    thresholds = []
    for size_class, bins in histogram.groupby("size_class", sort=False):
        expected_words = bins["owed"].sum()
        quota = (
            remaining_budget * expected_words / remaining_expected_words
            if remaining_expected_words > expected_words
            else remaining_budget
        )
        cumulative_words = np.concatenate([[0], bins["size"].cumsum()])
        n_bins = np.abs(cumulative_words - quota).argmin()
        thresholds.append(
            (
                bins["name"].iloc[0],
                size_class,
                bins["priority"].iloc[n_bins - 1] + 1 if n_bins else 0,
            )
        )
        remaining_budget -= cumulative_words[n_bins]
        remaining_expected_words -= expected_words
    return pd.DataFrame(thresholds, columns=["name", "size_class", "threshold"])
