"""Entropy balancing: compute sampling rates that meet size targets while staying closest to the prior rates.

The rates minimise ``sum(size * (rate * log(rate / prior) - rate))``, subject to a rate cap and to every source meeting
its target (Hainmueller, "Entropy Balancing for Causal Effects", 2012). Strata that span sources, such as languages,
should keep their proportions. This can conflict with the targets, so it is a soft constraint. The solution is

    rate = min(cap, prior * exp(source tilt + stratum tilt))

where the tilts minimise a convex dual. For fixed tilts of the few strata, the sources are independent, so each task
solves for its own sources with Newton's method and sums their contributions to the reduced dual's gradient and Hessian.
The Newton step for the strata is computed from these sums, whose size does not depend on the number of sources.

Input DataFrames have one row per source, with columns ``source_size``, ``target`` and ``cells``. Each cell holds the
total ``size`` of the source's documents for one combination of ``stratum`` (a zero-based index) and ``prior``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.arrays import expand_runs

# Relative deviation of a stratum from its target per unit of tilt.
STRATUM_TOLERANCE = 0.02

_TOLERANCE = 1e-6
# Strata that have not converged after this many iterations conflict with the source targets and keep their latest
# tilts. Source targets are met regardless of the stratum tilts.
_MAX_ITERATIONS = 20
_TRUST_RADIUS = 2.0


@dataclass(frozen=True)
class Cells:
    """The ``targets`` and flattened cells of a batch of sources. ``source`` is each cell's index into the batch."""

    targets: np.ndarray
    source: np.ndarray
    stratum: np.ndarray
    prior: np.ndarray
    size: np.ndarray
    max_rate: float

    @classmethod
    def of(cls, targets: pa.Array, cells: pa.Array, max_rate: float) -> "Cells":
        source_idx, _ = expand_runs(cells.value_lengths().to_numpy())
        fields = (
            cells.flatten().field(name).to_numpy()
            for name in ("stratum", "prior", "size")
        )
        return cls(targets.to_numpy(), source_idx, *fields, max_rate)

    def scales(self, tilts: np.ndarray) -> np.ndarray:
        """Solve for the scale, ``exp(source tilt)``, at which each source meets its target given the stratum ``tilts``.

        A source's sampled size is concave and piecewise linear in its scale, so Newton's method from 0 terminates at
        the exact solution.
        """
        unscaled_rates = self._unscaled(tilts)
        scales = np.zeros(len(self.targets))
        while True:
            is_capped = unscaled_rates * scales[self.source] >= self.max_rate
            slopes = np.bincount(self.source, self.size * unscaled_rates * ~is_capped)
            remaining_targets = self.targets - self.max_rate * np.bincount(
                self.source, self.size * is_capped
            )
            next_scales = np.maximum(
                scales, remaining_targets / np.where(slopes > 0, slopes, np.inf)
            )
            if not (next_scales > scales).any():
                return scales
            scales = next_scales

    def sums(self, tilts: np.ndarray) -> np.ndarray:
        """Return one column per stratum: total words, sampled words, and the latter's derivative for each tilt."""
        rates = np.minimum(
            self._unscaled(tilts) * self.scales(tilts)[self.source], self.max_rate
        )
        uncapped_words = np.zeros((len(self.targets), len(tilts)))
        np.add.at(
            uncapped_words,
            (self.source, self.stratum),
            self.size * rates * (rates < self.max_rate),
        )
        source_totals = uncapped_words.sum(axis=1, keepdims=True)
        hessian = np.diag(uncapped_words.sum(axis=0)) - uncapped_words.T @ (
            uncapped_words / np.where(source_totals > 0, source_totals, 1)
        )
        word_counts = [
            np.bincount(self.stratum, self.size * weight, len(tilts))
            for weight in (1, rates)
        ]
        return np.vstack([*word_counts, hessian])

    def _unscaled(self, tilts: np.ndarray) -> np.ndarray:
        return self.prior * np.exp(tilts[self.stratum])


def fit_stratum_tilts(
    sources_df: DataFrame, n_strata: int, max_rate: float
) -> np.ndarray:
    """Fit the stratum tilts. Sources with a zero target or sampled entirely at the cap are fixed, so are excluded."""
    adjustable_df = sources_df.filter(
        (F.col("target") > 0) & (F.col("target") < max_rate * F.col("source_size"))
    )
    return minimise_dual(
        partial(
            _aggregate_cell_sums, adjustable_df.select("target", "cells"), max_rate
        ),
        n_strata,
    )


def source_scale(tilts: np.ndarray, max_rate: float) -> Column:
    """Return each source's scale, ``exp(source tilt)``, given the stratum ``tilts``."""

    def solve_scales(targets: pa.Array, cells: pa.Array) -> pa.Array:
        return pa.array(Cells.of(targets, cells, max_rate).scales(tilts))

    return F.arrow_udf(solve_scales, "double")("target", "cells")


def minimise_dual(
    compute_sums: Callable[[np.ndarray], np.ndarray], n_strata: int
) -> np.ndarray:
    """Solve for the stratum tilts with Newton's method. ``compute_sums`` returns ``Cells.sums`` over all sources."""
    tilts = np.zeros(n_strata)
    for _ in range(_MAX_ITERATIONS):
        sizes, sampled_sizes, *hessian = compute_sums(tilts)
        targets = sizes * sampled_sizes.sum() / max(sizes.sum(), 1)
        regularisation = STRATUM_TOLERANCE * np.where(targets > 0, targets, 1)
        gradient = sampled_sizes - targets + regularisation * tilts
        if (np.abs(gradient) <= _TOLERANCE * np.maximum(targets, sampled_sizes)).all():
            break
        # Gradient-based damping bounds the step when rates are capped or far from optimal, and vanishes at convergence.
        damped_hessian = np.array(hessian) + np.diag(
            regularisation + np.abs(gradient) / _TRUST_RADIUS
        )
        tilts = tilts - np.linalg.solve(damped_hessian, gradient).clip(
            -_TRUST_RADIUS, _TRUST_RADIUS
        )
    return tilts


def _aggregate_cell_sums(
    sources_df: DataFrame, max_rate: float, tilts: np.ndarray
) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = np.ravel(
            sum(
                (
                    Cells.of(batch["target"], batch["cells"], max_rate).sums(tilts)
                    for batch in batches
                ),
                0.0,
            )
        )
        yield pa.record_batch(
            {
                "entry": np.flatnonzero(partial_sums),
                "value": partial_sums[partial_sums != 0],
            }
        )

    entries = (
        sources_df.mapInArrow(sum_partition, "entry long, value double")
        .groupBy("entry")
        .agg(F.sum("value"))
        .toArrow()
    )
    sums = np.zeros((len(tilts) + 2, len(tilts)))
    sums.flat[entries[0].to_numpy()] = entries[1].to_numpy()
    return sums
