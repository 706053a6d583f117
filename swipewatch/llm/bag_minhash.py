"""BagMinHash signatures for the shingle multisets (bags) of a block of texts.

Implements Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (2018). Weights are discretised into unit
levels, and a shingle that occurs n times covers the lowest n levels. Each level of each shingle is a Poisson process
with rate 1 whose points are assigned to random signature slots; each slot stores its earliest point. Two bags match in
a slot if and only if that point comes from a level both cover, so the collision probability equals their weighted
Jaccard similarity.

Levels are not enumerated individually. A range of levels is treated as one process with the summed rate, and is split
in half only when it has a point early enough to affect the signature. The cost per text therefore scales with the
number of distinct shingles and the signature length, rather than with their product or with the weights.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from swipewatch.llm.arrays import (
    expand_runs,
    sizes_to_offsets,
    find_run_boundaries,
    splitmix64,
)
from swipewatch.llm.words import TokenizedTexts

_EMPTY_SLOT = np.uint64(2**64 - 1)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class Bags:
    """The distinct ``shingles`` of each text, with their text index (``owner``) and occurrence ``counts``."""

    owner: np.ndarray
    shingles: np.ndarray
    counts: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "Bags":
        text_idx, hashes = TokenizedTexts(texts).shingles(shingle_words)
        weights = np.bincount(text_idx, minlength=len(texts))
        for start, end in pairwise(sizes_to_offsets(weights).tolist()):
            hashes[start:end].sort()
        boundaries = find_run_boundaries(text_idx, hashes)
        return cls(
            text_idx[boundaries[:-1]],
            hashes[boundaries[:-1]],
            np.diff(boundaries),
            weights,
        )

    def tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and a hash of each shingle occurrence. Their set overlap equals the bag overlap."""
        shingle_idx, occurrence = expand_runs(self.counts)
        return self.owner[shingle_idx], (
            self.shingles[shingle_idx] + occurrence.astype(np.uint64)
        ).view(np.int64)


def signatures(bags: Bags, slots: int) -> np.ndarray:
    """Compute one signature row of ``slots`` values per bag. Rows for empty bags are undefined."""
    slot_minimums = np.full((len(bags.weights), slots), _EMPTY_SLOT)
    # Most bags fill every slot within this time horizon; for the rest, it is doubled until they do.
    horizon = slots * (np.log(slots) + 2.5) / np.maximum(bags.weights, 1)
    unfinished = bags.weights > 0
    while unfinished.any():
        mask = unfinished[bags.owner]
        text_idx, time, seed = _generate_first_points(
            bags.owner[mask], bags.shingles[mask], bags.counts[mask], horizon
        )
        _update_slot_minimums(slot_minimums, text_idx, time, seed, horizon)
        unfinished &= (slot_minimums == _EMPTY_SLOT).any(axis=1)
        horizon *= 2
    return slot_minimums & _LOW_32_BITS_MASK


def _generate_first_points(
    text_idx: np.ndarray, shingles: np.ndarray, counts: np.ndarray, horizon: np.ndarray
) -> list[np.ndarray]:
    """Return the text index, time and seed of each covered level's first point, if it falls before the horizon.

    Splitting starts from the level ranges (0, 1], (1, 2], (2, 4] and so on. When a range is split, a random half
    inherits its point, and the other half draws a new waiting time starting from that point.
    """
    shingle_idx, range_idx = expand_runs(np.frexp(counts - 1)[1] + 1)
    range_start = (1 << range_idx) >> 1
    text_idx = text_idx[shingle_idx]
    n_covered = counts[shingle_idx] - range_start
    n_levels = np.maximum(range_start, 1)
    seed = splitmix64(shingles[shingle_idx] + range_idx.astype(np.uint64))
    time = _sample_exponential(seed) / n_levels
    first_points = []
    while len(text_idx):
        is_active = (n_covered > 0) & (time < horizon[text_idx])
        leaf_idx = np.flatnonzero(is_active & (n_levels == 1))
        first_points.append((text_idx[leaf_idx], time[leaf_idx], seed[leaf_idx]))
        parent_idx = np.repeat(np.flatnonzero(is_active & (n_levels > 1)), 2)
        is_upper_half = np.arange(len(parent_idx)) % 2
        inherits_point = (
            splitmix64(seed[parent_idx]) >> np.uint64(63)
        ) == is_upper_half
        text_idx = text_idx[parent_idx]
        n_levels = n_levels[parent_idx] // 2
        n_covered = n_covered[parent_idx] - is_upper_half * n_levels
        seed = splitmix64(seed[parent_idx] + (is_upper_half + 1).astype(np.uint64))
        time = time[parent_idx] + np.where(
            inherits_point, 0, _sample_exponential(seed) / n_levels
        )
    return [np.concatenate(column) for column in zip(*first_points)]


def _update_slot_minimums(
    slot_minimums: np.ndarray,
    text_idx: np.ndarray,
    time: np.ndarray,
    seed: np.ndarray,
    horizon: np.ndarray,
):
    """Generate each level's points up to the horizon in growing batches, and keep the earliest point per slot.

    Each entry packs the time into its high 32 bits, so entries sort by time, and the point's hash into its low 32 bits.
    """
    slots = slot_minimums.shape[1]
    n_drawn = 0
    while len(text_idx):
        batch_size = n_drawn // 2 + 1
        draws = splitmix64(
            seed + np.arange(n_drawn, n_drawn + batch_size, dtype=np.uint64)[:, None]
        )
        times = np.cumsum(
            np.vstack([time, _sample_exponential(splitmix64(draws))]), axis=0
        )
        in_horizon = times < horizon[text_idx]
        slot = ((draws >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)).astype(
            np.int64
        )
        entry = (
            times[:-1].astype(np.float32).view(np.uint32).astype(np.uint64)
            << np.uint64(32)
            | draws & _LOW_32_BITS_MASK
        )
        np.minimum.at(
            slot_minimums.reshape(-1),
            (text_idx * slots + slot)[in_horizon[:-1]],
            entry[in_horizon[:-1]],
        )
        active_idx = np.flatnonzero(in_horizon[-1])
        text_idx = text_idx[active_idx]
        time = times[-1][active_idx]
        seed = seed[active_idx]
        n_drawn += batch_size


def _sample_exponential(random_bits: np.ndarray) -> np.ndarray:
    """Convert random bits to exponentially distributed waiting times with mean 1."""
    return -np.log(((random_bits >> np.uint64(11)).view(np.int64) + 1) * 2.0**-53)
