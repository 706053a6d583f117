"""Hash-based suffix sorting for the bounded groups processed by a single task.

Precomputed polynomial prefix hashes allow any two substrings to be compared in constant time, so a binary search finds
the longest common prefix (LCP) of two suffixes in logarithmic time. A merge sort orders the suffixes using that
comparison. The result is verified against the raw bytes and recomputed with another base if a hash collision broke it.
"""

from dataclasses import dataclass

import numpy as np

from swipewatch.llm.arrays import expand_runs, sizes_to_offsets

# A Mersenne prime, small enough that the product of two residues fits in 64 bits.
MODULUS = 2**31 - 1
_MAX_ATTEMPTS = 64


@dataclass(frozen=True)
class SuffixArray:
    """Sorted suffix indices (``order``) and the LCP length in bytes of each with its predecessor (``common``)."""

    order: np.ndarray
    common: np.ndarray


def sort_suffixes(
    data: bytes,
    starts: np.ndarray,
    ends: np.ndarray,
    group_sizes: np.ndarray,
    modulus: int = MODULUS,
) -> SuffixArray:
    """Sort the suffixes ``data[start:end]`` within consecutive groups. The first suffix of each group has LCP 0."""
    _, rank_in_group = expand_runs(group_sizes)
    non_first_idx = np.flatnonzero(rank_in_group > 0)
    for base in (
        np.random.default_rng(0).integers(2, modulus - 1, _MAX_ATTEMPTS).tolist()
    ):
        suffixes = HashedSuffixes(data, starts, ends, base, modulus)
        order = _merge_sort(suffixes, group_sizes)
        previous = order[non_first_idx - 1]
        current = order[non_first_idx]
        lcp = np.zeros(len(order), np.int64)
        lcp[non_first_idx] = suffixes.common_extension(previous, current)
        if np.bincount(order, minlength=len(order)).all() and suffixes.verify(
            previous, current, lcp[non_first_idx]
        ):
            return SuffixArray(order, lcp)
    raise ArithmeticError(
        f"Hashes modulo {modulus} collided under {_MAX_ATTEMPTS} bases"
    )


class HashedSuffixes:
    """Vectorized pairwise comparison of suffixes of ``data``, given arrays of suffix indices."""

    def __init__(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray, base: int, modulus: int
    ):
        self._data = data
        self._starts = starts
        self._lengths = ends - starts
        self._modulus = modulus
        self._bytes = np.frombuffer(data + b"\0", np.uint8)
        self._powers = np.ones(len(self._bytes), np.int64)
        n_computed = 1
        while n_computed < len(self._powers):
            next_powers = self._powers[n_computed : 2 * n_computed]
            next_powers[:] = self._reduce(
                self._powers[: len(next_powers)] * pow(base, n_computed, modulus)
            )
            n_computed *= 2
        self._prefixes = sizes_to_offsets(self._reduce(self._bytes * self._powers))

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair by comparing hashes. A collision can only overestimate it."""
        left_start = self._starts[left]
        right_start = self._starts[right]
        left_prefix = self._prefixes[left_start]
        right_prefix = self._prefixes[right_start]
        # Each hash is scaled by base ** start; cross-multiplying by the other's factor makes the two comparable.
        left_scale = self._powers[right_start]
        right_scale = self._powers[left_start]
        max_lcp = np.minimum(self._lengths[left], self._lengths[right])
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(int(max_lcp.max(initial=0)).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), max_lcp)
            left_hash = (
                self._reduce(self._prefixes[left_start + candidate] - left_prefix)
                * left_scale
            )
            right_hash = (
                self._reduce(self._prefixes[right_start + candidate] - right_prefix)
                * right_scale
            )
            lcp = np.where(self._reduce(left_hash - right_hash) == 0, candidate, lcp)
        return lcp

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a negative value where the left suffix sorts first, positive where the right does, and zero on ties."""
        lcp = self.common_extension(left, right)
        return self._byte_after(left, lcp) - self._byte_after(right, lcp)

    def verify(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that each pair is in order and shares a prefix of exactly ``lcp`` bytes."""
        left_next = self._byte_after(left, lcp)
        right_next = self._byte_after(right, lcp)
        pairs = zip(
            self._starts[left].tolist(), self._starts[right].tolist(), lcp.tolist()
        )
        in_order = ((left_next < right_next) | (left_next < 0)).all()
        return bool(in_order) and all(
            self._data[a : a + size] == self._data[b : b + size] for a, b, size in pairs
        )

    def _byte_after(self, suffix_idx: np.ndarray, length: np.ndarray) -> np.ndarray:
        byte = self._bytes[self._starts[suffix_idx] + length].astype(np.int16)
        return np.where(length < self._lengths[suffix_idx], byte, -1)

    def _reduce(self, values: np.ndarray) -> np.ndarray:
        # In NumPy, floor division by a constant is several times faster than the modulo operator.
        return values - values // self._modulus * self._modulus


def _merge_sort(suffixes: HashedSuffixes, group_sizes: np.ndarray) -> np.ndarray:
    """Run a bottom-up merge sort on all groups at once, placing each suffix by binary search in the adjacent run."""
    group_idx, rank_in_group = expand_runs(group_sizes)
    group_start = sizes_to_offsets(group_sizes)[group_idx]
    group_size = group_sizes[group_idx]
    order = np.arange(len(group_idx))
    width = 1
    while width < group_sizes.max(initial=0):
        active = np.flatnonzero((rank_in_group // width ^ 1) * width < group_size)
        run, rank_in_run = np.divmod(rank_in_group[active], width)
        other_run_start = group_start[active] + (run ^ 1) * width
        low = other_run_start.copy()
        high = np.minimum(
            other_run_start + width, group_start[active] + group_size[active]
        )
        while len(pending := np.flatnonzero(low < high)):
            middle = (low[pending] + high[pending]) // 2
            # Keep the sort stable: on ties, suffixes from the left run come first.
            precedes = (
                suffixes.compare(order[middle], order[active[pending]])
                < run[pending] % 2
            )
            low[pending[precedes]] = middle[precedes] + 1
            high[pending[~precedes]] = middle[~precedes]
        order[
            group_start[active]
            + (run - run % 2) * width
            + rank_in_run
            + low
            - other_run_start
        ] = order[active]
        width *= 2
    return order
