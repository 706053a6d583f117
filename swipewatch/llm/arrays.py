"""Small NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2**20
_ROW_BYTES = 512


def blocks(texts: pa.Array) -> list[slice]:
    """Divide texts into runs of about ``BLOCK_BYTES``, so that working arrays stay small."""
    filled = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES)
    return [
        slice(begin, end)
        for begin, end in pairwise(find_run_boundaries(filled // BLOCK_BYTES).tolist())
    ]


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Cut rows that are sorted by ``key`` anew, into batches of about ``BLOCK_BYTES`` that divide no group."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        if not batch.num_rows:
            continue
        firsts = find_run_boundaries(batch[key].to_numpy())[:-1]
        cuts = firsts[
            find_run_boundaries(
                firsts * (batch.nbytes // batch.num_rows) // BLOCK_BYTES
            )[:-1]
        ].tolist()
        yield from (batch[begin:end] for begin, end in pairwise(cuts))
        pending = batch[cuts[-1] :]
    if pending is not None:
        yield pending


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Where each run of rows that are equal in all ``columns`` begins, followed by the number of rows."""
    begins = np.ones(len(columns[0]) + 1, dtype=bool)
    begins[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(begins)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these sizes begins, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of consecutive runs of these sizes: its run, and its place in that run."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) - sizes_to_offsets(sizes)[run]


def build_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 step: a bijection of unsigned 64-bit integers whose results look random."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed
