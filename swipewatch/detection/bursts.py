"""High-frequency transaction detection. The ``burst`` signal has the ``size`` of the card's current burst.

A range window cannot compute this signal: the count resets after every alarm and follows arrival order, so a late
transaction is counted together with the newer ones still held in state.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import functions as F

from swipewatch.detection.rules import Rule
from swipewatch.functions.times import SECOND
from swipewatch.operators.trackers import TrackerState, Tracker
from swipewatch.schemas import HIGH_FREQUENCY
from swipewatch.settings import Thresholds

# For each candidate row for a slice's first alarm: the slice-local count at that row, the window start at that row,
# and the state at the end of the slice. Followed by the final window start and state for a slice with no alarm.
_BurstSummary = tuple[list[tuple[int, int, list[int]]], int, list[int]]


class BurstTracker(Tracker):
    """Tracks the timestamps that count towards a burst, in ascending order."""

    inputs = ("ts",)
    output_schema = "size bigint"
    memory_schema = "micros array<bigint>"
    empty = ([],)

    def __init__(self, seconds: float, max_transactions: int):
        self._span = round(seconds * SECOND)
        self._allowed = max_transactions

    def scan(
        self, state: TrackerState, timestamps: list[int]
    ) -> tuple[TrackerState, list[tuple]]:
        window = sorted(state[0])
        sizes = [(size,) for size in self._sizes(window, timestamps)]
        return (window,), sizes

    def summarize(
        self, estimated_state: TrackerState, timestamps: list[int]
    ) -> _BurstSummary:
        """Summarize the slice for every possible initial state, so ``estimated_state`` is not needed.

        An alarm clears the state, so carried-over timestamps only determine where the first alarm occurs. Their count
        can only decrease, so it must be one of the few rows where the slice-local count first reaches 1, 2 and so on.
        """
        local_window: list[int] = []
        sizes = list(self._sizes(local_window, timestamps))
        candidates = []
        for local_size in range(1, max(sizes) + 1):
            start = sizes.index(local_size) + 1
            window: list[int] = []
            # Once this run and the empty-state run raise an alarm on the same row, they are identical from there on.
            size_pairs = zip(
                self._sizes(window, timestamps[start:]), islice(sizes, start, None)
            )
            converges = any(
                size == reference_size > self._allowed
                for size, reference_size in size_pairs
            )
            candidates.append(
                (
                    local_size,
                    max(timestamps[:start]) - self._span,
                    local_window if converges else window,
                )
            )
        return candidates, max(timestamps) - self._span, local_window

    def advance(
        self, state: TrackerState, summary: _BurstSummary
    ) -> tuple[TrackerState, bool]:
        candidates, final_window_start, local_window = summary
        for local_size, window_start, final_window in candidates:
            if local_size + sum(ts >= window_start for ts in state[0]) > self._allowed:
                return (final_window,), True
        return (
            sorted(local_window + [ts for ts in state[0] if ts >= final_window_start]),
        ), True

    def _sizes(self, window: list[int], timestamps: list[int]) -> Iterator[int]:
        """Yield the burst size at each row, updating ``window`` in place."""
        for ts in timestamps:
            del window[: bisect_left(window, ts - self._span)]
            insort(window, ts)
            size = len(window)
            if size > self._allowed:
                window.clear()
            yield size


def burst_rule(thresholds: Thresholds) -> Rule:
    size = F.col("burst.size")
    details = {
        "transaction_count": size,
        "time_window_seconds": F.lit(float(thresholds.burst_seconds)),
    }
    return Rule(HIGH_FREQUENCY, size > thresholds.max_transactions, details)
