"""Reset any tracker's state after an idle timeout, without an extra scan."""

from itertools import pairwise
from typing import Any

from swipewatch.operators.trackers import TrackerState, Tracker

# The state field added by an expiring tracker: the timestamp of the key's last row, in microseconds.
SEEN_AT = "_seen_at"

# The timestamps of a slice's first and last row, whether a timeout occurs between them, and either the state produced
# by the rows after the last timeout or, if there is none, the inner tracker's summary of the whole slice.
_Summary = tuple[int | None, int | None, bool, Any]


class ExpiringTracker(Tracker):
    """Wraps a tracker and resets its state when ``time_column`` advances by over ``idle_micros`` between two rows."""

    def __init__(self, inner: Tracker, time_column: str, idle_micros: int):
        self.inputs = (time_column, *inner.inputs)
        self.output_schema = inner.output_schema
        self.memory_schema = f"{inner.memory_schema}, {SEEN_AT} bigint"
        self.empty = (*inner.empty, None)
        self._inner = inner
        self._idle = idle_micros

    def scan(
        self, state: TrackerState, timestamps: list[int], *columns: list
    ) -> tuple[TrackerState, list[tuple]]:
        inner_state = state[:-1]
        reset_indices = self._pauses(state[-1], timestamps)
        if not reset_indices:
            inner_state, outputs = self._inner.scan(inner_state, *columns)
            return (*inner_state, timestamps[-1]), outputs
        outputs = []
        for start, stop in pairwise(sorted({0, *reset_indices, len(timestamps)})):
            initial_state = (
                self._inner.empty if start >= reset_indices[0] else inner_state
            )
            inner_state, session_outputs = self._inner.scan(
                initial_state, *[column[start:stop] for column in columns]
            )
            outputs += session_outputs
        return (*inner_state, timestamps[-1]), outputs

    def summarize(
        self, estimated_state: TrackerState, timestamps: list[int], *columns: list
    ) -> _Summary:
        if reset_indices := self._pauses(None, timestamps):
            inner_result = self._inner.scan(
                self._inner.empty, *[column[reset_indices[-1] :] for column in columns]
            )[0]
        else:
            inner_result = self._inner.summarize(
                self._remembered(estimated_state, timestamps[0]), *columns
            )
        return timestamps[0], timestamps[-1], bool(reset_indices), inner_result

    def advance(
        self, state: TrackerState, summary: _Summary
    ) -> tuple[TrackerState, bool]:
        first_timestamp, last_timestamp, has_timeout, inner_result = summary
        if has_timeout:
            return (*inner_result, last_timestamp), True
        next_state, is_exact = self._inner.advance(
            self._remembered(state, first_timestamp), inner_result
        )
        return (*next_state, last_timestamp), is_exact

    def _remembered(self, state: TrackerState, timestamp: int | None) -> TrackerState:
        """Return the inner tracker's state, or its empty state if it has expired by ``timestamp``."""
        return self._inner.empty if self._pauses(state[-1], [timestamp]) else state[:-1]

    def _pauses(
        self, last_seen_at: int | None, timestamps: list[int | None]
    ) -> list[int]:
        """Return the indices of rows that follow an idle timeout. A null timestamp neither starts nor ends a gap."""
        reset_indices = []
        for index, timestamp in enumerate(timestamps):
            if (
                last_seen_at is not None
                and timestamp is not None
                and timestamp - last_seen_at > self._idle
            ):
                reset_indices.append(index)
            last_seen_at = timestamp
        return reset_indices
