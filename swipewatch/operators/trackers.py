"""Stateful per-key logic that window functions cannot express, because each step depends on earlier results."""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StructField, StructType

TrackerState = tuple

# The column holding a slice's start state. It is serialized as JSON, because Spark's Arrow writer takes quadratic time
# on arrays that are mostly null.
START_STATE_COLUMN = "_start_memory"


class Tracker(ABC):
    """Processes a key's rows in order, maintaining a small state and emitting output values for every row.

    The same tracker works in batch and streaming. Subclasses set the attributes and implement ``scan``. The result is
    always exact, and a hot key converges in a few passes if old rows stop affecting the state. A tracker whose state
    depends on the full history should also override ``summarize`` and ``advance``, or it will need one pass per slice.

    Attributes:
        inputs: The columns passed to ``scan``, as lists. Timestamps are passed as epoch microseconds.
        output_schema: The schema of the per-row output, as DDL.
        memory_schema: The state schema, as DDL. Fields must be scalars or arrays of scalars.
        empty: The initial state of a key that has no rows yet.
        reach: The lookback in rows. Set this if the state depends only on the last N rows; it saves hot keys one pass.
    """

    inputs: tuple[str, ...]
    output_schema: str
    memory_schema: str
    empty: TrackerState
    reach: int | None = None

    @abstractmethod
    def scan(
        self, state: TrackerState, *columns: list
    ) -> tuple[TrackerState, list[tuple]]:
        """Return the updated state and one output tuple per row. Implementations must not mutate ``state``."""

    def remember(self, state: TrackerState, *columns: list) -> TrackerState:
        """Return only the updated state from ``scan``."""
        return self.scan(state, *(column[-(self.reach or 0) :] for column in columns))[
            0
        ]

    def summarize(self, estimated_state: TrackerState, *columns: list) -> Any:
        """Summarize one slice of a hot key for ``advance``, given only an estimate of its start state."""
        if self.reach:
            return [column[-self.reach :] for column in columns]
        return estimated_state, self.scan(estimated_state, *columns)[0]

    def advance(self, state: TrackerState, summary: Any) -> tuple[TrackerState, bool]:
        """Apply a slice summary to ``state``, and return the end state and whether it is exact or a better estimate.

        The result must be exact whenever ``state`` equals the estimate that the summary was computed from.
        """
        if self.reach:
            return self.scan(state, *summary)[0], True
        estimated_state, end_state = summary
        return end_state, state == estimated_state


class StateOnlyTracker(Tracker):
    """Maintains another tracker's state without emitting output, for runs that get the signal from a window function."""

    output_schema = "struct<>"

    def __init__(self, inner: Tracker):
        self.inputs = inner.inputs
        self.memory_schema = inner.memory_schema
        self.empty = inner.empty
        self.reach = inner.reach
        self._inner = inner

    def scan(
        self, state: TrackerState, *columns: list
    ) -> tuple[TrackerState, list[tuple]]:
        return self._inner.remember(state, *columns), [()] * len(columns[0])


class TrackerSet:
    """Named trackers that process the same rows together. Their combined state is a tuple of the individual states."""

    def __init__(self, trackers: Mapping[str, Tracker]):
        self.members = list(trackers.values())
        self.inputs = list(
            dict.fromkeys(
                column for tracker in self.members for column in tracker.inputs
            )
        )
        self.empty = tuple(tracker.empty for tracker in self.members)
        self.memory_type = StructType(
            [
                StructField(name, StructType.fromDDL(tracker.memory_schema))
                for name, tracker in trackers.items()
            ]
        )
        self._memory_fields = [
            (field.name, field.dataType.names) for field in self.memory_type
        ]
        self._outputs = {
            name: StructType.fromDDL(tracker.output_schema)
            for name, tracker in trackers.items()
        }
        self.output_fields = [
            StructField(f"_{name}_{field.name}", field.dataType)
            for name, schema in self._outputs.items()
            for field in schema
        ]

    def new_reports(self) -> list[list[tuple]]:
        """Create one empty output buffer per tracker for ``scan`` to append to."""
        return [[] for _ in self.members]

    def scan(
        self,
        state: TrackerState,
        columns: Mapping[str, list],
        row_range: slice,
        buffers: list[list[tuple]],
    ) -> TrackerState:
        """Run all trackers on a range of one key's rows, append the outputs to ``buffers`` and return the new state."""
        updated_states = []
        for tracker, tracker_state, buffer in zip(self.members, state, buffers):
            tracker_state, outputs = tracker.scan(
                tracker_state, *[columns[name][row_range] for name in tracker.inputs]
            )
            buffer += outputs
            updated_states.append(tracker_state)
        return tuple(updated_states)

    def output_columns(self, buffers: list[list[tuple]]) -> list[Sequence]:
        """Transpose the output buffers into one sequence of values for each of ``output_fields``."""
        return [
            [row[index] for row in buffer]
            for buffer, schema in zip(buffers, self._outputs.values())
            for index in range(len(schema))
        ]

    def output_structs(self) -> list[Column]:
        """Nest the flat ``output_fields`` into one struct column per tracker, skipping trackers without output."""
        return [
            F.struct(
                *(F.col(f"_{name}_{field}").alias(field) for field in schema.names)
            ).alias(name)
            for name, schema in self._outputs.items()
            if schema.names
        ]

    def parse_memory(self, state_json: str | None) -> TrackerState:
        """Parse the combined state from ``to_json`` of a ``memory_type`` struct. Missing trackers get ``empty``."""
        states = json.loads(state_json or "{}")
        if states and ('"NaN"' in state_json or 'Infinity"' in state_json):
            states = _restore_json_value(states, self.memory_type)
        return tuple(
            tuple(map(states[name].get, fields)) if name in states else empty_state
            for (name, fields), empty_state in zip(self._memory_fields, self.empty)
        )


def to_tracker_inputs(column: pa.Array | pa.ChunkedArray) -> list:
    """Convert an Arrow column to the list that trackers expect, with timestamps as epoch microseconds."""
    if pa.types.is_timestamp(column.type):
        column = column.cast(pa.int64())
    return column.to_pandas(integer_object_nulls=True).tolist()


def _restore_json_value(value: Any, data_type: DataType) -> Any:
    """Restore non-finite doubles, which Spark serializes as strings. The JSON round trip changes no other values."""
    if isinstance(value, dict) and isinstance(data_type, StructType):
        return {
            name: _restore_json_value(item, data_type[name].dataType)
            for name, item in value.items()
        }
    if isinstance(value, list) and str in map(type, value):
        return [_restore_json_value(item, data_type.elementType) for item in value]
    return (
        float(value)
        if isinstance(value, str) and isinstance(data_type, DoubleType)
        else value
    )
