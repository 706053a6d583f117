"""Run trackers over a DataFrame with exact results, without processing a whole hot key in a single task.

Every slice is scanned independently from its key's state at that point: the empty state, a saved state or, after a
slice boundary, the state computed by ``speculation``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from swipewatch.operators.slicing import SLICE_COLUMN, Slicing
from swipewatch.operators.speculation import compute_boundary_states
from swipewatch.operators.trackers import (
    START_STATE_COLUMN,
    TrackerSet,
    to_tracker_inputs,
)

STATE_COLUMN = "memory"
_IS_SEED = "_is_seed"
_IS_LAST = "_is_last"


def run_trackers(
    sliced_df: DataFrame,
    slicing: Slicing,
    trackers: TrackerSet,
    initial_state_df: DataFrame | None = None,
    keep_memory: bool = False,
) -> DataFrame:
    """Add the trackers' outputs. With ``keep_memory``, also add each key's final state as ``memory`` on its last row."""
    df = sliced_df.withColumns(
        {_IS_SEED: F.lit(False), START_STATE_COLUMN: F.lit(None).cast("string")}
    )
    sort_columns, seed_df = list(slicing.order), None
    if initial_state_df is not None:
        # Prepend each key's saved state to its first slice as a seed row; a join would duplicate it on every row.
        seed_df = slicing.assign_first(
            initial_state_df.select(
                *slicing.keys, F.to_json(STATE_COLUMN).alias(START_STATE_COLUMN)
            )
        )
        df = df.unionByName(
            seed_df.withColumn(_IS_SEED, F.lit(True)), allowMissingColumns=True
        )
        sort_columns.insert(0, F.desc(_IS_SEED))
    slice_window = Window.partitionBy(*slicing.group).orderBy(*sort_columns)
    df = df.withColumn(_IS_LAST, F.lead(SLICE_COLUMN).over(slice_window).isNull())

    if slicing.cut_count:
        boundary_id = F.when(
            F.lag(SLICE_COLUMN).over(slice_window).isNull() & slicing.has_previous(),
            F.col(SLICE_COLUMN) - 1,
        )
        # Safe to broadcast: one row per boundary, and MAX_CUTS limits the number of boundaries.
        boundary_states_df = F.broadcast(
            compute_boundary_states(sliced_df, slicing, trackers, seed_df)
        )
        df = df.withColumn("_cut", boundary_id).join(boundary_states_df, "_cut", "left")
        df = df.withColumn(
            START_STATE_COLUMN, F.coalesce("_cut_memory", START_STATE_COLUMN)
        ).drop("_cut", "_cut_memory")

    passthrough_columns = [*sliced_df.columns, _IS_SEED]
    scanned_df = _scan_slices(
        df.sortWithinPartitions(*slicing.group, *sort_columns),
        passthrough_columns,
        trackers,
        keep_memory,
    )
    if keep_memory:
        final_state = F.when(~slicing.has_next(), F.col(STATE_COLUMN))
        return scanned_df.select(
            *passthrough_columns,
            *trackers.output_structs(),
            final_state.alias(STATE_COLUMN),
        )
    return select_tracked_rows(
        scanned_df.select(*passthrough_columns, *trackers.output_structs())
    )


def select_tracked_rows(resumed_df: DataFrame) -> DataFrame:
    """Select the input rows and their tracker outputs from a ``Sequences.resume`` result, dropping seed rows."""
    return resumed_df.where(~F.col(_IS_SEED)).drop(_IS_SEED, STATE_COLUMN)


def select_final_state(resumed_df: DataFrame) -> DataFrame:
    """Select each key's final state (``memory``) from a ``Sequences.resume`` result, with its last input row if any."""
    return resumed_df.where(F.col(STATE_COLUMN).isNotNull()).drop(_IS_SEED)


def _scan_slices(
    df: DataFrame,
    passthrough_columns: list[str],
    trackers: TrackerSet,
    keep_memory: bool,
) -> DataFrame:
    """Run the trackers over sorted slices, one Arrow batch at a time."""
    fields = [
        StructField(name, df.schema[name].dataType) for name in passthrough_columns
    ] + trackers.output_fields
    schema = StructType(
        [*fields, StructField(STATE_COLUMN, trackers.memory_type)]
        if keep_memory
        else fields
    )
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = trackers.empty
        for batch in batches:
            is_seed, is_last = (
                batch[flag].to_numpy(zero_copy_only=False)
                for flag in (_IS_SEED, _IS_LAST)
            )
            columns = {
                name: to_tracker_inputs(batch[name])
                for name in (*trackers.inputs, START_STATE_COLUMN)
            }
            buffers = trackers.new_reports()
            final_states = []
            start = 0
            for stop in [*(np.flatnonzero(is_last[:-1]) + 1).tolist(), len(batch)]:
                if state_json := columns[START_STATE_COLUMN][start]:
                    state = trackers.parse_memory(state_json)
                if is_seed[start]:
                    start += 1
                if start < stop:
                    state = trackers.scan(state, columns, slice(start, stop), buffers)
                if is_last[stop - 1]:
                    final_states.append(state)
                    state = trackers.empty
                start = stop
            outputs = zip(
                trackers.output_columns(buffers),
                arrow_schema.types[len(passthrough_columns) :],
            )
            arrays = [
                _scatter_values(values, ~is_seed, data_type)
                for values, data_type in outputs
            ]
            if keep_memory:
                arrays.append(
                    _scatter_values(
                        final_states, is_last, arrow_schema.field(STATE_COLUMN).type
                    )
                )
            yield pa.RecordBatch.from_arrays(
                batch.select(passthrough_columns).columns + arrays,
                names=arrow_schema.names,
            )

    return df.mapInArrow(scan_partition, schema)


def _scatter_values(
    values: list, valid_mask: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow array with ``values`` at the positions where ``valid_mask`` is true and null elsewhere."""
    return pa.array(values, data_type).take(
        pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask)
    )
