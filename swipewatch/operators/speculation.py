"""Compute tracker state at every slice boundary of a hot key, without scanning the whole key sequentially.

All slices are summarized in parallel from a speculative start state. State is then propagated across the summaries,
which gives each slice either an exact end state or a better estimate, and the unresolved slices are summarized again.
The first unresolved slice always starts from the exact state, so every pass makes progress; up to four are typical.

Between passes, a slice's ``progress`` column holds a pickled list with one *step* per tracker: a dictionary with the
state ``before`` and ``after`` the slice, an ``is_certain`` flag and, until state is propagated, the ``summary``.
"""

import pickle
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swipewatch.operators.slicing import SLICE_COLUMN, Slicing
from swipewatch.operators.trackers import (
    START_STATE_COLUMN,
    Tracker,
    TrackerSet,
    to_tracker_inputs,
)
from swipewatch.sources.folders import cached, checkpoint_dataframe


def compute_boundary_states(
    sliced_df: DataFrame,
    slicing: Slicing,
    trackers: TrackerSet,
    seed_df: DataFrame | None,
) -> DataFrame:
    """Return the exact state at each slice boundary, as JSON in ``_cut_memory``.

    ``_cut`` identifies a boundary by the number of the slice that ends there. ``seed_df`` holds the initial state of
    the keys that have one, assigned to their first slice.
    """
    columns = dict.fromkeys([*slicing.group, *slicing.order, *trackers.inputs])
    with cached(
        sliced_df.where(slicing.has_next()).select(*columns).repartition(*slicing.group)
    ) as hot_key_df:
        slices_df = hot_key_df.select(*slicing.group).distinct()
        if seed_df is not None:
            slices_df = slices_df.join(
                seed_df.where(slicing.has_next()), slicing.group, "left"
            )
        unresolved_df, pass_results = checkpoint_dataframe(slices_df), []
        while not pass_results or not unresolved_df.isEmpty():
            summaries_df = _summarize_slices(
                hot_key_df, unresolved_df, slicing, trackers
            )
            pass_results.append(
                checkpoint_dataframe(_propagate_state(summaries_df, slicing, trackers))
            )
            unresolved_df = pass_results[-1].where(~F.col("is_certain"))
    resolved_df = reduce(DataFrame.unionByName, pass_results).where("is_certain")
    return resolved_df.select(
        F.col(SLICE_COLUMN).alias("_cut"), F.to_json("after").alias("_cut_memory")
    )


def _summarize_slices(
    hot_key_df: DataFrame,
    unresolved_df: DataFrame,
    slicing: Slicing,
    trackers: TrackerSet,
) -> DataFrame:
    """Add a summary of the slice's rows to every unresolved step."""
    group_columns = slicing.group
    sort_keys = [(name, "ascending") for name in slicing.order]
    schema = StructType([hot_key_df.schema[name] for name in group_columns]).add(
        "progress", "binary"
    )

    def summarize_slice(rows: pa.Table, state_table: pa.Table) -> pa.Table:
        (state_row,) = state_table.to_pylist()
        if "progress" in state_row:
            steps = pickle.loads(state_row["progress"])
        else:
            steps = [
                {"before": state, "is_certain": False}
                for state in trackers.parse_memory(state_row.get(START_STATE_COLUMN))
            ]
        rows = rows.sort_by(sort_keys, null_placement="at_start")
        for tracker, step in zip(trackers.members, steps):
            if not step["is_certain"]:
                columns = (to_tracker_inputs(rows[name]) for name in tracker.inputs)
                step["summary"] = tracker.summarize(step["before"], *columns)
        return state_table.select(group_columns).append_column(
            "progress", pa.array([pickle.dumps(steps)])
        )

    # Safe to broadcast: at most one row per boundary, and MAX_CUTS limits the number of boundaries.
    slice_ids_df = F.broadcast(
        unresolved_df.select(F.col(SLICE_COLUMN).alias("_wanted"))
    )
    pending_df = hot_key_df.join(
        slice_ids_df, F.col(SLICE_COLUMN) == F.col("_wanted"), "left_semi"
    )
    # Generate new column IDs to avoid ambiguity, since the same DataFrame appears on both sides of the cogroup.
    states_df = unresolved_df.toDF(*unresolved_df.columns)
    return (
        pending_df.groupBy(*group_columns)
        .cogroup(states_df.groupBy(*group_columns))
        .applyInArrow(summarize_slice, schema)
    )


def _propagate_state(
    summaries_df: DataFrame, slicing: Slicing, trackers: TrackerSet
) -> DataFrame:
    """Iterate over each hot key's summaries in order, propagating state from one slice to the next."""
    key_columns = slicing.keys
    schema = (
        StructType(list(summaries_df.schema))
        .add("after", trackers.memory_type)
        .add("is_certain", "boolean")
    )
    arrow_schema = to_arrow_schema(schema)

    def propagate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_key, last_steps = None, []
        for batch in batches:
            slice_rows = batch.to_pylist()
            for row in slice_rows:
                key = [row[name] for name in key_columns]
                steps = pickle.loads(row["progress"])
                previous_steps = last_steps if key == last_key else [None] * len(steps)
                last_key, last_steps = key, list(
                    map(_advance, trackers.members, steps, previous_steps)
                )
                row["progress"] = pickle.dumps(last_steps)
                row["after"] = tuple(step["after"] for step in last_steps)
                row["is_certain"] = all(step["is_certain"] for step in last_steps)
            yield pa.RecordBatch.from_pylist(slice_rows, arrow_schema)

    partitioned_df = (
        summaries_df.repartition(*key_columns)
        if key_columns
        else summaries_df.repartition(1)
    )
    return partitioned_df.sortWithinPartitions(*slicing.group).mapInArrow(
        propagate_partition, schema
    )


def _advance(tracker: Tracker, step: dict, earlier: dict | None) -> dict:
    """Update a step from the previous slice's step. If ``earlier`` is None, the start state is already exact."""
    if step["is_certain"]:
        return step
    start_state = step["before"] if earlier is None else earlier["after"]
    end_state, is_exact = tracker.advance(start_state, step["summary"])
    if earlier is None and not is_exact:
        raise ValueError(
            f"{type(tracker).__name__}.advance must be certain when the guess was right"
        )
    return {
        "before": start_state,
        "after": end_state,
        "is_certain": is_exact and (earlier is None or earlier["is_certain"]),
    }
