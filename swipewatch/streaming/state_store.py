"""Run trackers over a stream of transactions, keeping per-card state in Spark's state store.

Spark allows only one ``applyInPandasWithState`` operator per query, so all trackers share one state row.
"""

import json
from collections.abc import Iterable, Iterator, Mapping
from itertools import islice
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from swipewatch.operators.trackers import Tracker, TrackerSet
from swipewatch.operators.tracking import STATE_COLUMN
from swipewatch.settings import SLICE_ROWS_CONF, slice_rows


def max_rows_per_card(spark: SparkSession) -> int:
    """Return the per-card row limit for a batch, needed because a single task holds all of a card's rows."""
    return 10 * slice_rows(spark)


def track_stream(
    transactions: DataFrame,
    trackers: Mapping[str, Tracker],
    initial_state: DataFrame | None,
    skip: Column,
) -> DataFrame:
    """Add one struct column per tracker, like ``Sequences.track``. Each batch is processed in ``tx_id`` order.

    ``initial_state`` is a stream of state table rows and must arrive in full in the first batch. Rows matching
    ``skip`` pass through untracked, which avoids a second read of the stream.
    """
    tracker_set = TrackerSet(trackers)
    max_rows = max_rows_per_card(transactions.sparkSession)
    timestamp_columns = [
        name for name, dtype in transactions.dtypes if dtype == "timestamp"
    ]
    encoded_df = transactions.withColumns(
        {name: F.unix_micros(name) for name in timestamp_columns}
    )
    input_columns = encoded_df.columns
    output_schema = StructType(
        [*encoded_df.schema.toNullable(), *tracker_set.output_fields]
    )
    output_names = pd.Index(output_schema.names)

    def update_state(
        key: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        json_entries = list(
            islice(
                (json_entry for pdf in pdfs for json_entry in pdf["entry"].values),
                max_rows + 1,
            )
        )
        if len(json_entries) > max_rows:
            raise ValueError(
                f"A card has over {max_rows} rows in one batch; use the memory table or raise {SLICE_ROWS_CONF}"
            )
        entries = json.loads(f"[{','.join(json_entries)}]")
        rows = sorted(
            (entry["row"] for entry in entries if "row" in entry),
            key=itemgetter("tx_id"),
        )
        columns = {name: [row.get(name) for row in rows] for name in input_columns}
        signals = [[None] * len(rows)] * len(tracker_set.output_fields)
        is_skipped, _ = key
        if not is_skipped:
            (card_state,) = state.get if state.exists else (tracker_set.empty,)
            card_state = next(
                (
                    tracker_set.parse_memory(entry[STATE_COLUMN])
                    for entry in entries
                    if STATE_COLUMN in entry
                ),
                card_state,
            )
            tracker_outputs = tracker_set.new_reports()
            state.update(
                (
                    (
                        tracker_set.scan(
                            card_state, columns, slice(0, len(rows)), tracker_outputs
                        )
                        if rows
                        else card_state
                    ),
                )
            )
            signals = tracker_set.output_columns(tracker_outputs)
        if rows:
            # A single object-dtype block is several times faster to build and concatenate than one block per column.
            output_values = np.array([*columns.values(), *signals], dtype=object)
            yield pd.DataFrame(
                output_values.T, columns=output_names, dtype=object, copy=False
            )

    state_schema = StructType().add(STATE_COLUMN, tracker_set.memory_type)
    groups = _entries(encoded_df, initial_state, skip).groupBy("is_skipped", "group")
    tracked_df = groups.applyInPandasWithState(
        update_state, output_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )
    decoded_df = tracked_df.withColumns(
        {name: F.timestamp_micros(name) for name in timestamp_columns}
    )
    return decoded_df.select(*input_columns, *tracker_set.output_structs())


def _entries(df: DataFrame, initial_state: DataFrame | None, skip: Column) -> DataFrame:
    """Serialize each input and state row to a JSON ``entry``, keyed by card. Each skipped row gets its own ``group``.

    Otherwise Spark would convert every column to pandas separately for every card, which would cost more than
    evaluating all the rules. It would also cast integer columns containing nulls to floats.
    """
    group_key = F.when(skip, F.col("tx_id").cast("string")).otherwise(F.col("card_id"))
    entries = df.select(
        skip, group_key, F.to_json(F.struct(F.struct(*df.columns).alias("row")))
    )
    if initial_state is not None:
        state_json = F.to_json(F.struct(F.to_json(STATE_COLUMN).alias(STATE_COLUMN)))
        entries = entries.union(
            initial_state.select(F.lit(False), "card_id", state_json)
        )
    return entries.toDF("is_skipped", "group", "entry")
