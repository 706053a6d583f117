"""Aggregates over a trailing time window, in linear time regardless of how many events a window holds.

Time is divided into periods as long as the window. A window then consists of a suffix of one period and a prefix of the
next, so it can be computed from two running aggregates. This needs no range join and no subtraction, so maxima are
supported and a very large value leaves no rounding error once it is outside the window.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.numbers import floor_div
from swipewatch.operators.sequences import WindowFrame, RunningAggregate, Sequences

# Tie-break order for rows at the same offset in a period, which makes both window bounds inclusive.
_THIS_PERIOD, _PROBE, _LAST_PERIOD = 0, 1, 2


def with_trailing_aggregates(
    probes_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time: str,
    row_id: str,
    span: int,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add to each probe row the aggregates of its key's events in the trailing ``span`` microseconds, inclusive.

    Both tables need the ``keys``, the timestamp ``time`` and ``row_id``, which is only used to distribute rows with
    equal timestamps across slices.
    """
    epoch_micros = F.unix_micros(time)
    period = floor_div(epoch_micros, span)
    offset = F.pmod(epoch_micros, F.lit(span))
    role = F.col("_role")
    tagged_probes_df = probes_df.withColumns(
        {"_period": period, "_phase": offset, "_role": F.lit(_PROBE)}
    )
    tagged_events_df = events_df.select(
        *keys,
        row_id,
        period.alias("_period"),
        offset.alias("_phase"),
        F.explode(F.lit([_THIS_PERIOD, _LAST_PERIOD])).alias("_role"),
        *(agg.value.alias(f"_{name}_value") for name, agg in aggregates.items()),
    ).withColumn("_period", F.col("_period") + (role == _LAST_PERIOD).cast("int"))

    partial_aggregates: dict[str, RunningAggregate] = {}
    merged_columns: list[Column] = []
    for name, agg in aggregates.items():
        value = F.col(f"_{name}_value")
        partial_aggregates[f"_{name}_old"] = replace(
            agg, value=F.when(role == _LAST_PERIOD, value), extent=WindowFrame.ONWARD
        )
        partial_aggregates[f"_{name}_new"] = replace(
            agg, value=F.when(role == _THIS_PERIOD, value), extent=WindowFrame.THROUGH
        )
        merged_columns.append(
            agg.merge(F.col(f"_{name}_old"), F.col(f"_{name}_new")).alias(name)
        )

    timeline_df = tagged_probes_df.unionByName(
        tagged_events_df, allowMissingColumns=True
    )
    period_sequences = Sequences.of(
        timeline_df, [*keys, "_period"], ["_phase", "_role", row_id]
    )
    return (
        period_sequences.running(**partial_aggregates)
        .rows.filter(role == _PROBE)
        .select(*probes_df.columns, *merged_columns)
    )
