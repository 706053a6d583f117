"""Ordered window calculations per key, with hot keys distributed across many tasks."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from swipewatch.operators.slicing import SLICE_COLUMN, Slicing
from swipewatch.operators.trackers import Tracker, TrackerSet
from swipewatch.operators.tracking import run_trackers
from swipewatch.sources.folders import checkpoint_dataframe


class WindowFrame(Enum):
    """The rows of a key that a running aggregate covers, relative to the current row."""

    BEFORE = auto()
    THROUGH = auto()
    ONWARD = auto()
    WHOLE = auto()


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate whose partial results for adjacent row ranges can be merged. Null values are skipped."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    value: Column
    extent: WindowFrame


def running_sum(
    value: Column, extent: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    return RunningAggregate(
        F.sum,
        lambda left, right: F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0)),
        value,
        extent,
    )


def running_count(
    condition: Column | None = None, extent: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    return running_sum(
        (F.lit(True) if condition is None else condition).cast("bigint"), extent
    )


def running_max(
    value: Column, extent: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    return RunningAggregate(F.max, F.greatest, value, extent)


def running_min(
    value: Column, extent: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    return RunningAggregate(F.min, F.least, value, extent)


@dataclass(frozen=True, eq=False)
class Sequences:
    """The rows of a DataFrame as one ordered sequence per key.

    Each operation is equivalent to a window over the whole key, but runs per slice and exchanges only a few rows
    or partial aggregates between slices. Chained operations share one shuffle. The exchanged data is checkpointed,
    which costs the operation one extra read of its input but keeps later operations from recomputing it.
    """

    sliced: DataFrame
    slicing: Slicing

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str], reach: int = 1
    ) -> "Sequences":
        """Build sequences ascending by ``order_by``, which must be unique per key. ``reach`` limits ``look_back``."""
        slicing = Slicing.plan(df, keys, order_by, reach)
        return cls(slicing.assign(df), slicing)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE_COLUMN)

    def with_columns(self, **columns: Column) -> "Sequences":
        return replace(self, sliced=self.sliced.withColumns(columns))

    def look_back(
        self, reach: int, build_columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> "Sequences":
        """Add the window columns returned by ``build_columns``, which may read up to ``reach`` preceding rows.

        Each slice is temporarily padded with the last rows of the previous slice.
        """
        if reach > self.slicing.min_rows:
            raise ValueError(
                f"Looking back {reach} rows needs sequences made with at least that reach"
            )
        columns = build_columns(self._in_slice())
        if not self.slicing.cut_count:
            return self.with_columns(**columns)
        overlap_df = (
            self.sliced.filter(self.slicing.has_next())
            .withColumn("_from_end", F.row_number().over(self._in_slice(F.desc)))
            .filter(F.col("_from_end") <= reach)
            .drop("_from_end")
            .withColumns(
                {SLICE_COLUMN: F.col(SLICE_COLUMN) + 1, "_borrowed": F.lit(True)}
            )
        )
        padded_df = self.sliced.withColumn("_borrowed", F.lit(False)).unionByName(
            checkpoint_dataframe(overlap_df)
        )
        return replace(
            self,
            sliced=padded_df.withColumns(columns)
            .filter(~F.col("_borrowed"))
            .drop("_borrowed"),
        )

    def running(self, **aggregates: RunningAggregate) -> "Sequences":
        """Add running aggregates by merging each row's result within its slice with the totals of the other slices."""
        df = self.sliced.withColumns(
            {name: self._within_slice(agg) for name, agg in aggregates.items()}
        )
        other_totals = dict.fromkeys(aggregates, F.lit(None))
        if self.slicing.cut_count:
            join_condition = [
                F.col(name).eqNullSafe(F.col("_others")[name])
                for name in self.slicing.group
            ]
            # Safe to broadcast: at most two rows per slice boundary, and at most MAX_CUTS boundaries.
            df = df.join(
                F.broadcast(checkpoint_dataframe(self._other_slices(aggregates))),
                join_condition,
                "left",
            )
            other_totals = {name: F.col("_others")[name] for name in aggregates}
        merged_columns = {
            name: agg.merge(other_totals[name], F.col(name))
            for name, agg in aggregates.items()
        }
        return replace(self, sliced=df.withColumns(merged_columns).drop("_others"))

    def track(self, trackers: Mapping[str, Tracker]) -> "Sequences":
        """Add one struct column per tracker with its output for the row. Every key starts with empty state."""
        return replace(
            self, sliced=run_trackers(self.sliced, self.slicing, TrackerSet(trackers))
        )

    def resume(
        self, trackers: Mapping[str, Tracker], state_df: DataFrame | None = None
    ) -> DataFrame:
        """Like ``track``, but start from ``state_df`` (the keys and a ``memory`` struct) and keep the final state.

        Use ``select_tracked_rows`` and ``select_final_state`` to split the result.
        """
        return run_trackers(
            self.sliced, self.slicing, TrackerSet(trackers), state_df, keep_memory=True
        ).drop(SLICE_COLUMN)

    def attach(self, dimension_df: DataFrame) -> "Sequences":
        """Left-join a dimension table with one row per key. A hot key's row is replicated to each of its slices."""
        salted_df = self.slicing.assign_all(dimension_df)
        return replace(
            self, sliced=self.sliced.join(salted_df, self.slicing.group, "left")
        )

    def split_by_size(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows of single-slice keys, and those of hot keys (at most MAX_CUTS keys) or None if none exist."""
        if not self.slicing.cut_count:
            return self.rows, None
        is_hot = self.slicing.is_hot()
        return self.sliced.filter(~is_hot).drop(SLICE_COLUMN), self.sliced.filter(
            is_hot
        ).drop(SLICE_COLUMN)

    def _in_slice(self, direction: Callable[[str], Column] = F.asc) -> WindowSpec:
        return Window.partitionBy(*self.slicing.group).orderBy(
            *map(direction, self.slicing.order)
        )

    def _within_slice(self, agg: RunningAggregate) -> Column:
        # A growing frame is updated incrementally but a shrinking one is recomputed per row, so ONWARD sorts descending.
        window = self._in_slice(F.desc if agg.extent is WindowFrame.ONWARD else F.asc)
        frame_end = {
            WindowFrame.BEFORE: -1,
            WindowFrame.WHOLE: Window.unboundedFollowing,
        }.get(agg.extent, Window.currentRow)
        return agg.aggregate(agg.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def _other_slices(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        """For each slice of a hot key, return the contribution of the key's other slices to each aggregate.

        The window processes one row per slice, so it is small even without partition keys.
        """
        slice_totals_df = (
            self.sliced.filter(self.slicing.is_hot())
            .groupBy(*self.slicing.group)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        preceding_window = Window.partitionBy(*self.slicing.keys).rowsBetween(
            Window.unboundedPreceding, -1
        )

        def compute_contribution(name: str, agg: RunningAggregate) -> Column:
            preceding_total = agg.aggregate(F.col(name)).over(
                preceding_window.orderBy(F.asc(SLICE_COLUMN))
            )
            following_total = agg.aggregate(F.col(name)).over(
                preceding_window.orderBy(F.desc(SLICE_COLUMN))
            )
            return {
                WindowFrame.ONWARD: following_total,
                WindowFrame.WHOLE: agg.merge(preceding_total, following_total),
            }.get(agg.extent, preceding_total)

        contributions = (
            compute_contribution(name, agg).alias(name)
            for name, agg in aggregates.items()
        )
        return slice_totals_df.select(*self.slicing.group, *contributions).select(
            F.struct("*").alias("_others")
        )
