"""Order-preserving salting for hot keys.

A random salt distributes a hot key but loses its row order. Here the salt is a slice number instead: a hot key's rows
are split into consecutive ranges of about equal size, and every other key stays in a single slice. The slice boundaries
(cuts) are chosen from a sample of sort positions. They affect only where a row is processed, never the result, and they
are embedded in the query plan as literals, so a retried task assigns every row to the same slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from swipewatch.functions.projection import with_columns_evaluated_once
from swipewatch.settings import slice_rows
from swipewatch.sources.folders import cached

SLICE_COLUMN = "_slice"

# Maximum number of slice boundaries; slices grow to stay within it. Also bounds every table with one row per slice.
MAX_CUTS = 100_000
_SAMPLES_PER_SLICE = 64


@dataclass(frozen=True, eq=False)
class Slicing:
    """The slice boundaries for the hot keys of one DataFrame.

    A row's slice number is the number of boundaries at or before it, so a key's slices are numbered consecutively.
    All of them but the last hold at least ``min_rows`` rows.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    min_rows: int
    _cuts: list[str]
    _cut_type: StructType
    _key: Column
    _at: Column

    @classmethod
    def plan(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], min_rows: int = 1
    ) -> "Slicing":
        """Find the boundaries in one pass over the key and order columns. Without keys, all rows form one sequence."""
        partition_key = _json_safe_sort_key(df, keys).alias("key")
        sort_key = _json_safe_sort_key(df, order).alias("at")
        positions_df = df.select(partition_key, sort_key)
        target_rows = max(slice_rows(df.sparkSession), min_rows)
        stride = max(min(_SAMPLES_PER_SLICE, target_rows), min_rows)
        boundaries = _select_slice_boundaries(
            positions_df.sample(stride / target_rows, seed=0), stride
        )
        return cls(
            tuple(keys),
            tuple(order),
            stride,
            boundaries,
            positions_df.schema,
            partition_key,
            sort_key,
        )

    @property
    def cut_count(self) -> int:
        return len(self._cuts)

    @property
    def group(self) -> list[str]:
        """The columns that identify one slice of one key."""
        return [*self.keys, SLICE_COLUMN]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice number."""
        with_position_df = df.withColumn("_cut_position", F.struct(self._key, self._at))
        return self._count_cuts(
            with_position_df,
            SLICE_COLUMN,
            lambda boundary: boundary <= F.col("_cut_position"),
        ).drop("_cut_position")

    def assign_first(self, keyed_df: DataFrame) -> DataFrame:
        """Add the first slice number of each row's key."""
        return self._count_cuts(
            keyed_df, SLICE_COLUMN, lambda boundary: boundary["key"] < self._key
        )

    def assign_all(self, keyed_df: DataFrame) -> DataFrame:
        """Replicate each row for every slice of its key."""
        slice_range_df = self._count_cuts(
            self.assign_first(keyed_df),
            "_last_slice",
            lambda boundary: boundary["key"] <= self._key,
        )
        return slice_range_df.withColumn(
            SLICE_COLUMN, F.explode(F.sequence(SLICE_COLUMN, "_last_slice"))
        ).drop("_last_slice")

    def has_next(self) -> Column:
        """Return whether the key of a sliced row continues in a later slice."""
        return F.get(self._cut_keys, SLICE_COLUMN).eqNullSafe(self._key)

    def has_previous(self) -> Column:
        """Return whether the key of a sliced row started in an earlier slice."""
        return F.get(self._cut_keys, F.col(SLICE_COLUMN) - 1).eqNullSafe(self._key)

    def is_hot(self) -> Column:
        return self.has_next() | self.has_previous()

    @cached_property
    def _cut_keys(self) -> Column:
        return self._constant(self._cuts)["key"]

    def _constant(self, boundaries: list[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(boundaries)}]"), ArrayType(self._cut_type)
        )

    def _count_cuts(
        self, df: DataFrame, name: str, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        """Add the number of leading boundaries that satisfy ``predicate``.

        This is a binary search unrolled into one projection per bit, which unlike a loop supports code generation.
        """
        count = F.lit(0)
        for step in (2**bit for bit in reversed(range(self.cut_count.bit_length()))):
            pivot = F.get(self._constant(self._cuts[step - 1 :: 2 * step]), count)
            df = df.withColumn(
                "_cuts_passed", 2 * count + F.when(predicate(pivot), 1).otherwise(0)
            )
            count = F.col("_cuts_passed")
        return with_columns_evaluated_once(df, **{name: count}).drop("_cuts_passed")


def _json_safe_sort_key(df: DataFrame, names: Sequence[str]) -> Column:
    """Return the columns as a struct that preserves their sort order and round-trips through JSON losslessly."""
    dtypes = dict(df.dtypes)
    converters = {
        "timestamp": F.unix_micros,
        "date": F.unix_date,
        "string": lambda name: F.col(name).cast("binary"),
    }
    fields = [converters.get(dtypes[name], F.col)(name).alias(name) for name in names]
    return F.struct(*fields) if fields else F.lit(0)


def _select_slice_boundaries(sample_df: DataFrame, stride: int) -> list[str]:
    """Return every ``stride``-th sampled position of each key as JSON, in ascending order."""
    with cached(sample_df):
        hot_key_counts_df = (
            sample_df.groupBy("key").count().filter(F.col("count") > stride)
        )
        total_hot_samples, max_key_samples = hot_key_counts_df.agg(
            F.sum("count"), F.max("count")
        ).first()
        if max_key_samples is None or max_key_samples <= 2 * stride:
            return []
        # Downsampling makes the slices larger, and bounds how many positions of one key are sorted together.
        downsampled_df = sample_df.sample(
            min(1.0, 0.99 * MAX_CUTS * stride / total_hot_samples), seed=1
        )
        sample_index = F.row_number().over(Window.partitionBy("key").orderBy("at")) - 1
        is_boundary = (F.col("earlier") > 0) & (F.col("earlier") % stride == 0)
        # Sampling is approximate, so the limit enforces the bound. Dropping a boundary only results in a larger slice.
        boundaries_df = (
            downsampled_df.withColumn("earlier", sample_index)
            .filter(is_boundary)
            .orderBy("key", "at")
            .limit(MAX_CUTS)
        )
        return [
            boundary_json
            for (boundary_json,) in boundaries_df.select(
                F.to_json(F.struct("key", "at"))
            ).collect()
        ]
