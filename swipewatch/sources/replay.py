"""Replay an unordered table as an ordered stream of bounded micro-batches."""

import math
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.settings import get_batch_rows
from swipewatch.sources.folders import Folder, new_work_folder

# Range partitions are uneven in size, so each part targets this fraction of its row limit.
_FILL_FACTOR = 0.8
# Target and minimum rows per file. Small parts use smaller files so that they can be read in parallel.
_FILE_ROWS, _MIN_FILE_ROWS = 200_000, 5000


@dataclass(frozen=True, eq=False)
class ReplayQueue:
    """A FIFO queue of parts waiting to be moved into the stream's source folder."""

    parts: deque[Folder]
    inbox: Folder

    def deliver_next(self) -> None:
        if self.parts:
            self.parts[0].rename_to(self.inbox / self.parts[0].name.replace("=", "-"))
            self.parts.popleft()


@dataclass(frozen=True)
class Replay:
    """A stream that receives its next part once a job has processed the previous one, via ``StreamJob.catch_up``."""

    stream: DataFrame
    deliveries: ReplayQueue
    row_count: int

    def transform(self, func: Callable[..., DataFrame], *args) -> "Replay":
        """Apply ``func`` like ``DataFrame.transform``. Derived streams share one queue, so they advance together."""
        return replace(self, stream=func(self.stream, *args))


def replay(df: DataFrame, *order_cols: str, min_batches: int = 2) -> Replay:
    """Replay all rows as a stream, ordered by ``order_cols`` across micro-batches but not within them.

    Even a small table is split into ``min_batches``, so that state carries across batches as it does with live traffic.
    """
    spark, row_count = df.sparkSession, df.count()
    source_folder = new_work_folder(spark, "replay")
    source_folder.create()
    stream_df = (
        spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(source_folder.path)
    )
    parts = write_parts(df, order_cols, row_count, get_batch_rows(spark), min_batches)
    return Replay(stream_df, ReplayQueue(deque(parts), source_folder), row_count)


def write_parts(
    df: DataFrame,
    order_cols: Sequence[str],
    row_count: int,
    max_rows: int,
    min_parts: int = 1,
) -> list[Folder]:
    """Range-partition by ``order_cols`` and write in parallel to ordered folders of up to about ``max_rows`` rows."""
    spark = df.sparkSession
    n_parts = max(min_parts, math.ceil(row_count / (_FILL_FACTOR * max_rows)))
    rows_per_part = row_count // n_parts
    read_parallelism = min(
        rows_per_part // _MIN_FILE_ROWS, spark.sparkContext.defaultParallelism
    )
    files_per_part = max(1, rows_per_part // _FILE_ROWS, read_parallelism)
    repartitioned_df = df.repartitionByRange(n_parts * files_per_part, *order_cols)
    folder = new_work_folder(spark, "parts")
    parts_df = repartitioned_df.withColumn(
        "part", F.floor(F.spark_partition_id() / files_per_part)
    )
    parts_df.write.partitionBy("part").parquet(folder.path)
    return [folder / f"part={part_id}" for part_id in folder.numbers("part")]
