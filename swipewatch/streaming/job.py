"""Base classes for streaming jobs: an output folder, a checkpoint, and idempotent micro-batch processing."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from swipewatch.functions.times import micros
from swipewatch.jobs.ingest import log_quarantined_rows
from swipewatch.session import allow_duplicate_json_keys
from swipewatch.sources.folders import Folder, cached
from swipewatch.sources.replay import Replay
from swipewatch.sources.tables import (
    MAX_TIMESTAMP_MICROS,
    AppendTable,
    WatermarkedTable,
)

logger = logging.getLogger(__name__)


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in one folder.

    Restarting a job on the same folder resumes from the checkpoint. Spark then retries the last uncommitted
    batch, so ``handle`` must key its writes by batch ID and read only the output of earlier batches.
    """

    output_mode = "append"
    default_interval = timedelta(0)

    def __init__(self, folder: Folder):
        self.folder = folder
        self.checkpoint = folder / "checkpoint"

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the stream returned by ``prepare``."""

    def start(
        self, *streams: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query with ``every`` as its processing-time trigger interval. It runs until stopped."""
        interval = self.default_interval if every is None else every
        return (
            self._writer(streams)
            .trigger(processingTime=f"{interval.total_seconds():f} seconds")
            .start()
        )

    def catch_up(self, *sources: DataFrame | Replay) -> Self:
        """Process all available input, or each replay part in order, and block until done."""
        streams = tuple(
            source.stream if isinstance(source, Replay) else source
            for source in sources
        )
        replay_feeds = {
            source.deliveries for source in sources if isinstance(source, Replay)
        }
        writer = self._writer(streams)
        query = (writer if replay_feeds else writer.trigger(availableNow=True)).start()
        try:
            if replay_feeds:
                drain(query)
            else:
                query.awaitTermination()
            while any(feed.parts for feed in replay_feeds):
                for feed in replay_feeds:
                    feed.deliver_next()
                drain(query)
        finally:
            query.stop()
        return self

    def run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # count() evaluates the whole batch, committing its state even if an earlier attempt wrote all outputs.
            logger.info(
                "%s: batch %d has %d rows",
                type(self).__name__,
                batch_id,
                batch_df.count(),
            )
            self.handle(batch_df, batch_id)

    def side_by_side(self, *steps: Callable[[], None]) -> None:
        """Run independent steps of a batch concurrently. Stopping the query also cancels their Spark jobs."""
        with ThreadPoolExecutor(len(steps)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.folder.spark)(step))
                for step in steps
            ]
        for future in futures:
            future.result()

    def _writer(self, streams: tuple[DataFrame, ...]) -> DataStreamWriter:
        allow_duplicate_json_keys(self.folder.spark)
        writer = self.prepare(*streams).writeStream.outputMode(self.output_mode)
        return writer.option("checkpointLocation", self.checkpoint.path).foreachBatch(
            self.run_batch
        )


class WaitingJob(StreamJob):
    """A job that buffers rows in a table until the watermark passes their ``time`` column.

    A buffered row is written once and read only by batches that release rows in its time range. Each batch writes
    version ``2 * batch_id``, reserving the next odd version for ``finish``.
    """

    def __init__(self, folder: Folder, buffer_schema: str, time: str):
        super().__init__(folder)
        self.waiting = WatermarkedTable(folder / "waiting", buffer_schema, time)

    @abstractmethod
    def release(self, ready_df: DataFrame, version: int) -> None:
        """Process rows that the watermark has passed."""

    def hold(
        self, incoming_df: DataFrame, cutoff_micros: int | None, batch_id: int
    ) -> None:
        """Release all rows with a timestamp before ``cutoff_micros`` and buffer the rest of the batch."""
        self._advance(
            incoming_df.select(*self.waiting.schema.names), cutoff_micros, 2 * batch_id
        )

    def finish(self) -> Self:
        """Flush all buffered rows. Call this after ``catch_up``, once no more input will arrive."""
        versions = self.waiting.versions()
        if versions and versions[-1] % 2 == 0:
            self._advance(
                self.waiting.read().limit(0), MAX_TIMESTAMP_MICROS, versions[-1] + 1
            )
        return self

    def _advance(
        self, incoming_df: DataFrame, cutoff_micros: int | None, version: int
    ) -> None:
        watermark = self.waiting.horizon(cutoff_micros, before=version)
        is_ready = self.waiting.time < watermark
        self.release(
            self.waiting.read(before=version, stop=watermark).unionByName(
                incoming_df.filter(is_ready)
            ),
            version,
        )
        self.waiting.append(version, incoming_df.filter(~is_ready), watermark)


def drain(query: StreamingQuery) -> None:
    """Block until a running query has processed all available input."""
    # The first call can return after a source poll that started before the latest input arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def quarantine_rows(table: AppendTable, rejected_df: DataFrame, batch_id: int) -> None:
    """Append any rejected rows of a batch to the quarantine table and log their count."""
    if count := rejected_df.count():
        table.append(batch_id, rejected_df)
        log_quarantined_rows(count, table.folder)


def compute_arrival_watermark(
    batch_df: DataFrame, allowed_lateness: timedelta
) -> int | None:
    """Return the maximum ``received_at`` minus ``allowed_lateness``, in microseconds, or None for an empty batch.

    The allowed lateness must cover out-of-order arrival times across batches, such as skew between topic partitions.
    """
    (max_received_micros,) = batch_df.agg(F.unix_micros(F.max("received_at"))).first()
    return (
        None
        if max_received_micros is None
        else max_received_micros - micros(allowed_lateness)
    )
