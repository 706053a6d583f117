"""Streaming data quality checks upstream of the detector: out-of-order transactions and duplicate messages."""

from datetime import timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions.times import (
    micros,
    micros_between,
    period_index,
    seconds_between,
)
from swipewatch.operators.trackers import TrackerState, Tracker
from swipewatch.sources.folders import Folder, cached
from swipewatch.sources.tables import AppendTable, SnapshotTable
from swipewatch.sources.topics import FolderTopic, Topic, get_producer_name
from swipewatch.streaming.job import StreamJob, compute_arrival_watermark
from swipewatch.streaming.tracking_job import MemoryHome, TrackingJob

_LATE_ROW_SCHEMA = "tx_id bigint, card_id string, ts timestamp, newest_ts timestamp, behind_seconds double"


class MaxEventTimeTracker(Tracker):
    """Tracks the running maximum of ``ts`` per key, including the current row."""

    inputs = ("ts",)
    output_schema = "micros bigint"
    memory_schema = "micros bigint"
    empty = (None,)

    def scan(
        self, state: TrackerState, timestamps: list[int]
    ) -> tuple[TrackerState, list[tuple]]:
        running_max = [(ts,) for ts in accumulate(timestamps, max, initial=state[0])]
        return running_max[-1], running_max[-len(timestamps) :]

    def summarize(self, estimated_state: TrackerState, timestamps: list[int]) -> int:
        return max(timestamps)

    def advance(self, state: TrackerState, summary: int) -> tuple[TrackerState, bool]:
        return self.scan(state, [summary])[0], True


class LateRowReport(TrackingJob):
    """Writes every transaction that arrives after a newer one for the same card to ``late_rows``, however late."""

    def __init__(self, folder: Folder, home: MemoryHome = MemoryHome.TABLE):
        super().__init__(folder, {"newest": MaxEventTimeTracker()}, home)
        self.late_rows = AppendTable(folder / "late_rows", _LATE_ROW_SCHEMA)

    def narrow(self, transactions: DataFrame) -> DataFrame:
        return transactions.select("tx_id", "card_id", "ts")

    def write(self, tracked_df: DataFrame, batch_id: int) -> None:
        max_ts = F.timestamp_micros("newest.micros")
        lateness_df = tracked_df.withColumns(
            {"newest_ts": max_ts, "behind_seconds": seconds_between("ts", max_ts)}
        )
        self.late_rows.append(batch_id, lateness_df.filter(F.col("ts") < max_ts))


class MessageDeduplicator(StreamJob):
    """Forwards a message only if no identical payload, forwarded or dropped, arrived in the preceding ``dedup_window``.

    The input must be ordered by ``received_at`` to within ``disorder``. Every duplicate restarts the window, which
    ``dropDuplicatesWithinWatermark`` cannot express.
    """

    def __init__(
        self,
        folder: Folder,
        topic: Topic | None = None,
        dedup_window: timedelta = timedelta(hours=1),
        disorder: timedelta = timedelta(0),
    ):
        super().__init__(folder)
        self.topic = topic or FolderTopic(folder / "kept")
        self.recent = SnapshotTable(
            folder / "recent", "digest binary, last_seen timestamp"
        )
        self._silence = micros(dedup_window)
        self._margin = dedup_window + disorder

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.filter(F.col("payload").isNotNull())

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        # Only the first copy in each window-sized period can be kept, so pre-aggregate its copies into one row.
        digest = F.unhex(F.sha2("payload", 256)).alias("digest")
        periods_df = batch.groupBy(
            digest, period_index("received_at", self._silence).alias("period")
        ).agg(
            F.min(
                F.struct(
                    "received_at",
                    "message_id",
                    "topic_partition",
                    "message_key",
                    "payload",
                )
            ).alias("first"),
            F.max("received_at").alias("last_seen"),
        )
        window = Window.partitionBy("digest").orderBy("period")
        lag_lead_columns = {
            "seen_before": F.lag("last_seen").over(window),
            "seen_after": F.lead("last_seen").over(window),
        }
        combined_df = periods_df.unionByName(
            self.recent.read(before=batch_id), allowMissingColumns=True
        )
        with cached(combined_df.withColumns(lag_lead_columns)) as occurrences_df:
            is_duplicate = (
                micros_between("seen_before", "first.received_at") <= self._silence
            ).eqNullSafe(True)
            deduplicated_df = occurrences_df.filter(
                F.col("first").isNotNull() & ~is_duplicate
            ).select("first.*")
            self.topic.publish(
                deduplicated_df, get_producer_name(self.folder), batch_id, ordered=True
            )
            watermark = F.lit(compute_arrival_watermark(batch, self._margin))
            is_expired = (F.unix_micros("last_seen") < watermark).eqNullSafe(True)
            self.recent.publish(
                batch_id,
                occurrences_df.filter(F.col("seen_after").isNull() & ~is_expired),
            )
