"""Performance metrics for the live detector: throughput, backlog, and end-to-end alarm latency."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.detection.detector import Detector
from swipewatch.detection.rules import raise_alarms
from swipewatch.functions.times import seconds_between
from swipewatch.sources.folders import Folder
from swipewatch.sources.tables import AppendTable
from swipewatch.streaming.detection import LiveDetector
from swipewatch.streaming.tracking_job import MemoryHome

_BATCH_METRICS_SCHEMA = (
    "batch_id bigint, started_at timestamp, finished_at timestamp, message_count bigint, rejected_count bigint, "
    "processed_count bigint, backlog_count bigint"
)
_TRACE_SCHEMA = "batch_id bigint, tx_id bigint, alarm_type string, arrived_at timestamp"


class InstrumentedDetector(LiveDetector):
    """A live detector that records per-batch metrics and the arrival time of each alarm's transaction.

    Args:
        count_input: Returns the number of messages produced to the source so far, such as the sum of its end offsets.
        replayed_at: When historical messages were replayed to the job. Their latency is measured from this time.
    """

    def __init__(
        self,
        folder: Folder,
        count_input: Callable[[], int],
        detector: Detector = Detector(),
        home: MemoryHome = MemoryHome.TABLE,
        replayed_at: datetime | None = None,
    ):
        super().__init__(folder, detector, home=home)
        self.batches = AppendTable(folder / "batches", _BATCH_METRICS_SCHEMA)
        self.traces = AppendTable(folder / "traces", _TRACE_SCHEMA)
        self._count_input = count_input
        self._replayed_at = replayed_at
        self._started_at: datetime | None = None

    def narrow(self, transactions: DataFrame) -> DataFrame:
        return self.detector.narrow(transactions, keep=["received_at"])

    def write(self, tracked_df: DataFrame, batch_id: int) -> None:
        super().write(tracked_df, batch_id)
        alarms = raise_alarms(tracked_df, self.alarms.rules, keep=["received_at"])
        trace_columns = {
            "batch_id": F.lit(batch_id),
            "arrived_at": F.greatest("received_at", F.lit(self._replayed_at)),
        }
        self.traces.append(batch_id, alarms.withColumns(trace_columns))

    def run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._started_at = datetime.now(UTC)
        super().run_batch(batch_df, batch_id)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        super().handle(batch_df, batch_id)
        finished_at = datetime.now(UTC)
        processed_count = F.count("*") + (
            self.batches.read_version(batch_id - 1).first().processed_count
            if batch_id
            else 0
        )
        batch_metrics = batch_df.agg(
            F.lit(batch_id).alias("batch_id"),
            F.lit(self._started_at).alias("started_at"),
            F.lit(finished_at).alias("finished_at"),
            F.count("*").alias("message_count"),
            F.count("reason").alias("rejected_count"),
            processed_count.alias("processed_count"),
            (self._count_input() - processed_count).alias("backlog_count"),
        )
        self.batches.append(batch_id, batch_metrics)

    def latency_report(self, history: DataFrame) -> DataFrame:
        """Return one row per batch. Latency is in seconds, from transaction arrival to the alarm's ``stored_at``."""
        traced_alarms = self.traces.read().join(
            history, ["tx_id", "alarm_type"], "left"
        )
        latency = seconds_between("arrived_at", "stored_at")
        percentiles = F.percentile_approx(latency, [0.5, 0.99])
        latency_stats = traced_alarms.groupBy("batch_id").agg(
            F.count("*").alias("alarm_count"),
            F.count("stored_at").alias("stored_count"),
            percentiles[0].alias("delay_p50"),
            percentiles[1].alias("delay_p99"),
            F.max(latency).alias("delay_max"),
        )
        duration = seconds_between("started_at", "finished_at")
        throughput_columns = {
            "batch_seconds": duration,
            "messages_per_second": F.try_divide("message_count", duration),
        }
        batch_metrics = self.batches.read().withColumns(throughput_columns)
        return batch_metrics.join(latency_stats, "batch_id", "left").fillna(
            0, ["alarm_count", "stored_count"]
        )
