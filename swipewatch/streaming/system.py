"""The end-to-end pipeline: fraud detection, alarm storage, monitoring, and history reporting."""

from collections.abc import Sequence
from contextlib import ExitStack
from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swipewatch.messages.transactions import check_messages
from swipewatch.operators.ranking import with_row_number
from swipewatch.reports.alarm_metrics import summarize_by_type
from swipewatch.schemas import STORED_ALARM_SCHEMA
from swipewatch.sources.folders import Folder
from swipewatch.sources.replay import Replay
from swipewatch.sources.tables import empty_dataframe, save_snapshot
from swipewatch.sources.topics import Topic
from swipewatch.streaming.detection import LiveDetector
from swipewatch.streaming.job import StreamJob, drain
from swipewatch.streaming.monitor import LiveMonitor
from swipewatch.streaming.store import AlarmStore, HistoryView

DownstreamJob = tuple[StreamJob, Sequence[DataFrame]]


class FraudSystem:
    """A detector and an alarm store, decoupled by the alarm topic so that each can be restarted independently."""

    def __init__(
        self,
        folder: Folder,
        detection: LiveDetector | None = None,
        store: AlarmStore | None = None,
    ):
        self.folder = folder
        self.detection = detection or LiveDetector(folder / "detection")
        self.store = store or AlarmStore(folder / "store")
        self.followers: list[DownstreamJob] = [
            (
                self.store,
                [self.detection.alarms.topic.stream("earliest", distinct=True)],
            )
        ]

    def start(
        self, messages: DataFrame, every: timedelta | None = None
    ) -> list[StreamingQuery]:
        """Start all stages on a stream of raw transaction messages."""
        with ExitStack() as exit_stack:
            downstream_queries = self._start_followers(exit_stack, every)
            detection_query = self.detection.start(
                check_messages(messages), every=every
            )
            exit_stack.pop_all()
        return [detection_query, *downstream_queries]

    def catch_up(self, messages: DataFrame | Replay) -> Self:
        """Run the stages concurrently until each has processed all available messages."""
        with ExitStack() as exit_stack:
            downstream_queries = self._start_followers(exit_stack, every=timedelta(0))
            self.detection.catch_up(messages.transform(check_messages))
            for query in downstream_queries:
                drain(query)
        return self

    def report(self) -> DataFrame:
        """Publish and return per-type metrics for all alarms the store has appended."""
        return save_snapshot(
            summarize_by_type(self.store.history.read()), self.folder / "report"
        )

    def _start_followers(
        self, exit_stack: ExitStack, every: timedelta | None
    ) -> list[StreamingQuery]:
        queries = []
        for job, streams in self.followers:
            queries.append(job.start(*streams, every=every))
            exit_stack.callback(queries[-1].stop)
        return queries


class MonitoredSystem(FraudSystem):
    """A pipeline that also maintains the history view and monitors both topics from its first start onward."""

    store: HistoryView

    def __init__(
        self,
        folder: Folder,
        transaction_topic: Topic,
        detection: LiveDetector | None = None,
        history: DataFrame | None = None,
    ):
        existing_history = (
            empty_dataframe(folder.spark, STORED_ALARM_SCHEMA)
            if history is None
            else history
        )
        super().__init__(
            folder, detection, HistoryView(folder / "store", existing_history)
        )
        self.monitor = LiveMonitor(folder / "monitor")
        transactions = transaction_topic.stream(
            "latest", self.monitor.folder / "start_of_transactions"
        )
        alarms = self.detection.alarms.topic.stream(
            "latest", self.monitor.folder / "start_of_alarms", distinct=True
        )
        self.followers.append((self.monitor, [transactions, alarms]))

    def dashboard(self) -> DataFrame:
        """Return history and monitoring-session counts per alarm type, along with the session's overall metrics.

        ``view_from_ts`` is the earliest timestamp among the latest alarms. Only small snapshot tables are read.
        """
        history_counts = self.store.counts.read().toDF("alarm_type", "history_count")
        session_counts = self.monitor.type_counts.read().toDF(
            "alarm_type", "session_count"
        )
        type_counts = with_row_number(
            history_counts.join(session_counts, "alarm_type", "left").fillna(
                0, "session_count"
            ),
            [F.col("alarm_type")],
        )
        metrics_struct = F.struct(
            "money_at_risk", "max_abs_z", "transaction_count", "unique_cards"
        )
        metrics = self.monitor.current().select(metrics_struct)
        scalar_columns = {
            "figures": metrics.scalar(),
            "view_from_ts": self.store.newest.read().agg(F.min("ts")).scalar(),
        }
        columns = [
            "row_no",
            "alarm_type",
            "history_count",
            "session_count",
            "figures.*",
            "view_from_ts",
        ]
        return type_counts.withColumns(scalar_columns).select(*columns)
