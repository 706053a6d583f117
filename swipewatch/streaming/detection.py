"""Streaming detection jobs that consume transactions and publish JSON alarms."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.detection.detector import TIME_ORDER, Detector
from swipewatch.detection.memory_table import CardStateTable
from swipewatch.detection.rules import Rule, raise_alarms
from swipewatch.functions.times import micros, micros_between
from swipewatch.messages.alarms import encode_alarms, filter_readable_alarms
from swipewatch.messages.transactions import (
    select_accepted_transactions,
    check_messages,
    select_rejected_messages,
)
from swipewatch.schemas import REJECTED_MESSAGE_SCHEMA, TRANSACTION_SCHEMA
from swipewatch.settings import IdleExpiry
from swipewatch.sources.folders import Folder, cached
from swipewatch.sources.tables import AppendTable
from swipewatch.sources.topics import FolderTopic, Topic, get_producer_name
from swipewatch.streaming.job import (
    StreamJob,
    WaitingJob,
    compute_arrival_watermark,
    quarantine_rows,
)
from swipewatch.streaming.tracking_job import MemoryHome, TrackingJob


class AlarmPublisher:
    """Evaluates rules and publishes the resulting alarms to a topic, by default ``alarms`` in the job's folder."""

    def __init__(
        self, job_folder: Folder, rules: Sequence[Rule], topic: Topic | None = None
    ):
        self.topic = topic or FolderTopic(job_folder / "alarms")
        self.rules = rules
        self._producer = get_producer_name(job_folder)

    def publish(self, transactions: DataFrame, batch_id: int) -> None:
        """Publish one JSON message per alarm. The topic assigns a new id; the transaction id becomes ``origin_id``."""
        # Cache the messages because a topic that sorts them scans them twice.
        with cached(
            encode_alarms(raise_alarms(transactions, self.rules), "tx_id")
        ) as messages:
            self.topic.publish(messages, self._producer, batch_id)

    def read(self) -> DataFrame:
        """Return the alarms on the topic, decoded as ``schemas.RAISED_ALARM_SCHEMA``."""
        alarms = filter_readable_alarms(self.topic.read())
        return alarms.select(
            F.col("origin_id").alias("tx_id"), "alarm_type", "card_id", "ts", "details"
        )


class StatelessDetector(StreamJob):
    """Applies stateless rules to raw transaction messages and publishes the alarms."""

    def __init__(
        self, folder: Folder, rules: Sequence[Rule], alarm_topic: Topic | None = None
    ):
        super().__init__(folder)
        self.alarms = AlarmPublisher(folder, rules, alarm_topic)
        self.quarantine = AppendTable(folder / "quarantine", REJECTED_MESSAGE_SCHEMA)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return check_messages(messages)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.alarms.publish(select_accepted_transactions(batch), batch_id)
        quarantine_rows(self.quarantine, select_rejected_messages(batch), batch_id)


class LiveDetector(TrackingJob):
    """Scores every transaction on arrival with all rules of a ``Detector`` and publishes the alarms."""

    def __init__(
        self,
        folder: Folder,
        detector: Detector = Detector(),
        alarm_topic: Topic | None = None,
        home: MemoryHome = MemoryHome.TABLE,
        expiry: IdleExpiry | None = None,
    ):
        super().__init__(folder, detector.trackers(), home, expiry)
        self.detector = detector
        self.alarms = AlarmPublisher(folder, detector.rules(), alarm_topic)

    def narrow(self, transactions: DataFrame) -> DataFrame:
        return self.detector.narrow(transactions)

    def write(self, tracked_df: DataFrame, batch_id: int) -> None:
        self.alarms.publish(tracked_df, batch_id)


class ReorderingDetector(WaitingJob):
    """Scores transactions in event-time order. The input must be ordered by ``received_at`` to within ``disorder``.

    Transactions that arrive more than ``allowance`` after their event time are written to ``too_late``. The rest are
    buffered until no earlier transaction can arrive. The watermark uses arrival time rather than ``ts``, since one
    producer's fast clock would otherwise advance it for all cards. Rows are buffered in a table because those of a
    hot card would not fit in a single state row.
    """

    def __init__(
        self,
        folder: Folder,
        detector: Detector = Detector(),
        alarm_topic: Topic | None = None,
        allowance: timedelta = timedelta(hours=1),
        disorder: timedelta = timedelta(0),
    ):
        super().__init__(folder, TRANSACTION_SCHEMA, "ts")
        self.alarms = AlarmPublisher(folder, detector.rules(), alarm_topic)
        self.memory = CardStateTable(folder / "memory", detector.trackers())
        self.too_late = AppendTable(folder / "too_late", TRANSACTION_SCHEMA)
        self.quarantine = AppendTable(folder / "quarantine", REJECTED_MESSAGE_SCHEMA)
        self._detector = detector
        self._allowance = allowance
        self._disorder = disorder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Return the stream unchanged. Accepts transactions or the output of ``check_messages``."""
        return stream

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if "reason" in batch.columns:
            quarantine_rows(self.quarantine, select_rejected_messages(batch), batch_id)
            batch = select_accepted_transactions(batch)
        is_late = micros_between("ts", "received_at") > micros(self._allowance)
        quarantine_rows(self.too_late, batch.filter(is_late), batch_id)
        self.hold(
            batch.filter(~is_late),
            compute_arrival_watermark(batch, self._disorder + self._allowance),
            batch_id,
        )

    def release(self, ready_df: DataFrame, version: int) -> None:
        with self.memory.tracking(
            self._detector.narrow(ready_df), version, TIME_ORDER
        ) as tracked_df:
            self.alarms.publish(tracked_df, version)
