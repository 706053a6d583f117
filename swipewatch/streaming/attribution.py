"""Match alarm messages to the transactions that triggered them, using card and timestamp as the only join keys."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.times import micros
from swipewatch.messages.alarms import filter_readable_alarms
from swipewatch.messages.routing import union_topics, on_topic
from swipewatch.messages.transactions import (
    select_accepted_transactions,
    check_messages,
)
from swipewatch.operators.sequences import running_count, running_min
from swipewatch.operators.spans import with_trailing_aggregates
from swipewatch.schemas import ALARM_TOPIC, TRANSACTION_TOPIC
from swipewatch.sources.folders import Folder
from swipewatch.sources.tables import AppendTable, WatermarkedTable
from swipewatch.streaming.job import WaitingJob, compute_arrival_watermark

_PENDING_ALARM_SCHEMA = "message_id bigint, alarm_type string, card_id string, ts timestamp, received_at timestamp"
_CANDIDATE_SCHEMA = "message_id bigint, card_id string, ts timestamp, user_id string, amount double, received_at timestamp"
_ATTRIBUTED_ALARM_SCHEMA = (
    "alarm_id bigint, alarm_type string, card_id string, match_count bigint, tx_id bigint, user_id string, "
    "amount double"
)


class AlarmAttribution(WaitingJob):
    """Enriches each alarm with its number of matching transactions and the first match.

    A transaction matches if it has the alarm's card and timestamp and was received within ``tolerance`` of the alarm.
    Alarms are buffered until the transaction stream has passed that range; it is assumed to be ordered by
    ``received_at`` to within ``disorder``. Matches are counted without materializing pairs, which a stream-stream
    join would do for every duplicate of a resent message.
    """

    def __init__(
        self,
        folder: Folder,
        tolerance: timedelta = timedelta(hours=1),
        disorder: timedelta = timedelta(0),
    ):
        super().__init__(folder, _PENDING_ALARM_SCHEMA, "received_at")
        self.attributed = AppendTable(folder / "attributed", _ATTRIBUTED_ALARM_SCHEMA)
        self._candidates = WatermarkedTable(
            folder / "transactions", _CANDIDATE_SCHEMA, "received_at", archive=True
        )
        self._tolerance = micros(tolerance)
        self._margin = tolerance + disorder

    def prepare(
        self, transaction_messages: DataFrame, alarm_messages: DataFrame
    ) -> DataFrame:
        transactions = select_accepted_transactions(
            check_messages(transaction_messages)
        ).select(
            F.col("tx_id").alias("message_id"),
            "card_id",
            "ts",
            "user_id",
            "amount",
            "received_at",
        )
        return union_topics(
            transactions,
            filter_readable_alarms(alarm_messages).select(*self.waiting.schema.names),
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        transactions = on_topic(batch, TRANSACTION_TOPIC)
        alarms = on_topic(batch, ALARM_TOPIC)
        tx_watermark, alarm_watermark = (
            compute_arrival_watermark(df, self._margin) for df in (transactions, alarms)
        )
        has_both_watermarks = None not in (tx_watermark, alarm_watermark)
        # No buffered or future alarm is expected to match a transaction received before this time.
        candidate_watermark = (
            min(tx_watermark - self._tolerance, alarm_watermark)
            if has_both_watermarks
            else None
        )
        self._candidates.append(batch_id, transactions, candidate_watermark)
        self.hold(alarms, tx_watermark, batch_id)

    def release(self, ready_df: DataFrame, version: int) -> None:
        received = F.unix_micros("received_at")
        earliest, latest = ready_df.agg(
            F.min(received) - self._tolerance, F.max(received) + self._tolerance
        ).first()
        if latest is None:
            return
        candidates = self._candidates.read(
            before=version // 2 + 1, start=earliest, stop=latest + 1
        )
        matched_df = with_trailing_aggregates(
            ready_df.withColumn(
                "clock", F.timestamp_micros(received + self._tolerance)
            ),
            candidates.withColumn("clock", F.col("received_at")),
            keys=["card_id", "ts"],
            time="clock",
            row_id="message_id",
            span=2 * self._tolerance,
            match_count=running_count(),
            first=running_min(
                F.struct(F.col("message_id").alias("tx_id"), "user_id", "amount")
            ),
        )
        alarm_id = F.col("message_id").alias("alarm_id")
        self.attributed.append(
            version,
            matched_df.select(
                alarm_id, "alarm_type", "card_id", "match_count", "first.*"
            ),
        )
