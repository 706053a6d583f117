"""The alarm store and the incrementally updated history view used by the dashboard."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.numbers import count_sum
from swipewatch.jobs.history import FROM_HISTORY, FROM_TOPIC
from swipewatch.messages.alarms import decode_alarms, flatten_alarms, with_alarm_date
from swipewatch.messages.routing import filter_unreadable_messages
from swipewatch.operators.ranking import top_n_rows
from swipewatch.reports.listings import RECENT_ALARMS_LIMIT, newest_first
from swipewatch.schemas import REJECTED_MESSAGE_SCHEMA, STORED_ALARM_SCHEMA
from swipewatch.sources.folders import Folder
from swipewatch.sources.tables import AppendTable, SnapshotTable
from swipewatch.sources.topics import with_topic_columns
from swipewatch.streaming.job import StreamJob, quarantine_rows
from swipewatch.streaming.totals import TypeCountTable

_HISTORY_SCHEMA = f"{STORED_ALARM_SCHEMA}, tx_id bigint, document string, stored_at timestamp, alarm_date date"


class AlarmStore(StreamJob):
    """Appends each readable alarm message exactly once to a history table partitioned by date.

    ``alarm_id`` is the message ID, ``document`` the raw payload, and ``tx_id`` the transaction ID if the topic has one.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.history = AppendTable(
            folder / "history", _HISTORY_SCHEMA, partition_by="alarm_date"
        )
        self.skipped = AppendTable(folder / "skipped", REJECTED_MESSAGE_SCHEMA)

    def prepare(self, messages: DataFrame) -> DataFrame:
        id_columns = {"alarm_id": F.col("message_id"), "tx_id": F.col("origin_id")}
        return decode_alarms(with_topic_columns(messages)).withColumns(id_columns)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        quarantine_rows(self.skipped, filter_unreadable_messages(batch_df), batch_id)
        alarms = batch_df.filter("is_readable").withColumns(
            {"document": F.col("payload"), "stored_at": F.now()}
        )
        self.history.append(batch_id, with_alarm_date(alarms))


class HistoryView(AlarmStore):
    """An alarm store that extends an existing history and maintains the latest alarms and the counts by type.

    The existing history is read once, for the initial snapshot, and never modified. Each refresh merges the batch
    into the previous snapshot, so its cost does not grow with the history.
    """

    default_interval = timedelta(seconds=5)

    def __init__(
        self,
        folder: Folder,
        existing_history: DataFrame,
        limit: int = RECENT_ALARMS_LIMIT,
    ):
        super().__init__(folder)
        self._existing = _to_listing_rows(existing_history, FROM_HISTORY)
        self._limit = limit
        self.newest = SnapshotTable(
            folder / "newest", self._newest_of(self._existing).schema
        )
        self.counts = TypeCountTable(folder / "counts")

    def prepare(self, messages: DataFrame) -> DataFrame:
        if not self.newest.versions():
            self._refresh(self._existing, 0)
        return super().prepare(messages)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        super().handle(batch_df, batch_id)
        self._refresh(
            _to_listing_rows(batch_df.filter("is_readable"), FROM_TOPIC), batch_id + 1
        )

    def whole_history(self) -> DataFrame:
        """Return the union of existing and appended alarms, with flattened details and an ``origin`` column."""
        return self._existing.unionByName(
            _to_listing_rows(self.history.read(), FROM_TOPIC)
        )

    def view(self) -> DataFrame:
        """Return the latest alarms, each with the total count for its type and the overall count."""
        version = self.newest.versions()[-1]
        counts = self.counts.read_version(version).toDF("counted_type", "type_total")
        latest_df = self.newest.read_version(version).join(
            counts, F.col("alarm_type").eqNullSafe(F.col("counted_type"))
        )
        return latest_df.drop("counted_type").withColumn(
            "history_total", counts.agg(count_sum("type_total")).scalar()
        )

    def _refresh(self, alarms: DataFrame, version: int) -> None:
        self.counts.add(version, alarms)
        previous_df = self.newest.read(before=version).drop("row_no")
        self.newest.publish(version, self._newest_of(previous_df.unionByName(alarms)))

    def _newest_of(self, alarms: DataFrame) -> DataFrame:
        return top_n_rows(alarms, [*newest_first(), F.asc("origin")], self._limit)


def _to_listing_rows(alarms: DataFrame, origin: str) -> DataFrame:
    return flatten_alarms(
        alarms.select(
            F.lit(origin).alias("origin"),
            "alarm_id",
            "alarm_type",
            "card_id",
            "ts",
            "details",
        )
    )
