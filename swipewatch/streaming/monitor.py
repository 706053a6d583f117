"""Live monitoring of the transaction and alarm topics: summary metrics and feeds of the latest messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.numbers import count_sum, money_sum, money_text
from swipewatch.messages.alarms import decode_alarms, filter_readable_alarms
from swipewatch.messages.routing import union_topics, on_topic
from swipewatch.messages.transactions import decode_raw_transactions
from swipewatch.reports import listings
from swipewatch.reports.alarm_metrics import (
    alarm_count,
    max_abs_z,
    money_at_risk,
    alarm_type_or_unknown,
    with_formatted_metrics,
)
from swipewatch.reports.transaction_metrics import (
    additive_aggregates,
    report_metric_columns,
)
from swipewatch.schemas import ALARM_TOPIC, TRANSACTION_TOPIC
from swipewatch.sources.folders import Folder
from swipewatch.sources.tables import SnapshotTable, UpsertTable
from swipewatch.sources.text_tables import write_text_table
from swipewatch.sources.topics import with_topic_columns
from swipewatch.streaming.job import StreamJob
from swipewatch.streaming.totals import TypeCountTable

# Kafka message IDs give arrival order only within a partition. Other sources neither have nor need ``broker_time``.
_ARRIVAL_ORDER = ("broker_time", "message_id")
_LATEST_ALARM_SCHEMA = (
    "message_id bigint, alarm_type string, row_no bigint, card_id string, ts timestamp, payload string, "
    "broker_time timestamp"
)
_LATEST_TRANSACTION_SCHEMA = (
    "message_id bigint, row_no bigint, card_id string, user_id string, lat double, lon double, amount double, "
    "card_limit double, timestamp_text string, is_anomaly boolean, anomaly_type string, broker_time timestamp"
)
_METRICS_SCHEMA = (
    "alarm_count bigint, money_at_risk double, max_abs_z double, transaction_count bigint, unique_cards bigint, "
    "total_amount double, mean_amount double, anomaly_count bigint, normal_count bigint, skipped_count bigint"
)


class LatestAlarms(StreamJob):
    """Maintains the latest alarms per type by arrival order, so a high-volume type cannot displace the others."""

    def __init__(
        self,
        folder: Folder,
        limit_per_type: int = listings.LATEST_ALARMS_PER_TYPE_LIMIT,
    ):
        super().__init__(folder)
        self.feed = SnapshotTable(folder / "feed", _LATEST_ALARM_SCHEMA)
        self._per_type = limit_per_type

    def prepare(self, messages: DataFrame) -> DataFrame:
        return filter_readable_alarms(with_topic_columns(messages)).drop("details")

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_df = self.feed.read(before=batch_id).drop("row_no")
        candidates = previous_df.unionByName(batch_df.select(*previous_df.columns))
        self.feed.publish(
            batch_id,
            listings.get_latest_per_type(
                candidates, *_ARRIVAL_ORDER, limit=self._per_type
            ),
        )


class LatestTransactions(StreamJob):
    """Maintains the latest raw transaction messages, as typed columns in ``feed`` and as CSV in ``text``."""

    def __init__(self, folder: Folder, limit: int = listings.LATEST_TRANSACTIONS_LIMIT):
        super().__init__(folder)
        self.feed = SnapshotTable(folder / "feed", _LATEST_TRANSACTION_SCHEMA)
        self._limit = limit

    def prepare(self, messages: DataFrame) -> DataFrame:
        return (
            decode_raw_transactions(with_topic_columns(messages))
            .filter("is_readable")
            .drop("payload")
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_df = self.feed.read(before=batch_id).drop("row_no")
        candidates = previous_df.unionByName(batch_df.select(*previous_df.columns))
        self.feed.publish(
            batch_id,
            listings.get_latest_rows(candidates, *_ARRIVAL_ORDER, limit=self._limit),
        )
        write_text_table(
            listings.format_text_cells(self.feed.read_version(batch_id)),
            self.folder / "text",
            batch_id,
        )


class LiveMonitor(StreamJob):
    """Reads both topics in one query, so all outputs with the same version cover the same messages."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.figures = SnapshotTable(folder / "figures", _METRICS_SCHEMA)
        self.type_counts = TypeCountTable(folder / "type_counts")
        self.latest_alarms = LatestAlarms(folder / "latest_alarms")
        self.latest_transactions = LatestTransactions(folder / "latest_transactions")
        # Wrapping card_id in a struct makes the join key null-safe.
        self._seen_cards = UpsertTable(
            folder / "seen_cards", "card struct<card_id:string>, since bigint", ["card"]
        )

    def prepare(
        self, transaction_messages: DataFrame, alarm_messages: DataFrame
    ) -> DataFrame:
        transactions = decode_raw_transactions(transaction_messages).drop("payload")
        return with_topic_columns(
            union_topics(transactions, decode_alarms(alarm_messages))
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        readable_df = batch_df.filter("is_readable")
        alarms = on_topic(readable_df, ALARM_TOPIC)
        transactions = on_topic(readable_df, TRANSACTION_TOPIC)
        self.side_by_side(
            lambda: self._add_figures(
                alarms, transactions, batch_df.filter(~F.col("is_readable")), batch_id
            ),
            lambda: self.type_counts.add(
                batch_id, alarms.select(alarm_type_or_unknown())
            ),
            lambda: self.latest_alarms.handle(alarms, batch_id),
            lambda: self.latest_transactions.handle(transactions, batch_id),
        )

    def current(self) -> DataFrame:
        """Return the latest metrics as a single row. All values are 0 before the first batch."""
        return _merge_partial_metrics(self.figures.read())

    def displayed(self) -> DataFrame:
        """Return the latest metrics with display strings for money at risk, maximum z-score and mean amount."""
        return with_formatted_metrics(self.current()).withColumn(
            "mean_text", money_text(F.col("mean_amount"))
        )

    def _add_figures(
        self,
        alarms: DataFrame,
        transactions: DataFrame,
        skipped_df: DataFrame,
        batch_id: int,
    ) -> None:
        partial_metrics = self.figures.read(before=batch_id)
        for batch_metrics in (
            alarms.agg(alarm_count(), money_at_risk(), max_abs_z()),
            transactions.agg(*additive_aggregates()),
            self._new_cards(transactions, batch_id).select(
                F.lit(1).alias("unique_cards")
            ),
            skipped_df.select(F.lit(1).alias("skipped_count")),
        ):
            partial_metrics = partial_metrics.unionByName(
                batch_metrics, allowMissingColumns=True
            )
        self.figures.publish(batch_id, _merge_partial_metrics(partial_metrics))

    def _new_cards(self, transactions: DataFrame, batch_id: int) -> DataFrame:
        """Upsert and return the cards first seen in this batch."""
        cards = transactions.select(F.struct("card_id").alias("card")).distinct()
        new_cards = cards.join(
            self._seen_cards.read(before=batch_id, keys_of=cards), "card", "left_anti"
        )
        self._seen_cards.upsert(
            batch_id, new_cards.withColumn("since", F.lit(batch_id))
        )
        return self._seen_cards.read_version(batch_id).filter(
            F.col("since") == batch_id
        )


def _merge_partial_metrics(partial_metrics: DataFrame) -> DataFrame:
    """Merge partial aggregates, each covering a subset of the metrics and messages, into a single row."""
    count_columns = (
        "alarm_count",
        "transaction_count",
        "unique_cards",
        "anomaly_count",
        "skipped_count",
    )
    totals = partial_metrics.agg(
        *(count_sum(name).alias(name) for name in count_columns),
        *(
            money_sum(F.col(name)).alias(name)
            for name in ("money_at_risk", "total_amount")
        ),
        F.coalesce(F.max("max_abs_z"), F.lit(0.0)).alias("max_abs_z"),
    )
    return totals.select(
        "alarm_count",
        "money_at_risk",
        "max_abs_z",
        *report_metric_columns(),
        "skipped_count",
    )
