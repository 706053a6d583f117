"""Running totals over all input since a job first started, published after each batch."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.analysis.sketches import distinct_sketch
from swipewatch.functions.numbers import finite_or_null, money_sum
from swipewatch.messages.alarms import filter_readable_alarms
from swipewatch.messages.transactions import decode_raw_transactions
from swipewatch.operators.ranking import with_row_number
from swipewatch.reports.alarm_metrics import alarm_count, alarm_type_or_unknown
from swipewatch.schemas import (
    HIGH_FREQUENCY,
    IMPOSSIBLE_TRAVEL,
    LIMIT_EXCEEDED,
    MESSAGE_SCHEMA,
    STORED_ALARM_SCHEMA,
    ZSCORE_ANOMALY,
)
from swipewatch.sources.folders import Folder
from swipewatch.sources.tables import SnapshotTable, empty_dataframe
from swipewatch.streaming.job import StreamJob


class TypeCountTable(SnapshotTable):
    """Running alarm counts by type, for jobs that maintain them alongside other outputs."""

    def __init__(self, folder: Folder):
        super().__init__(folder, "alarm_type string, alarm_count bigint")

    def add(self, version: int, alarms: DataFrame) -> None:
        counts = self.read(before=version).unionByName(
            alarms.select("alarm_type", F.lit(1).alias("alarm_count"))
        )
        self.publish(
            version,
            counts.groupBy("alarm_type").agg(F.sum("alarm_count").alias("alarm_count")),
        )


class TotalsJob(StreamJob):
    """A complete-mode streaming aggregation that publishes a snapshot after each batch."""

    output_mode = "complete"
    input_schema = MESSAGE_SCHEMA
    output_schema: str

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.totals = SnapshotTable(folder / "totals", self.output_schema)

    def present(self, totals: DataFrame) -> DataFrame:
        """Convert the aggregation result to the output schema."""
        return totals

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.publish(batch_id, self.present(batch_df))

    def current(self) -> DataFrame:
        """Return the latest totals, or the totals for empty input if no batch has run yet."""
        if self.totals.versions():
            return self.totals.read()
        return self.present(
            self.prepare(empty_dataframe(self.folder.spark, self.input_schema))
        )


class AlarmTypeCounts(TotalsJob):
    """Counts alarm messages by type and numbers the rows in alphabetical order."""

    output_schema = "alarm_type string, row_no bigint, alarm_count bigint"

    def prepare(self, messages: DataFrame) -> DataFrame:
        return (
            filter_readable_alarms(messages)
            .groupBy(alarm_type_or_unknown())
            .agg(alarm_count())
        )

    def present(self, totals: DataFrame) -> DataFrame:
        return with_row_number(totals, [F.col("alarm_type")]).select(
            *self.totals.schema.names
        )


class UniqueCardEstimates(TotalsJob):
    """Estimates distinct card and user counts in transaction messages with two fixed-size HyperLogLog sketches."""

    output_schema = "transaction_count bigint, unique_cards bigint, unique_users bigint"

    def prepare(self, messages: DataFrame) -> DataFrame:
        return (
            decode_raw_transactions(messages)
            .filter("is_readable")
            .agg(
                F.count("*").alias("transaction_count"),
                F.hll_sketch_estimate(distinct_sketch("card_id")).alias("unique_cards"),
                F.hll_sketch_estimate(distinct_sketch("user_id")).alias("unique_users"),
            )
        )


@dataclass(frozen=True, eq=False)
class Metric:
    """Aggregates each finite ``value`` over the alarms matching ``condition``, with ``start`` as the initial value."""

    name: str
    condition: Column
    value: Column
    accumulate: Literal["sum", "max", "min"]
    start: float = 0.0

    def aggregate(self) -> Column:
        value = F.when(self.condition, finite_or_null(self.value.cast("double")))
        initial = F.lit(float(self.start))
        aggregates = {
            "sum": initial + money_sum(value),
            "max": F.greatest(initial, F.max(value)),
            "min": F.least(initial, F.min(value)),
        }
        return F.struct(
            F.lit(self.name).alias("metric"),
            aggregates[self.accumulate].alias("metric_value"),
            F.count(value).alias("alarm_count"),
        )


def severity_metrics() -> list[Metric]:
    """Return predefined metrics that measure how far alarms exceed their thresholds."""
    alarm_type = F.col("alarm_type")
    details = F.col("details")
    return [
        Metric(
            "limit_excess",
            alarm_type == LIMIT_EXCEEDED,
            details["attempted_amount"] - details["available_limit"],
            "sum",
        ),
        Metric(
            "top_speed", alarm_type == IMPOSSIBLE_TRAVEL, details["speed_kmh"], "max"
        ),
        Metric("lowest_z", alarm_type == ZSCORE_ANOMALY, details["z_score"], "min"),
        Metric(
            "burst_transactions",
            alarm_type == HIGH_FREQUENCY,
            details["transaction_count"],
            "sum",
        ),
    ]


class CustomMetrics(TotalsJob):
    """Computes user-defined metrics over a stream of decoded alarms in a single aggregation."""

    input_schema = STORED_ALARM_SCHEMA
    output_schema = "metric string, metric_value double, alarm_count bigint"

    def __init__(self, folder: Folder, metrics: Sequence[Metric]):
        super().__init__(folder)
        self._metrics = metrics

    def prepare(self, alarms: DataFrame) -> DataFrame:
        return alarms.agg(
            F.array(*(metric.aggregate() for metric in self._metrics)).alias("metrics")
        )

    def present(self, totals: DataFrame) -> DataFrame:
        return totals.select(F.inline("metrics"))
