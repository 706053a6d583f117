"""Scheduled incremental detection that resumes from the state saved by the previous run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.detection.detector import Detector
from swipewatch.detection.memory_table import CardStateTable
from swipewatch.detection.rules import raise_alarms
from swipewatch.detection.saved_memory import export_tracker_state
from swipewatch.jobs.runs import IncrementalJob
from swipewatch.messages.alarms import with_alarm_date
from swipewatch.reports.alarm_metrics import alarm_count
from swipewatch.sources.folders import Folder
from swipewatch.sources.tables import AppendTable


class IncrementalDetection(IncrementalJob):
    """Scores only new transactions, appends their alarms and updates the state of the affected cards."""

    id_column = "tx_id"

    def __init__(self, folder: Folder, detector: Detector = Detector()):
        super().__init__(folder)
        schema = detector.alarm_schema(folder.spark).add("alarm_date", "date")
        self.alarms = AppendTable(folder / "alarms", schema, partition_by="alarm_date")
        self.memory = CardStateTable(
            folder / "memory", detector.trackers(exact_visits=True)
        )
        self._detector = detector

    def process(self, df: DataFrame, first_id: int, last_id: int, run_id: int) -> None:
        new_df = self._detector.narrow(
            df.filter(F.col("tx_id").between(first_id, last_id))
        )
        with self.memory.tracking(new_df, run_id) as tracked_df:
            self.alarms.append(
                run_id,
                with_alarm_date(raise_alarms(tracked_df, self._detector.rules())),
            )

    def is_finished(self, run_id: int) -> bool:
        return self.memory.has(run_id)

    def card_summary(self) -> DataFrame:
        """Return one row per card with a summary of its state and its alarm count to date."""
        alarm_counts_df = self.alarms.read().groupBy("card_id").agg(alarm_count())
        cards_df = export_tracker_state(self.memory.read()).join(
            alarm_counts_df, "card_id", "left"
        )
        frequent_places = F.filter(
            "places",
            lambda place: place["visits"] >= self._detector.thresholds.min_visits,
        )
        return cards_df.select(
            "card_id",
            F.size("amounts").cast("bigint").alias("amount_count"),
            F.aggregate(
                "amounts", F.lit(0.0), lambda total, amount: total + amount
            ).alias("amount_sum"),
            F.size("recent_times").cast("bigint").alias("recent_count"),
            "last_tx_id",
            "last_ts",
            F.col("last_location.lat").alias("last_lat"),
            F.col("last_location.lon").alias("last_lon"),
            F.size("places").cast("bigint").alias("place_count"),
            F.size(frequent_places).cast("bigint").alias("frequent_count"),
            F.coalesce("alarm_count", F.lit(0)).alias("alarm_count"),
        )
