"""Time-based retention for the alarm history, with running totals of expired alarms."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.numbers import count_sum, money_sum
from swipewatch.messages.alarms import with_alarm_date
from swipewatch.operators.ranking import with_row_number
from swipewatch.reports.alarm_metrics import amount_at_risk
from swipewatch.schemas import STORED_ALARM_SCHEMA
from swipewatch.sources.folders import Folder
from swipewatch.sources.tables import (
    empty_dataframe,
    next_version,
    publish_version,
    version_folder,
)

logger = logging.getLogger(__name__)

_TABLE_SCHEMAS = {
    "alarms": f"{STORED_ALARM_SCHEMA}, tx_id bigint, document string, alarm_date date",
    "expired": "alarm_type string, expired_count bigint, expired_money double, last_id bigint",
}


class HistoryRetentionJob:
    """Retains recent alarms, partitioned by date, and aggregates expired ones by type. Alarm ids must be increasing.

    Each run publishes the retained ``alarms`` and the ``expired`` totals as a single version, so every alarm is in
    exactly one of the two even if a run is interrupted. The previous version is then deleted if this instance wrote
    it. A version written by an earlier process is only logged, and left for its owner to delete.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._written: Folder | None = None

    def alarms(self) -> DataFrame:
        return self._read("alarms")

    def run(self, history: DataFrame, cut_off: datetime) -> None:
        """Ingest new alarms from ``history`` and expire all alarms with a timestamp before ``cut_off``."""
        retained_df, totals_df = self.alarms(), self._read("expired")
        (last_id,) = (
            retained_df.select("alarm_id")
            .union(totals_df.select("last_id"))
            .agg(F.max("alarm_id"))
            .first()
        )
        new_df = (
            history if last_id is None else history.filter(F.col("alarm_id") > last_id)
        )
        alarms_df = retained_df.unionByName(
            with_alarm_date(new_df), allowMissingColumns=True
        ).select(retained_df.columns)
        is_expired = (F.col("ts") < F.lit(cut_off)).eqNullSafe(True)
        expired_df = totals_df.union(
            alarms_df.filter(is_expired).select(
                "alarm_type", F.lit(1), amount_at_risk(), "alarm_id"
            )
        )
        totals_df = expired_df.groupBy("alarm_type").agg(
            *_expired_aggregations(), F.max("last_id").alias("last_id")
        )

        def write_tables(staging_folder: Folder) -> None:
            recent_df = alarms_df.filter(~is_expired).hint("rebalance", "alarm_date")
            recent_df.write.parquet(
                (staging_folder / "alarms").path, partitionBy="alarm_date"
            )
            totals_df.write.parquet((staging_folder / "expired").path)

        version = next_version(self.folder)
        previously_written, self._written = self._written, publish_version(
            self.folder, version, write_tables
        )
        if previously_written:
            previously_written.remove()
        elif version:
            logger.info(
                "%s is superseded and may be deleted",
                version_folder(self.folder, version - 1).path,
            )

    def totals_by_type(self) -> DataFrame:
        """Return the retained count, oldest retained timestamp and expired totals per type, numbered alphabetically."""
        retained_df = self.alarms().select(
            "alarm_type", "ts", F.lit(1).alias("kept_count")
        )
        by_type = retained_df.unionByName(
            self._read("expired"), allowMissingColumns=True
        ).groupBy("alarm_type")
        oldest_ts = F.min("ts").alias("oldest_kept_ts")
        totals_df = by_type.agg(
            count_sum("kept_count").alias("kept_count"),
            oldest_ts,
            *_expired_aggregations(),
        )
        return with_row_number(totals_df, [F.col("alarm_type")]).select(
            "row_no", *totals_df.columns
        )

    def _read(self, table_name: str) -> DataFrame:
        version = next_version(self.folder) - 1
        if version < 0:
            return empty_dataframe(self.folder.spark, _TABLE_SCHEMAS[table_name])
        location = version_folder(self.folder, version) / table_name
        return self.folder.spark.read.schema(_TABLE_SCHEMAS[table_name]).parquet(
            location.path
        )


def _expired_aggregations() -> list[Column]:
    return [
        count_sum("expired_count").alias("expired_count"),
        money_sum(F.col("expired_money")).alias("expired_money"),
    ]
