"""Tables maintained from the alarm stream: sliding windows, incidents and per-card risk.

An alarm counts as late based only on its own delay. With a watermark, lateness would also depend on micro-batch
boundaries and on any producer whose clock runs ahead. Windows and incidents therefore keep state in their own tables.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions.numbers import money_sum
from swipewatch.functions.times import micros, micros_between, period_index
from swipewatch.messages.alarms import filter_readable_alarms
from swipewatch.reports.alarm_metrics import (
    alarm_count,
    amount_at_risk,
    money_at_risk,
    alarm_type_or_unknown,
)
from swipewatch.sources.folders import Folder, cached
from swipewatch.sources.tables import AppendTable, UpsertTable
from swipewatch.streaming.job import StreamJob, quarantine_rows

_DAY_MICROS = micros(timedelta(days=1))
_LATE_ALARM_SCHEMA = (
    "message_id bigint, ts timestamp, received_at timestamp, payload string"
)
_WINDOW_SCHEMA = "window_start timestamp, alarm_type string, alarm_count bigint, money_at_risk double"
_INCIDENT_SCHEMA = (
    "card_id string, first_ts timestamp, last_ts timestamp, alarm_count bigint, alarm_types array<string>, "
    "money_at_risk double, day bigint"
)
_CARD_RISK_SCHEMA = (
    "card_id string, user_id string, alarm_count bigint, money_at_risk double, last_ts timestamp, "
    "last_alarm_type string"
)


class AlarmWindowJob(StreamJob):
    """Aggregates alarm counts and money at risk per type over sliding windows.

    Alarms that arrive too late or have no timestamp are quarantined.
    """

    def __init__(
        self,
        folder: Folder,
        length: timedelta = timedelta(hours=1),
        slide: timedelta = timedelta(minutes=15),
        allowance: timedelta = timedelta(hours=1),
    ):
        super().__init__(folder)
        day = period_index("window_start", _DAY_MICROS)
        self.windows = UpsertTable(
            folder / "windows",
            _WINDOW_SCHEMA,
            keys=["window_start", "alarm_type"],
            period=day,
        )
        self.untimely = AppendTable(folder / "untimely", _LATE_ALARM_SCHEMA)
        self._window = [
            f"{micros(duration)} microseconds" for duration in (length, slide)
        ]
        self._allowance = allowance

    def prepare(self, messages: DataFrame) -> DataFrame:
        return _decode_alarm_metrics(messages)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        is_on_time = _arrived_within(self._allowance)
        quarantine_rows(self.untimely, batch.filter(~is_on_time), batch_id)
        agg_df = (
            batch.filter(is_on_time)
            .groupBy(F.window("ts", *self._window), "alarm_type")
            .agg(*_sum_alarm_metrics())
        )
        with cached(
            agg_df.withColumn("window_start", F.col("window.start")).drop("window")
        ) as updates_df:
            combined_df = self.windows.read(
                before=batch_id, keys_of=updates_df
            ).unionByName(updates_df)
            self.windows.upsert(
                batch_id,
                combined_df.groupBy("window_start", "alarm_type").agg(
                    *_sum_alarm_metrics()
                ),
            )


class IncidentJob(StreamJob):
    """Sessionizes each card's alarms into incidents, split at pauses longer than ``gap``. A late alarm can merge two.

    The ``incidents`` table is keyed by card and day, so a batch reads and rewrites only the days its alarms fall on.
    An incident that spans midnight is stored as one row per day; ``current`` merges them.
    """

    def __init__(
        self,
        folder: Folder,
        gap: timedelta = timedelta(minutes=30),
        allowance: timedelta = timedelta(hours=24),
    ):
        super().__init__(folder)
        self.incidents = UpsertTable(
            folder / "incidents",
            _INCIDENT_SCHEMA,
            keys=["card_id", "day"],
            period=F.col("day"),
        )
        self._gap = micros(gap)
        self._allowance = allowance

    def prepare(self, messages: DataFrame) -> DataFrame:
        alarms = _decode_alarm_metrics(messages).drop("payload")
        on_time_df = alarms.filter(
            F.col("card_id").isNotNull() & _arrived_within(self._allowance)
        )
        return on_time_df.withColumn("day", period_index("ts", _DAY_MICROS))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        # Alarms in the same gap-sized period always belong to one incident. Pre-aggregating them leaves even a hot
        # card with one row per period, which keeps the window partitions below small.
        partials_df = batch.groupBy(
            "card_id", "day", period_index("ts", self._gap).alias("period")
        ).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.collect_set("alarm_type").alias("alarm_types"),
            *_sum_alarm_metrics(),
        )
        intervals_df = self.incidents.read(before=batch_id, keys_of=batch).unionByName(
            partials_df.drop("period")
        )
        self.incidents.upsert(batch_id, self._joined(intervals_df, "card_id", "day"))

    def current(self) -> DataFrame:
        """Return one row per incident, including open incidents."""
        intervals_df = self.incidents.read().drop("day")
        return self._joined(intervals_df, "card_id").select(*intervals_df.columns)

    def _joined(self, intervals_df: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("first_ts")
        previous_end = F.max("last_ts").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = intervals_df.withColumn(
            "follows_pause", micros_between(previous_end, "first_ts") > self._gap
        )
        sessionized_df = flagged_df.withColumn(
            "incident_no", F.count_if("follows_pause").over(window)
        )
        return sessionized_df.groupBy(*keys, "incident_no").agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sort_array(
                F.array_distinct(F.flatten(F.collect_set("alarm_types")))
            ).alias("alarm_types"),
            *_sum_alarm_metrics(),
        )


class CardRiskJob(StreamJob):
    """Maintains one row per card with alarms. Spark's state store holds the totals; each batch upserts the changes."""

    output_mode = "update"

    def __init__(self, folder: Folder, card_register: DataFrame):
        super().__init__(folder)
        self.cards = UpsertTable(folder / "cards", _CARD_RISK_SCHEMA, keys=["card_id"])
        self._holders = card_register.select("card_id", "user_id")

    def prepare(self, messages: DataFrame) -> DataFrame:
        latest = F.max(F.struct("ts", "message_id", alarm_type_or_unknown()))
        return (
            filter_readable_alarms(messages)
            .filter(F.col("card_id").isNotNull())
            .groupBy("card_id")
            .agg(
                alarm_count(),
                money_at_risk(),
                latest["ts"].alias("last_ts"),
                latest["alarm_type"].alias("last_alarm_type"),
            )
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.cards.upsert(batch_id, batch.join(self._holders, "card_id", "left"))


def _decode_alarm_metrics(messages: DataFrame) -> DataFrame:
    """Return the readable alarms with ``details`` replaced by per-alarm metric columns."""
    metrics = {
        "alarm_type": alarm_type_or_unknown(),
        "alarm_count": F.lit(1),
        "money_at_risk": amount_at_risk(),
    }
    return filter_readable_alarms(messages).withColumns(metrics).drop("details")


def _sum_alarm_metrics() -> list[Column]:
    return [
        F.sum("alarm_count").alias("alarm_count"),
        money_sum(F.col("money_at_risk")).alias("money_at_risk"),
    ]


def _arrived_within(allowance: timedelta) -> Column:
    return (micros_between("ts", "received_at") <= micros(allowance)).eqNullSafe(True)
