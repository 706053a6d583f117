"""Per-card tracker state persisted in a table, so that processing can resume in batches of any size."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipewatch.detection.detector import ARRIVAL_ORDER, build_card_sequences
from swipewatch.functions.times import micros
from swipewatch.operators.expiry import SEEN_AT, ExpiringTracker
from swipewatch.operators.trackers import Tracker, TrackerSet
from swipewatch.operators.tracking import (
    STATE_COLUMN,
    select_final_state,
    select_tracked_rows,
)
from swipewatch.settings import IdleExpiry
from swipewatch.sources.folders import Folder, cached
from swipewatch.sources.tables import UpsertTable

_PURGES_PER_IDLE_PERIOD = 8


class CardStateTable(UpsertTable):
    """Stores one row per card with the state of all trackers and the ID of the card's last transaction."""

    fields = "card_id string, last_tx_id bigint"

    def __init__(self, folder: Folder, trackers: Mapping[str, Tracker]):
        schema = StructType.fromDDL(self.fields).add(
            STATE_COLUMN, TrackerSet(trackers).memory_type
        )
        super().__init__(folder, schema, keys=["card_id"])
        self.trackers = trackers

    @contextmanager
    def tracking(
        self,
        transactions: DataFrame,
        version: int,
        order: Sequence[str] = ARRIVAL_ORDER,
    ) -> Iterator[DataFrame]:
        """Yield the transactions with their signals, then upsert the updated card state on successful exit."""
        with (
            cached(self.read(before=version, keys_of=transactions)) as state_df,
            cached(self._resume(transactions, state_df, order)) as tracked_df,
        ):
            yield select_tracked_rows(tracked_df)
            self.save(select_final_state(tracked_df), version)

    def learn(self, transactions: DataFrame, version: int) -> None:
        """Upsert the card state that results from the transactions, discarding their signals."""
        state_df = self.read(before=version, keys_of=transactions)
        self.save(
            select_final_state(self._resume(transactions, state_df, ARRIVAL_ORDER)),
            version,
        )

    def _resume(
        self, transactions: DataFrame, state_df: DataFrame, order: Sequence[str]
    ) -> DataFrame:
        return build_card_sequences(transactions, order).resume(self.trackers, state_df)

    def save(self, final_state_df: DataFrame, version: int) -> None:
        """Upsert the state attached to each card's last transaction."""
        self.upsert(version, final_state_df.withColumnRenamed("tx_id", "last_tx_id"))


class ExpiringCardStateTable(CardStateTable):
    """A card state table that expires the state of idle cards.

    Whether a card's state is reset depends only on its own rows. State for cards that remain inactive is evicted by
    a full-table purge, which runs a few times per idle period rather than in every batch.
    """

    fields = f"{CardStateTable.fields}, last_seen timestamp"

    def __init__(
        self, folder: Folder, trackers: Mapping[str, Tracker], expiry: IdleExpiry
    ):
        super().__init__(folder, trackers)
        self._expiry = expiry

    def _resume(
        self, transactions: DataFrame, state_df: DataFrame, order: Sequence[str]
    ) -> DataFrame:
        """Resume with trackers that reset after an idle gap. Their shared timestamp is stored as ``last_seen``."""
        idle_period = micros(self._expiry.after)
        expiring_trackers = {
            name: ExpiringTracker(tracker, "received_at", idle_period)
            for name, tracker in self.trackers.items()
        }
        state = F.col(STATE_COLUMN)
        for name in expiring_trackers:
            state = state.withField(f"`{name}`.{SEEN_AT}", F.unix_micros("last_seen"))
        return build_card_sequences(transactions, order).resume(
            expiring_trackers, state_df.withColumn(STATE_COLUMN, state)
        )

    def save(self, final_state_df: DataFrame, version: int) -> None:
        active_df = final_state_df.select(
            "card_id",
            F.col("tx_id").alias("last_tx_id"),
            F.col("received_at").alias("last_seen"),
            STATE_COLUMN,
        )
        # Use the median across the batch's cards as the current stream time, since it is robust to outlier timestamps.
        (now,) = active_df.agg(
            F.percentile_approx(F.unix_micros("last_seen"), 0.5)
        ).first()
        purged_at = self.remark("purged_at", before=version)
        idle_period = micros(self._expiry.after)
        if now is None or (
            purged_at is not None
            and abs(now - purged_at) < idle_period / _PURGES_PER_IDLE_PERIOD
        ):
            self.upsert(version, active_df)
        else:
            is_expired = F.unix_micros("last_seen") < now - idle_period - micros(
                self._expiry.disorder
            )
            self.upsert(version, active_df, purge=is_expired, purged_at=now)
