"""Streaming jobs that maintain per-card state."""

from abc import abstractmethod
from collections.abc import Callable, Mapping
from enum import StrEnum
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.detection.memory_table import ExpiringCardStateTable, CardStateTable
from swipewatch.messages.transactions import (
    select_accepted_transactions,
    select_rejected_messages,
)
from swipewatch.operators.trackers import Tracker
from swipewatch.schemas import REJECTED_MESSAGE_SCHEMA
from swipewatch.settings import IdleExpiry, get_batch_rows
from swipewatch.sources.folders import Folder
from swipewatch.sources.tables import AppendTable, version_folder
from swipewatch.streaming.job import StreamJob, quarantine_rows
from swipewatch.streaming.state_store import max_rows_per_card, track_stream


class MemoryHome(StrEnum):
    """Storage backend for per-card state. Both give the same results, but a job cannot switch after its first run.

    ``TABLE`` is the default. It supports any batch size and distributes a hot key across tasks within each batch.
    ``STATE_STORE`` has faster batches, for light traffic that needs low-latency alarms. It processes a card's rows
    in a single task per batch, so it fails on a batch with too many rows for one card. It cannot expire idle cards.
    """

    TABLE = "table"
    STATE_STORE = "state-store"

    def max_batch_rows(self, spark: SparkSession) -> int:
        """Return the maximum number of rows to request from a source per batch."""
        return (
            get_batch_rows(spark)
            if self is MemoryHome.TABLE
            else min(get_batch_rows(spark), max_rows_per_card(spark))
        )


class TrackingJob(StreamJob):
    """Runs trackers over live transactions in arrival order. Late rows are processed on arrival and never dropped.

    The input is a transaction stream or the output of ``check_messages``, whose rejected rows go to ``quarantine``.
    State is retained indefinitely unless ``expiry`` is set.
    """

    def __init__(
        self,
        folder: Folder,
        trackers: Mapping[str, Tracker],
        home: MemoryHome = MemoryHome.TABLE,
        expiry: IdleExpiry | None = None,
    ):
        if expiry and home is MemoryHome.STATE_STORE:
            raise ValueError(
                "Idle cards expire only in the table: the state store's watermark would drop late rows"
            )
        super().__init__(folder)
        self.quarantine = AppendTable(folder / "quarantine", REJECTED_MESSAGE_SCHEMA)
        # Version 0 is the initial state; version n is the state after n batches.
        state_folder = folder / "memory"
        self.memory = (
            ExpiringCardStateTable(state_folder, trackers, expiry)
            if expiry
            else CardStateTable(state_folder, trackers)
        )
        self._home = home
        self._expiry = expiry

    @abstractmethod
    def narrow(self, transactions: DataFrame) -> DataFrame:
        """Select the columns that the job requires."""

    @abstractmethod
    def write(self, tracked_df: DataFrame, batch_id: int) -> None:
        """Write the outputs for one batch of transactions enriched with tracker signals."""

    def warm_up(self, past_transactions: DataFrame) -> Self:
        """Bootstrap the state from historical transactions. Does nothing if the job is already bootstrapped."""
        return self._begin_with(
            lambda: self.memory.learn(self._needed(past_transactions), 0)
        )

    def work_off(self, backlog: DataFrame) -> Self:
        """Like ``warm_up``, but also write the results: backfill ``backlog`` as one batch before the stream starts."""
        return self._begin_with(
            lambda: self._track_in_table(self._checked(backlog), -1)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        self._claim_home()
        checked_df = self._checked(stream)
        if self._home is MemoryHome.TABLE:
            return checked_df
        return track_stream(
            checked_df,
            self.memory.trackers,
            self._seeds(),
            skip=F.col("reason").isNotNull(),
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._home is MemoryHome.TABLE:
            self._track_in_table(batch_df, batch_id)
        else:
            self.write(select_accepted_transactions(batch_df), batch_id)
            quarantine_rows(
                self.quarantine, select_rejected_messages(batch_df), batch_id
            )

    def _track_in_table(self, checked_df: DataFrame, batch_id: int) -> None:
        with self.memory.tracking(
            select_accepted_transactions(checked_df), batch_id + 1
        ) as tracked_df:
            self.side_by_side(
                lambda: self.write(tracked_df, batch_id),
                lambda: quarantine_rows(
                    self.quarantine, select_rejected_messages(checked_df), batch_id
                ),
            )

    def _begin_with(self, initialize_state: Callable[[], None]) -> Self:
        # The initial state version is eventually cleaned up, so a separate marker records that it was written.
        marker = self.folder / "warmed_up"
        if not marker.exists():
            if self.checkpoint.exists():
                raise RuntimeError(
                    f"The job in {self.folder.path} has run already; warm up a new one instead"
                )
            initialize_state()
            marker.create()
        return self

    def _checked(self, df: DataFrame) -> DataFrame:
        """Select the required columns plus ``reason`` and ``payload``, which are set only for rejected messages."""
        if "reason" not in df.columns:
            df = df.withColumns(
                dict.fromkeys(["reason", "payload"], F.lit(None).cast("string"))
            )
        return df.select(
            *self._needed(df.drop("reason", "payload")).columns, "reason", "payload"
        )

    def _needed(self, transactions: DataFrame) -> DataFrame:
        required_columns = self.narrow(transactions).columns + (
            ["received_at"] if self._expiry else []
        )
        return transactions.select(*dict.fromkeys(required_columns))

    def _seeds(self) -> DataFrame | None:
        """Return the initial state, if any, as a file stream. The checkpoint ensures it is read only once."""
        if not self.memory.has(0):
            return None
        reader = self.folder.spark.readStream.schema(self.memory.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(version_folder(self.memory.folder, 0).path)

    def _claim_home(self) -> None:
        """Reject a restart with a different state backend, which would silently start from empty state."""
        original_backend = (self.folder / "memory_home").settle(self._home)
        if original_backend != self._home:
            raise ValueError(
                f"The job in {self.folder.path} keeps its memory in the {original_backend}"
            )
