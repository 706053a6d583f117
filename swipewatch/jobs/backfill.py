"""Score a full archive. A rerun publishes a new version of each table, replacing the previous one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from swipewatch.detection.detector import ARRIVAL_ORDER, Detector
from swipewatch.detection.rules import raise_alarms
from swipewatch.detection.saved_memory import export_tracker_state, import_tracker_state
from swipewatch.jobs.ingest import quarantine
from swipewatch.messages.alarms import with_alarm_date
from swipewatch.messages.archive import (
    filter_invalid_transactions,
    filter_valid_transactions,
)
from swipewatch.operators.tracking import select_final_state, select_tracked_rows
from swipewatch.schemas import CARD_STATE_SCHEMA
from swipewatch.sources.folders import Folder, cached
from swipewatch.sources.tables import SnapshotTable, save_snapshot


def backfill(
    archive: DataFrame,
    folder: Folder,
    detector: Detector = Detector(),
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Quarantine invalid rows, write the archive's alarms to ``folder/alarms`` partitioned by date, and return them."""
    quarantine(filter_invalid_transactions(archive), folder)
    return _save_alarms(
        detector.alarms(filter_valid_transactions(archive), order), folder
    )


def backfill_from_states(
    archive: DataFrame,
    card_states: DataFrame,
    folder: Folder,
    detector: Detector = Detector(),
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Like ``backfill``, but resume from saved card states and write the final states, including inactive cards."""
    quarantine(filter_invalid_transactions(archive), folder)
    initial_state_df = import_tracker_state(card_states, detector.thresholds)
    with cached(
        detector.resume(filter_valid_transactions(archive), initial_state_df, order)
    ) as resumed_df:
        get_saved_states_table(folder).replace(
            export_tracker_state(select_final_state(resumed_df))
        )
        return _save_alarms(
            raise_alarms(select_tracked_rows(resumed_df), detector.rules()), folder
        )


def get_saved_states_table(folder: Folder) -> SnapshotTable:
    """Return the card state table written by ``backfill_from_states``."""
    return SnapshotTable(folder / "card_states", CARD_STATE_SCHEMA)


def _save_alarms(alarms: DataFrame, folder: Folder) -> DataFrame:
    return save_snapshot(
        with_alarm_date(alarms), folder / "alarms", partition_by="alarm_date"
    )
