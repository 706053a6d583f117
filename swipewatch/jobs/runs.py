"""Run tracking for scheduled incremental jobs, which process only the rows added since their last run."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.sources.folders import Folder
from swipewatch.sources.tables import AppendTable


class IncrementalJob(ABC):
    """Processes an append-only table in ranges of a monotonically increasing id.

    Each run's id range is recorded before processing starts. An interrupted run is therefore retried with exactly the
    same rows, even if more have arrived since, and any output it already wrote stays valid.
    """

    id_column: str

    def __init__(self, folder: Folder):
        self.runs = AppendTable(folder / "runs", "first_id bigint, last_id bigint")

    @abstractmethod
    def process(self, df: DataFrame, first_id: int, last_id: int, run_no: int) -> None:
        """Process the rows in the id range, writing all output under version ``run_no``."""

    @abstractmethod
    def is_finished(self, run_no: int) -> bool:
        """Return whether the last output that ``process`` writes exists for this run."""

    def run(self, df: DataFrame, up_to_id: int | None = None) -> bool:
        """Retry any interrupted run, then process new rows, up to ``up_to_id`` if set. Return whether any were new."""
        id_col = F.col(self.id_column)
        new_df = df if up_to_id is None else df.filter(id_col <= up_to_id)
        run_no = len(self.runs.versions())
        if run_no:
            previous_run = self.runs.read_version(run_no - 1).first()
            if not self.is_finished(run_no - 1):
                self.process(
                    df, previous_run.first_id, previous_run.last_id, run_no - 1
                )
            new_df = new_df.filter(id_col > previous_run.last_id)
        first_id, last_id = new_df.agg(F.min(id_col), F.max(id_col)).first()
        if last_id is None:
            return False
        bounds = {"first_id": F.lit(first_id), "last_id": F.lit(last_id)}
        self.runs.append(
            run_no, df.sparkSession.range(0, 1, numPartitions=1).withColumns(bounds)
        )
        self.process(df, first_id, last_id, run_no)
        return True

    def run_in_steps(self, df: DataFrame, steps: int) -> None:
        """Process a backlog in several runs of roughly equal size, so that a failure requires retrying only one."""
        quantiles = [step / steps for step in range(1, steps)]
        upper_bounds = (
            df.agg(F.percentile_approx(self.id_column, quantiles, 100)).first()[0]
            if quantiles
            else None
        )
        for up_to_id in [*(upper_bounds or []), None]:
            self.run(df, up_to_id)
