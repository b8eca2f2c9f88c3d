"""Pipeline runs, each representing a full extract and build at a point in time."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.warehouse import CommitMetadata, Table


@dataclass(frozen=True, order=True)
class Run:
    """A single pipeline run. Runs sort chronologically."""

    run_at: datetime
    run_id: int = 0
    full_refresh: bool = False

    @property
    def marks(self) -> CommitMetadata:
        """The commit metadata stored with this run's rows."""
        return {"run": [self.run_at.isoformat(timespec="microseconds"), self.run_id]}

    def is_applied_to(self, table: Table) -> bool:
        """Return whether ``table`` already reflects this run or a later one."""
        return table.marks.get("run", []) >= self.marks["run"]

    def is_latest_in(self, table: Table) -> bool:
        """Return whether this is the last run committed to ``table``."""
        return table.marks.get("run") == self.marks["run"]

    def download(self, extracts: DataFrame) -> DataFrame:
        """Filter ``extracts`` to this run's rows."""
        return extracts.filter(F.col("run_id") == self.run_id)


def list_runs(run_log: DataFrame, having_rows_in: DataFrame | None = None) -> list[Run]:
    """List runs chronologically, optionally only non-empty ones. The log (one row per run) is safe to collect."""
    if having_rows_in is not None:
        run_log = run_log.join(having_rows_in.select("run_id").distinct(), "run_id")
    return sorted(
        Run(*row)
        for row in run_log.select("run_at", "run_id", "full_refresh").collect()
    )


def list_downloads(
    extracts: DataFrame, run_log: DataFrame
) -> list[tuple[Run, DataFrame]]:
    """Return a ``(run, extract)`` pair for each non-empty run, in chronological order."""
    return [
        (run, run.download(extracts))
        for run in list_runs(run_log, having_rows_in=extracts)
    ]


def get_latest_download(extracts: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return the rows of the latest non-empty run."""
    runs = list_runs(run_log, having_rows_in=extracts)
    return runs[-1].download(extracts) if runs else extracts.limit(0)
