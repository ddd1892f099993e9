"""Parquet tables that retain each run's output, even when a later run overwrites the same month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType

from rekindle.sources.location import Location
from rekindle.sources.revisions import DEFAULT_KEPT_REVISIONS, VersionedTable


class RunTable(VersionedTable):
    """A table with one `run_date=YYYY-MM-DD` partition per run. A run becomes visible once its write completes."""

    def __init__(self, folder: Location, keep: int = DEFAULT_KEPT_REVISIONS):
        super().__init__(folder, "run_date", keep)

    def run_dates(self) -> list[date]:
        """Return the dates of completed runs, oldest first."""
        return [
            date.fromisoformat(value)
            for value in self.started()
            if self.revisions(value).head().revisions
        ]

    def replace(self, run_date: date, df: DataFrame) -> DataFrame:
        """Overwrite a run's partition with `df`, even if it is empty, and return the stored rows."""
        partition = self.revisions(run_date)
        return partition.commit(partition.stage(df))

    def read(self, *run_dates: date) -> DataFrame:
        """Read the given runs (all completed runs by default), with `run_date` as the first column."""
        return self._read_current(sorted(run_dates or self.run_dates()), DateType())
