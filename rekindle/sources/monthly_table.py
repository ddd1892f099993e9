"""Parquet tables partitioned by month, with each partition written and overwritten independently."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rekindle.months import PERIOD_PATTERN, Month
from rekindle.session import create_local_df, unsorted_writes
from rekindle.sources.location import Location
from rekindle.sources.revisions import (
    DEFAULT_KEPT_REVISIONS,
    REVISION_COLUMN,
    Commit,
    StagedRevision,
    Origin,
    VersionedTable,
    Revision,
    as_stored,
)


class MonthlyTable(VersionedTable):
    """A table with one `<column>=YYYYMM` partition per month, each retaining its latest `keep` revisions.

    Partitions are overwritten atomically, so readers never see partial writes, missing data or mixed revisions.
    """

    def __init__(
        self,
        folder: Location,
        partition_col: str = "period",
        keep: int = DEFAULT_KEPT_REVISIONS,
    ):
        super().__init__(folder, partition_col, keep)

    def month_folder(self, month: Month) -> Location:
        return self.revisions(month).folder

    def started_months(self) -> list[Month]:
        """List all months that have been written to, committed or not, oldest first."""
        return [
            Month.parse(value)
            for value in self.started()
            if re.fullmatch(PERIOD_PATTERN, value)
        ]

    def months(self) -> list[Month]:
        """List committed months, oldest first."""
        return [month for month in self.started_months() if self.has(month)]

    def has(self, month: Month, origin: Origin | None = None) -> bool:
        """Return whether the month is committed and its current revision matches `origin`, if given."""
        revisions = self.revisions(month).head().revisions
        return bool(revisions) and (
            origin is None or revisions[0].origin == as_stored(origin)
        )

    def labelled(self, month: Month, df: DataFrame) -> DataFrame:
        """Prepend the month partition column, which is stored only in the directory name."""
        return df.select(F.lit(str(month)).alias(self.column), "*")

    def replace(
        self, month: Month, df: DataFrame, origin: Origin | None = None
    ) -> DataFrame:
        """Overwrite the month's partition with `df`, even if it is empty, and return the committed data."""
        partition = self.revisions(month)
        return self.labelled(
            month, partition.commit(partition.stage(df.drop(self.column), origin))
        )

    def load(self, df: DataFrame) -> DataFrame:
        """Overwrite every month present in `df`, in one pass with no shuffle or sort, and return the committed data.

        Partitions are committed one at a time after all are written. An invalid month value aborts the entire load.
        """
        base_commits = {
            month: self.revisions(month).head() for month in self.started_months()
        }
        revision = Revision(
            self.folder.own_name(f"{REVISION_COLUMN}="),
            df.drop(self.column).schema.toDDL(),
        )
        writer = df.withColumn(
            REVISION_COLUMN, F.lit(revision.name.partition("=")[2])
        ).write.mode("append")
        try:
            with unsorted_writes(df.sparkSession):
                writer.partitionBy(self.column, REVISION_COLUMN).parquet(
                    self.folder.path
                )
            written = (
                value
                for value in self.started()
                if (self.revisions(value).folder / revision.name).exists()
            )
            months = [Month.parse(value) for value in written]
        except Exception:
            for value in self.started():
                (self.revisions(value).folder / revision.name).discard_if_own()
            raise
        for month in months:
            self.revisions(month).commit(
                StagedRevision(revision, base_commits.get(month, Commit(0, [])))
            )
        if not months:
            return create_local_df(
                self.folder.spark, [], f"{self.column} string, {revision.columns}"
            )
        return self.read_months(months)

    def read(self, month: Month | None = None) -> DataFrame:
        """Read the given month, defaulting to the latest committed month."""
        return self.read_months([month] if month else self.months()[-1:])

    def read_revision(self, month: Month, revisions_back: int) -> DataFrame:
        """Read the month as of `revisions_back` overwrites ago. Raise if that revision is no longer retained."""
        return self.labelled(month, self.revisions(month).read(revisions_back))

    def read_history(self, start_month: Month, end_month: Month) -> DataFrame:
        """Read the committed months from `start_month` to `end_month`, inclusive."""
        months_in_range = (
            month
            for month in self.started_months()
            if start_month <= month <= end_month
        )
        return self.read_months([month for month in months_in_range if self.has(month)])

    def read_all(self) -> DataFrame:
        return self.read_months(self.months())

    def read_months(self, months: Sequence[Month]) -> DataFrame:
        """Read the given months, which must all be committed. The partition column comes first, as a string."""
        return self._read_current(sorted(months), StringType())
