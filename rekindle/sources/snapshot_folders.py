"""Sources partitioned by month, so that a run lists and opens only the partitions it needs."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rekindle.errors import UnsupportedFormatError
from rekindle.functions.calendar import date_to_period
from rekindle.months import PERIOD_PATTERN, Month
from rekindle.operators.rows import union_by_name
from rekindle.session import create_local_df
from rekindle.sources.files import (
    ColumnMapping,
    build_csv_scans,
    decode_uri_name,
    to_source_schema,
)
from rekindle.sources.inspection import (
    SNAPSHOT_COLUMN,
    MONTH_MISMATCH_MESSAGE,
    ValidatedParquet,
)
from rekindle.sources.location import Location
from rekindle.sources.revisions import (
    UNVERSIONED,
    REVISION_COLUMN,
    VersionedTable,
    Revision,
)
from rekindle.sources.schemas import conform

# Spark's partition for null values. Its rows have no load date, so they belong to no snapshot.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def has_snapshot_folders(folder: Location) -> bool:
    return bool(folder.children(f"{SNAPSHOT_COLUMN}=*"))


def _enforce_partition_month(df: DataFrame, date_column: str) -> DataFrame:
    """Validate each row's date against its partition month at read time, since CSV has no footer statistics."""
    day = df[f"`{date_column}`"]
    file = F.col("_metadata.file_path")
    is_mismatch = F.contains(
        file, F.concat(F.lit(f"/{SNAPSHOT_COLUMN}="), date_to_period(day), F.lit("/"))
    ).eqNullSafe(False)
    message = F.format_string(
        f"a source {MONTH_MISMATCH_MESSAGE}, in %s",
        day.cast("string"),
        decode_uri_name(file),
    )
    return df.withColumn(
        date_column, F.when(is_mismatch, F.raise_error(message)).otherwise(day)
    )


class SnapshotFolders:
    """A source partitioned into `snapshot=YYYYMM` folders by the month of `load_date`.

    A partition contains Parquet files, CSV files or `MonthlyTable` revisions. The current revision is pinned when a
    month is first read, so a new commit cannot change the data between a run's completeness check and its extraction.
    A file with a `load_date` in another month is invalid; for Parquet, this is detected from date column statistics.
    """

    def __init__(
        self,
        folder: Location,
        schema: str,
        column_mapping: ColumnMapping,
        free_text: bool,
        label: str,
    ):
        self._table = VersionedTable(folder, SNAPSHOT_COLUMN)
        self._schema = schema
        self._headers = column_mapping
        self._free_text = free_text
        self._label = label
        self._dated_by = column_mapping.get("load_date", "load_date")
        source_schema = to_source_schema(
            f"{schema}, {SNAPSHOT_COLUMN} string", column_mapping
        )
        self._parquet = ValidatedParquet(folder, source_schema, label, self._dated_by)
        self._in_use: dict[Month, Revision] = {}
        names = [
            name for name in self._table.started() if name != _NULL_PARTITION_VALUE
        ]
        if invalid := [
            name for name in names if not re.fullmatch(PERIOD_PATTERN, name)
        ]:
            raise UnsupportedFormatError(
                f"{folder}/{SNAPSHOT_COLUMN}={invalid[0]} is not named for a month, as YYYYMM"
            )
        self.months = [Month.parse(name) for name in names]

    def _locate(self, month: Month) -> tuple[str, list[Location]]:
        """Return a month's storage layout and the paths to scan. Only months with the same layout can share a scan."""
        partition = self._table.revisions(month)
        if month not in self._in_use:
            self._in_use.setdefault(
                month, next(iter(partition.head().revisions), UNVERSIONED)
            )
        if self._in_use[month] != UNVERSIONED:
            return "revisions", partition.paths(self._in_use[month])
        if partition.folder.children("[!_.]*.[cC][sS][vV]*"):
            return "csv", partition.folder.parts()
        return "parquet", (
            partition.folder.parts()
            if partition.folder.children(f"{REVISION_COLUMN}=*")
            else [partition.folder]
        )

    def read(self, months: Iterable[Month]) -> DataFrame:
        """Read the given months with the declared schema. Skip missing partitions and fail on invalid files."""
        available_months = sorted(set(months).intersection(self.months))
        paths_by_layout = defaultdict(list)
        for month in available_months:
            layout, paths = self._locate(month)
            paths_by_layout[layout] += paths
        source_schema = to_source_schema(self._schema, self._headers)
        csv_scans = build_csv_scans(
            paths_by_layout.pop("csv", []), source_schema, self._free_text, self._label
        )
        scans = [_enforce_partition_month(df, self._dated_by) for df in csv_scans]
        in_months = F.col(SNAPSHOT_COLUMN).isin(
            [str(month) for month in available_months]
        )
        scans += [
            df.filter(in_months)
            for paths in paths_by_layout.values()
            if paths
            for df in self._parquet.scans(paths)
        ]
        if not scans:
            return create_local_df(self._table.folder.spark, [], self._schema)
        return union_by_name(conform(df, self._schema, self._headers) for df in scans)
