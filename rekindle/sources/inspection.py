"""Validate each Parquet file in a source against the expected schema before reading any rows.

Spark fills missing columns with nulls, which would make members appear to have no arrears or no products. Validation
reads only the footers, so the subsequent scan still benefits from column pruning and predicate pushdown.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rekindle.errors import InvalidSourceFileError
from rekindle.sources.footers import Footer, read_footers
from rekindle.sources.location import Location
from rekindle.sources.schemas import can_conform

SNAPSHOT_COLUMN = "snapshot"
MONTH_MISMATCH_MESSAGE = "has a row of %s in the folder of another month"

_MAX_REPORTED_FILES = 10

# A (name, type) pair for each expected column.
Layout = tuple[tuple[str, str], ...]


class InspectionResult(NamedTuple):
    """Validation result for one file. `layout` lists the expected columns it contains, with their actual types."""

    file: str
    row_count: int | None
    problem: str | None = None
    missing: tuple[str, ...] = ()
    mistyped: tuple[str, ...] = ()
    extra: tuple[str, ...] = ()
    layout: Layout = ()
    stray_day: str | None = None

    @property
    def fault(self) -> str | None:
        """The validation error message, or None if the file is valid. Extra or reordered columns are allowed."""
        mistyped = ", ".join(
            f"{name} as {dtype}" for name, dtype in self.layout if name in self.mistyped
        )
        errors = (
            self.problem and f"cannot be read, because {self.problem}",
            self.missing and f"lacks the columns {', '.join(self.missing)}",
            self.mistyped and f"holds {mistyped}",
            self.stray_day and MONTH_MISMATCH_MESSAGE % self.stray_day,
        )
        return " and ".join(filter(None, errors)) or None


def stray_day(root: Location, file: str, dates: Iterable[str | None]) -> str | None:
    """Return the first ISO date outside the file's partition month, if it is in a snapshot partition under `root`.

    Partition pruning would silently skip such a row when reading the month that its date belongs to.
    """
    partition_col, _, month = next(iter(root.names_below(file)[:-1]), "").partition("=")
    if partition_col != SNAPSHOT_COLUMN:
        return None
    return next(
        (date for date in dates if date and date[:-3].replace("-", "") != month), None
    )


@lru_cache(maxsize=256)
def _compare_schemas(
    schema_json: str, partition_cols: frozenset[str], expected: Layout
) -> dict[str, tuple]:
    """Compare schemas case-insensitively, as Spark does. Partition columns are assumed to have the expected type."""
    file_schema = json.loads(schema_json)
    actual_types = {name.lower(): dtype for name, dtype in file_schema.items()}
    actual_types |= {
        name.lower(): dtype
        for name, dtype in expected
        if name.lower() in partition_cols
    }
    layout = tuple(
        (name, actual_types[name.lower()])
        for name, _ in expected
        if name.lower() in actual_types
    )
    expected_types = {name.lower(): dtype for name, dtype in expected}
    return {
        "missing": tuple(
            sorted(col for col, _ in expected if col.lower() not in actual_types)
        ),
        "mistyped": tuple(
            sorted(
                col
                for col, dtype in layout
                if not can_conform(dtype, expected_types[col.lower()])
            )
        ),
        "extra": tuple(
            sorted(col for col in file_schema if col.lower() not in expected_types)
        ),
        "layout": layout,
    }


class ValidatedParquet:
    """Reader that validates the Parquet files under `root` against `expected_schema`. Footers are cached.

    In a monthly partition, all values of the `dated_by` date column must fall within that month.
    """

    def __init__(
        self,
        root: Location,
        expected_schema: StructType,
        label: str | None = None,
        dated_by: str = "",
    ):
        self.root = root
        self.label = label or root.path
        self._dated_by = dated_by.lower()
        self._declared = tuple(
            (field.name, field.dataType.simpleString()) for field in expected_schema
        )
        self._footers: dict[str, Footer] = {}

    def _reader(self, layout: Layout) -> DataFrameReader:
        schema = ", ".join(
            f"`{name}` {dtype}" for name, dtype in layout if dtype != "void"
        )
        reader = self.root.spark.read.schema(schema).options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        return (
            reader if self.root.is_file() else reader.option("basePath", self.root.path)
        )

    def all_files(self) -> list[str]:
        """List all data files recursively, sorted by path."""
        reader = self._reader(self._declared).option("recursiveFileLookup", True)
        return sorted(reader.parquet(self.root.path).inputFiles())

    def inspect(self, files: Sequence[str]) -> list[InspectionResult]:
        self._footers |= read_footers(
            self.root.spark, [file for file in files if file not in self._footers]
        )

        def inspect_file(file: str) -> InspectionResult:
            row_count, columns, error, dates = self._footers[file]
            if error:
                return InspectionResult(file, row_count, error)
            dir_names = self.root.names_below(file)[:-1]
            partition_cols = frozenset(
                name.partition("=")[0].lower() for name in dir_names if "=" in name
            )
            mismatched_date = stray_day(
                self.root, file, json.loads(dates).get(self._dated_by, ())
            )
            return InspectionResult(
                file,
                row_count,
                stray_day=mismatched_date,
                **_compare_schemas(columns, partition_cols, self._declared),
            )

        return [inspect_file(file) for file in files]

    def scans_of(self, valid_results: Iterable[InspectionResult]) -> list[DataFrame]:
        """Build one scan per distinct schema among files that passed validation."""
        files_by_layout = defaultdict(list)
        for result in valid_results:
            files_by_layout[result.layout].append(unquote(result.file))

        def build_scan(layout: Layout, files: list[str]) -> DataFrame:
            null_cols = (
                F.lit(None).alias(name) for name, dtype in layout if dtype == "void"
            )
            return self._reader(layout).parquet(*files).select("*", *null_cols)

        return [build_scan(layout, files) for layout, files in files_by_layout.items()]

    def scans(self, paths: Sequence[Location]) -> list[DataFrame]:
        """Build scans over exactly the files currently under `paths`, or raise an error listing the invalid ones."""
        default_scan = self._reader(self._declared).parquet(
            *(path.path for path in paths)
        )
        results = self.inspect(sorted(default_scan.inputFiles()))
        if errors := [
            f"{result.fault}, in {unquote(result.file)}"
            for result in results
            if result.fault
        ]:
            summary = (
                [f"{len(errors)} files are faulty in all"]
                if len(errors) > _MAX_REPORTED_FILES
                else []
            )
            raise InvalidSourceFileError(
                f"{self.label} {'; '.join([*errors[:_MAX_REPORTED_FILES], *summary])}"
            )
        layouts = {result.layout for result in results}
        return [default_scan] if layouts == {self._declared} else self.scans_of(results)
