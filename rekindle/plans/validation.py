"""Validate a delivered source before a run: report invalid files and load the valid partitions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rekindle.errors import MissingInputError
from rekindle.operators.rows import union_by_name
from rekindle.session import create_local_df
from rekindle.sources.csv_inspection import inspect_csv, is_csv
from rekindle.sources.files import (
    ColumnMapping,
    build_csv_scans,
    decode_uri_name,
    to_source_schema,
    write_csv,
)
from rekindle.sources.inspection import ValidatedParquet, InspectionResult
from rekindle.sources.location import Location
from rekindle.sources.revisions import filter_current_files
from rekindle.sources.schemas import conformed_columns

_COLUMN_LISTS = ("missing_columns", "mistyped_columns", "extra_columns")


class ValidationResult(NamedTuple):
    """Validation results per file (`files`) and per partition (`parts`), and the `rows` of the accepted partitions."""

    files: DataFrame
    parts: DataFrame
    rows: DataFrame

    def totals(self, amount_columns: Sequence[str]) -> DataFrame:
        """Return `parts` with control totals to reconcile against the supplier's; null for rejected partitions."""
        sums = self.rows.groupBy("part").agg(
            *(F.sum(name).alias(name) for name in amount_columns)
        )
        return self.parts.join(sums, "part", "left")


def _partition_value_from_path(root: Location) -> Column:
    path = F.col("_metadata.file_path")
    root_prefix = f"{root.encoded_path}/"
    relative_path = F.substr(path, F.instr(path, root_prefix) + len(root_prefix))
    return F.substring_index(
        decode_uri_name(F.substring_index(relative_path, "/", 1)), "=", -1
    )


def _summarise_by_partition(files: DataFrame) -> DataFrame:
    def merge_column_lists(name: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))), ","
        ).alias(name)

    accepted = (F.count("fault") == 0).alias("accepted")
    return files.groupBy("part").agg(
        accepted,
        *map(merge_column_lists, _COLUMN_LISTS),
        F.sum("row_count").alias("row_count"),
    )


def run_validation(
    spark: SparkSession,
    source: str,
    schema: str,
    report_folder: str,
    column_mapping: ColumnMapping | None = None,
    *,
    dated_by: str = "",
) -> ValidationResult:
    """Validate every Parquet or CSV file under `source` against the declared `schema`, and write a CSV report.

    A partition is a file or folder directly under `source`; the folder `snapshot=202601` is partition '202601'. It is
    accepted unless one of its files is unreadable, lacks a declared column, or has one that cannot be safely cast.
    Accepted partitions are loaded by column name, ignoring column order and extra columns. The report has one row
    per file, with invalid files first. Source files are never modified.

    If `dated_by` names a date column, a file in a month folder is also invalid if that column has a date outside
    the month.
    """
    location = Location(spark, source)
    if not location.exists():
        raise MissingInputError(f"input {location} does not exist")
    expected_schema = to_source_schema(schema, column_mapping)
    root = location.parent if location.is_file() else location
    dated_by = (column_mapping or {}).get(dated_by, dated_by)
    parquet_source = ValidatedParquet(location, expected_schema, dated_by=dated_by)
    current_files = filter_current_files(spark, parquet_source.all_files())
    parquet_results = parquet_source.inspect(
        [file for file in current_files if not is_csv(file)]
    )
    csv_results = inspect_csv(
        root,
        [file for file in current_files if is_csv(file)],
        expected_schema,
        dated_by,
    )
    results = parquet_results + csv_results

    def get_partition(result: InspectionResult) -> str:
        return root.names_below(result.file)[0].rpartition("=")[2]

    file_rows = [
        (
            get_partition(r),
            unquote(r.file),
            r.fault,
            r.row_count,
            r.missing,
            r.mistyped,
            r.extra,
        )
        for r in results
    ]
    array_fields = ", ".join(f"{name} array<string>" for name in _COLUMN_LISTS)
    files = create_local_df(
        spark,
        file_rows,
        f"part string, file string, fault string, row_count long, {array_fields}",
    )
    report = files.withColumns(
        {name: F.array_join(name, ",") for name in _COLUMN_LISTS}
    ).coalesce(1)
    write_csv(
        report.sortWithinPartitions(F.isnull("fault"), "file"),
        Location(spark, report_folder),
        replace=True,
    )

    rejected = {get_partition(result) for result in results if result.fault}
    scans = parquet_source.scans_of(
        result for result in parquet_results if get_partition(result) not in rejected
    )
    accepted_csv_files = [
        Location(spark, unquote(result.file))
        for result in csv_results
        if get_partition(result) not in rejected
    ]
    scans += build_csv_scans(
        accepted_csv_files, expected_schema, free_text=True, label=None
    )
    partition_column = _partition_value_from_path(root).alias("part")
    conformed_dfs = [
        scan.select(partition_column, *conformed_columns(scan, schema, column_mapping))
        for scan in scans
    ]
    return ValidationResult(
        files,
        _summarise_by_partition(files),
        union_by_name(
            conformed_dfs or [create_local_df(spark, [], f"part string, {schema}")]
        ),
    )
