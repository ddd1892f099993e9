"""Ingest a delivery into the sources folder, overwriting each monthly partition atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rekindle.errors import ConfigError, InvalidSourceFileError, IncompleteSnapshotError
from rekindle.functions.calendar import date_to_period
from rekindle.months import Month
from rekindle.rules import DEFAULT_RULES, Rules
from rekindle.session import create_local_df
from rekindle.sources.files import ColumnMapping
from rekindle.sources.inspection import SNAPSHOT_COLUMN
from rekindle.sources.location import Location
from rekindle.sources.monthly_table import MonthlyTable
from rekindle.sources.revisions import DEFAULT_KEPT_REVISIONS
from rekindle.sources.schemas import SNAPSHOT_TABLES
from rekindle.sources.tables import Sources, open_source


def open_source_table(
    sources_folder: Location, table: str, keep_revisions: int = DEFAULT_KEPT_REVISIONS
) -> MonthlyTable:
    """Open a source table partitioned by month. Raise if unpartitioned data exists, as runs read only one layout."""
    if table not in SNAPSHOT_TABLES:
        raise ConfigError(
            f"{table} is none of the tables that are kept by month: {', '.join(SNAPSHOT_TABLES)}"
        )
    table_folder = sources_folder / table
    unpartitioned_parts = [
        part
        for part in table_folder.parts()
        if not part.name.startswith(f"{SNAPSHOT_COLUMN}=")
    ]
    if unpartitioned_parts or (sources_folder / f"{table}.parquet").exists():
        raise ConfigError(
            f"{sources_folder} holds {table} without month folders; load that into a new sources folder"
        )
    return MonthlyTable(table_folder, SNAPSHOT_COLUMN, keep_revisions)


def _count_rows_by_month(df: DataFrame, source: object) -> dict[Month, int]:
    counts = dict(df.groupBy(date_to_period("load_date")).count().collect())
    if None in counts:
        raise InvalidSourceFileError(
            f"{counts[None]} rows of {source} have no load_date, and so belong to no month"
        )
    return {Month.parse(period): counts[period] for period in sorted(counts)}


def _validate_partition_row_counts(
    target_table: MonthlyTable, incoming_counts: dict[Month, int], min_percent: int
) -> None:
    """Raise if the load would shrink a partition below `min_percent` of its current row count.

    Partitions are overwritten in full, so a delivery of only late-arriving rows would delete the existing ones.
    """
    if not (
        overwritten_months := set(incoming_counts).intersection(
            target_table.started_months()
        )
    ):
        return
    table = target_table.folder.name
    spark = target_table.folder.spark
    existing_counts = _count_rows_by_month(
        Sources(spark, target_table.folder.parent.path).snapshots(
            table, overwritten_months
        ),
        target_table.folder,
    )
    if incomplete_months := [
        month
        for month, row_count in existing_counts.items()
        if 100 * incoming_counts[month] < min_percent * row_count
    ]:
        details = ", ".join(
            f"{month} from {existing_counts[month]} to {incoming_counts[month]} rows"
            for month in incomplete_months
        )
        raise IncompleteSnapshotError(
            f"the delivery would shrink {table} in {details}; force it if that is meant"
        )


def run_source_load(
    spark: SparkSession,
    table: str,
    delivery: str,
    sources_folder: str,
    column_mapping: ColumnMapping | None = None,
    *,
    keep_revisions: int = DEFAULT_KEPT_REVISIONS,
    rules: Rules = DEFAULT_RULES,
    force: bool = False,
) -> DataFrame:
    """Overwrite the monthly partitions present in a delivery, and return the `snapshot` and `row_count` of each.

    The delivery is a Parquet or CSV file, a folder of part files or a folder of monthly partitions, and is never
    modified. It is written as Parquet with the declared schema, without deduplication. Other partitions are unchanged,
    and the overwritten revisions remain available through `open_source_table`.

    Nothing is written if a delivered file is invalid, a row has no `load_date`, or a partition's row count would fall
    below the completeness threshold in `rules`. `force` skips the row count check without reading the existing
    partitions, so it can also overwrite a corrupt one.
    """
    target_table = open_source_table(
        Location(spark, sources_folder), table, keep_revisions
    )
    incoming_df = Sources(
        spark, tables={table: open_source(spark, table, delivery, column_mapping)}
    )[table]
    incoming_counts = _count_rows_by_month(incoming_df, delivery)
    if not force:
        _validate_partition_row_counts(
            target_table, incoming_counts, rules.completeness_percent
        )
    target_table.load(
        incoming_df.withColumn(SNAPSHOT_COLUMN, date_to_period("load_date"))
    )
    summary_rows = [(str(month), count) for month, count in incoming_counts.items()]
    return create_local_df(
        spark, summary_rows, f"{SNAPSHOT_COLUMN} string, row_count long"
    )
