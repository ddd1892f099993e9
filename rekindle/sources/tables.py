"""The twelve source tables that the jobs read."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rekindle.errors import ConfigError, MissingInputError
from rekindle.functions.calendar import loaded_in_any_month
from rekindle.months import Month
from rekindle.operators.broadcasts import materialize_small_lookup
from rekindle.session import run_concurrently
from rekindle.sources.files import ColumnMapping, read_file, require_columns
from rekindle.sources.location import Location
from rekindle.sources.schemas import FREE_TEXT_TABLES, SNAPSHOT_TABLES, SOURCE_SCHEMAS
from rekindle.sources.snapshot_folders import SnapshotFolders, has_snapshot_folders

Source = DataFrame | SnapshotFolders


def open_source(
    spark: SparkSession,
    name: str,
    path: str,
    column_mapping: ColumnMapping | None = None,
) -> Source:
    """Open a source table from a file, a folder of part files, or monthly partitions (which are opened lazily)."""
    folder = Location(spark, path)
    schema = SOURCE_SCHEMAS[name]
    options = {"free_text": name in FREE_TEXT_TABLES, "label": f"table {name}"}
    if name in SNAPSHOT_TABLES and has_snapshot_folders(folder):
        return SnapshotFolders(folder, schema, column_mapping or {}, **options)
    return read_file(spark, path, schema, column_mapping, **options)


def resolve_source_path(folder: Location, name: str) -> str:
    """Return a table's path under `folder`: `<name>.parquet`, or the directory `<name>` if only that exists."""
    file = folder / f"{name}.parquet"
    directory = folder / name
    return directory.path if not file.exists() and directory.exists() else file.path


class Sources:
    """Source tables by name, opened lazily with their declared schemas.

    Each table is located in `folder` by `resolve_source_path`, unless `tables` overrides it with a path or a DataFrame,
    such as one read from a database. Every file is validated before it is read, and errors name the invalid file.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        tables: Mapping[str, str | Source] | None = None,
    ):
        if unknown := sorted(set(tables or {}) - set(SOURCE_SCHEMAS)):
            raise ConfigError(f"not source tables: {', '.join(unknown)}")
        self.spark = spark
        self._folder = folder
        self._given = dict(tables or {})
        self._opened = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return the full table."""
        source = self._source(name)
        return (
            source.read(source.months)
            if isinstance(source, SnapshotFolders)
            else source
        )

    def snapshots(self, name: str, months: Iterable[Month]) -> DataFrame:
        """Return the rows loaded in the given months, pruning all other partitions if the table is partitioned."""
        source, months = self._source(name), set(months)
        return (
            source.read(months) if isinstance(source, SnapshotFolders) else source
        ).filter(loaded_in_any_month(months))

    def open_all(self) -> dict[str, Source]:
        """Open all tables, failing fast if any is missing."""
        run_concurrently(
            *(
                partial(self._source, name)
                for name in SOURCE_SCHEMAS
                if name not in self._opened
            )
        )
        return {name: self._source(name) for name in SOURCE_SCHEMAS}

    def _source(self, name: str) -> Source:
        if name not in self._opened:
            source = self._open(name)
            self._opened[name] = (
                materialize_small_lookup(source) if name == "lookups" else source
            )
        return self._opened[name]

    def _open(self, name: str) -> Source:
        match self._given.get(name):
            case None if self._folder and name in SOURCE_SCHEMAS:
                return open_source(
                    self.spark,
                    name,
                    resolve_source_path(Location(self.spark, self._folder), name),
                )
            case None:
                raise MissingInputError(f"no source is given for table {name}")
            case DataFrame() as df:
                require_columns(
                    df.columns,
                    StructType.fromDDL(SOURCE_SCHEMAS[name]).names,
                    f"table {name}",
                )
                return df
            case SnapshotFolders() as folders:
                return folders
            case path:
                return open_source(self.spark, name, str(path))
