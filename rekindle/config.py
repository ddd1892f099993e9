"""A deployment's settings, read from a TOML file. `rekindle.example.toml` shows every one of them."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rekindle.errors import ConfigError
from rekindle.rules import DEFAULT_RULES, Rules
from rekindle.scorecard.definition import DEFAULT_SCORECARD, Scorecard
from rekindle.sources.database import Database
from rekindle.sources.files import read_sheets
from rekindle.sources.location import Location
from rekindle.sources.revisions import DEFAULT_KEPT_REVISIONS
from rekindle.sources.schemas import SOURCE_SCHEMAS
from rekindle.sources.tables import Source, Sources, open_source, resolve_source_path


@dataclass(frozen=True)
class DatabaseConfig:
    """JDBC connection settings. The URL, including credentials, comes from the environment variable `url_variable`."""

    url_variable: str
    connections: int = 10
    properties: Mapping[str, str] = field(default_factory=dict)

    def connect(self) -> Database:
        if self.url_variable not in os.environ:
            raise ConfigError(f"environment variable {self.url_variable} is not set")
        return Database(
            os.environ[self.url_variable], self.properties, self.connections
        )


@dataclass(frozen=True)
class TableConfig:
    """A source table outside the sources folder: either a `file` or a `table` in a `database`.

    `columns` holds the source's names for columns that differ from the schema. If `split_by` is set, database reads
    are range-partitioned on that numeric column.
    """

    file: str | None = None
    database: str | None = None
    table: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)
    split_by: str | None = None


@dataclass(frozen=True)
class SheetsConfig:
    """Paths and header mappings for the two manually maintained files that make up the `sheet_rows` table."""

    clv: str
    reactivations: str
    clv_columns: Mapping[str, str] = field(default_factory=dict)
    reactivations_columns: Mapping[str, str] = field(default_factory=dict)

    def open(self, spark: SparkSession) -> DataFrame:
        headers = {"clv": self.clv_columns, "reactivations": self.reactivations_columns}
        return read_sheets(spark, self.clv, self.reactivations, headers)


@dataclass(frozen=True)
class ScorecardConfig:
    weights: Mapping[str, float] | None = None
    clv_labels: tuple[str, ...] | None = None

    def build(self) -> Scorecard:
        scorecard = (
            DEFAULT_SCORECARD.with_weights(self.weights)
            if self.weights
            else DEFAULT_SCORECARD
        )
        return (
            scorecard.with_labels("clv_band", self.clv_labels)
            if self.clv_labels
            else scorecard
        )


@dataclass(frozen=True)
class Config:
    sources: str | None = None
    workspace: str | None = None
    delivery: str | None = None
    version: str | None = None
    keep_revisions: int = DEFAULT_KEPT_REVISIONS
    record_reads: bool = True
    rules: Rules = DEFAULT_RULES
    scorecard: Scorecard = DEFAULT_SCORECARD
    sheets: SheetsConfig | None = None
    databases: Mapping[str, DatabaseConfig] = field(default_factory=dict)
    tables: Mapping[str, TableConfig] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for name, table in self.tables.items():
            if name not in SOURCE_SCHEMAS:
                raise ConfigError(f"{name} is not a source table")
            if bool(table.file) == (table.database in self.databases):
                raise ConfigError(
                    f"table {name} needs either a file or one of the configured databases"
                )

    def open_sources(self, spark: SparkSession) -> Sources:
        tables = {
            name: self._open_table(spark, name, table)
            for name, table in self.tables.items()
        }
        if self.sheets:
            tables["sheet_rows"] = self.sheets.open(spark)
        return Sources(spark, self.sources, tables)

    def files_of(self, spark: SparkSession, name: str) -> TableConfig:
        """Return the path and column mapping of a file-based source table."""
        if name in self.tables and self.tables[name].file:
            return self.tables[name]
        if name in self.tables or not self.sources:
            raise ConfigError(f"table {name} does not come from files")
        return TableConfig(resolve_source_path(Location(spark, self.sources), name))

    def _open_table(self, spark: SparkSession, name: str, table: TableConfig) -> Source:
        if table.file:
            return open_source(spark, name, table.file, table.columns)
        database = self.databases[table.database].connect()
        return database.read(
            spark,
            table.table or name,
            SOURCE_SCHEMAS[name],
            table.columns,
            table.split_by,
        )


def _parse_section(config_class: type, settings: Mapping[str, Any]) -> Any:
    """Build a dataclass from a TOML table. Unknown keys raise an error so that typos are not silently ignored."""
    unknown_keys = sorted(
        set(settings) - {config_field.name for config_field in fields(config_class)}
    )
    if unknown_keys:
        raise ConfigError(f"unknown settings: {', '.join(unknown_keys)}")
    return config_class(
        **{
            key: tuple(value) if isinstance(value, list) else value
            for key, value in settings.items()
        }
    )


def load_config(path: str) -> Config:
    try:
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        sections = {
            "rules": _parse_section(Rules, settings.get("rules", {})),
            "scorecard": _parse_section(
                ScorecardConfig, settings.get("scorecard", {})
            ).build(),
            "sheets": (
                _parse_section(SheetsConfig, settings["sheets"])
                if "sheets" in settings
                else None
            ),
            "databases": {
                name: _parse_section(DatabaseConfig, s)
                for name, s in settings.get("databases", {}).items()
            },
            "tables": {
                name: _parse_section(TableConfig, s)
                for name, s in settings.get("tables", {}).items()
            },
        }
        return _parse_section(Config, settings | sections)
    except (OSError, TypeError, ValueError) as error:
        raise ConfigError(f"{path}: {error}") from error
