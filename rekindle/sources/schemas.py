"""Explicit schemas for all source tables. Nothing is inferred, so IDs stay strings and monetary amounts stay exact."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType, StructType

from rekindle.errors import MissingInputError
from rekindle.functions.ids import normalize_id

SOURCE_SCHEMAS = {
    "lookups": (
        "kind string, status_key bigint, status_type int, source string, status string, "
        "product_key bigint, product_group string, concept string"
    ),
    "member_status": "id string, status_key bigint, status_code string, is_current int, source string, load_date date",
    "holdings": "id string, period string, product_key bigint, held int, load_date date",
    "invoices": "id string, period string, concept string, overdue decimal(18,2), billed decimal(18,2), load_date date",
    "payments": (
        "id string, period string, concept string, overdue_paid decimal(18,2), paid decimal(18,2), load_date date"
    ),
    "member_profiles": (
        "row_no bigint, id string, period string, "
        "flag_bank string, flag_health string, flag_insurance string, flag_other string, "
        "protection_value double, branch_visits double, "
        "events_education int, events_leisure int, events_foundation int, "
        "alert_payment string, alert_credit string, alert_capacity string, load_date date"
    ),
    "demographics": (
        "row_no bigint, id string, period string, income double, instalments_paid double, balance double, "
        "load_date date"
    ),
    "segments": "row_no bigint, id string, period string, tenure_years double, load_date date",
    "member_plans": "id string, capitalized decimal(18,2), maturity_date date, load_date date",
    "member_records": "row_no bigint, id string, created_at timestamp_ntz, status_changed_at timestamp_ntz",
    "contacts": "id string, kind string, category string, registered_at timestamp_ntz, period int",
    "sheet_rows": "row_no bigint, sheet string, id string, clv_range string, reactivated_on date",
}

# Tables that are loaded as monthly snapshots.
SNAPSHOT_TABLES = tuple(
    name for name, schema in SOURCE_SCHEMAS.items() if "load_date" in schema
)

# The two manually maintained spreadsheets that make up `sheet_rows`.
SHEET_SCHEMAS = {
    "clv": "id string, clv_range string",
    "reactivations": "id string, reactivated_on date",
}

# Tables with free-text columns, which may contain line breaks.
FREE_TEXT_TABLES = ("member_profiles", "contacts", "sheet_rows")

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_DATETIME_TYPES = ("date", "timestamp", "timestamp_ntz")


def _get_numeric_scale(type_name: str) -> float | None:
    """Return the scale of a numeric type (infinity for floating point), or None for a non-numeric type."""
    if decimal_match := re.fullmatch(r"decimal\([0-9]+,([0-9]+)\)", type_name):
        return int(decimal_match[1])
    return (
        0
        if type_name in _INTEGER_TYPES
        else float("inf") if type_name in ("float", "double") else None
    )


def can_conform(source_type: str, target_type: str) -> bool:
    """Return whether a file's column type is compatible with the declared type. Both are Spark type names.

    Numeric types are compatible if no scale is lost; a value that overflows fails the read. IDs and flags may be stored
    as numbers or booleans. Strings are never accepted as numbers or dates, because their format is unknown.
    """
    if source_type in (target_type, "void") or (
        source_type in _DATETIME_TYPES and target_type in _DATETIME_TYPES
    ):
        return True
    source_scale = _get_numeric_scale(source_type)
    target_scale = _get_numeric_scale(target_type)
    if target_type == "string":
        return source_type == "boolean" or source_scale is not None
    return (
        source_scale is not None
        and target_scale is not None
        and source_scale <= target_scale
    )


def conformed_columns(
    df: DataFrame, schema: str, column_mapping: Mapping[str, str] | None
) -> list[Column | str]:
    """Build the select expressions that give an external table the declared column names, order and types.

    `column_mapping` maps declared column names to source column names where they differ.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    columns = []
    for target in StructType.fromDDL(schema):
        name = (column_mapping or {}).get(target.name, target.name)
        if not (source := source_fields.get(name.lower())):
            raise MissingInputError(
                f"there is no column {name} among {', '.join(df.columns)}"
            )
        if (source.name, source.dataType) == (target.name, target.dataType):
            columns.append(target.name)
        else:
            columns.append(
                _cast(
                    F.col(f"`{source.name}`"), source.dataType, target.dataType
                ).alias(target.name)
            )
    return columns


def conform(
    df: DataFrame, schema: str, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename, reorder and cast an external table's columns to match a declared schema."""
    return df.select(*conformed_columns(df, schema, column_mapping))


def _cast(column: Column, source_type, target_type) -> Column:
    """Cast a column. Numeric or boolean IDs, periods and flags become plain digits, never '7.0', '1.2E7' or 'true'."""
    if isinstance(target_type, StringType) and isinstance(source_type, NumericType):
        return normalize_id(column)
    if isinstance(target_type, StringType) and isinstance(source_type, BooleanType):
        return column.cast("int").cast("string")
    return column.cast(target_type)
