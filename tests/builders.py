"""Builders for small test DataFrames. All members, amounts and labels are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructType

from rekindle.months import Month
from rekindle.session import create_local_df
from rekindle.sources.schemas import SOURCE_SCHEMAS

RUN_DATE = date(2026, 9, 15)
ACTIVE, INACTIVE, SUSPENDED = 1, 2, 3

_DEFAULTS = {"id": "1", "held": 1, "is_current": 1, "source": "core", "concept": "fee"}

_LOOKUPS = [
    {"kind": "status", "status_key": ACTIVE, "status_type": 1, "status": "Active"},
    {"kind": "status", "status_key": INACTIVE, "status_type": 1, "status": "Inactive"},
    {"kind": "status", "status_key": INACTIVE, "status_type": 1, "status": "Inactive"},
    {
        "kind": "status",
        "status_key": SUSPENDED,
        "status_type": 1,
        "status": "Suspended",
    },
    {"kind": "status", "status_key": 4, "status_type": 2, "status": "Inactive"},
    {
        "kind": "status",
        "status_key": 5,
        "status_type": 1,
        "status": "Inactive",
        "source": "cards",
    },
    {"kind": "status", "status_key": 6, "status_type": 1, "status": "INACTIVE"},
    {"kind": "product", "product_key": 1, "product_group": "savings"},
    {"kind": "product", "product_key": 2, "product_group": "credit"},
    {"kind": "product", "product_key": 3, "product_group": "credit"},
    {"kind": "product", "product_key": 3, "product_group": "health"},
    {"kind": "product", "product_key": 4, "product_group": None},
    {"kind": "concept"},
    {"kind": "concept"},
]


def monthly(period: str, loaded: str | None = None, **columns) -> dict:
    """Build a row for a business `period` in the snapshot for month `loaded`, which defaults to `period`."""
    return {
        "period": period,
        "load_date": Month.parse(loaded or period).first_day,
        **columns,
    }


def listed(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples in a deterministic order."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=repr,
    )


class TableBuilder:
    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.lookups = self.source("lookups", *_LOOKUPS)

    def table(self, schema: str, *rows) -> DataFrame:
        """Build a DataFrame from tuples, or from scalars for a single-column schema."""
        return create_local_df(
            self.spark,
            [row if isinstance(row, tuple) else (row,) for row in rows],
            schema,
        )

    def source(self, name: str, *rows: dict) -> DataFrame:
        """Build a source table. Omitted columns get a neutral default or null, and `row_no` follows input order."""
        fields = StructType.fromDDL(SOURCE_SCHEMAS[name]).fields

        def get_field_value(row: dict, field):
            value = row.get(field.name)
            return (
                Decimal(str(value))
                if isinstance(field.dataType, DecimalType) and value is not None
                else value
            )

        rows_with_defaults = [
            {**_DEFAULTS, "row_no": row_no, **row} for row_no, row in enumerate(rows)
        ]
        values = [
            [get_field_value(row, field) for field in fields]
            for row in rows_with_defaults
        ]
        return create_local_df(self.spark, values, SOURCE_SCHEMAS[name])

    def evaluate(self, expression: Column, schema: str, *rows) -> list:
        """Evaluate the expression on each row and return the values in input order."""
        return [
            row[0] for row in self.table(schema, *rows).select(expression).collect()
        ]
