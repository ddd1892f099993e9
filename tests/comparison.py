"""Compare a DataFrame against DuckDB results computed from the same Parquet tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rekindle.sources.schemas import SOURCE_SCHEMAS

TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: str) -> pa.Table:
    # By default, DuckDB takes most of the memory that Spark also needs and spills to the working directory.
    with (
        tempfile.TemporaryDirectory() as spill_dir,
        duckdb.connect(
            config={"memory_limit": "8GB", "temp_directory": spill_dir}
        ) as connection,
    ):
        for table in SOURCE_SCHEMAS:
            path = f"{data_dir}/{table}.parquet"
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(table)
        return pa.table(connection.sql(sql))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by their non-floating-point columns, which include the key in every result."""
    sort_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [repr(row[i]) for i in sort_indices])


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return left == right


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        cells = zip(actual.column_names, actual_row, expected_row, strict=True)
        differences = {
            name: (left, right)
            for name, left, right in cells
            if not _values_match(left, right)
        }
        assert not differences, f"{differences} in {actual_row}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    assert_tables_equal(result_df.toArrow(), run_sql(sql, data_dir))
