"""Generate a copy of the source tables with synthetic data quality issues for testing."""

from __future__ import annotations

import math
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from rekindle.sources.schemas import SOURCE_SCHEMAS

_NON_NULLABLE_COLUMNS = {"kind", "sheet", "row_no", "load_date"}
_SPECIAL_FLOATS = [math.nan, math.inf, -math.inf, -0.0]
_EDGE_CASE_VALUES = {
    ("sheet_rows", "id"): [
        "+7",
        "-0",
        "7.",
        ".7e1",
        "70e-1",
        "1e19",
        str(2**63 - 1),
        str(2**63),
        ".",
    ],
    ("sheet_rows", "clv_range"): [
        '1. "Low"\r\n',
        "\\",
        ".",
        "..",
        "4.\N{IDEOGRAPHIC SPACE}Top\N{EM SPACE}",
    ],
    ("holdings", "period"): ["202605\n", " 202605", "202609", "202701", "199912"],
    ("invoices", "period"): ["202605\n", "202600", "202608", "202609"],
    ("invoices", "id"): ["", " "],
    ("member_profiles", "protection_value"): [*_SPECIAL_FLOATS, -1e-9],
    ("member_profiles", "branch_visits"): _SPECIAL_FLOATS,
    ("member_profiles", "events_leisure"): [2**31 - 1],
    ("demographics", "income"): _SPECIAL_FLOATS,
    ("demographics", "balance"): _SPECIAL_FLOATS,
    ("segments", "tenure_years"): _SPECIAL_FLOATS,
    ("member_plans", "maturity_date"): [date(9999, 12, 31), date(1900, 1, 31)],
    ("member_records", "created_at"): [
        datetime(2026, 9, 15),
        datetime(2026, 9, 15, 0, 0, 0, 1),
    ],
    ("contacts", "registered_at"): [
        datetime(2025, 9, 15),
        datetime(2026, 9, 15),
        datetime(2026, 9, 15, 0, 0, 0, 1),
    ],
}


def write_dirty_copy(source_dir: str, target_dir: Path) -> str:
    """Copy each table in random row order, adding 5% duplicate rows and injecting nulls and edge-case values."""
    rng = np.random.default_rng(7)
    for name in SOURCE_SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        duplicate_indices = rng.integers(table.num_rows, size=table.num_rows // 20)
        table = table.take(
            rng.permutation(
                np.concatenate([np.arange(table.num_rows), duplicate_indices])
            )
        )
        columns = table.to_pydict()
        for column, values in columns.items():
            if (
                column in _NON_NULLABLE_COLUMNS
                or name == "lookups"
                or (name, column) == ("member_status", "id")
            ):
                continue
            replacements = [None, *_EDGE_CASE_VALUES.get((name, column), [])]
            for i, row_index in enumerate(
                rng.integers(table.num_rows, size=table.num_rows // 100)
            ):
                values[row_index] = replacements[i % len(replacements)]
        if "row_no" in columns:
            columns["row_no"] = (rng.permutation(table.num_rows) * 3 - 100).tolist()
        pq.write_table(pa.table(columns, table.schema), target_dir / f"{name}.parquet")
    return str(target_dir)
