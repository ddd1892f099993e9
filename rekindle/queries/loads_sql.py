"""DuckDB SQL equivalents of the queries in `loads`."""

from rekindle.queries.shared_sql import (
    MEMBER_COUNTS,
    POPULATION,
    RESOLVED,
    SEPTEMBER_RUN,
    VALID_PERIOD,
    finite_columns_sql,
    runs_cte,
    build_query,
)
from rekindle.sources.schemas import SNAPSHOT_TABLES

SNAPSHOT_MEMBER_COUNTS = build_query(
    MEMBER_COUNTS,
    "SELECT source_table, strftime(month, '%Y%m') AS snapshot, members, previous_members, complete FROM census",
)

# The exact counts that `approx_snapshot_census` estimates.
SNAPSHOT_SIZES = build_query(
    MEMBER_COUNTS,
    "SELECT source_table, strftime(month, '%Y%m') AS snapshot, row_count, members FROM census",
)

RESOLVED_SNAPSHOTS = build_query(
    runs_cte(*(f"2026-{month:02d}-15" for month in range(6, 12))),
    RESOLVED,
    """
SELECT runs.run_period AS period, source_group, strftime(newest, '%Y%m') AS snapshot,
    (date_diff('month', newest, runs.run_month) - 1)::INTEGER AS months_back
FROM (SELECT *, unnest(['holdings', 'profiles', 'demographics', 'billing']) AS source_group FROM runs) runs
LEFT JOIN resolved USING (run_date, source_group)""",
)


def _audit_sql(table: str, code_column: str, lookup_kind: str) -> str:
    return f"""
SELECT '{table}' AS source_table, strftime(load_date, '%Y%m') AS snapshot, count(*) AS row_count,
    count(*) - count(id) AS null_ids,
    count(*) - count(*) FILTER ({VALID_PERIOD}) AS bad_periods,
    count(*) FILTER ({VALID_PERIOD} AND period < strftime(load_date, '%Y%m')) AS late_rows,
    count(*) - count(*) FILTER ({code_column} IN (SELECT {code_column} FROM lookups WHERE kind = '{lookup_kind}')) AS unknown_codes,
    count(*) - count(DISTINCT {table}) AS repeated_rows
FROM {table} GROUP BY snapshot"""


LOAD_FAULTS = " UNION ALL ".join(
    [
        _audit_sql("holdings", "product_key", "product"),
        _audit_sql("invoices", "concept", "concept"),
        _audit_sql("payments", "concept", "concept"),
    ]
)


def _duplicates_sql(table: str, *double_columns: str) -> str:
    return f"""
SELECT '{table}' AS source_table, strftime(load_date, '%Y%m') AS snapshot, id, count(*) AS row_count,
    min(row_no) AS kept_row_no, count(DISTINCT struct_pack(*COLUMNS(* EXCLUDE (row_no, load_date)))) AS variants
FROM (SELECT {finite_columns_sql(*double_columns)} FROM {table}) WHERE id IS NOT NULL GROUP BY snapshot, id HAVING count(*) > 1"""


DUPLICATE_MEMBERS = " UNION ALL ".join(
    [
        _duplicates_sql("member_profiles", "protection_value", "branch_visits"),
        _duplicates_sql("demographics", "income", "instalments_paid", "balance"),
        _duplicates_sql("segments", "tenure_years"),
    ]
)

_MONTHLY_ROWS = " UNION ALL ".join(
    f"SELECT '{table}' AS source_table, strftime(load_date, '%Y%m') AS snapshot, id FROM {table}"
    for table in (
        "holdings",
        "invoices",
        "payments",
        "member_profiles",
        "demographics",
        "segments",
        "member_plans",
    )
)

SOURCE_COVERAGE = build_query(
    SEPTEMBER_RUN,
    POPULATION,
    f"""
SELECT source_table, snapshot, count(p.id) AS population_rows, count(DISTINCT p.id) AS covered,
    (SELECT count(*) FROM population) - covered AS missing
FROM ({_MONTHLY_ROWS}) r LEFT JOIN population p ON p.id = r.id GROUP BY source_table, snapshot""",
)

REJECTED_SNAPSHOTS = build_query(
    runs_cte(*(f"2026-{month:02d}-15" for month in range(6, 12))),
    RESOLVED,
    """
gated(source_group, source_table) AS (VALUES
    ('holdings', 'holdings'), ('profiles', 'member_profiles'), ('demographics', 'demographics'),
    ('billing', 'invoices'), ('billing', 'payments')
),
tried AS (
    SELECT run_period, gated.*, (run_month - to_months(unnest([1, 2, 3])))::DATE AS candidate FROM runs, gated
),
counted AS (
    SELECT tried.*, coalesce(c.members, 0) AS members, coalesce(p.members, 0) AS previous_members
    FROM tried
    LEFT JOIN head_counts c ON c.source_table = tried.source_table AND c.month = candidate
    LEFT JOIN head_counts p ON p.source_table = tried.source_table AND p.month = candidate - INTERVAL 1 MONTH
)""",
    """
SELECT run_period AS period, source_group, strftime(candidate, '%Y%m') AS snapshot, source_table, members,
    previous_members, if(members = 0, 'empty', 'incomplete') AS reason, strftime(newest, '%Y%m') AS used_snapshot
FROM counted LEFT JOIN resolved USING (run_period, source_group)
WHERE (newest IS NULL OR candidate > newest) AND (members = 0 OR 10 * members < 9 * previous_members)
QUALIFY row_number() OVER (PARTITION BY run_period, source_group, candidate ORDER BY source_table) = 1""",
)

LOADED_MONTHS = "\nUNION ALL".join(f"""
SELECT '{table}' AS source_table, strftime(load_date, '%Y%m') AS snapshot, count(*) AS row_count,
    count(DISTINCT id) AS members
FROM {table}
GROUP BY snapshot""" for table in SNAPSHOT_TABLES)
