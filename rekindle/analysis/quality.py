"""Data quality checks on the monthly loads, for diagnosing missing features and unexpected scores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.functions.calendar import (
    is_valid_period,
    month_index,
    date_to_period,
    index_to_period,
)
from rekindle.functions.numbers import finite_or_null
from rekindle.months import Month
from rekindle.operators.broadcasts import broadcast_small_lookup
from rekindle.operators.rows import drop_null_ids, union_by_name, union_with_source
from rekindle.operators.sizes import compute_group_sizes
from rekindle.sources.monthly_table import MonthlyTable


def summarize_snapshots(df: DataFrame) -> DataFrame:
    """Return the row count, distinct member count, and first and last load date of each `snapshot`."""
    load_date_aggs = F.min("load_date").alias("first_load"), F.max("load_date").alias(
        "last_load"
    )
    return compute_group_sizes(df, ["snapshot"], *load_date_aggs)


def compute_revision_totals(
    table: MonthlyTable, month: Month, amount_col: str
) -> DataFrame:
    """Return the `row_count` and `amount_col` total of a month's retained revisions, by `age`, to audit reloads."""
    agg_exprs = F.count("*").alias("row_count"), F.coalesce(
        F.sum(amount_col), F.lit(0)
    ).alias(amount_col)
    month_folder = table.revisions(month)
    revision_dfs = [
        month_folder.read(),
        *map(month_folder.rows, month_folder.head().revisions[1:]),
    ]
    return union_by_name(
        df.agg(F.lit(age).alias("age"), *agg_exprs)
        for age, df in enumerate(revision_dfs)
    )


def audit_loads(facts: DataFrame, known_codes: DataFrame) -> DataFrame:
    """Count null ids, invalid periods, unknown codes, late-arriving rows and duplicates per snapshot.

    `known_codes` has one column, named after the code column in `facts`. Identical rows are grouped first, which
    counts the duplicates and lets each check run once per distinct row.
    """
    (code_col,) = known_codes.columns
    code_lookup = (
        broadcast_small_lookup(known_codes).distinct().withColumn("known", F.lit(True))
    )
    distinct_rows = (
        facts.groupBy(*facts.columns)
        .agg(F.count("*").alias("copies"))
        .join(code_lookup, code_col, "left")
    )
    has_valid_period = F.coalesce(is_valid_period(F.col("period")), F.lit(False))

    def count_rows_where(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("copies")).otherwise(0))

    return (
        distinct_rows.withColumns(
            {"snapshot": date_to_period("load_date"), "valid": has_valid_period}
        )
        .groupBy("snapshot")
        .agg(
            F.sum("copies").alias("row_count"),
            count_rows_where("id IS NULL").alias("null_ids"),
            count_rows_where("NOT valid").alias("bad_periods"),
            count_rows_where("valid AND period < snapshot").alias("late_rows"),
            count_rows_where("known IS NULL").alias("unknown_codes"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
        )
    )


def find_duplicate_members(df: DataFrame) -> DataFrame:
    """Find members duplicated within a snapshot, with the row used for features and the count of distinct `variants`."""
    value_cols = [
        finite_or_null(F.col(name)) if dtype == "double" else F.col(name)
        for name, dtype in df.dtypes
        if name not in ("row_no", "load_date", "id")
    ]
    return (
        drop_null_ids(df)
        .groupBy(date_to_period("load_date").alias("snapshot"), "id", *value_cols)
        .agg(F.count("*").alias("copies"), F.min("row_no").alias("row_no"))
        .groupBy("snapshot", "id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.min("row_no").alias("kept_row_no"),
            F.count("*").alias("variants"),
        )
        .filter("row_count > 1")
    )


def compute_source_coverage(
    tables: Mapping[str, DataFrame], population: DataFrame
) -> DataFrame:
    """Count the members of `population` present in each table and snapshot. `population` is read twice."""
    member_months = (
        union_with_source(
            {name: df.select("id", "load_date") for name, df in tables.items()}
        )
        .groupBy("source_table", month_index("load_date").alias("month"), "id")
        .agg(F.count("*").alias("size"))
    )
    return (
        member_months.join(
            population.select("id", F.lit(1).alias("member")), "id", "left"
        )
        .groupBy("source_table", "month")
        .agg(
            F.expr("sum(size * coalesce(member, 0))").alias("population_rows"),
            F.count("member").alias("covered"),
        )
        .select(
            "source_table",
            index_to_period(F.col("month")).alias("snapshot"),
            "population_rows",
            "covered",
            (population.count() - F.col("covered")).alias("missing"),
        )
    )
