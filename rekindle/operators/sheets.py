"""Transformations for the two manually maintained sheets: customer lifetime value (CLV) ratings and reactivations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rekindle.functions.calendar import month_index, period_to_index, date_to_period
from rekindle.functions.ids import normalize_id
from rekindle.functions.text import extract_numbered_label
from rekindle.months import Month
from rekindle.operators.rows import with_pushdown_barrier, first_per_key, drop_null_ids
from rekindle.operators.runs import MEMBER_RUN_KEYS, assign_to_runs


def _normalize_and_filter_ids(df: DataFrame) -> DataFrame:
    return drop_null_ids(
        with_pushdown_barrier(df.withColumn("id", normalize_id(F.col("id"))), ["id"])
    )


def get_clv_ratings(sheets_df: DataFrame) -> DataFrame:
    """Return the raw rows of the CLV sheet."""
    return sheets_df.filter("sheet = 'clv'").select("row_no", "id", "clv_range")


def get_clv_labels(ratings_df: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Return one `clv_band` per member, taken from the member's first rating even if it has no label."""
    labelled_df = _normalize_and_filter_ids(ratings_df).select(
        *keys, "row_no", extract_numbered_label(F.col("clv_range")).alias("clv_band")
    )
    return first_per_key(labelled_df, keys).drop("row_no")


def get_reactivation_months(
    sheets_df: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Return one row per run, member and reactivation `period` before the run's month."""
    reactivations_df = _normalize_and_filter_ids(
        sheets_df.filter("sheet = 'reactivations'")
    )
    run_filters = {
        run_date: F.col("reactivated_on") < Month.of(run_date).first_day
        for run_date in run_dates
    }
    return (
        assign_to_runs(reactivations_df, run_filters)
        .select(*MEMBER_RUN_KEYS, date_to_period("reactivated_on").alias("period"))
        .distinct()
    )


def summarise_reactivations(months_df: DataFrame) -> DataFrame:
    """Aggregate reactivation months per member and run into a count, the `last_month` and the months since then."""
    summary_df = months_df.groupBy(*MEMBER_RUN_KEYS).agg(
        F.count("*").alias("reactivation_count"),
        F.max(period_to_index("period")).alias("last_month"),
    )
    return summary_df.withColumn(
        "months_since_reactivation", month_index("run_date") - F.col("last_month")
    )


def count_listed_returns(sheets_df: DataFrame) -> DataFrame:
    """Count reactivation sheet rows per valid id and `month` as `listed_rows`, including duplicates."""
    reactivations_df = _normalize_and_filter_ids(
        sheets_df.filter("sheet = 'reactivations' AND reactivated_on IS NOT NULL")
    )
    return reactivations_df.groupBy(
        "id", month_index("reactivated_on").alias("month")
    ).agg(F.count("*").alias("listed_rows"))


def clean_sheets(sheets_df: DataFrame) -> DataFrame:
    """Return every row of the numbered sheets with a normalized `id`, `clv_band` and `period`, and a `kept` flag.

    `kept` marks the rows used for features: each member's first rating and first reactivation per month.
    `sheets_df` is scanned more than once.
    """
    cleaned_columns = {
        "id": normalize_id(F.col("id")),
        "clv_band": extract_numbered_label(F.col("clv_range")),
        "period": date_to_period("reactivated_on"),
    }
    cleaned_df = with_pushdown_barrier(
        sheets_df.withColumns(cleaned_columns).select(
            "sheet", "position", *cleaned_columns
        ),
        list(cleaned_columns),
    )
    valid_df = drop_null_ids(cleaned_df).filter("sheet = 'clv' OR period IS NOT NULL")
    first_positions_df = valid_df.groupBy("sheet", "id", "period").agg(
        F.min("position").alias("position")
    )
    # Join back on position, which is unique, so the rows of a heavily skewed id are never shuffled to one task.
    flagged_df = cleaned_df.join(
        first_positions_df.select("sheet", "position", F.lit(True).alias("kept")),
        ["sheet", "position"],
        "left",
    )
    return flagged_df.fillna({"kept": False})
