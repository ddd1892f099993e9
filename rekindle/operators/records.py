"""The membership log, which records when each member's status last changed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.functions.calendar import whole_months_between, start_of_day
from rekindle.operators.rows import drop_null_ids
from rekindle.operators.runs import MEMBER_RUN_KEYS, assign_to_runs


def _latest_record_value(value: Column | str) -> Column:
    """Aggregate to the latest record's value. A null `created_at` ranks as latest; the lowest `row_no` breaks ties."""
    is_undated = F.isnull("created_at").alias("undated")
    tie_breaker = F.bitwise_not("row_no").alias("earliness")
    sort_key = F.struct(is_undated, "created_at", tie_breaker)
    return F.max_by(value, sort_key)


def get_latest_records(member_records: DataFrame) -> DataFrame:
    """Return each member's latest record and count of `records`. Supports streaming."""
    latest_record = _latest_record_value(
        F.struct("row_no", "created_at", "status_changed_at")
    )
    return (
        drop_null_ids(member_records)
        .groupBy("id")
        .agg(latest_record.alias("newest"), F.count("*").alias("records"))
        .select("id", "newest.*", "records")
    )


def compute_months_inactive(
    member_records: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Compute `months_inactive`: whole months since the status change in the latest record as of each run date."""
    created_at = F.col("created_at")
    run_filters = {
        run_date: created_at.isNull() | (created_at <= start_of_day(run_date))
        for run_date in run_dates
    }
    months = whole_months_between(
        _latest_record_value("status_changed_at"), F.col("run_date")
    )
    return (
        assign_to_runs(drop_null_ids(member_records), run_filters)
        .groupBy(*MEMBER_RUN_KEYS)
        .agg(months.alias("months_inactive"))
    )
