"""Assign source rows to the monthly runs that read them.

Extracts have a `run_date` column, so one query plan can serve several monthly runs while scanning each
source once. A regular run is the single-date case.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.functions.calendar import month_index, date_to_period
from rekindle.months import Month
from rekindle.operators.rows import any_of

# `id` comes first because Spark sorts on a prefix of the first key and compares whole rows only on ties.
MEMBER_RUN_KEYS = ["id", "run_date"]


def assign_to_runs(df: DataFrame, run_filters: Mapping[date, Column]) -> DataFrame:
    """Emit each row once for every run whose filter it matches, tagged with that `run_date`."""
    return _explode_run_dates(df.filter(any_of(run_filters.values())), run_filters)


def _explode_run_dates(df: DataFrame, run_filters: Mapping[date, Column]) -> DataFrame:
    # Explode even for a single run. Spark would drop a literal date from grouping keys but not from join keys,
    # causing an extra shuffle between the aggregation and the join.
    run_dates = F.array(
        *(
            F.when(condition, F.lit(run_date))
            for run_date, condition in run_filters.items()
        )
    )
    return df.select(F.explode(run_dates).alias("run_date"), "*").filter(
        "run_date IS NOT NULL"
    )


def get_snapshot_months(
    latest_snapshots: Mapping[date, Month], months: int = 1
) -> list[Month]:
    """Return the sorted, distinct months covered by each run's last `months` snapshots."""
    return sorted(
        {
            latest - offset
            for latest in latest_snapshots.values()
            for offset in range(months)
        }
    )


def assign_snapshots_to_runs(
    df: DataFrame, latest_snapshots: Mapping[date, Month], months: int = 1
) -> DataFrame:
    """Assign rows to the runs that read their `snapshot`; the counterpart of `get_snapshot_months`."""
    snapshot = F.col("snapshot")
    run_filters = {
        run_date: snapshot.between(str(latest - (months - 1)), str(latest))
        for run_date, latest in latest_snapshots.items()
    }
    return _explode_run_dates(df, run_filters)


def replace_run_date_with_period(df: DataFrame) -> DataFrame:
    """Replace `run_date` with the run's `period`."""
    return df.select(
        date_to_period("run_date").alias("period"),
        *(name for name in df.columns if name != "run_date"),
    )


def filter_to_population(df: DataFrame, population: DataFrame) -> DataFrame:
    """Keep rows whose member is in their run's population."""
    return df.join(population, MEMBER_RUN_KEYS, "left_semi")


def latest_month_before_run(month: Column) -> Column:
    """Aggregate to the latest month index before the run month."""
    return F.max(F.when(month < month_index("run_date"), month))


def get_anchor_months(df: DataFrame, month: Column) -> DataFrame:
    """Return each run's `anchor_month`, its latest `month` before the run month, with a broadcast hint.

    Lookback windows end at the anchor rather than at a fixed month, so the whole window shifts back when a late load
    forces the run to use an older snapshot. Defaults to the month before the run if the data has no earlier month.
    """
    anchor = F.coalesce(latest_month_before_run(month), month_index("run_date") - 1)
    return F.broadcast(df.groupBy("run_date").agg(anchor.alias("anchor_month")))


def with_anchor_month(df: DataFrame, month: Column) -> DataFrame:
    """Add each run's `anchor_month`. `df` is read twice."""
    return df.join(get_anchor_months(df, month), "run_date")
