"""Identify inactive members from the monthly status snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rekindle.errors import EmptyPopulationError
from rekindle.functions.calendar import loaded_in, month_index, date_to_period
from rekindle.months import Month
from rekindle.operators.broadcasts import broadcast_small_lookup
from rekindle.operators.rows import drop_null_ids
from rekindle.operators.runs import MEMBER_RUN_KEYS, assign_to_runs
from rekindle.rules import DEFAULT_RULES, Rules
from rekindle.session import checkpoint


def _get_status_lookup(lookups: DataFrame, rules: Rules) -> DataFrame:
    statuses = lookups.filter(
        (F.col("kind") == "status")
        & (F.col("status_type") == rules.membership_status_type)
        & (F.col("source") == rules.membership_source)
    )
    return broadcast_small_lookup(statuses.select("status_key", "status"))


def _filter_current_rows(member_status: DataFrame, rules: Rules) -> DataFrame:
    return drop_null_ids(member_status).filter(
        (F.col("is_current") == 1) & (F.col("source") == rules.membership_source)
    )


def filter_by_status(
    member_status: DataFrame,
    lookups: DataFrame,
    status: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the membership system's current rows whose `status_key` maps to `status`. Supports streaming."""
    status_keys = _get_status_lookup(lookups, rules).filter(F.col("status") == status)
    return _filter_current_rows(member_status, rules).join(
        status_keys, "status_key", "left_semi"
    )


def status_snapshot(run_date: date) -> Month:
    """Return the run's month, or the previous month on day 1, when the new snapshot has not been loaded yet."""
    return Month.of(run_date) - (1 if run_date.day == 1 else 0)


def get_inactive_members(
    member_status: DataFrame,
    lookups: DataFrame,
    run_dates: Sequence[date],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per run and inactive member: `run_date, id`, the run's `period` and the `snapshot` it read."""
    inactive_df = filter_by_status(member_status, lookups, rules.inactive_status, rules)
    return (
        assign_to_runs(
            inactive_df,
            {run_date: loaded_in(status_snapshot(run_date)) for run_date in run_dates},
        )
        .groupBy(*MEMBER_RUN_KEYS)
        .agg(
            date_to_period("run_date").alias("period"),
            date_to_period(F.max("load_date")).alias("snapshot"),
        )
        .select("run_date", "id", "period", "snapshot")
    )


def require_population(
    member_status: DataFrame,
    lookups: DataFrame,
    run_dates: Sequence[date],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return `get_inactive_members`, checkpointed for downstream joins. Fails if any run's population is empty."""
    population = checkpoint(
        get_inactive_members(member_status, lookups, run_dates, rules)
    )
    non_empty_runs = {
        row.run_date for row in population.select("run_date").distinct().collect()
    }
    for run_date in run_dates:
        if run_date not in non_empty_runs:
            raise EmptyPopulationError(
                f"snapshot {status_snapshot(run_date)} has no inactive members for the run of {run_date}"
            )
    return population


def build_status_timelines(
    member_status: DataFrame, lookups: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Collect the sorted months in which each member was `observed` with any status, `inactive` and `active`.

    Months are deduplicated, so array size is bounded by the number of months rather than rows. A month with
    conflicting rows appears in both `inactive` and `active`.
    """
    status = F.col("status")
    month = month_index("load_date")
    return (
        _filter_current_rows(member_status, rules)
        .join(_get_status_lookup(lookups, rules), "status_key")
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_set(month)).alias("observed"),
            F.sort_array(
                F.collect_set(F.when(status == rules.inactive_status, month))
            ).alias("inactive"),
            F.sort_array(
                F.collect_set(F.when(status == rules.active_status, month))
            ).alias("active"),
        )
    )


def with_returned_flag(
    members: DataFrame,
    member_status: DataFrame,
    lookups: DataFrame,
    start_month: Month,
    end_month: Month,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add `returned`: 1 if the member is active in any snapshot from `start_month` to `end_month`, otherwise 0."""
    active_df = filter_by_status(
        member_status.filter(loaded_in(start_month, end_month)),
        lookups,
        rules.active_status,
        rules,
    )
    returned_df = active_df.select("id", F.lit(1).alias("returned")).distinct()
    return members.join(returned_df, "id", "left").fillna({"returned": 0})
