"""Analyse transitions into and out of inactivity, using the output of `build_status_timelines` (one row per member)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.functions.calendar import month_index, index_to_period
from rekindle.session import create_local_df

STATES = ("Inactive", "Active", "Other")


def _shift_months(months_col: str, offset: int) -> Column:
    return F.transform(months_col, lambda month: month + offset)


def _get_latest_month_index(member_status: DataFrame) -> Column:
    return F.lit(member_status.agg(month_index(F.max("load_date"))).first()[0]).cast(
        "int"
    )


def compute_monthly_flows(timelines: DataFrame, member_status: DataFrame) -> DataFrame:
    """Count `inactive` members per snapshot, and those who `entered` or `exited` inactivity since the previous month.

    `first_time` counts members who became inactive for the first time.
    """
    month = F.col("month")
    is_inactive = F.array_contains("inactive", month)
    was_inactive = F.array_contains("inactive", month - 1)
    flows = (
        timelines.select(
            "inactive",
            F.explode(F.array_union("inactive", _shift_months("inactive", 1))).alias(
                "month"
            ),
        )
        .groupBy("month")
        .agg(
            F.count_if(is_inactive).alias("inactive"),
            F.count_if(is_inactive & ~was_inactive).alias("entered"),
            F.count_if(month == F.array_min("inactive")).alias("first_time"),
            F.count_if(~is_inactive).alias("exited"),
        )
    )
    snapshots = member_status.select(month_index("load_date").alias("month")).distinct()
    snapshot_flows = snapshots.join(flows, "month", "left").fillna(0)
    return snapshot_flows.select(
        index_to_period(month).alias("snapshot"),
        "inactive",
        "entered",
        "first_time",
        "exited",
    )


def find_inactive_spells(timelines: DataFrame, member_status: DataFrame) -> DataFrame:
    """Return each spell of consecutive inactive months with its outcome: 'open', 'reactivated' or 'other'."""
    starts = F.sort_array(F.array_except("inactive", _shift_months("inactive", 1)))
    ends = F.sort_array(F.array_except("inactive", _shift_months("inactive", -1)))
    first_month = F.col("first")
    last_month = F.col("last")
    outcome = (
        F.when(last_month == _get_latest_month_index(member_status), "open")
        .when(F.array_contains("active", last_month + 1), "reactivated")
        .otherwise("other")
    )
    return timelines.select(
        "id", "active", F.inline(F.arrays_zip(starts, ends)).alias("first", "last")
    ).select(
        "id",
        index_to_period(first_month).alias("first_snapshot"),
        index_to_period(last_month).alias("last_snapshot"),
        (last_month - first_month + 1).alias("months"),
        outcome.alias("outcome"),
    )


def reconcile_reactivations(
    timelines: DataFrame, member_status: DataFrame, listed_df: DataFrame
) -> DataFrame:
    """Reconcile manually listed reactivations from `count_listed_returns` with those observed in the snapshots.

    Listed reactivations are only checked for loaded months whose following month is also loaded. A reactivation is
    observed in a member's last inactive month when the next month is active. The `finding` is 'confirmed' if it is
    both observed and listed, 'unlisted' if only observed, and 'unconfirmed' if only listed.
    """
    loaded_months = {
        row[0]
        for row in member_status.select(month_index("load_date"))
        .dropna()
        .distinct()
        .collect()
    }
    has_next_snapshot = F.col("month").isin(
        [month for month in sorted(loaded_months) if month + 1 in loaded_months]
    )
    spell_ends = F.array_except("inactive", _shift_months("inactive", -1))
    reactivation_month = F.explode(
        F.array_intersect(spell_ends, _shift_months("active", -1))
    ).alias("month")
    observed_df = timelines.select("id", reactivation_month, F.lit(True).alias("shown"))
    joined_df = observed_df.join(
        listed_df.filter(has_next_snapshot), ["id", "month"], "full"
    )
    finding = (
        F.when(F.isnull("shown"), "unconfirmed")
        .when(F.isnull("listed_rows"), "unlisted")
        .otherwise("confirmed")
    )
    return joined_df.select(
        "id",
        index_to_period(F.col("month")).alias("period"),
        F.coalesce("listed_rows", F.lit(0)).alias("listed_rows"),
        finding.alias("finding"),
    )


def compute_cohort_reactivation_rates(
    timelines: DataFrame, member_status: DataFrame
) -> DataFrame:
    """Compute monthly cumulative reactivation rates for cohorts defined by first inactive month."""
    cohort = F.col("cohort")
    months_after = F.col("months_after")
    first_reactivation = F.array_min(F.filter("active", lambda month: month > cohort))
    follow_up_months = _get_latest_month_index(member_status) - cohort
    counts_by_delay = (
        timelines.withColumn("cohort", F.array_min("inactive"))
        .filter(follow_up_months > 0)
        .groupBy("cohort", (first_reactivation - cohort).alias("wait"))
        .agg(F.count("*").alias("members"))
    )
    reactivated_count = F.sum(
        F.when(F.col("wait") <= months_after, F.col("members")).otherwise(0)
    )
    return (
        counts_by_delay.withColumn(
            "months_after", F.explode(F.sequence(F.lit(1), follow_up_months))
        )
        .groupBy(index_to_period(cohort).alias("cohort"), "months_after")
        .agg(
            F.sum("members").alias("cohort_size"),
            reactivated_count.alias("returned"),
            (reactivated_count / F.sum("members")).alias("return_rate"),
        )
    )


def _state_index_for_month(month: Column) -> Column:
    """Return the member's state in `month` as an index into `STATES`, or null if the member was not observed."""
    return (
        F.when(F.array_contains("inactive", month), 0)
        .when(F.array_contains("active", month), 1)
        .when(F.array_contains("observed", month), 2)
    )


def forecast_states(timelines: DataFrame, steps: int = 12) -> DataFrame:
    """Forecast member counts per state for `steps` months ahead, assuming the observed transition rates hold.

    Spark aggregates the history to at most twelve counts per month; the projection is a three-state Markov chain.
    """
    month = F.col("month")
    transition_rows = (
        timelines.withColumn("month", F.explode("observed"))
        .groupBy(
            "month",
            _state_index_for_month(month).alias("state"),
            _state_index_for_month(month + 1).alias("next_state"),
        )
        .agg(F.count("*").alias("members"))
        .collect()
    )
    latest_month = max((row.month for row in transition_rows), default=None)
    state_counts = np.zeros(len(STATES))
    transition_counts = np.zeros((len(STATES), len(STATES)))
    for row in transition_rows:
        if row.month == latest_month:
            state_counts[row.state] += row.members
        if row.next_state is not None:
            transition_counts[row.state, row.next_state] += row.members
    self_loops = np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = (transition_counts + self_loops) / (
        transition_counts + self_loops
    ).sum(axis=1, keepdims=True)
    projection = [
        (step, state, float(expected))
        for step in range(steps + 1)
        for state, expected in zip(
            STATES,
            state_counts @ np.linalg.matrix_power(transition_matrix, step),
            strict=True,
        )
    ]
    return create_local_df(
        timelines.sparkSession,
        projection,
        "step int, state string, expected_members double",
    )
