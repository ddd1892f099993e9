"""Members' savings plans."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rekindle.functions.calendar import calendar_months_between, loaded_in
from rekindle.months import Month
from rekindle.operators.rows import drop_null_ids
from rekindle.operators.runs import MEMBER_RUN_KEYS, assign_to_runs
from rekindle.rules import DEFAULT_RULES, Rules


def get_plan_snapshot_month(run_date: date, rules: Rules = DEFAULT_RULES) -> Month:
    return Month.of(run_date) - rules.plan_lag_months


def summarise_plans(
    member_plans: DataFrame, run_dates: Sequence[date], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the total `capitalized_value` and the months until the last plan matures, per run and member.

    Plans are read at a fixed lag and skip the snapshot completeness check. `maturity_near` is 0 if the last plan
    matured before the run month, and null if none of the member's plans has a maturity date.
    """
    run_filters = {
        run_date: loaded_in(get_plan_snapshot_month(run_date, rules))
        for run_date in run_dates
    }
    summary = (
        assign_to_runs(drop_null_ids(member_plans), run_filters)
        .groupBy(*MEMBER_RUN_KEYS)
        .agg(
            F.sum("capitalized").cast("double").alias("capitalized_value"),
            calendar_months_between("run_date", F.max("maturity_date"))
            .cast("long")
            .alias("months_to_maturity"),
        )
    )
    is_near_maturity = F.col("months_to_maturity").between(
        0, rules.maturity_horizon_months
    )
    return summary.withColumn("maturity_near", is_near_maturity.cast("int"))
