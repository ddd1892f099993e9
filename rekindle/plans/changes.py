"""Publish the diff between the current priority list and the one last issued to the contact team."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rekindle.months import Month
from rekindle.sources.workspace import Workspace


def list_changes(
    previous_df: DataFrame, current_df: DataFrame, population_df: DataFrame
) -> DataFrame:
    """Diff two priority lists into 'add', 'drop' and 'move' actions, flagging members currently `in_population`."""
    old_df = previous_df.selectExpr("id", "priority AS old_priority")
    new_df = current_df.selectExpr("id", "priority AS new_priority")
    changed_df = old_df.join(new_df, "id", "full").filter(
        "old_priority IS DISTINCT FROM new_priority"
    )
    action = (
        F.when(F.isnull("old_priority"), "add")
        .when(F.isnull("new_priority"), "drop")
        .otherwise("move")
    )
    return changed_df.join(
        population_df.select("id", F.lit(True).alias("member")), "id", "left"
    ).select(
        "id",
        action.alias("action"),
        "old_priority",
        "new_priority",
        F.isnotnull("member").alias("in_population"),
    )


def publish_changes(workspace: Workspace, run_date: date) -> DataFrame:
    """Write the diff between the priority list just written for `run_date` and the previous run's list.

    Each list is archived by run date, because a later run in the same month overwrites the monthly list. The diff is
    always against an earlier date, so reruns are idempotent.
    """
    period = Month.of(run_date)
    current_df = workspace.priorities.read(period).select("id", "priority")
    prior_dates = [
        issued_date
        for issued_date in workspace.issued_lists.run_dates()
        if issued_date < run_date
    ]
    previous_df = (
        workspace.issued_lists.read(prior_dates[-1])
        if prior_dates
        else current_df.limit(0)
    )
    changes_df = workspace.list_changes.replace(
        run_date, list_changes(previous_df, current_df, workspace.scores.read(period))
    )
    # Archive the list last, so later runs never diff against a list whose changes were not published.
    workspace.issued_lists.replace(run_date, current_df)
    return changes_df
