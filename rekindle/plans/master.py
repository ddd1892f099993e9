"""The master table, which stores each member's first scored row so that runs can identify new members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rekindle.months import Month
from rekindle.sources.monthly_table import MonthlyTable


def flag_new_members(
    members_df: DataFrame, master: MonthlyTable, period: Month
) -> DataFrame:
    """Add an `is_new` flag for members that appear in no master partition before `period`.

    Only earlier periods are checked, so reruns are idempotent. A missing master table is treated as empty, but a
    partially written earlier partition is an error, as its members would be incorrectly flagged as new.
    """
    prior_months = [month for month in master.started_months() if month < period]
    if not prior_months:
        return members_df.withColumn("is_new", F.lit(True))
    existing_ids_df = (
        master.read_months(prior_months)
        .select("id", F.lit(True).alias("seen"))
        .distinct()
    )
    return members_df.join(existing_ids_df, "id", "left").select(
        *members_df.columns, F.isnull("seen").alias("is_new")
    )


def filter_new_members(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.filter("is_new").drop("is_new")


def merge_into_master(
    members_df: DataFrame, master: MonthlyTable, period: Month
) -> DataFrame:
    """Overwrite the master's `period` partition with the new members in `members_df`. Other partitions are unchanged."""
    return master.replace(
        period, filter_new_members(flag_new_members(members_df, master, period))
    )
