"""Analyse product group adoption, churn and holdings over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rekindle.functions.calendar import (
    is_valid_period,
    month_index,
    period_to_index,
    index_to_period,
)
from rekindle.operators.holdings import get_held_groups, get_product_groups
from rekindle.operators.snapshots import SKETCH_BITS


def compute_holding_changes(holdings: DataFrame, lookups: DataFrame) -> DataFrame:
    """Count `holders` per period and group, and members who `gained` or `lost` it since their previous observed period.

    Rows are first aggregated to one set of groups per member and period, so each window partition is bounded by the
    number of product groups and periods.
    """
    member_groups = (
        get_held_groups(holdings, get_product_groups(lookups))
        .filter(is_valid_period(F.col("period")))
        .groupBy("id", "period")
        .agg(F.collect_set("product_group").alias("now"))
    )
    # A member's first period is compared with itself, so it shows no change.
    previous_groups = F.coalesce(
        F.lag("now").over(Window.partitionBy("id").orderBy("period")), "now"
    )
    is_held, was_held = (
        F.array_contains(groups_col, F.col("product_group"))
        for groups_col in ("now", "before")
    )
    return (
        member_groups.withColumn("before", previous_groups)
        .withColumn("product_group", F.explode(F.array_union("now", "before")))
        .groupBy("period", "product_group")
        .agg(
            F.count_if(is_held).alias("holders"),
            F.count_if(~was_held).alias("gained"),
            F.count_if(~is_held).alias("lost"),
        )
    )


def build_holder_sketches(holdings: DataFrame, lookups: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of holders per group and snapshot. Storing them allows incremental monthly updates."""
    return (
        get_held_groups(holdings, get_product_groups(lookups))
        .groupBy(month_index("load_date").alias("month"), "product_group")
        .agg(F.hll_sketch_agg("id", SKETCH_BITS).alias("holders"))
        .select(
            index_to_period(F.col("month")).alias("snapshot"),
            "product_group",
            "holders",
        )
    )


def estimate_trailing_holders(
    sketches: DataFrame, window_months: int = 12
) -> DataFrame:
    """Estimate the distinct holders of each group over the trailing `window_months` ending at each snapshot."""
    window = (
        Window.partitionBy("product_group")
        .orderBy(period_to_index("snapshot"))
        .rangeBetween(1 - window_months, 0)
    )
    return sketches.select(
        "product_group",
        "snapshot",
        F.count("*").over(window).cast("int").alias("snapshots"),
        F.hll_sketch_estimate(F.hll_union_agg("holders").over(window)).alias(
            "holders_estimate"
        ),
    )
