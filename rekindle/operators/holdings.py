"""Product holdings: each member's number of product groups and when it last increased."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rekindle.functions.calendar import (
    is_valid_period,
    month_index,
    period_to_index,
    index_to_period,
)
from rekindle.operators.broadcasts import broadcast_small_lookup, collect_small_lookup
from rekindle.operators.rows import drop_null_ids
from rekindle.operators.runs import (
    MEMBER_RUN_KEYS,
    get_anchor_months,
    latest_month_before_run,
    with_anchor_month,
)
from rekindle.rules import DEFAULT_RULES, Rules
from rekindle.session import checkpoint, create_local_df

_BITS_IN_POSITIVE_LONG = 63


def get_product_groups(lookups: DataFrame) -> DataFrame:
    """Return the `product_key, product_group` lookup. A product may belong to several groups."""
    return lookups.filter("kind = 'product' AND product_group IS NOT NULL").select(
        "product_key", "product_group"
    )


def get_held_groups(holdings: DataFrame, groups: DataFrame) -> DataFrame:
    """Join current holdings to `groups`, giving one row per holding and matching group. Supports streaming."""
    return (
        drop_null_ids(holdings)
        .filter("held = 1")
        .join(broadcast_small_lookup(groups), "product_key")
    )


def _build_group_bitmasks(groups: DataFrame) -> DataFrame | None:
    """Encode the groups of each `product_key` as a bitmask, or return None if there are too many groups or products."""
    lookup_rows = collect_small_lookup(groups)
    group_names = sorted({name for _, name in lookup_rows or []})
    if lookup_rows is None or len(group_names) > _BITS_IN_POSITIVE_LONG:
        return None
    bitmasks = defaultdict(int)
    for product_key, name in lookup_rows:
        bitmasks[product_key] |= 1 << group_names.index(name)
    return create_local_df(
        groups.sparkSession, bitmasks.items(), "product_key long, group_bits long"
    )


def count_product_groups(holdings: DataFrame, lookups: DataFrame) -> DataFrame:
    """Count distinct product groups per `snapshot, period, id` as `product_count`.

    If the groups fit in the bits of a long, each member-month is partially aggregated into a bitmask before a
    single shuffle. Otherwise this falls back to `count_distinct`, which shuffles twice.
    """
    groups = get_product_groups(lookups)
    group_count = F.count_distinct("product_group")
    if (bitmasks := _build_group_bitmasks(groups)) is not None:
        groups = bitmasks
        group_count = F.bit_count(F.bit_or("group_bits")).cast("long")
    return (
        get_held_groups(holdings, groups)
        .filter(is_valid_period(F.col("period")))
        .groupBy(month_index("load_date").alias("month"), "period", "id")
        .agg(group_count.alias("product_count"))
        .select(
            index_to_period(F.col("month")).alias("snapshot"),
            "period",
            "id",
            "product_count",
        )
    )


def flag_upgrades(
    counts: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Compare each count with the member's previous observed count and flag an increase as an `upgrade`.

    Missing months are skipped rather than treated as zero, so a member's first row is never an upgrade.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    lagged_df = counts.withColumns(
        {
            "previous_period": F.lag("period").over(window),
            "previous_count": F.lag("product_count").over(window),
        }
    )
    return lagged_df.withColumn(
        "upgrade", F.expr("(product_count > previous_count) IS TRUE")
    )


def summarise_holdings(
    history: DataFrame, rules: Rules = DEFAULT_RULES, stored: bool = False
) -> DataFrame:
    """Compute the current `product_count` and the months from the last upgrade to the anchor month, per run and member.

    Late-arriving rows can add older periods to the latest snapshot, so the count comes from its latest period.
    Members with no upgrade default to the full history length. A `stored` history is scanned again to find the
    anchor month. Otherwise it is read once and the summary is checkpointed instead.
    """
    month = period_to_index("period")
    summary = (
        flag_upgrades(history, MEMBER_RUN_KEYS, ["period", "snapshot"])
        .groupBy(*MEMBER_RUN_KEYS)
        .agg(
            F.max_by("product_count", F.when(F.col("is_newest"), month)).alias(
                "product_count"
            ),
            F.max(F.when(F.col("upgrade"), month)).alias("upgrade_month"),
            latest_month_before_run(month).alias("latest_month"),
        )
    )
    if stored:
        anchored_df = summary.join(get_anchor_months(history, month), "run_date")
    else:
        anchored_df = with_anchor_month(checkpoint(summary), F.col("latest_month"))
    months_since_upgrade = F.coalesce(
        F.col("anchor_month") - F.col("upgrade_month"), F.lit(rules.holdings_months)
    )
    return anchored_df.withColumn("months_since_upgrade", months_since_upgrade)
