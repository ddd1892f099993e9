"""Streaming tables that are updated incrementally as source rows arrive.

All are order-independent aggregations without a watermark: a late row updates its own month, and neither arrival order
nor batch boundaries affect the result. Rows are partially aggregated within each task before the shuffle to the state
store, so a skewed account does not overload a task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rekindle.functions.calendar import is_valid_period, month_index, index_to_period
from rekindle.operators.billing import build_ledger_lines, sum_by_period
from rekindle.operators.contacts import (
    CONTACT_AGGREGATE_KEYS,
    count_contacts_from_aggregates,
    aggregate_contacts,
)
from rekindle.operators.holdings import (
    flag_upgrades,
    get_held_groups,
    get_product_groups,
)
from rekindle.operators.population import filter_by_status
from rekindle.operators.records import get_latest_records
from rekindle.operators.runs import replace_run_date_with_period
from rekindle.operators.snapshots import select_presence_rows, flag_complete
from rekindle.rules import DEFAULT_RULES, Rules
from rekindle.sources.location import Location
from rekindle.streaming.jobs import StreamingTable, StreamingTotals


def stream_billing_readiness(
    invoices: DataFrame,
    payments: DataFrame,
    folder: Location,
    rules: Rules = DEFAULT_RULES,
) -> StreamingTable:
    """Count invoiced and paying members per snapshot, and flag it `ready` once both loads pass the completeness check.

    State is keyed by table, snapshot and member, and each batch adds only previously unseen keys to the stored counts.
    A late row can also change the next month's readiness, so readiness is recomputed for all snapshots.
    """
    # In a stream, current_timestamp() is the batch timestamp, which is stable across replays. Unlike dropDuplicates,
    # the aggregation combines a skewed account's rows before the shuffle.
    presence_df = select_presence_rows(
        {"invoices": invoices, "payments": payments}
    ).withColumn("batch_time", F.current_timestamp())
    load_keys = ("source_table", "month")
    flagged_df = presence_df.groupBy("id", *load_keys).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )

    def count_new_members(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*load_keys).agg(F.count_if("is_new").alias("members"))

    def compute_readiness(counts_df: DataFrame) -> DataFrame:
        return (
            flag_complete(counts_df, rules)
            .groupBy(index_to_period(F.col("month")).alias("snapshot"))
            .agg(
                F.expr("sum(if(source_table = 'invoices', members, 0))").alias(
                    "invoice_members"
                ),
                F.expr("sum(if(source_table = 'payments', members, 0))").alias(
                    "payment_members"
                ),
                (F.count_if("complete") == 2).alias("ready"),
            )
        )

    return StreamingTotals(
        flagged_df,
        load_keys,
        folder,
        before_store=count_new_members,
        after_load=compute_readiness,
        summary_keys=("snapshot",),
    )


def stream_inactive_members(
    member_status: DataFrame,
    lookups: DataFrame,
    folder: Location,
    rules: Rules = DEFAULT_RULES,
) -> StreamingTable:
    """Track every member who was ever inactive, with their first and last inactive snapshots and the snapshot count."""
    inactive_df = (
        filter_by_status(member_status, lookups, rules.inactive_status, rules)
        .groupBy("id")
        .agg(F.collect_set(month_index("load_date")).alias("months"))
        .select(
            "id",
            index_to_period(F.array_min("months")).alias("first_snapshot"),
            index_to_period(F.array_max("months")).alias("last_snapshot"),
            F.size("months").cast("long").alias("inactive_snapshots"),
        )
    )
    return StreamingTable(inactive_df, ("id",), folder)


def stream_billing_totals(
    invoices: DataFrame, payments: DataFrame, lookups: DataFrame, folder: Location
) -> StreamingTable:
    """Track each member's `overdue`, `billed` and `paid` totals per period."""
    totals_df = sum_by_period(
        build_ledger_lines(invoices, payments, lookups).drop("overdue_paid")
    )
    return StreamingTable(totals_df, ("id", "period"), folder)


def stream_contact_counts(
    contacts: DataFrame,
    run_dates: Sequence[date],
    folder: Location,
    rules: Rules = DEFAULT_RULES,
) -> StreamingTable:
    """Track each member's trailing `ticket_count` and `exit_intents` for every run.

    Counts are stored by day and period, and each run's window is applied at read time. The query can therefore be
    restarted with different `run_dates`, and their counts still draw on all data received so far.
    """

    def count_contacts_per_run(aggregates_df: DataFrame) -> DataFrame:
        return replace_run_date_with_period(
            count_contacts_from_aggregates(aggregates_df, run_dates, rules)
        )

    return StreamingTable(
        aggregate_contacts(contacts, rules),
        CONTACT_AGGREGATE_KEYS,
        folder,
        after_load=count_contacts_per_run,
    )


def stream_latest_member_records(
    member_records: DataFrame, folder: Location
) -> StreamingTable:
    """Track the latest record for each member, regardless of arrival order."""
    return StreamingTable(get_latest_records(member_records), ("id",), folder)


def stream_upgrades(
    holdings: DataFrame, lookups: DataFrame, folder: Location
) -> StreamingTable:
    """Track the periods in which a member holds more product groups than in their previous observed period.

    State is each member's set of (period, group) pairs, bounded by the number of periods and product groups. A batch
    recomputes all upgrades for the members it updates. Each member's first period is also stored, so that there is
    still a row to upsert when their only upgrade no longer applies.
    """
    held_groups_df = (
        get_held_groups(holdings, get_product_groups(lookups))
        .filter(is_valid_period(F.col("period")))
        .groupBy("id")
        .agg(F.collect_set(F.struct("period", "product_group")).alias("held"))
    )

    def recompute_upgrades(batch_df: DataFrame) -> DataFrame:
        periods_df = batch_df.repartition("id").select(
            "id", F.explode("held.period").alias("period")
        )
        counts_df = periods_df.groupBy("id", "period").agg(
            F.count("*").alias("product_count")
        )
        return flag_upgrades(counts_df, ["id"], ["period"]).filter(
            "upgrade OR previous_period IS NULL"
        )

    def filter_upgrades(stored_df: DataFrame) -> DataFrame:
        return stored_df.filter("upgrade").drop("upgrade")

    return StreamingTable(
        held_groups_df,
        ("id",),
        folder,
        before_store=recompute_upgrades,
        after_load=filter_upgrades,
    )
