"""Aggregate members' billed, paid and overdue amounts. Monetary values are summed as exact decimals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rekindle.functions.calendar import (
    is_valid_period,
    month_index,
    period_to_index,
    index_to_period,
)
from rekindle.operators.broadcasts import broadcast_small_lookup
from rekindle.operators.rows import drop_null_ids, union_with_source
from rekindle.operators.runs import MEMBER_RUN_KEYS, with_anchor_month
from rekindle.rules import DEFAULT_RULES, Rules

AMOUNT_COLUMNS = ("overdue", "billed", "overdue_paid", "paid")

_NEGLIGIBLE_AMOUNT = 1e-9
_MILLION = 1_000_000


def build_ledger_lines(
    invoices: DataFrame, payments: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Union invoice and payment lines that have a member id, a valid period and a known concept. Supports streaming.

    Amount columns from the other source are null on each line, so a single aggregation of the result replaces two
    aggregations and a full outer join.
    """
    concepts = broadcast_small_lookup(
        lookups.filter("kind = 'concept'").select("concept")
    )
    lines = drop_null_ids(
        union_with_source({"invoices": invoices, "payments": payments})
    )
    return lines.filter(is_valid_period(F.col("period"))).join(
        concepts, "concept", "left_semi"
    )


def _sum_decimal(amount_col: str) -> Column:
    """Exactly `sum` of a `decimal(18,2)` column, with the whole millions and the rest added up apart.

    Spark adds decimals of up to eight digits as longs. For wider ones it builds a big number anew on every line.
    """
    narrow_amount = F.col(amount_col).try_cast("decimal(8,2)")
    remainder_sum = F.sum(
        F.coalesce(narrow_amount, (F.col(amount_col) % _MILLION).cast("decimal(8,2)"))
    )
    millions_sum = F.sum(
        F.when(narrow_amount.isNull(), F.expr(f"{amount_col} div {_MILLION}"))
    )
    total = millions_sum.cast("decimal(19,0)") * _MILLION + remainder_sum
    return F.coalesce(total.cast("decimal(28,2)"), remainder_sum.cast("decimal(28,2)"))


def sum_by_period(lines: DataFrame, *extra_keys: Column) -> DataFrame:
    """Sum amounts per `period, id`. A sum is null if it has no non-null inputs, e.g. when one source has no lines."""
    dtypes = dict(lines.dtypes)

    def sum_amount(amount_col: str) -> Column:
        # Streaming queries keep plain sums in their state store.
        return (
            _sum_decimal(amount_col)
            if dtypes[amount_col] == "decimal(18,2)" and not lines.isStreaming
            else F.sum(amount_col)
        )

    sums = (
        sum_amount(amount_col).alias(amount_col)
        for amount_col in AMOUNT_COLUMNS
        if amount_col in dtypes
    )
    return lines.groupBy(*extra_keys, "period", "id").agg(*sums)


def sum_by_snapshot(lines: DataFrame) -> DataFrame:
    """Sum amounts like `sum_by_period`, but keep a separate row for each snapshot in which a period was loaded."""
    totals = sum_by_period(lines, month_index("load_date").alias("month"))
    return totals.select(
        index_to_period(F.col("month")).alias("snapshot"),
        "period",
        "id",
        *AMOUNT_COLUMNS,
    )


def _monthly_average_columns(
    billed: Column,
    paid: Column,
    overdue: Column,
    overdue_months: Column,
    window_months: int,
) -> list[Column]:
    """Build monthly average columns from a window's sums.

    Charges and payments are flows, averaged over the whole window. Arrears are a balance, averaged over the
    months that report one. Payments are floored at zero for net reversals and capped at the billed amount when
    older debt is repaid.
    """
    zero = F.lit(0.0)
    avg_billed = F.coalesce(billed.cast("double"), zero) / window_months
    avg_paid = F.coalesce(paid.cast("double"), zero) / window_months
    return [
        avg_billed.alias("avg_billed"),
        F.when(avg_paid < 0, zero)
        .otherwise(F.least(avg_paid, avg_billed))
        .alias("avg_paid"),
        F.coalesce(F.try_divide(overdue.cast("double"), overdue_months), zero).alias(
            "avg_overdue"
        ),
    ]


def compute_trailing_averages(
    history: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute averages over the latest months, and the overdue share of the amount due, per run and member.

    `history` holds each run's snapshot totals and is read twice, so it should be persisted or checkpointed.
    """
    month = period_to_index("period")
    averages = (
        with_anchor_month(history, month)
        .filter((F.col("anchor_month") - month).between(0, rules.billing_months - 1))
        .groupBy(*MEMBER_RUN_KEYS)
        .agg(
            *_monthly_average_columns(
                F.sum("billed"),
                F.sum("paid"),
                F.sum("overdue"),
                F.count("overdue"),
                rules.billing_months,
            )
        )
    )
    overdue = F.col("avg_overdue")
    total_due = overdue + F.col("avg_billed")
    return averages.withColumn(
        "arrears_ratio",
        F.when(total_due > _NEGLIGIBLE_AMOUNT, overdue / total_due).otherwise(0.0),
    )


def compute_rolling_averages(
    lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute rolling monthly averages per member and period, counting late-arriving lines in their billing period.

    Lines are pre-aggregated by month, so each member's window contains one row per month.
    """
    window = (
        Window.partitionBy("id")
        .orderBy(period_to_index("period"))
        .rangeBetween(1 - rules.billing_months, 0)
    )
    billed, paid, overdue = (
        F.sum(amount_col).over(window) for amount_col in ("billed", "paid", "overdue")
    )
    return sum_by_period(lines).select(
        "id",
        "period",
        *_monthly_average_columns(
            billed, paid, overdue, F.count("overdue").over(window), rules.billing_months
        ),
        F.count("*").over(window).cast("int").alias("months_seen"),
    )
