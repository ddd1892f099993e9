"""Billing history reconciliation. Both checks take the output of `build_ledger_lines` and are exact to the cent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rekindle.functions.calendar import month_index, period_to_index
from rekindle.operators.billing import sum_by_period

MONEY_TYPE = "decimal(28,2)"


def _coalesce_to_zero(*amounts: Column | str) -> Column:
    return F.coalesce(*amounts, F.lit(0))


def compute_restatements(lines: DataFrame) -> DataFrame:
    """Return each period's incremental amount, running total and new member count by load `delay` in months."""
    period_keys = ["source_table", "period"]
    delay = month_index("load_date") - period_to_index("period")
    member_totals = lines.groupBy(*period_keys, "id", delay.alias("delay")).agg(
        F.count("*").alias("lines"),
        F.sum(_coalesce_to_zero("billed", "paid")).alias("amount"),
    )
    min_delay = F.min("delay").over(Window.partitionBy("id", *period_keys))
    load_totals = (
        member_totals.withColumn("is_first", F.col("delay") == min_delay)
        .groupBy(*period_keys, "delay")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("amount").cast(MONEY_TYPE).alias("amount"),
            F.count_if("is_first").alias("new_members"),
        )
    )
    running_total = (
        F.sum("amount")
        .over(Window.partitionBy(*period_keys).orderBy("delay"))
        .cast(MONEY_TYPE)
    )
    return load_totals.select(
        *period_keys,
        "delay",
        "lines",
        "amount",
        running_total.alias("amount_so_far"),
        "new_members",
    )


def roll_forward_balances(lines: DataFrame) -> DataFrame:
    """Roll each member's unpaid balance forward by period and compute the `gap` to the reported arrears.

    The balance is floored at zero. This recurrence has a closed form, so window functions can compute it: the
    running sum of charges minus payments, plus the greater of the initial balance and the negated running
    minimum of that sum.
    """
    member_window = Window.partitionBy("id").orderBy("period")
    running_window = member_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    net = F.col("net")
    first_balance = F.col("first_balance")
    reported = F.col("reported")
    monthly_totals = sum_by_period(lines).select(
        "id",
        "period",
        _coalesce_to_zero("billed").alias("billed"),
        _coalesce_to_zero("paid").alias("paid"),
        F.col("overdue").alias("reported"),
    )
    running_exprs = {
        "net": F.sum(F.col("billed") - F.col("paid"))
        .over(running_window)
        .cast(MONEY_TYPE),
        "first_balance": F.greatest(F.first(reported).over(running_window), F.lit(0)),
    }
    return (
        monthly_totals.withColumns(running_exprs)
        .withColumn(
            "closing",
            (net + F.greatest(first_balance, -F.min(net).over(running_window))).cast(
                MONEY_TYPE
            ),
        )
        .withColumn(
            "opening", F.coalesce(F.lag("closing").over(member_window), first_balance)
        )
        .select(
            *monthly_totals.columns,
            "opening",
            "closing",
            (reported - F.col("opening")).cast(MONEY_TYPE).alias("gap"),
        )
    )
