"""Tests for period validation and amount aggregation on source line items."""

import itertools
import re

import pytest
from pyspark.sql import functions as F

from rekindle.functions.calendar import is_valid_period
from rekindle.months import PERIOD_PATTERN
from rekindle.operators.billing import build_ledger_lines, sum_by_period
from rekindle.session import checkpoint
from tests.builders import listed, monthly

MAX_AMOUNT = "9999999999999999.99"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_period_validation_matches_regex(make, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    periods = [
        f"{a}0{b}6{c}{d}"
        for a, b, c, d in itertools.product("09 +-\0", "2.e", "012. ", "0123.\n")
    ]
    periods += ["", "20261", "2026011", " 202601", "202601\n", "٢٠01", "２０２６01"]
    expected = [bool(re.fullmatch(PERIOD_PATTERN, period)) for period in periods]
    assert make.evaluate(
        is_valid_period(F.col("period")), "period string", *periods, None
    ) == [*expected, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_totals_are_exact_across_full_decimal_range(make, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    amounts = [
        None,
        "0",
        "0.01",
        "999999.99",
        "-999999.99",
        "1000000",
        "-1000000.01",
        MAX_AMOUNT,
        f"-{MAX_AMOUNT}",
    ]
    combos = itertools.combinations_with_replacement(amounts, 3)
    lines = make.source(
        "invoices",
        *(
            monthly("202607", id=str(combo), billed=x)
            for combo in combos
            for x in combo
        ),
    )
    expected = lines.groupBy("period", "id").agg(
        F.sum("overdue").alias("overdue"), F.sum("billed").alias("billed")
    )
    totals = sum_by_period(lines)
    assert totals.dtypes == expected.dtypes and listed(totals) == listed(expected)


def test_aggregation_plan_avoids_regex_and_wide_decimal_sums(make, capsys):
    invoices = checkpoint(make.source("invoices", monthly("202607", billed=1)))
    sum_by_period(
        build_ledger_lines(invoices, make.source("payments"), make.lookups)
    ).select("billed").explain()
    plan = capsys.readouterr().out
    assert (
        "partial_sum(UnscaledValue" in plan
        and "partial_sum(billed" not in plan
        and "RLIKE" not in plan
    )
