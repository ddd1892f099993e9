"""Numeric column expressions that represent missing values as SQL null, never as NaN or a sentinel."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum, evaluated left to right, or null if any term is null."""
    return reduce(operator.add, terms)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def clip(value: Column, lo: Column | float, hi: Column | float) -> Column:
    """Clip the value to the range [`lo`, `hi`]. Unlike `least` and `greatest`, this preserves nulls."""
    return F.when(value < lo, lo).when(value > hi, hi).otherwise(value)


def ratio_to_thousandths(numerator: Column, denominator: Column) -> Column:
    """Divide and round half to even at three decimal places. Return null for a zero denominator, and never -0.0."""
    return F.rint(F.try_divide(numerator, denominator) * 1000) / 1000 + 0.0


def mean_ignoring_nulls(columns: Sequence[str]) -> Column:
    """Return the row-wise mean of the non-null values, or null if all are null."""
    sum_sql = " + ".join(f"coalesce(`{name}`, 0D)" for name in columns)
    count_sql = " + ".join(f"int(`{name}` IS NOT NULL)" for name in columns)
    return F.expr(f"try_divide({sum_sql}, {count_sql})")
