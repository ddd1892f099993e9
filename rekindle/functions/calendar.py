"""Column expressions for dates, YYYYMM periods and month differences.

Month arithmetic uses a month index, the same integer as `Month.index`: consecutive months differ by one.
"""

from __future__ import annotations

import operator
from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from rekindle.months import Month


def month_index(date_col: Column | str) -> Column:
    """Return the month index of a date or timestamp."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def period_to_index(period: Column | str) -> Column:
    """Convert a valid YYYYMM string to a month index."""
    return (
        F.substring(period, 1, 4).try_cast("int") * 12
        + F.substring(period, 5, 2).try_cast("int")
        - 1
    )


def index_to_period(index: Column) -> Column:
    """Format a month index as YYYYMM."""
    return _pad_to_six_digits(F.floor(index / 12) * 100 + index % 12 + 1)


def date_to_period(date_col: Column | str) -> Column:
    """Format a date or timestamp as YYYYMM."""
    return _pad_to_six_digits(F.year(date_col) * 100 + F.month(date_col))


def _pad_to_six_digits(number: Column) -> Column:
    return F.lpad(number.cast("string"), 6, "0")


def is_valid_period(period: Column) -> Column:
    """Check whether the value is exactly six digits and a valid YYYYMM period."""
    # This runs on every source row, so avoid a regex, which would decode the string first. Wrapping the value in
    # zeros makes the cast reject signs and spaces.
    text = period.cast("string")
    number = F.coalesce(
        F.concat(F.lit("0"), text, F.lit("0")).try_cast("int"), F.lit(0)
    )
    has_valid_month = (number % 1000).isin([10 * month for month in range(1, 13)])
    return F.when(F.octet_length(text) == 6, has_valid_month).when(
        text.isNotNull(), False
    )


def loaded_in(first: Month, last: Month | None = None) -> Column:
    """Build a filter for the snapshots from `first` to `last` inclusive, or only `first` if `last` is omitted.

    Comparing `load_date` directly with literals allows predicate pushdown to Parquet and database scans.
    """
    load_date = F.col("load_date")
    return (load_date >= first.first_day) & (
        load_date < ((last or first) + 1).first_day
    )


def loaded_in_any_month(months: Collection[Month]) -> Column:
    """Build a filter for the given snapshot months, with one `loaded_in` predicate per contiguous range."""
    range_starts = sorted(month for month in months if month - 1 not in months)
    range_ends = sorted(month for month in months if month + 1 not in months)
    return reduce(operator.or_, map(loaded_in, range_starts, range_ends), F.lit(False))


def start_of_day(day: date) -> Column:
    """Return the start of `day` as a `timestamp_ntz`, independent of the session time zone."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates: 31 January to 1 February is 1."""
    return month_index(end) - month_index(start)


def whole_months_between(start: Column, end: Column) -> Column:
    """Count the whole months between two dates, truncated toward zero: 31 January to 1 February is 0."""
    return F.months_between(end.cast("date"), start.cast("date"), roundOff=False).cast(
        "long"
    )
