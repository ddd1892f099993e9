"""Join members' monthly financial data with their tenure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.functions.calendar import date_to_period
from rekindle.functions.numbers import finite_or_null, ratio_to_thousandths
from rekindle.operators.rows import first_per_key
from rekindle.operators.skew import tiled_join

_PAIR_KEYS = ["id", "snapshot", "period"]
_SEGMENT_COLUMN_RENAMES = {"row_no": "segment_row_no"}


def _select_measurements(df: DataFrame, *columns: str) -> DataFrame:
    cleaned_columns = (finite_or_null(F.col(name)).alias(name) for name in columns)
    return df.select(
        date_to_period("load_date").alias("snapshot"),
        "period",
        "id",
        "row_no",
        *cleaned_columns,
    )


def select_finance_rows(demographics: DataFrame) -> DataFrame:
    return _select_measurements(demographics, "income", "instalments_paid", "balance")


def pair_with_tenure(finances: DataFrame, segments: DataFrame) -> DataFrame:
    """Inner join `select_finance_rows` output with tenure on member, snapshot and period, dropping unmatched rows.

    Features use only the first match, so each side is deduplicated to its first row per key to avoid join fan-out.
    """
    tenure = first_per_key(
        _select_measurements(segments, "tenure_years"), _PAIR_KEYS
    ).withColumnsRenamed(_SEGMENT_COLUMN_RENAMES)
    return first_per_key(finances, _PAIR_KEYS).join(tenure.hint("merge"), _PAIR_KEYS)


def pair_with_every_tenure(finances: DataFrame, segments: DataFrame) -> DataFrame:
    """Join like `pair_with_tenure`, but keep duplicates on both sides for auditing the source data."""
    return tiled_join(
        finances,
        _select_measurements(segments, "tenure_years").withColumnsRenamed(
            _SEGMENT_COLUMN_RENAMES
        ),
        _PAIR_KEYS,
    )


def summarise_demographics(joined_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first joined row per key, in source row order, and add its `paid_ratio`."""
    order_columns = ["row_no", "segment_row_no"]
    value_columns = [
        name
        for name in joined_df.columns
        if name not in (*keys, *_PAIR_KEYS, *order_columns)
    ]
    deduplicated_df = (
        joined_df.groupBy(*keys)
        .agg(F.min(F.struct(*order_columns, *value_columns)).alias("first"))
        .select(*keys, "first.*")
    )
    ratio = paid_ratio(F.col("instalments_paid"), F.col("tenure_years"))
    return deduplicated_df.withColumn("paid_ratio", ratio).drop(
        *order_columns, "instalments_paid"
    )


def paid_ratio(instalments_paid: Column, tenure_years: Column) -> Column:
    """Return the ratio of paid to expected monthly instalments, capped at 1, or 0 in a member's first year."""
    ratio = ratio_to_thousandths(instalments_paid, tenure_years * 12)
    return F.when(tenure_years == 0, 0.0).when(ratio > 1, 1.0).otherwise(ratio)


def protection_to_income(protection_value: Column, income: Column) -> Column:
    """Return the ratio of sum insured to monthly income, or null if there is no income or the ratio is negative."""
    ratio = ratio_to_thousandths(protection_value, income)
    return F.when(ratio >= 0, ratio)
