"""Generic DataFrame operators shared by all sources."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source(
    tables: Mapping[str, DataFrame], source_col: str = "source_table"
) -> DataFrame:
    """Like `union_by_name`, with a leading column that identifies each row's source table."""
    return union_by_name(
        df.select(F.lit(name).alias(source_col), "*") for name, df in tables.items()
    )


def drop_null_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null member `id`."""
    return df.filter("id IS NOT NULL")


def with_pushdown_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move `columns` to the end and block predicate pushdown on them, so later filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projection's expressions, and then infers constraints
    for every combination of expressions and aliases. With twenty features the optimiser runs out of memory.
    Filters on a generator's output are not pushed down, so the values pass through one that yields a single row.
    """
    other_cols = (f"`{name}`" for name in df.columns if name not in columns)
    return df.selectExpr(
        *other_cols,
        f"inline(array(struct({', '.join(f'`{name}`' for name in columns)})))",
    )


def first_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by `keys`, keeping the first-delivered row (lowest `row_no`).

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    first_values = (
        F.min_by(name, "row_no").alias(name) for name in df.columns if name not in keys
    )
    return df.groupBy(*keys).agg(*first_values)
