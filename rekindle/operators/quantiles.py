"""Distributed exact quantiles.

Spark's built-in `percentile` collects every distinct value of a series in one task. This module finds the target
ranks by iterative histogram refinement: each pass counts values per bin, and the next pass splits only the bins
that contain a target rank. Only bin statistics are shuffled, duplicate values add no overhead, and the result does
not depend on partitioning. Each pass narrows the range about 4,000-fold, so two to four passes are typical.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from rekindle.functions.numbers import finite_or_null
from rekindle.operators.rows import any_of
from rekindle.session import create_local_df

_INITIAL_BINS_PER_DOUBLING = 32
_REFINEMENT_BINS = 4096


class Quantiles(NamedTuple):
    """The size of a series and its value at each requested quantile level."""

    n: int
    values: tuple[float, ...]


def unpivot_series(
    df: DataFrame, variables: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot named expressions into `variable, value` rows, with `keep` as the identifier columns."""
    wide_df = df.select(
        *keep, *(expr.cast("double").alias(name) for name, expr in variables.items())
    )
    return wide_df.unpivot(list(keep), list(variables), "variable", "value")


def exact_quantiles(
    series: DataFrame, keys: Sequence[str], levels: Sequence[Fraction]
) -> dict[tuple, Quantiles]:
    """Compute quantiles of `value` grouped by `keys`, interpolated at position level * (n - 1).

    The keys identify a series, such as a variable in a month, and must not be null. Null and non-finite values are
    ignored, and a series with no finite values is omitted. `series` is read once per pass.
    """
    return _refine_quantiles(series, keys, levels, lambda _: series)


def column_quantiles(
    df: DataFrame,
    variables: Mapping[str, Column],
    levels: Sequence[Fraction],
    by: Sequence[str] = (),
) -> dict[tuple, Quantiles]:
    """Compute `exact_quantiles` of named expressions, keyed by name and then `by`. Later passes skip resolved variables."""

    def unpivot_unresolved(unresolved_bins: Sequence[tuple]) -> DataFrame:
        return unpivot_series(
            df,
            {
                name: variables[name]
                for name in sorted({key[0] for key in unresolved_bins})
            },
            by,
        )

    return _refine_quantiles(
        unpivot_series(df, variables, by), ["variable", *by], levels, unpivot_unresolved
    )


def _refine_quantiles(
    series: DataFrame,
    keys: Sequence[str],
    levels: Sequence[Fraction],
    reload_series: Callable[[Sequence[tuple]], DataFrame],
) -> dict[tuple, Quantiles]:
    def select_finite_values(df: DataFrame) -> DataFrame:
        return df.select(*keys, "value").filter(
            finite_or_null(F.col("value")).isNotNull()
        )

    sizes: dict[tuple, int] = {}
    values_by_rank: dict[tuple[tuple, int], float] = {}
    bins = _build_initial_bins(select_finite_values(series), keys)
    while True:
        unresolved_bins = []
        for bin_row in _collect_candidate_bins(bins, keys, levels):
            key = tuple(bin_row[name] for name in keys)
            sizes[key] = bin_row.n
            ranks = [
                rank
                for rank in _quantile_ranks(bin_row.n, levels)
                if 0 <= rank - bin_row.below < bin_row.size
            ]
            bin_values = {rank: _value_at_rank(bin_row, rank) for rank in ranks}
            if None in bin_values.values():
                unresolved_bins.append(
                    (*key, bin_row.n, bin_row.below, bin_row.lo, bin_row.hi)
                )
            else:
                values_by_rank.update(
                    {(key, rank): value for rank, value in bin_values.items()}
                )
        if not unresolved_bins:
            break
        bins = _split_bins(
            select_finite_values(reload_series(unresolved_bins)), keys, unresolved_bins
        )

    def interpolate(key: tuple, position: Fraction) -> float:
        lower = values_by_rank[key, math.floor(position)]
        upper = values_by_rank[key, math.ceil(position)]
        return lower + (upper - lower) * float(position % 1)

    return {
        key: Quantiles(n, tuple(interpolate(key, level * (n - 1)) for level in levels))
        for key, n in sizes.items()
    }


def _quantile_ranks(n: int, levels: Sequence[Fraction]) -> set[int]:
    return {
        to_rank(level * (n - 1))
        for level in levels
        for to_rank in (math.floor, math.ceil)
    }


def _value_at_rank(bin_row: Row, rank: int) -> float | None:
    """Return the value at `rank` if the bin's minimum and maximum determine it, otherwise None."""
    if rank == bin_row.below or bin_row.lo == bin_row.hi:
        return bin_row.lo
    return bin_row.hi if rank == bin_row.below + bin_row.size - 1 else None


def _bin_aggregates() -> list[Column]:
    return [
        F.count("*").alias("size"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    ]


def _build_initial_bins(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bin values on a logarithmic scale, which needs no prior knowledge of the range and suits skewed amounts."""
    magnitude = F.floor(F.log2(F.abs("value")) * _INITIAL_BINS_PER_DOUBLING)
    bins = values.groupBy(*keys, F.signum("value"), magnitude).agg(*_bin_aggregates())
    return bins.withColumns(
        {"n": F.sum("size").over(Window.partitionBy(*keys)), "start": F.lit(0)}
    )


def _split_bins(
    values: DataFrame, keys: Sequence[str], unresolved_bins: Sequence[tuple]
) -> DataFrame:
    """Split bins into equal-width sub-bins. A bin's minimum and maximum are always separated, so refinement terminates."""
    key_ddl = values.select(*keys).schema.toDDL()
    schema = f"{key_ddl}, n long, start long, span_lo double, span_hi double"
    bin_ranges = create_local_df(values.sparkSession, unresolved_bins, schema)
    return (
        values.join(F.broadcast(bin_ranges), list(keys))
        .filter("value BETWEEN span_lo AND span_hi")
        .groupBy(
            *keys,
            "n",
            "start",
            F.expr(
                f"floor((value - span_lo) / (span_hi - span_lo) * {_REFINEMENT_BINS})"
            ),
        )
        .agg(*_bin_aggregates())
    )


def _collect_candidate_bins(
    bins: DataFrame, keys: Sequence[str], levels: Sequence[Fraction]
) -> list[Row]:
    """Collect the two or three bins around each level of each series, with the count of values `below` each bin."""
    window = Window.partitionBy(*keys, "start").orderBy("lo")
    below, size = F.col("below"), F.col("size")
    return (
        bins.withColumn("below", F.col("start") + F.sum(size).over(window) - size)
        .filter(
            any_of(
                ((F.col("n") - 1) * float(level)).between(below - 1, below + size)
                for level in levels
            )
        )
        .select(*keys, "n", "below", "size", "lo", "hi")
        .collect()
    )
