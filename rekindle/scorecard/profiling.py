"""Summary statistics for manually reviewing the bands produced by a training run."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rekindle.operators.quantiles import unpivot_series, column_quantiles
from rekindle.operators.rows import union_by_name
from rekindle.scorecard.cuts import BANDS, EDGE_TOLERANCE, Thresholds
from rekindle.session import checkpoint, create_local_df, run_concurrently

HISTOGRAM_BINS = 40
MODE_DECIMALS = 6

# The mode is not meaningful for these near-continuous variables, so use the median or mean instead.
REPRESENTED_BY_MEDIAN = ("months_inactive",)
REPRESENTED_BY_MEAN = ("avg_overdue", "arrears_ratio")


def all_bands(spark: SparkSession) -> DataFrame:
    """Return one row per `band`, so that reports can include empty bands."""
    return create_local_df(spark, [(band,) for band in BANDS], "band string")


def compute_histogram(
    scored_df: DataFrame, thresholds: Thresholds, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count scores in equal-width bins over their range, including empty bins, the thresholds and the member total."""
    lo, hi, member_count = scored_df.agg(
        F.min("score"), F.max("score"), F.count("*")
    ).first()
    if lo is None:
        raise ValueError("a histogram needs at least one score")
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    bin_number = F.least(
        F.floor((F.col("score") - lo + EDGE_TOLERANCE) / width) + 1, F.lit(bins)
    ).cast("int")
    counts_df = (
        scored_df.filter("score IS NOT NULL")
        .groupBy(bin_number.alias("bin"))
        .agg(F.count("*").alias("members"))
    )
    edges = [*(lo + i * width for i in range(bins)), hi]
    bins_df = create_local_df(
        scored_df.sparkSession,
        [
            (
                i + 1,
                edges[i],
                edges[i + 1],
                thresholds.low,
                thresholds.high,
                member_count,
            )
            for i in range(bins)
        ],
        "bin int, lower_edge double, upper_edge double, cut_low double, cut_high double, total long",
    )
    histogram_df = bins_df.join(counts_df, "bin", "left").fillna({"members": 0})
    return histogram_df.select(
        "bin", "lower_edge", "upper_edge", "members", "cut_low", "cut_high", "total"
    )


def _text_variables(members_df: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in members_df.dtypes
        if dtype == "string" and name != "band"
    ]


def _numeric_variables(members_df: DataFrame) -> dict[str, Column]:
    return {name: F.col(name) for name, dtype in members_df.dtypes if dtype != "string"}


def _numeric_series(members_df: DataFrame) -> DataFrame:
    return unpivot_series(members_df, _numeric_variables(members_df), keep=["band"])


def estimate_band_medians(
    members_df: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate per-band medians in one pass, each within `rank_error` * n ranks of the exact median."""
    estimate = F.percentile_approx("value", 0.5, round(1 / rank_error))
    return (
        _numeric_series(members_df)
        .filter("band IS NOT NULL")
        .groupBy("variable", "band")
        .agg(F.count("value").alias("n"), estimate.alias("median_estimate"))
    )


def _compute_band_medians(members_df: DataFrame) -> DataFrame:
    banded_df = members_df.filter("band IS NOT NULL")
    medians = column_quantiles(
        banded_df, _numeric_variables(members_df), [Fraction(1, 2)], by=["band"]
    )
    rows = [(*key, *median.values) for key, median in medians.items()]
    return create_local_df(
        members_df.sparkSession, rows, "variable string, band string, median double"
    )


def _compute_band_statistics(members_df: DataFrame) -> DataFrame:
    """Compute all statistics but the median, null band included. Pre-aggregate so no task holds a whole variable."""
    label_dfs = (
        members_df.select(
            "band", F.lit(name).alias("variable"), F.col(name).alias("label")
        )
        for name in _text_variables(members_df)
    )
    numeric_df = _numeric_series(members_df).withColumn(
        "label", F.lit(None).cast("string")
    )
    value_counts_df = (
        union_by_name([numeric_df, *label_dfs])
        .groupBy(
            "variable",
            "band",
            "label",
            F.round("value", MODE_DECIMALS).alias("rounded"),
        )
        .agg(
            F.count("*").alias("size"),
            F.sum("value").alias("amount"),
            F.count_if(F.col("value") != 0).alias("nonzero"),
        )
    )
    has_value = F.expr("rounded IS NOT NULL OR label IS NOT NULL")
    n = F.sum(F.when(has_value, F.col("size")).otherwise(0))
    mode = F.min(F.when(has_value, F.struct(-F.col("size"), "rounded", "label")))
    return value_counts_df.groupBy("variable", "band").agg(
        n.alias("n"),
        F.try_divide(F.sum("amount"), n).alias("mean"),
        (F.sum("nonzero") / F.sum("size")).alias("nonzero_share"),
        mode["rounded"].alias("mode"),
        mode["label"].alias("mode_text"),
        F.count("rounded").alias("distinct_values"),
        F.array_compact(F.array(F.min("rounded"), F.max("rounded"))).alias("extremes"),
    )


def band_profile(members_df: DataFrame) -> DataFrame:
    """Group by `band`, summarise every other column in its original units, and pick a `representative` value.

    The mode is used for binary variables and those whose mode differs between bands. When all bands share a mode,
    as with zero-inflated features, the mean is more informative. `members_df` is scanned several times.
    """
    stats_df, medians_df = run_concurrently(
        lambda: checkpoint(_compute_band_statistics(members_df)),
        lambda: _compute_band_medians(members_df),
    )
    variable = F.col("variable")
    variable_window = Window.partitionBy("variable")
    # With at most two distinct values per band, the per-band min and max cover every value.
    all_extremes = F.array_distinct(
        F.flatten(F.collect_list("extremes").over(variable_window))
    )
    is_binary = (F.max("distinct_values").over(variable_window) <= 2) & (
        F.size(all_extremes) <= 2
    )
    band_mode = F.when(F.col("band").isNotNull(), F.col("mode"))
    modes_differ = F.min(band_mode).over(variable_window) != F.max(band_mode).over(
        variable_window
    )
    representative = (
        F.when(variable.isin(*REPRESENTED_BY_MEDIAN), F.col("median"))
        .when(variable.isin(*REPRESENTED_BY_MEAN), F.col("mean"))
        .when(is_binary | modes_differ, F.col("mode"))
        .otherwise(F.col("mean"))
    )
    nonzero_share = F.when(
        ~variable.isin(_text_variables(members_df)), F.col("nonzero_share")
    )
    return (
        stats_df.join(medians_df, ["variable", "band"], "left")
        .withColumns({"representative": representative, "nonzero_share": nonzero_share})
        .filter("band IS NOT NULL")
        .select(
            "variable",
            "band",
            "n",
            "median",
            "mean",
            "nonzero_share",
            "mode",
            "mode_text",
            "representative",
        )
    )


def pivot_profile(
    profile_df: DataFrame, variables: Sequence[tuple[str, str]]
) -> DataFrame:
    """Pivot `band_profile` output to one row per band, with a column per (name, type) pair in `variables`."""

    def build_agg_sql(name: str, statistic: str) -> str:
        return f"max({statistic}) FILTER (WHERE variable = '{name}')"

    statistic_by_variable = {
        name: "mode_text" if dtype == "string" else "representative"
        for name, dtype in variables
    }
    agg_exprs = [
        f"{build_agg_sql(name, statistic)} AS {name}"
        for name, statistic in statistic_by_variable.items()
    ]
    wide_df = profile_df.groupBy("band").agg(
        *map(F.expr, [f"{build_agg_sql('score', 'n')} AS members", *agg_exprs])
    )
    return all_bands(profile_df.sparkSession).join(wide_df, "band", "left")
