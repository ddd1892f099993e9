"""Queries for each scorecard step: bounds, scaled features, scores, thresholds and training reports."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rekindle.functions.calendar import is_valid_period, loaded_in, date_to_period
from rekindle.functions.numbers import finite_or_null
from rekindle.months import Month
from rekindle.operators.billing import sum_by_period
from rekindle.operators.rows import drop_null_ids
from rekindle.plans.reports import (
    select_profile_columns,
    write_band_profiles,
    write_histogram,
)
from rekindle.queries.schedule import (
    CURRENT_VERSION,
    JUNE,
    SEPTEMBER,
    build_features_by_run_date,
    create_scratch_location,
    create_scratch_workspace,
    compute_training_bands,
    compute_training_scores,
)
from rekindle.scorecard.bounds import (
    estimate_bounds,
    fit_bounds,
    scale,
    scale_feature,
    winsorize_by_month,
)
from rekindle.scorecard.cuts import (
    HIGH,
    PRIORITIES,
    compute_band_thresholds,
    compute_priority_thresholds,
    assign_priority,
    compute_score_stats,
    summarize_bands,
)
from rekindle.scorecard.definition import DEFAULT_SCORECARD, Feature, Scaling
from rekindle.scorecard.model import with_scores
from rekindle.scorecard.profiling import estimate_band_medians
from rekindle.session import checkpoint, create_local_df
from rekindle.sources.model_store import load_bounds, save_bounds
from rekindle.sources.tables import Sources

_FEATURES = DEFAULT_SCORECARD.features


def fit_scaler_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit exact bounds for the seventeen scaled features on June's population."""
    bounds = fit_bounds(
        build_features_by_run_date(spark, data_dir, JUNE)[JUNE], _FEATURES
    )
    rows = [
        (f.name, f.scaling.value, *astuple(bounds[f.name]))
        for f in _FEATURES
        if f.name in bounds
    ]
    return create_local_df(
        spark, rows, "feature string, kind string, n long, lo double, hi double"
    )


def approx_scaler_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bounds for the numeric features in a single pass, with at most 0.1% rank error."""
    return estimate_bounds(
        build_features_by_run_date(spark, data_dir, JUNE)[JUNE],
        DEFAULT_SCORECARD.clipped_features,
    )


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale September's 21 scored features to [0, 1] using bounds fitted on June."""
    features = build_features_by_run_date(spark, data_dir, JUNE, SEPTEMBER)
    scaled = scale(
        features[SEPTEMBER], _FEATURES, fit_bounds(features[JUNE], _FEATURES)
    )
    return scaled.select("id", *(feature.name for feature in _FEATURES))


def engagement_scores(
    spark: SparkSession, data_dir: str, weights: dict[str, float] | None = None
) -> DataFrame:
    """Compute September's five dimensions and overall score using June's bounds. Custom `weights` must sum to 1."""
    scorecard = (
        DEFAULT_SCORECARD.with_weights(weights) if weights else DEFAULT_SCORECARD
    )
    features = build_features_by_run_date(spark, data_dir, JUNE, SEPTEMBER)
    scored = with_scores(
        features[SEPTEMBER], scorecard, fit_bounds(features[JUNE], _FEATURES)
    )
    return scored.select("id", *scorecard.weights, "score")


def fit_band_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the thresholds between Low, Medium and High, and count the training members in each band."""
    scores = checkpoint(compute_training_scores(spark, data_dir).select("score"))
    score_stats = compute_score_stats(scores)
    thresholds = compute_band_thresholds(score_stats)
    return create_local_df(
        spark,
        [
            (band, summary.members, *score_stats, *astuple(thresholds))
            for band, summary in summarize_bands(scores, thresholds).items()
        ],
        "band string, members long, mean_score double, sd_score double, cut_low double, cut_high double",
    )


def fit_priority_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the terciles that split the training High band into contact priorities, and count the members in each."""
    high_band = compute_training_bands(spark, data_dir)[0].filter(F.col("band") == HIGH)
    thresholds = compute_priority_thresholds(high_band)
    member_counts = dict(
        high_band.groupBy(assign_priority(F.col("priority_score"), thresholds))
        .count()
        .collect()
    )
    rows = [
        (priority, member_counts.get(priority, 0), *astuple(thresholds))
        for priority in PRIORITIES
    ]
    return create_local_df(
        spark, rows, "priority int, members long, t1 double, t2 double"
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 40-bin histogram of training scores, as written to the version's reports."""
    scored, thresholds = compute_training_bands(spark, data_dir)
    return write_histogram(
        scored,
        thresholds,
        create_scratch_workspace(spark).training(CURRENT_VERSION).reports,
    )


def band_profile_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the wide profile report: one row per training band with each variable's representative value."""
    scored, _ = compute_training_bands(spark, data_dir)
    return write_band_profiles(
        scored,
        DEFAULT_SCORECARD,
        create_scratch_workspace(spark).training(CURRENT_VERSION).reports,
    ).wide


def approx_band_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median of every numeric variable per training band in a single pass."""
    scored, _ = compute_training_bands(spark, data_dir)
    return estimate_band_medians(select_profile_columns(scored, DEFAULT_SCORECARD))


def _read_finances(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return Sources(spark, data_dir)["demographics"].withColumns(
        {name: finite_or_null(F.col(name)) for name in columns}
    )


def winsorize_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip all members' income and balance to the 5th and 95th percentiles within each snapshot."""
    amount_columns = ["income", "balance"]
    finances = _read_finances(spark, data_dir, *amount_columns).select(
        "row_no", date_to_period("load_date").alias("snapshot"), *amount_columns
    )
    return winsorize_by_month(finances, amount_columns, "snapshot")


def frozen_demographic_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale all members' financial features in every snapshot using stored bounds fitted on May only."""
    output_names = {
        Feature("instalments_paid", Scaling.LINEAR): "instalments_scaled",
        Feature("income", Scaling.LOG): "income_scaled",
        Feature("balance", Scaling.LOG): "balance_scaled",
    }
    finances = _read_finances(
        spark, data_dir, *(feature.name for feature in output_names)
    )
    bounds_path = create_scratch_location(spark) / "bounds.json"
    save_bounds(
        fit_bounds(finances.filter(loaded_in(Month.of(JUNE) - 1)), list(output_names)),
        bounds_path,
    )
    bounds = load_bounds(bounds_path)
    scaled_columns = (
        scale_feature(feature, bounds).alias(name)
        for feature, name in output_names.items()
    )
    return finances.select("row_no", *scaled_columns)


def zero_inflated_arrears_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply inverted scaling to each member's monthly arrears: 1 for no arrears, otherwise from 0.9 down to 0."""
    invoices = drop_null_ids(Sources(spark, data_dir)["invoices"]).filter(
        is_valid_period(F.col("period"))
    )
    arrears = checkpoint(
        sum_by_period(invoices).select("id", "period", F.col("overdue").cast("double"))
    )
    overdue_feature = Feature("overdue", Scaling.ZERO_INFLATED, inverted=True)
    return arrears.withColumn(
        "scaled", scale_feature(overdue_feature, fit_bounds(arrears, [overdue_feature]))
    )
