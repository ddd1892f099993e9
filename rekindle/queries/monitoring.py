"""Model monitoring queries: score stability, score attribution and reactivation backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rekindle.analysis.explanation import (
    compute_feature_contributions,
    compute_pairwise_correlations,
    simulate_band_migration,
    attribute_score_changes,
    build_weight_scenarios,
)
from rekindle.analysis.monitoring import (
    compute_band_transitions,
    compare_versions,
    compute_feature_concordance,
    compute_cumulative_gains,
    find_late_first_scores,
    measure_drift,
    compute_lift_by_tier,
    with_previous_month,
)
from rekindle.operators.rows import union_by_name
from rekindle.queries.schedule import (
    AUGUST,
    JUNE,
    RUN_DATES,
    SEPTEMBER,
    build_features_by_run_date,
    fit_both_versions,
    fit_version,
    create_scratch_workspace,
    compute_training_scores,
    with_outcomes,
)
from rekindle.scorecard.bounds import fit_bounds, scale
from rekindle.scorecard.definition import DEFAULT_SCORECARD

_FEATURES = DEFAULT_SCORECARD.features


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score June to September with one model version and add each member's score from the previous month."""
    features = build_features_by_run_date(spark, data_dir, *RUN_DATES)
    model = fit_version(features)
    scores = model.apply(union_by_name(features.values())).select(
        *model.score_columns, "model_version"
    )
    return with_previous_month(
        create_scratch_workspace(spark)
        .scores.load(scores)
        .select("period", "id", "score", "band")
    )


def missed_first_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first score of each member who could not be scored in the month they entered the population."""
    features = build_features_by_run_date(spark, data_dir, *RUN_DATES)
    return find_late_first_scores(
        fit_version(features).apply(union_by_name(features.values()))
    )


def score_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each member's score change from August to September into points per dimension."""
    features = build_features_by_run_date(spark, data_dir, JUNE, AUGUST, SEPTEMBER)
    model = fit_version(features)
    return attribute_score_changes(
        model.apply(features[AUGUST]),
        model.apply(features[SEPTEMBER]),
        model.scorecard.weights,
    )


def band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute band transitions from August to September, including population entries and exits."""
    features = build_features_by_run_date(spark, data_dir, JUNE, AUGUST, SEPTEMBER)
    model = fit_version(features)
    return compute_band_transitions(
        model.apply(features[AUGUST]), model.apply(features[SEPTEMBER])
    )


def version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate September's members by tier under the current and retrained model versions."""
    features = build_features_by_run_date(spark, data_dir, JUNE, SEPTEMBER)
    return compare_versions(features[SEPTEMBER], fit_both_versions(features))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure September's feature drift against the June baseline on which the bounds were fitted."""
    features = build_features_by_run_date(spark, data_dir, JUNE, SEPTEMBER)
    clipped_features = DEFAULT_SCORECARD.clipped_features
    return measure_drift(
        features[JUNE],
        features[SEPTEMBER],
        clipped_features,
        fit_bounds(features[JUNE], clipped_features),
    )


def score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the points that each feature contributes to each member's September score."""
    features = build_features_by_run_date(spark, data_dir, JUNE, SEPTEMBER)
    scaled_df = scale(
        features[SEPTEMBER], _FEATURES, fit_bounds(features[JUNE], _FEATURES)
    )
    return compute_feature_contributions(scaled_df, DEFAULT_SCORECARD)


def weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate how September's bands would change with equal weights, or with one dimension left out."""
    features = build_features_by_run_date(spark, data_dir, JUNE, SEPTEMBER)
    model = fit_version(features)
    return simulate_band_migration(
        model.apply(features[SEPTEMBER]),
        build_weight_scenarios(model.scorecard.weights),
        model.band_cuts,
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the scaled training features to detect redundant features."""
    features = build_features_by_run_date(spark, data_dir, JUNE)[JUNE]
    return compute_pairwise_correlations(
        scale(features, _FEATURES, fit_bounds(features, _FEATURES)),
        [f.name for f in _FEATURES],
    )


def feature_direction_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scaled training feature's concordance, to check that it ranks reactivated members above the rest."""
    features = build_features_by_run_date(spark, data_dir, JUNE)[JUNE]
    feature_names = [feature.name for feature in _FEATURES]
    scaled_df = scale(features, _FEATURES, fit_bounds(features, _FEATURES))
    return compute_feature_concordance(
        with_outcomes(scaled_df, data_dir), feature_names
    )


def band_reactivation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-month reactivation rate and lift per tier for June's members."""
    features = build_features_by_run_date(spark, data_dir, JUNE)
    return compute_lift_by_tier(
        with_outcomes(fit_version(features).apply(features[JUNE]), data_dir)
    )


def contact_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of June's reactivated members captured by score decile, highest scores first."""
    return compute_cumulative_gains(
        with_outcomes(compute_training_scores(spark, data_dir), data_dir)
    )
