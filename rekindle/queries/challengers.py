"""Challenger models: learned alternatives to the scorecard's manually set thresholds and weights."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from rekindle.learning.natural_cuts import refine_cuts
from rekindle.learning.propensity import cross_fit_propensity
from rekindle.learning.segments import segment_members
from rekindle.learning.weights import fit_dimension_weights
from rekindle.queries.fitting import engagement_scores
from rekindle.queries.schedule import (
    JUNE,
    build_features_by_run_date,
    create_scratch_location,
    compute_training_scores,
    with_outcomes,
)
from rekindle.scorecard.cuts import (
    compute_band_thresholds,
    compute_score_stats,
    summarize_bands,
)
from rekindle.scorecard.definition import DEFAULT_SCORECARD
from rekindle.session import checkpoint, create_local_df

_DIMENSIONS = list(DEFAULT_SCORECARD.weights)


def natural_band_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the training bands after refining their thresholds to the midpoints between band means."""
    scores = checkpoint(compute_training_scores(spark, data_dir).select("score"))
    thresholds = refine_cuts(
        scores, compute_band_thresholds(compute_score_stats(scores))
    )
    rows = [
        (band, *summary, *astuple(thresholds))
        for band, summary in summarize_bands(scores, thresholds).items()
    ]
    return create_local_df(
        spark,
        rows,
        "band string, members long, mean_score double, cut_low double, cut_high double",
    )


def reactivation_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the out-of-fold reactivation probability for each June member."""
    outcomes = with_outcomes(
        build_features_by_run_date(spark, data_dir, JUNE)[JUNE], data_dir
    )
    return cross_fit_propensity(
        outcomes, create_scratch_location(spark) / "propensity_models"
    )


def learned_dimension_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weights that measure how strongly each dimension of June's score predicts reactivation."""
    return fit_dimension_weights(
        with_outcomes(compute_training_scores(spark, data_dir), data_dir), _DIMENSIONS
    )


def behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster September's scored members into five behavioural segments."""
    return segment_members(
        engagement_scores(spark, data_dir),
        _DIMENSIONS,
        create_scratch_location(spark) / "segment_centres",
    )
