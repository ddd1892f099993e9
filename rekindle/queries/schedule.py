"""Run dates, model versions and shared setup helpers for the built-in queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rekindle.months import Month
from rekindle.operators.features import compute_features
from rekindle.operators.population import with_returned_flag
from rekindle.scorecard.bounds import fit_bounds
from rekindle.scorecard.cuts import (
    Thresholds,
    compute_band_thresholds,
    assign_band,
    compute_score_stats,
)
from rekindle.scorecard.definition import DEFAULT_SCORECARD
from rekindle.scorecard.model import Model, fit_model, with_scores
from rekindle.session import checkpoint, create_scratch_folder, run_concurrently
from rekindle.sources.location import Location
from rekindle.sources.tables import Sources
from rekindle.sources.workspace import Workspace

JUNE, JULY, AUGUST, SEPTEMBER = RUN_DATES = tuple(
    date(2026, month, 15) for month in (6, 7, 8, 9)
)

# The current and retrained model versions, and the run date each was trained on.
CURRENT_VERSION, NEXT_VERSION = "v1", "v2"
TRAINING_DATES = {CURRENT_VERSION: JUNE, NEXT_VERSION: SEPTEMBER}

# A member counts as reactivated if they are active within this many months of the training run.
OUTCOME_MONTHS = 3


def create_scratch_location(spark: SparkSession) -> Location:
    return Location(spark, create_scratch_folder(spark))


def create_scratch_workspace(spark: SparkSession) -> Workspace:
    return Workspace(spark, create_scratch_folder(spark))


def build_features_by_run_date(
    spark: SparkSession, data_dir: str, *run_dates: date
) -> dict[date, DataFrame]:
    """Build the feature table for each run date in a single pass over the sources."""
    features = compute_features(Sources(spark, data_dir), run_dates)
    return {
        run_date: features.filter(F.col("period") == str(Month.of(run_date)))
        for run_date in run_dates
    }


def fit_version(
    features: dict[date, DataFrame], version: str = CURRENT_VERSION
) -> Model:
    return fit_model(
        features[TRAINING_DATES[version]], version, Month.of(TRAINING_DATES[version])
    )


def fit_both_versions(features: dict[date, DataFrame]) -> list[Model]:
    return run_concurrently(
        lambda: fit_version(features, CURRENT_VERSION),
        lambda: fit_version(features, NEXT_VERSION),
    )


def compute_training_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return June's features with dimension and total scores, using bounds fitted on the same data."""
    features = build_features_by_run_date(spark, data_dir, JUNE)[JUNE]
    return with_scores(
        features, DEFAULT_SCORECARD, fit_bounds(features, DEFAULT_SCORECARD.features)
    )


def compute_training_bands(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Thresholds]:
    """Return the checkpointed training scores with a `band` column, and the thresholds fitted on them."""
    scored_df = checkpoint(compute_training_scores(spark, data_dir))
    thresholds = compute_band_thresholds(compute_score_stats(scored_df))
    return (
        scored_df.withColumn("band", assign_band(F.col("score"), thresholds)),
        thresholds,
    )


def with_outcomes(training_members: DataFrame, data_dir: str) -> DataFrame:
    """Add a `returned` flag indicating whether each of June's members reactivated within the outcome window."""
    sources = Sources(training_members.sparkSession, data_dir)
    start_month = Month.of(JUNE) + 1
    end_month = start_month + (OUTCOME_MONTHS - 1)
    statuses = sources.snapshots("member_status", start_month.through(end_month))
    return with_returned_flag(
        training_members, statuses, sources["lookups"], start_month, end_month
    )
