"""Reports for the manual review of a new model version."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.functions.scaling import encode_label
from rekindle.operators.features import FEATURE_TYPES
from rekindle.scorecard.cuts import BANDS, Thresholds
from rekindle.scorecard.definition import Scorecard
from rekindle.scorecard.profiling import band_profile, compute_histogram, pivot_profile
from rekindle.session import checkpoint, run_concurrently
from rekindle.sources.files import write_csv
from rekindle.sources.location import Location
from rekindle.sources.workspace import Workspace


class BandProfiles(NamedTuple):
    long: DataFrame
    wide: DataFrame


def select_profile_columns(scored_df: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Select `band` and the 29 profiled variables: the features, the dimensions and the score."""
    return scored_df.select("band", *FEATURE_TYPES, *scorecard.weights, "score")


def _write_report(
    report_df: DataFrame, folder: Location, *sort_columns: Column | str
) -> DataFrame:
    """Write a single sorted CSV file and return its rows. Reports have under 100 rows for any population size."""
    sorted_df = checkpoint(report_df.repartition(1).sortWithinPartitions(*sort_columns))
    write_csv(sorted_df, folder, replace=True)
    return sorted_df


def write_histogram(
    scored_df: DataFrame, thresholds: Thresholds, reports_folder: Location
) -> DataFrame:
    return _write_report(
        compute_histogram(scored_df, thresholds),
        reports_folder / "score_histogram",
        "bin",
    )


def write_band_profiles(
    scored_df: DataFrame, scorecard: Scorecard, reports_folder: Location
) -> BandProfiles:
    """Write the band profile in long and wide format.

    `scored_df` should be stored or checkpointed, and must contain the features, dimensions, `score` and `band`.
    """
    members_df = select_profile_columns(scored_df, scorecard)
    profile_df = band_profile(members_df)
    band_order = encode_label(F.col("band"), BANDS)
    long_df, wide_df = run_concurrently(
        lambda: _write_report(
            profile_df, reports_folder / "band_profile", "variable", band_order
        ),
        lambda: _write_report(
            pivot_profile(profile_df, members_df.dtypes[1:]),
            reports_folder / "band_profile_wide",
            band_order,
        ),
    )
    return BandProfiles(long_df, wide_df)


def write_reports(
    scored_df: DataFrame,
    scorecard: Scorecard,
    thresholds: Thresholds,
    reports_folder: Location,
) -> BandProfiles:
    """Write the score histogram and both band profiles."""
    profiles, _ = run_concurrently(
        lambda: write_band_profiles(scored_df, scorecard, reports_folder),
        lambda: write_histogram(scored_df, thresholds, reports_folder),
    )
    return profiles


def run_reports(workspace: Workspace, version: str) -> BandProfiles:
    """Write a published version's reports from its stored scores, features and thresholds. Raise if any is missing."""
    model = workspace.models.load(version)
    training = workspace.training(version)
    scores_df = training.scores.read(model.trained_period)
    features_df = training.features.read(model.trained_period)
    scored_df = checkpoint(scores_df.join(features_df, ["id", "period"], "left"))
    return write_reports(scored_df, model.scorecard, model.band_cuts, training.reports)
