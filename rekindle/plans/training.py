"""Train and publish a model version."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rekindle.errors import MissingInputError
from rekindle.months import Month
from rekindle.plans.extraction import run_feature_build
from rekindle.plans.reports import write_reports
from rekindle.rules import DEFAULT_RULES, Rules
from rekindle.scorecard.bounds import fit_bounds
from rekindle.scorecard.cuts import (
    HIGH,
    compute_band_thresholds,
    assign_band,
    compute_priority_thresholds,
    compute_score_stats,
)
from rekindle.scorecard.definition import DEFAULT_SCORECARD, Scorecard
from rekindle.scorecard.model import Model, with_scores
from rekindle.session import create_scratch_folder, run_concurrently
from rekindle.sources.files import write_parquet
from rekindle.sources.location import Location
from rekindle.sources.tables import Sources
from rekindle.sources.workspace import Workspace

log = logging.getLogger(__name__)


def run_training(
    sources: Sources,
    workspace: Workspace,
    run_date: date,
    version: str,
    *,
    scorecard: Scorecard = DEFAULT_SCORECARD,
    rules: Rules = DEFAULT_RULES,
    reports: bool = True,
) -> Model:
    """Fit a new model version on the members inactive at `run_date`, and publish it.

    Raw tables, features, scores, the priority list and reports are written under `workspace.training(version)`.
    The version is published last, so a failed run leaves no model available for scoring and is safe to retry.
    An existing version is rejected. If `reports` is false, `run_reports` can write them later.
    """
    workspace.models.require_unused(version)
    features = run_feature_build(sources, workspace.training(version), run_date, rules)
    return _fit_and_publish(
        features, workspace, version, Month.of(run_date), scorecard, reports
    )


def run_retraining(
    workspace: Workspace,
    version: str,
    period: Month | None = None,
    *,
    scorecard: Scorecard = DEFAULT_SCORECARD,
    features_of: str | None = None,
    reports: bool = True,
) -> Model:
    """Train like `run_training`, but from stored features instead of the sources, e.g. to try different weights.

    Uses the monthly features for `period`, which defaults to the latest completed period. If `features_of` names an
    earlier version, its training features are used instead. The new version gets a copy; the originals are unchanged.
    """
    workspace.models.require_unused(version)
    feature_table = (
        workspace.training(features_of) if features_of else workspace
    ).features
    period = period or max(feature_table.months(), default=None)
    if period is None:
        raise MissingInputError(
            f"{feature_table.folder} has no finished month to train on"
        )
    features = workspace.training(version).features.replace(
        period, feature_table.read(period)
    )
    return _fit_and_publish(features, workspace, version, period, scorecard, reports)


def _fit_and_publish(
    features: DataFrame,
    workspace: Workspace,
    version: str,
    period: Month,
    scorecard: Scorecard,
    reports: bool,
) -> Model:
    spark = features.sparkSession
    training = workspace.training(version)
    scratch = Location(spark, create_scratch_folder(spark))
    bounds = fit_bounds(features, scorecard.features)
    # Score once and write to Parquet for column pruning: each later pass reads only a few columns.
    unbanded = write_parquet(
        with_scores(features, scorecard, bounds), scratch / "scored"
    )
    band_thresholds = compute_band_thresholds(compute_score_stats(unbanded))
    banded = unbanded.withColumn("band", assign_band(F.col("score"), band_thresholds))

    def fit_and_write_priorities() -> Model:
        priority_thresholds = compute_priority_thresholds(
            banded.filter(F.col("band") == HIGH)
        )
        model = Model(
            version, period, scorecard, bounds, band_thresholds, priority_thresholds
        )
        scored = model.classify(unbanded)
        run_concurrently(
            lambda: training.scores.replace(
                period,
                scored.select(*model.score_columns, "priority_score", "priority"),
            ),
            lambda: training.priorities.replace(period, model.worklist(scored)),
        )
        return model

    def write_reports_if_enabled() -> None:
        if reports:
            write_reports(banded, scorecard, band_thresholds, training.reports)

    # Reports are the slowest step and depend only on the bands, so write them concurrently with the priorities.
    model, _ = run_concurrently(fit_and_write_priorities, write_reports_if_enabled)
    workspace.models.publish(model)
    log.info(
        "published %s with band cuts at %s and %s",
        version,
        model.band_cuts.low,
        model.band_cuts.high,
    )
    return model
