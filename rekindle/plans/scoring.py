"""Monthly scoring pipeline: score inactive members with a frozen model version and publish the priority list."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from rekindle.months import Month
from rekindle.operators.features import plan_features
from rekindle.plans.changes import publish_changes
from rekindle.plans.delivery import run_delivery
from rekindle.plans.extraction import build_feature_origin, run_feature_build
from rekindle.plans.master import flag_new_members, filter_new_members
from rekindle.rules import DEFAULT_RULES, Rules
from rekindle.scorecard.model import Model
from rekindle.session import run_concurrently
from rekindle.sources.tables import Sources
from rekindle.sources.workspace import Workspace

log = logging.getLogger(__name__)

ProgressCallback = Callable[[str], None]


def _log_stage(stage: str) -> None:
    log.info("finished stage: %s", stage)


def run_scoring(
    sources: Sources,
    workspace: Workspace,
    run_date: date,
    version: str,
    *,
    delivery_folder: str | None = None,
    rules: Rules = DEFAULT_RULES,
    resume: bool = False,
    track_changes: bool = False,
    on_stage: ProgressCallback = _log_stage,
) -> DataFrame:
    """Extract, score and publish one month without refitting the model, and return the stored scores.

    The run is idempotent: each write overwrites only its own period, so a rerun or a restart after a failure gives
    the same result as an uninterrupted run. With `resume`, stored features are reused if they were built for the
    same run date and rules. With `track_changes`, the run also stores the diff between its priority list and the
    last tracked one. `on_stage` is called with 'features', 'scores', 'outputs', 'changes' and 'delivery' as each
    stage completes.
    """
    model = workspace.models.load(version)
    period = Month.of(run_date)
    if resume and workspace.features.has(period, build_feature_origin(run_date, rules)):
        log.info("resuming from the stored features of %s", period)
        features = workspace.scoring_input(model.scorecard, period)
    else:
        features = run_feature_build(sources, workspace, run_date, rules)
    on_stage("features")
    scores = publish_scores(features, model, workspace, period, on_stage)
    if track_changes:
        publish_changes(workspace, run_date)
        on_stage("changes")
    if delivery_folder:
        run_delivery(workspace, period, delivery_folder)
        on_stage("delivery")
    return scores


def run_backfill(
    sources: Sources,
    workspace: Workspace,
    run_dates: Sequence[date],
    version: str,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Backfill several months in one pass over the sources, since their lookback windows overlap almost entirely.

    The outputs match monthly runs in date order, except that raw tables are not stored and delivery is skipped.
    """
    model = workspace.models.load(version)
    workspace.features.load(plan_features(sources, run_dates, rules))
    for period in sorted(map(Month.of, run_dates)):
        publish_scores(
            workspace.scoring_input(model.scorecard, period), model, workspace, period
        )
        log.info("backfilled %s", period)


def publish_scores(
    features: DataFrame,
    model: Model,
    workspace: Workspace,
    period: Month,
    on_stage: ProgressCallback = _log_stage,
) -> DataFrame:
    """Write one period's scores, then its new members, master table rows and priority list.

    `features` is read twice, so it should already be materialised.
    """
    scored = model.apply(features)
    versioned_scores = scored.select(*model.score_columns, "model_version")
    scores, worklist = run_concurrently(
        lambda: workspace.scores.replace(
            period, flag_new_members(versioned_scores, workspace.master, period)
        ),
        lambda: model.worklist(scored),
    )
    on_stage("scores")
    run_concurrently(
        lambda: workspace.new_members.replace(period, filter_new_members(scores)),
        lambda: workspace.master.replace(period, filter_new_members(scores)),
        lambda: workspace.priorities.replace(period, worklist),
    )
    on_stage("outputs")
    return scores
