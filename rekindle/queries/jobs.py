"""Queries that run the scheduled jobs end to end in a scratch workspace and return their persisted output."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rekindle.months import Month
from rekindle.operators.features import compute_features, plan_features
from rekindle.operators.population import get_inactive_members
from rekindle.operators.rows import union_with_source
from rekindle.plans.delivery import run_delivery
from rekindle.plans.extraction import run_extraction, run_feature_build
from rekindle.plans.master import merge_into_master
from rekindle.plans.reports import run_reports
from rekindle.plans.scoring import publish_scores, run_scoring
from rekindle.plans.training import run_retraining, run_training
from rekindle.queries.schedule import (
    AUGUST,
    CURRENT_VERSION,
    JULY,
    JUNE,
    NEXT_VERSION,
    RUN_DATES,
    SEPTEMBER,
    build_features_by_run_date,
    fit_both_versions,
    fit_version,
    create_scratch_workspace,
)
from rekindle.scorecard.definition import DEFAULT_SCORECARD
from rekindle.scorecard.model import Model
from rekindle.session import checkpoint, create_local_df, run_concurrently
from rekindle.sources.tables import Sources
from rekindle.sources.workspace import Workspace
from rekindle.streaming.scoring import StreamingScorer


def _create_workspace_with_models(spark: SparkSession, *models: Model) -> Workspace:
    workspace = create_scratch_workspace(spark)
    for model in models:
        workspace.models.publish(model)
    return workspace


def _prepare_scoring_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[Sources, Workspace]:
    """Return the sources and a workspace containing only the current model version."""
    sources = Sources(spark, data_dir)
    return sources, _create_workspace_with_models(
        spark, fit_version({JUNE: compute_features(sources, [JUNE])})
    )


def _count_by_expected_keys(df: DataFrame, expected_keys: DataFrame) -> DataFrame:
    """Return `row_count` and distinct `members` for each expected key, with 0 for keys that have no rows."""
    counts = df.groupBy(*expected_keys.columns).agg(
        F.count("*").alias("row_count"), F.count_distinct("id").alias("members")
    )
    return expected_keys.join(counts, expected_keys.columns, "left").fillna(0)


def raw_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the September extraction and return row and member counts for each of the eleven raw tables."""
    raw_tables = run_extraction(
        Sources(spark, data_dir), create_scratch_workspace(spark), SEPTEMBER
    )
    ids = union_with_source(
        {name: df.select("id") for name, df in raw_tables.items()}, "raw_table"
    )
    return _count_by_expected_keys(
        ids,
        create_local_df(spark, [(name,) for name in raw_tables], "raw_table string"),
    )


def feature_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the September feature table, with 23 features for every inactive member."""
    return run_feature_build(
        Sources(spark, data_dir), create_scratch_workspace(spark), SEPTEMBER
    )


def train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on June and return each member's dimensions, score, band and priority."""
    workspace = create_scratch_workspace(spark)
    run_training(Sources(spark, data_dir), workspace, JUNE, CURRENT_VERSION)
    return workspace.training(CURRENT_VERSION).scores.read()


def train_from_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train two versions from stored features only (June, and the latest period reweighted) and return their scores."""
    workspace = create_scratch_workspace(spark)
    workspace.features.load(plan_features(Sources(spark, data_dir), [JUNE, AUGUST]))
    reweighted = DEFAULT_SCORECARD.with_weights(
        dict(zip(DEFAULT_SCORECARD.weights, (0.30, 0.25, 0.20, 0.15, 0.10)))
    )
    run_concurrently(
        lambda: run_retraining(
            workspace, CURRENT_VERSION, Month.of(JUNE), reports=False
        ),
        lambda: run_retraining(workspace, "v3", scorecard=reweighted, reports=False),
    )
    scores_by_version = {
        version: workspace.training(version).scores.read()
        for version in workspace.models.versions()
    }
    return union_with_source(scores_by_version, "model_version")


def band_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and return its long-format report of statistics per variable and band."""
    workspace = create_scratch_workspace(spark)
    run_training(
        Sources(spark, data_dir), workspace, JUNE, CURRENT_VERSION, reports=False
    )
    return run_reports(workspace, CURRENT_VERSION).long


def model_version_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip two versions through the same model store and return their bounds and thresholds."""
    store = _create_workspace_with_models(
        spark,
        *fit_both_versions(
            build_features_by_run_date(spark, data_dir, JUNE, SEPTEMBER)
        ),
    ).models
    rows = []
    for model in map(store.load, store.versions()):
        parameters = {
            name: (bounds.lo, bounds.hi) for name, bounds in model.bounds.items()
        }
        parameters |= {
            "band_cuts": astuple(model.band_cuts),
            "priority_cuts": astuple(model.priority_cuts),
        }
        rows += [
            (model.version, name, str(model.trained_period), *pair)
            for name, pair in parameters.items()
        ]
    schema = "model_version string, parameter string, trained_period string, lo double, hi double"
    return create_local_df(spark, rows, schema)


def infer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score August and September, and return the September scores with new members flagged."""
    sources, workspace = _prepare_scoring_inputs(spark, data_dir)
    run_scoring(sources, workspace, AUGUST, CURRENT_VERSION)
    return run_scoring(sources, workspace, SEPTEMBER, CURRENT_VERSION)


def priority_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked September contact list: all High-band members, split into three priorities."""
    features = build_features_by_run_date(spark, data_dir, JUNE, SEPTEMBER)
    workspace = _create_workspace_with_models(spark, fit_version(features))
    model = workspace.models.load(CURRENT_VERSION)
    worklist = model.worklist(model.apply(features[SEPTEMBER]))
    return workspace.priorities.replace(Month.of(SEPTEMBER), worklist).drop("period")


def worklist_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return worklist changes (add, drop, move) across runs for August, 1 September and its mid-month replacement."""
    sources, workspace = _prepare_scoring_inputs(spark, data_dir)
    for run_date in (AUGUST, SEPTEMBER.replace(day=1), SEPTEMBER):
        run_scoring(sources, workspace, run_date, CURRENT_VERSION, track_changes=True)
    return workspace.list_changes.read()


def master_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master table after scoring July to September, then rescoring September with the retrained model."""
    features = build_features_by_run_date(spark, data_dir, *RUN_DATES)
    workspace = _create_workspace_with_models(spark, *fit_both_versions(features))
    runs = [
        (JULY, CURRENT_VERSION),
        (AUGUST, CURRENT_VERSION),
        (SEPTEMBER, CURRENT_VERSION),
        (SEPTEMBER, NEXT_VERSION),
    ]
    for run_date, version in runs:
        model = workspace.models.load(version)
        scores = model.apply(features[run_date]).select(
            *model.score_columns, "model_version"
        )
        merge_into_master(scores, workspace.master, Month.of(run_date))
    return workspace.master.read_all()


def master_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period's new members when July is backfilled after September and August is then rerun."""
    sources = Sources(spark, data_dir)
    master = create_scratch_workspace(spark).master
    populations = checkpoint(
        get_inactive_members(
            sources["member_status"], sources["lookups"], [JULY, AUGUST, SEPTEMBER]
        )
    )
    for run_date in (AUGUST, SEPTEMBER, JULY, AUGUST):
        population = populations.filter(F.col("run_date") == run_date).select(
            "period", "id"
        )
        merge_into_master(population, master, Month.of(run_date))
    return master.read_all()


def delivery_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export September's new members and priority list to CSV and return the rows read back from the files."""
    features = build_features_by_run_date(spark, data_dir, JUNE, AUGUST, SEPTEMBER)
    workspace = _create_workspace_with_models(spark, fit_version(features))
    model = workspace.models.load(CURRENT_VERSION)
    for run_date in (AUGUST, SEPTEMBER):
        publish_scores(features[run_date], model, workspace, Month.of(run_date))
    exports = run_delivery(
        workspace, Month.of(SEPTEMBER), (workspace.folder / "delivery").path
    )
    return union_with_source(exports, "delivery").select(
        "delivery", "id", "score", "band", "model_version", "priority_score", "priority"
    )


def monthly_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure before September's master merge, resume the run, and return counts for every output."""
    sources, workspace = _prepare_scoring_inputs(spark, data_dir)

    def interrupt_after_scores(stage: str) -> None:
        if stage == "scores":
            raise InterruptedError

    run_scoring(sources, workspace, AUGUST, CURRENT_VERSION)
    with suppress(InterruptedError):
        run_scoring(
            sources,
            workspace,
            SEPTEMBER,
            CURRENT_VERSION,
            on_stage=interrupt_after_scores,
        )
    run_scoring(sources, workspace, SEPTEMBER, CURRENT_VERSION, resume=True)

    outputs = workspace.monthly_outputs
    ids = union_with_source(
        {
            name: table.read_all().select("period", "id")
            for name, table in outputs.items()
        },
        "output",
    )
    expected_keys = [
        (str(Month.of(run_date)), name)
        for run_date in (AUGUST, SEPTEMBER)
        for name in outputs
    ]
    return _count_by_expected_keys(
        ids, create_local_df(spark, expected_keys, "period string, output string")
    )


def stream_frozen_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score August and September with a streaming query that processes each month's features once they are written."""
    features = build_features_by_run_date(spark, data_dir, JUNE, AUGUST, SEPTEMBER)
    workspace = _create_workspace_with_models(spark, fit_version(features))
    for run_date in (AUGUST, SEPTEMBER):
        workspace.features.replace(Month.of(run_date), features[run_date])
        scorer = StreamingScorer(
            workspace, CURRENT_VERSION, workspace.folder / "live_scores"
        )
        scorer.catch_up()
    return scorer.read()
