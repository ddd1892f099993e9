"""End-to-end job tests on the smallest dataset."""

import csv
import time
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rekindle import (
    DEFAULT_RULES,
    Month,
    Sources,
    Workspace,
    compute_features,
    run_backfill,
    run_delivery,
    run_extraction,
    run_feature_build,
    run_reports,
    run_retraining,
    run_scoring,
    run_training,
)
from rekindle.cli import main
from rekindle.errors import (
    EmptyPopulationError,
    IncompleteSnapshotError,
    MissingInputError,
    VersionExistsError,
)
from rekindle.functions.calendar import date_to_period
from rekindle.operators.extraction import RAW_TABLES
from rekindle.operators.features import build_features
from rekindle.plans import training
from rekindle.plans.changes import publish_changes
from rekindle.plans.scoring import publish_scores
from rekindle.queries.features import billing_reconcile
from rekindle.session import run_concurrently
from rekindle.sources import inspection
from rekindle.sources.monthly_table import MonthlyTable
from rekindle.sources.schemas import SNAPSHOT_TABLES, SOURCE_SCHEMAS
from rekindle.streaming.scoring import StreamingScorer
from tests.builders import listed

JUNE = date(2026, 6, 15)
AUGUST = date(2026, 8, 15)
SEPTEMBER = date(2026, 9, 15)


def read_monthly_outputs(workspace: Workspace) -> dict[str, list]:
    return {
        name: listed(table.read_all())
        for name, table in workspace.monthly_outputs.items()
    }


def read_csv_rows(folder: Path) -> list[dict]:
    texts = (file.read_text("utf-8") for file in sorted(folder.glob("*.csv")))
    return [row for text in texts for row in csv.DictReader(text.splitlines())]


@pytest.fixture(scope="module")
def source_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def sources(spark, source_dir):
    return Sources(spark, source_dir)


@pytest.fixture(scope="module")
def deployed(spark, source_dir, tmp_path_factory):
    """Return a workspace populated through the CLI by training on June and scoring August and September."""
    folder = tmp_path_factory.mktemp("deployed")
    config = folder / "settings.toml"
    config.write_text(
        f"sources = '{source_dir}'\nworkspace = '{folder}'\nversion = 'v1'\n"
    )
    assert main(["train", "--config", str(config), "--run-date", str(JUNE)]) == 0
    workspace = Workspace(spark, str(folder))
    assert all(table.months() == [] for table in workspace.monthly_outputs.values())
    assert main(["score", "--config", str(config), "--run-date", str(AUGUST)]) == 0
    assert (
        main(
            [
                "score",
                "--config",
                str(config),
                "--run-date",
                str(SEPTEMBER),
                "--delivery",
                f"{folder}/shared",
            ]
        )
        == 0
    )
    return workspace


@pytest.fixture
def fresh(spark, deployed, tmp_path):
    """Return a new workspace containing only the trained v1 model."""
    workspace = Workspace(spark, str(tmp_path))
    workspace.models.publish(deployed.models.load("v1"))
    return workspace


def test_training_writes_artifacts_under_model_version(deployed):
    training_run = deployed.training("v1")
    assert len((training_run.folder / "raw").children()) == 11
    reports = Path(training_run.reports.path)
    assert [row["band"] for row in read_csv_rows(reports / "band_profile_wide")] == [
        "Low",
        "Medium",
        "High",
    ]
    assert (
        len(read_csv_rows(reports / "band_profile")),
        len(read_csv_rows(reports / "score_histogram")),
    ) == (87, 40)
    assert (
        training_run.priorities.read().count()
        == training_run.scores.read().filter("band = 'High'").count()
    )


def test_saved_model_reproduces_training_scores_regardless_of_batching(deployed):
    training_run = deployed.training("v1")
    model = deployed.models.load("v1")
    scores = training_run.scores.read()
    features = training_run.scoring_input(model.scorecard)
    batches = [features.filter("id < '5'"), features.filter("id >= '5'").repartition(3)]
    rescored = [
        row for batch in batches for row in listed(model.apply(batch), *scores.columns)
    ]
    assert sorted(rescored, key=repr) == listed(scores)


def test_training_rejects_existing_version(sources, deployed):
    with pytest.raises(VersionExistsError):
        run_training(sources, deployed, SEPTEMBER, "v1")
    assert deployed.training("v1").features.months() == [Month.of(JUNE)]


def test_failed_training_publishes_no_model_and_can_be_retried(
    spark, sources, deployed, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("made-up failure")

    workspace = Workspace(spark, str(tmp_path))
    monkeypatch.setattr(training, "write_reports", fail)
    with pytest.raises(OSError, match="made-up"):
        run_training(sources, workspace, JUNE, "v1")
    with pytest.raises(MissingInputError):
        run_scoring(sources, workspace, AUGUST, "v1")
    assert run_training(
        sources, workspace, JUNE, "v1", reports=False
    ) == deployed.models.load("v1")


def test_reports_require_training_artifacts(fresh):
    with pytest.raises(MissingInputError, match="scores"):
        run_reports(fresh, "v1")


def test_master_keeps_earliest_record_per_member(deployed):
    first_periods = {}
    for period, member_id in listed(deployed.scores.read_all(), "period", "id"):
        first_periods.setdefault(member_id, period)
    assert listed(deployed.master.read_all(), "id", "period") == sorted(
        first_periods.items(), key=repr
    )
    assert listed(deployed.master.read_all()) == listed(deployed.new_members.read_all())


def test_scoring_is_idempotent(sources, deployed):
    before = read_monthly_outputs(deployed)
    run_scoring(sources, deployed, AUGUST, "v1")
    assert read_monthly_outputs(deployed) == before


@pytest.mark.parametrize("resume", [False, True])
def test_restarted_run_matches_uninterrupted_run(sources, deployed, fresh, resume):
    def interrupt(stage: str) -> None:
        if stage == "scores":
            raise InterruptedError

    august = Month.of(AUGUST)
    features = fresh.features.replace(august, deployed.features.read(august))
    publish_scores(features, fresh.models.load("v1"), fresh, august)
    with pytest.raises(InterruptedError):
        run_scoring(sources, fresh, SEPTEMBER, "v1", on_stage=interrupt)
    assert listed(fresh.master.read_all()) == listed(deployed.master.read(august))
    run_scoring(
        Sources(sources.spark) if resume else sources,
        fresh,
        SEPTEMBER,
        "v1",
        resume=resume,
    )
    assert read_monthly_outputs(fresh) == read_monthly_outputs(deployed)


def test_extraction_with_duplicates_yields_same_features(sources, deployed, fresh):
    raw_tables = run_extraction(sources, fresh, SEPTEMBER)
    assert listed(build_features(raw_tables.get)) == listed(deployed.features.read())


def test_backfill_matches_chronological_monthly_runs(source_dir, deployed, fresh):
    cli_args = [
        "--sources",
        source_dir,
        "--workspace",
        fresh.folder.path,
        "--version",
        "v1",
    ]
    assert (
        main(["backfill", *cli_args, str(SEPTEMBER), str(SEPTEMBER.replace(day=2))])
        == 1
    )
    assert main(["backfill", *cli_args, str(SEPTEMBER), str(AUGUST)]) == 0
    assert read_monthly_outputs(fresh) == read_monthly_outputs(deployed)


def test_streaming_starts_on_empty_table_and_matches_batch_scores(deployed, fresh):
    scorer = StreamingScorer(fresh, "v1", fresh.folder / "live", files_per_batch=1)
    scorer.catch_up()
    for period in deployed.features.months():
        fresh.features.replace(period, deployed.features.read(period).repartition(2))
        scorer.catch_up()
    columns = ["period", "id", "score", "band", "model_version"]
    assert listed(scorer.read(), *columns) == listed(
        deployed.scores.read_all(), *columns
    )


def test_writes_empty_priority_list_when_high_band_is_empty(deployed, fresh):
    period = Month.of(SEPTEMBER)
    non_high_features = deployed.features.read(period).join(
        deployed.priorities.read(period), "id", "left_anti"
    )
    publish_scores(non_high_features, fresh.models.load("v1"), fresh, period)
    assert (
        fresh.priorities.read(period).dtypes == deployed.priorities.read(period).dtypes
    )
    assert fresh.priorities.read(period).isEmpty()


def test_delivery_preserves_contact_order_and_overwrites_previous_export(
    deployed, configure
):
    delivery_dir = Path(deployed.folder.path, "shared")
    assert [period_dir.name for period_dir in delivery_dir.iterdir()] == ["202609"]
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    delivered = run_delivery(deployed, Month.of(SEPTEMBER), str(delivery_dir))
    positions = [
        int(row["position"])
        for row in read_csv_rows(delivery_dir / "202609" / "priorities")
    ]
    assert positions == list(range(1, deployed.priorities.read().count() + 1))
    assert listed(delivered["new_members"]) == listed(deployed.new_members.read())


@pytest.mark.parametrize(
    ("run_date", "error"),
    [
        (date(2026, 11, 15), EmptyPopulationError),
        (date(2026, 3, 15), IncompleteSnapshotError),
    ],
)
def test_failed_input_validation_writes_nothing(
    spark, sources, tmp_path, run_date, error
):
    with pytest.raises(error):
        run_extraction(sources, Workspace(spark, str(tmp_path)), run_date)
    assert not list(tmp_path.iterdir())


def test_missing_source_fails_before_any_write(spark, sources, tmp_path):
    tables = {name: df for name, df in sources.open_all().items() if name != "contacts"}
    with pytest.raises(MissingInputError, match="contacts"):
        run_extraction(
            Sources(spark, f"{tmp_path}/nowhere", tables),
            Workspace(spark, str(tmp_path)),
            SEPTEMBER,
        )
    assert not list(tmp_path.iterdir())


def test_renamed_column_raises_instead_of_reading_nulls(
    spark, source_dir, sources, fresh, tmp_path_factory
):
    folder = tmp_path_factory.mktemp("renamed")
    invoices = sources["invoices"].toArrow()
    (folder / "invoices.parquet").mkdir()
    for i, part in enumerate(
        [
            invoices[:9],
            invoices[9:99].rename_columns({"overdue": "arrears"}),
            invoices[99:],
        ]
    ):
        pq.write_table(part, folder / "invoices.parquet" / f"part-{i}.parquet")
    for table in SOURCE_SCHEMAS.keys() - {"invoices"}:
        (folder / f"{table}.parquet").symlink_to(f"{source_dir}/{table}.parquet")
    for job in (
        lambda: run_extraction(Sources(spark, folder), fresh, SEPTEMBER),
        lambda: run_backfill(Sources(spark, folder), fresh, [SEPTEMBER], "v1"),
        lambda: compute_features(Sources(spark, folder), [SEPTEMBER]),
        lambda: billing_reconcile(spark, str(folder)),
    ):
        with pytest.raises(
            MissingInputError,
            match="invoices lacks the columns overdue, in .*part-1.parquet",
        ):
            job()
    assert fresh.folder.children() == ["models"]


def test_partitioned_sources_are_pruned_and_yield_same_features(
    sources, deployed, folder, monkeypatch
):
    def write_partitioned(name: str) -> tuple[str, str]:
        MonthlyTable(folder / name, "snapshot").load(
            sources[name].withColumn("snapshot", date_to_period("load_date"))
        )
        return name, (folder / name).path

    partitioned_paths = dict(
        run_concurrently(
            *(partial(write_partitioned, name) for name in SNAPSHOT_TABLES)
        )
    )
    opened_files = []
    read_footers = inspection.read_footers
    partitioned_sources = Sources(
        sources.spark, tables=sources.open_all() | partitioned_paths
    )
    monkeypatch.setattr(
        inspection,
        "read_footers",
        lambda *args: opened_files.extend(args[1]) or read_footers(*args),
    )
    workspace = Workspace(sources.spark, (folder / "workspace").path, record_reads=True)
    assert listed(
        run_feature_build(partitioned_sources, workspace, SEPTEMBER)
    ) == listed(deployed.features.read())
    source_reads = listed(workspace.source_reads.read())
    assert (
        source_reads == listed(deployed.source_reads.read()) and len(source_reads) == 29
    )

    opened_partitions = {
        (file.parts[-4], file.parts[-3].removeprefix("snapshot="))
        for file in map(Path, opened_files)
    }
    count_only = opened_partitions - {
        (table, snapshot) for _, table, snapshot, *_ in source_reads
    }
    assert all("202605" <= month <= "202608" for _, month in count_only) and len(
        opened_files
    ) == len(set(opened_files))


def test_jobs_write_identical_raw_tables_including_duplicates(
    spark, rough_dir, fresh, configure
):
    def read_raw_tables(workspace: Workspace) -> dict[str, list]:
        return {name: listed(workspace.raw(name).read()) for name in RAW_TABLES}

    sources = Sources(spark, rough_dir)
    demographics = run_extraction(sources, fresh, SEPTEMBER)["demographics"]
    assert demographics.count() > demographics.select("id", "period").distinct().count()
    expected = read_raw_tables(fresh)
    run_training(sources, fresh, SEPTEMBER, "v2", reports=False)
    assert read_raw_tables(fresh.training("v2")) == expected
    run_scoring(sources, fresh, SEPTEMBER, "v2")
    assert read_raw_tables(fresh) == expected
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    run_feature_build(sources, fresh, SEPTEMBER)
    assert read_raw_tables(fresh) == expected


def test_resume_ignores_features_built_with_different_run_date_or_rules(
    sources, deployed, fresh
):
    run_feature_build(sources, fresh, SEPTEMBER.replace(day=1))
    assert listed(fresh.features.read(), "id") != listed(deployed.features.read(), "id")
    scores = run_scoring(sources, fresh, SEPTEMBER, "v1", resume=True)
    assert listed(scores.drop("is_new")) == listed(
        deployed.scores.read().drop("is_new")
    )
    other_rules = replace(DEFAULT_RULES, billing_months=3)
    with pytest.raises(MissingInputError, match="no source is given"):
        run_scoring(
            Sources(sources.spark),
            fresh,
            SEPTEMBER,
            "v1",
            resume=True,
            rules=other_rules,
        )


def test_streaming_rescores_overwritten_partition_and_waits_for_success_marker(
    deployed, fresh
):
    august = Month.of(AUGUST)
    september = Month.of(SEPTEMBER)
    model = fresh.models.load("v1")
    scorer = StreamingScorer(fresh, "v1", fresh.folder / "live")
    features = deployed.features.read(august)
    fresh.features.replace(august, features)
    scorer.catch_up()
    (updated_id,), (deleted_id,) = listed(features.filter("alert_credit = 0"), "id")[:2]
    updated_alert = F.when(F.col("id") == updated_id, 1).otherwise(
        F.col("alert_credit")
    )
    fresh.features.replace(
        august,
        features.filter(F.col("id") != deleted_id).withColumn(
            "alert_credit", updated_alert
        ),
    )
    writer = deployed.features.read(september).drop("period").write
    uncommitted_dir = fresh.features.month_folder(september)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        uncommitted_dir.path
    )
    for committed_months in ([august], [august, september]):
        scorer.catch_up()
        batch_scores = model.apply(fresh.features.read_months(committed_months))
        assert listed(scorer.read()) == listed(batch_scores, *scorer.read().columns)
        (uncommitted_dir / "_SUCCESS").touch()


def test_running_stream_scores_partition_committed_after_file_discovery(
    deployed, fresh
):
    def wait_until(condition) -> None:
        deadline = time.monotonic() + 120
        while not condition():
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.2)

    august = Month.of(AUGUST)
    scorer = StreamingScorer(fresh, "v1", fresh.folder / "live")
    staged_revision = fresh.features.revisions(august).stage(
        deployed.features.read(august).drop("period")
    )
    query = scorer.start(every="500 milliseconds")
    try:
        wait_until(lambda: query.lastProgress)
        assert not scorer.table.has(august)
        fresh.features.revisions(august).commit(staged_revision)
        wait_until(lambda: scorer.table.has(august))
    finally:
        query.stop()
    assert listed(scorer.read(), "id", "score") == listed(
        deployed.scores.read(august), "id", "score"
    )


def test_retraining_from_stored_features_matches_full_training(deployed, fresh):
    with pytest.raises(MissingInputError):
        run_retraining(fresh, "v2")
    stored_features = fresh.features.load(
        deployed.training("v1").features.read().union(deployed.features.read())
    )
    original_files = sorted(stored_features.inputFiles())
    assert (
        main(
            [
                "retrain",
                "--workspace",
                fresh.folder.path,
                "--version",
                "v2",
                "--period",
                "202606",
            ]
        )
        == 0
    )
    assert fresh.models.load("v2") == replace(deployed.models.load("v1"), version="v2")
    assert listed(fresh.training("v2").priorities.read()) == listed(
        deployed.training("v1").priorities.read()
    )
    assert run_retraining(fresh, "v3", reports=False).trained_period == Month.of(
        SEPTEMBER
    )
    assert run_retraining(
        fresh, "v4", features_of="v2", reports=False
    ).trained_period == Month.of(JUNE)
    assert sorted(fresh.features.read_all().inputFiles()) == original_files
    with pytest.raises(VersionExistsError):
        run_retraining(fresh, "v1")
    with pytest.raises(MissingInputError, match="202607"):
        run_retraining(fresh, "v5", Month.parse("202607"))


def test_change_feed_diffs_against_previous_run_even_within_same_month(make, fresh):
    def publish_run(run_date: date, **priorities: int | None) -> list[tuple]:
        members = make.table("id string, priority int", *priorities.items())
        fresh.scores.replace(Month.of(run_date), members)
        fresh.priorities.replace(Month.of(run_date), members.dropna())
        return listed(publish_changes(fresh, run_date))

    month_start = SEPTEMBER.replace(day=1)
    additions = [
        (member_id, "add", None, priority, True)
        for member_id, priority in zip("abcd", (1, 2, 3, 3))
    ]
    assert publish_run(AUGUST, a=1, b=2, c=3, d=3) == additions
    assert publish_run(month_start, a=1, b=2, c=3, d=3) == []
    changes = [
        ("b", "move", 2, 1, True),
        ("c", "drop", 3, None, True),
        ("d", "drop", 3, None, False),
    ]
    assert (
        publish_run(SEPTEMBER, a=1, b=1, c=None)
        == publish_run(SEPTEMBER, a=1, b=1, c=None)
        == changes
    )
    assert (fresh.list_changes.run_dates(), fresh.list_changes.read().count()) == (
        [AUGUST, month_start, SEPTEMBER],
        7,
    )


def test_cli_lists_versions_and_reports_errors(deployed, capsys, caplog):
    assert main(["versions", "--workspace", deployed.folder.path]) == 0
    assert capsys.readouterr().out.startswith("v1: trained on 202606")
    assert main(["report", "--workspace", deployed.folder.path, "--version", "v9"]) == 1
    assert main(["deliver", "--workspace", deployed.folder.path]) == 1
    assert "v9.json does not exist" in caplog.text and "give --delivery" in caplog.text
