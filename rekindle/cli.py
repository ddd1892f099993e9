"""Score inactive members on Spark, and say whom to contact first."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rekindle.config import Config, load_config
from rekindle.errors import ConfigError, InvalidSourceFileError, RekindleError
from rekindle.months import Month
from rekindle.plans.delivery import run_delivery
from rekindle.plans.erasure import run_erasure
from rekindle.plans.extraction import run_extraction, run_feature_build
from rekindle.plans.loading import run_source_load, open_source_table
from rekindle.plans.reports import run_reports
from rekindle.plans.scoring import run_backfill, run_scoring
from rekindle.plans.training import run_retraining, run_training
from rekindle.plans.validation import run_validation
from rekindle.scorecard.cuts import HIGH
from rekindle.session import build_session, set_default_checkpoint_dir
from rekindle.sources.files import read_manual_file
from rekindle.sources.inspection import SNAPSHOT_COLUMN
from rekindle.sources.location import Location
from rekindle.sources.revisions import VersionedFolder, VersionedTable
from rekindle.sources.schemas import SNAPSHOT_TABLES, SOURCE_SCHEMAS
from rekindle.sources.workspace import Workspace

log = logging.getLogger("rekindle")

_COMMANDS = {
    "train": "fit and publish a new model version",
    "retrain": "fit and publish a new version from stored features, without the sources",
    "score": "the monthly run: score, find new members, prioritise, list the changes and deliver",
    "backfill": "score several months in one pass over the sources",
    "extract": "store a run's raw tables only",
    "features": "store a run's raw tables and features only",
    "report": "write a version's histogram and band profiles again",
    "deliver": "deliver a scored month's files again",
    "versions": "list the published versions",
    "validate": "check every file of a source table and report the faulty ones",
    "load": "check a delivery of a source table and make it the content of its months in the sources folder",
    "erase": "remove listed members from all stored and delivered output",
    "revisions": "list the kept revisions of one month of an output, and how each differs from the current one",
    "restore": "make a kept revision of one month of an output the current one again",
    "leftovers": "list the expired revisions and abandoned writes that can be deleted",
}

_SETTINGS = {
    "sources": "folder that holds the source tables as <table>.parquet, or in folders <table>/snapshot=YYYYMM",
    "workspace": "folder for models and all output",
    "delivery": "shared folder for the CSV files that go to the business",
    "version": "model version to train or to score with",
}


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--config",
        help="TOML file with the deployment's settings; the flags below override it",
    )
    for name, help_text in _SETTINGS.items():
        common.add_argument(f"--{name}", help=help_text)
    parser = argparse.ArgumentParser(prog="rekindle", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    parsers = {
        name: subparsers.add_parser(name, help=help_text, parents=[common])
        for name, help_text in _COMMANDS.items()
    }
    for name in ("train", "score", "extract", "features", "deliver"):
        parsers[name].add_argument(
            "--run-date",
            type=date.fromisoformat,
            default=date.today(),
            help="default: today",
        )
    parsers["score"].add_argument(
        "--resume", action="store_true", help="reuse this run's features, if stored"
    )
    parsers["retrain"].add_argument(
        "--period", type=Month.parse, help="YYYYMM; default: the newest that is stored"
    )
    parsers["retrain"].add_argument(
        "--features-of", metavar="VERSION", help="use that version's training features"
    )
    parsers["backfill"].add_argument(
        "run_dates", nargs="+", type=date.fromisoformat, help="one date for each month"
    )
    parsers["validate"].add_argument("table", choices=SOURCE_SCHEMAS)
    parsers["load"].add_argument("table", choices=SNAPSHOT_TABLES)
    parsers["load"].add_argument(
        "files", help="Parquet or CSV file, or a folder of them"
    )
    parsers["load"].add_argument(
        "--force", action="store_true", help="replace months even with far fewer rows"
    )
    parsers["erase"].add_argument(
        "members", help="CSV or Parquet file with the column id"
    )
    for name in ("revisions", "restore"):
        parsers[name].add_argument(
            "output",
            help="features, scores, new_members, master, priorities or a source",
        )
        parsers[name].add_argument("period", type=Month.parse, help="YYYYMM")
    parsers["restore"].add_argument(
        "--age", type=int, default=1, help="default: 1, the one that was replaced last"
    )
    return parser


def _get_required_setting(config: Config, name: str) -> str:
    if not getattr(config, name):
        raise ConfigError(
            f"give --{name} or set it in the config file: the {_SETTINGS[name]}"
        )
    return getattr(config, name)


def _summary(scores: DataFrame) -> str:
    counts = scores.selectExpr(
        "count(*)",
        "count_if(is_new)",
        f"count_if(band = '{HIGH}')",
        "count_if(score IS NULL)",
    )
    return "{} inactive members: {} new, {} to contact, {} without a score".format(
        *counts.first()
    )


def _validate_source_files(table: str, config: Config, workspace: Workspace) -> None:
    spark = workspace.folder.spark
    report = workspace.validation_reports / table
    source = config.files_of(spark, table)
    schema = SOURCE_SCHEMAS[table]
    files = run_validation(
        spark, source.file, schema, report.path, source.columns, dated_by="load_date"
    ).files
    file_count, invalid_count = files.selectExpr("count(*)", "count(fault)").first()
    if invalid_count:
        raise InvalidSourceFileError(
            f"{invalid_count} of the {file_count} files of {table} are faulty; {report} names them"
        )
    print(f"all {file_count} files of {table} can be loaded")


def _load_table(args: argparse.Namespace, config: Config, spark: SparkSession) -> None:
    options = {
        "keep_revisions": config.keep_revisions,
        "rules": config.rules,
        "force": args.force,
    }
    load_summary = run_source_load(
        spark,
        args.table,
        args.files,
        _get_required_setting(config, "sources"),
        **options,
    )
    for snapshot, row_count in load_summary.collect():
        print(f"{args.table} {snapshot}: {row_count} rows")


def _find_leftover_paths(config: Config, workspace: Workspace) -> list[Location]:
    folders = [
        Location(workspace.folder.spark, config.sources) / table
        for table in SNAPSHOT_TABLES
        if config.sources
    ]
    source_leftovers = (
        path
        for folder in folders
        for path in VersionedTable(folder, SNAPSHOT_COLUMN).leftovers()
    )
    return [*workspace.leftovers(), *source_leftovers]


def _erase_members(members_file: str, config: Config, workspace: Workspace) -> None:
    members = read_manual_file(workspace.folder.spark, members_file, "id string")
    report, leftover_paths = run_erasure(
        workspace, members, delivery_folder=config.delivery
    )
    totals = report.selectExpr(
        "coalesce(sum(removed_rows), 0)", "count_if(removed_rows > 0)", "count(*)"
    ).first()
    print("removed {} rows from {} of {} stored outputs".format(*totals))
    if leftover_paths:
        print(
            "the erasure is not complete until these are deleted:",
            *leftover_paths,
            sep="\n",
        )


def _get_month_folder(
    args: argparse.Namespace, config: Config, workspace: Workspace
) -> VersionedFolder:
    if args.output in SNAPSHOT_TABLES:
        sources = Location(
            workspace.folder.spark, _get_required_setting(config, "sources")
        )
        return open_source_table(sources, args.output).revisions(args.period)
    if args.output not in workspace.monthly_outputs:
        raise ConfigError(
            f"{args.output} is none of {', '.join([*workspace.monthly_outputs, *SNAPSHOT_TABLES])}"
        )
    return workspace.monthly_outputs[args.output].revisions(args.period)


def _list_revisions(folder: VersionedFolder) -> None:
    print(f"current: {folder.read().count()} rows")
    for age in range(1, len(folder.head().revisions)):
        sum_exprs = (
            f"coalesce(sum(greatest({sign}net_copies, 0)), 0)" for sign in "+-"
        )
        added, removed = folder.changes(age).selectExpr(*sum_exprs).first()
        print(
            f"age {age}: {folder.read(age).count()} rows; since then {added} were added and {removed} removed"
        )


def _run_command(args: argparse.Namespace, config: Config) -> None:
    folder = _get_required_setting(config, "workspace")
    run_date = getattr(args, "run_date", None)
    spark = build_session()
    workspace = Workspace(
        spark,
        folder,
        keep_revisions=config.keep_revisions,
        record_reads=config.record_reads,
    )
    set_default_checkpoint_dir(workspace.folder / "_scratch")
    match args.command:
        case "train":
            version = _get_required_setting(config, "version")
            sources = config.open_sources(spark)
            run_training(
                sources,
                workspace,
                run_date,
                version,
                scorecard=config.scorecard,
                rules=config.rules,
            )
        case "retrain":
            options = {"scorecard": config.scorecard, "features_of": args.features_of}
            run_retraining(
                workspace,
                _get_required_setting(config, "version"),
                args.period,
                **options,
            )
        case "score":
            scores = run_scoring(
                config.open_sources(spark),
                workspace,
                run_date,
                _get_required_setting(config, "version"),
                delivery_folder=config.delivery,
                rules=config.rules,
                resume=args.resume,
                track_changes=True,
            )
            print(_summary(scores))
        case "backfill":
            version = _get_required_setting(config, "version")
            sources = config.open_sources(spark)
            run_backfill(sources, workspace, args.run_dates, version, config.rules)
        case "extract":
            run_extraction(
                config.open_sources(spark), workspace, run_date, config.rules
            )
        case "features":
            run_feature_build(
                config.open_sources(spark), workspace, run_date, config.rules
            )
        case "report":
            run_reports(workspace, _get_required_setting(config, "version"))
        case "deliver":
            run_delivery(
                workspace, Month.of(run_date), _get_required_setting(config, "delivery")
            )
        case "versions":
            for model in map(workspace.models.load, workspace.models.versions()):
                thresholds = model.band_cuts
                print(
                    f"{model.version}: trained on {model.trained_period}, cuts at {thresholds.low:g} and {thresholds.high:g}"
                )
        case "validate":
            _validate_source_files(args.table, config, workspace)
        case "load":
            _load_table(args, config, spark)
        case "erase":
            _erase_members(args.members, config, workspace)
        case "revisions":
            _list_revisions(_get_month_folder(args, config, workspace))
        case "restore":
            _get_month_folder(args, config, workspace).restore(args.age)
        case "leftovers":
            for path in _find_leftover_paths(config, workspace):
                print(path)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code: 0 on success, or 1 if it raises a `RekindleError`."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        config = load_config(args.config) if args.config else Config()
        _run_command(
            args,
            replace(
                config,
                **{name: value for name in _SETTINGS if (value := getattr(args, name))},
            ),
        )
    except RekindleError as error:
        log.error("%s", error)
        return 1
    return 0
