import threading
import uuid
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from rekindle.errors import (
    ConfigError,
    MissingInputError,
    UnsupportedFormatError,
    VersionExistsError,
)
from rekindle.months import Month
from rekindle.operators.sheets import clean_sheets, get_clv_labels, get_clv_ratings
from rekindle.plans.master import merge_into_master
from rekindle.scorecard.bounds import Bounds
from rekindle.scorecard.cuts import Thresholds
from rekindle.scorecard.definition import DEFAULT_SCORECARD
from rekindle.scorecard.model import Model
from rekindle.session import (
    create_scratch_folder,
    set_default_checkpoint_dir,
    run_concurrently,
)
from rekindle.sources.files import (
    read_csv,
    read_manual_file,
    read_numbered_sheets,
    read_sheets,
    write_csv,
    write_parquet,
)
from rekindle.sources.location import Location
from rekindle.sources.model_store import ModelStore
from rekindle.sources.monthly_table import MonthlyTable
from rekindle.sources.schemas import conform
from tests.builders import listed

JULY, AUGUST, SEPTEMBER = Month.parse("202607").through(Month.parse("202609"))


def test_overwrite_replaces_only_target_partition_even_with_empty_input(make, folder):
    table = MonthlyTable(folder)
    table.load(
        make.table(
            "id string, period string",
            ("1", "202607"),
            ("2", "202608"),
            ("3", "202609"),
        )
    )
    table.replace(AUGUST, make.table("id string"))
    table.load(make.table("id string, period string", ("4", "202609")))
    assert table.months() == [JULY, AUGUST, SEPTEMBER]
    assert listed(table.read_all()) == [("202607", "1"), ("202609", "4")]
    assert listed(table.read_history(JULY - 5, AUGUST)) == [("202607", "1")]


def test_loading_empty_dataframe_is_noop(make, folder):
    table = MonthlyTable(folder)
    assert table.load(make.table("id string, period string")).count() == 0
    assert table.months() == []


def test_uncommitted_partitions_are_skipped(make, folder):
    table = MonthlyTable(folder)
    (table.month_folder(SEPTEMBER) / "part-0.parquet").touch()
    with pytest.raises(MissingInputError):
        table.read()
    table.replace(JULY, make.table("id string", "1"))
    table.replace(AUGUST, make.table("id string", "2"))
    assert (listed(table.read()), listed(table.read(JULY))) == (
        [("202608", "2")],
        [("202607", "1")],
    )
    with pytest.raises(MissingInputError):
        table.read(SEPTEMBER)


def test_master_merge_deduplicates_against_earlier_periods_only(make, folder):
    master = MonthlyTable(folder)
    master.load(
        make.table(
            "id string, period string",
            ("1", "202607"),
            ("2", "202608"),
            ("3", "202609"),
        )
    )
    merge_into_master(make.table("id string", "1", "3", "4"), master, AUGUST)
    assert listed(master.read_all()) == [
        ("202607", "1"),
        ("202608", "3"),
        ("202608", "4"),
        ("202609", "3"),
    ]
    merge_into_master(make.table("id string", "1"), master, AUGUST)
    assert listed(master.read_all()) == [("202607", "1"), ("202609", "3")]


def test_partially_written_master_partition_blocks_later_runs(make, folder):
    master = MonthlyTable(folder)
    (master.month_folder(JULY) / "part-0.parquet").touch()
    with pytest.raises(MissingInputError, match="202607"):
        merge_into_master(make.table("id string", "1"), master, AUGUST)
    assert merge_into_master(make.table("id string", "1"), master, JULY).count() == 1


@pytest.mark.parametrize("in_bulk", [False, True])
def test_failed_overwrite_leaves_partition_unchanged(make, folder, in_bulk):
    master = MonthlyTable(folder)
    master.replace(JULY, make.table("id string", "1"))
    columns = (
        "if(id = 3, raise_error('made-up failure'), '2') AS id",
        "'202607' AS period",
    )
    failing_df = make.spark.range(4).selectExpr(*columns)
    with pytest.raises(Exception, match="made-up failure"):
        (
            master.load(failing_df)
            if in_bulk
            else merge_into_master(failing_df, master, JULY)
        )
    assert listed(master.read_all()) == [("202607", "1")]
    master.replace(JULY, make.table("id string", "3"))
    assert listed(MonthlyTable(folder).read_all(), "id") == [("3",)]
    with pytest.raises(
        SparkRuntimeException, match="CONFLICTING_PARTITION_COLUMN_NAMES"
    ):
        make.spark.read.parquet(folder.path)


def test_uncommitted_first_write_blocks_later_runs(make, folder):
    master = MonthlyTable(folder)
    master.revisions(JULY).stage(make.table("id string", "1"))
    with pytest.raises(MissingInputError, match="202607"):
        merge_into_master(make.table("id string", "1"), master, AUGUST)


@pytest.mark.parametrize(
    ("name", "write"), [("input.CSV", write_csv), ("input.Parquet", write_parquet)]
)
def test_manual_file_round_trip_preserves_text(make, folder, name, write):
    # Synthetic cell values that tend to break CSV readers.
    cells = ["007", "7.0", " 7\t", " ", "#1", "ñ¢", "null"]
    cells += ['say "x", y', '"', '""', "a\nb", "a\r\nb", "a\rb", "\n", "\\", '\\"']
    rows = [*enumerate(cells), (98, ""), (99, None)]
    write(make.table("row_no long, cell string", *rows).coalesce(1), folder / name)
    loaded_df = read_manual_file(
        make.spark, (folder / name).path, "row_no long, cell string"
    )
    assert dict(loaded_df.collect()) == dict(enumerate(cells)) | {98: None, 99: None}


@pytest.mark.parametrize("write", [write_csv, write_parquet])
def test_existing_folder_is_not_overwritten(make, folder, write):
    (folder / "notes.txt").touch()
    with pytest.raises(AnalysisException, match="already exists"):
        write(make.table("id string", "1"), folder)
    assert folder.children() == ["notes.txt"]


def test_csv_round_trip_preserves_double_precision(make, folder):
    values = [0.1 + 0.2, 1e-300, 2 / 3]
    write_csv(make.table("x double", *values), folder / "out")
    assert sorted(
        row.x
        for row in read_csv(make.spark, (folder / "out").path, "x double").collect()
    ) == sorted(values)


def test_invalid_input_files_are_rejected(spark, tmp_path):
    (tmp_path / "ratings.xlsx").write_text("id\n1\n")
    (tmp_path / "ragged.csv").write_text("id,clv_range\n7,1. Low,stray\n")
    with pytest.raises(MissingInputError):
        read_manual_file(spark, str(tmp_path / "absent.csv"), "id string")
    with pytest.raises(UnsupportedFormatError):
        read_manual_file(spark, str(tmp_path / "ratings.xlsx"), "id string")
    with pytest.raises(Exception, match="ragged.csv"):
        read_manual_file(
            spark, str(tmp_path / "ragged.csv"), "id string, clv_range string"
        ).collect()


def test_spreadsheet_exports_preserve_row_order(spark, tmp_path):
    (tmp_path / "clv.csv").write_bytes(
        "id,clv_range\r\n007,2. Medium\r\n7,1. Low\r\n".encode("utf-8-sig")
    )
    (tmp_path / "returns.csv").write_text("id,reactivated_on\n7.0,2026-01-31\n")
    df = read_sheets(
        spark, str(tmp_path / "clv.csv"), str(tmp_path / "returns.csv")
    ).orderBy("row_no")
    assert [tuple(row)[1:] for row in df.collect()] == [
        ("clv", "007", "2. Medium", None),
        ("clv", "7", "1. Low", None),
        ("reactivations", "7.0", None, date(2026, 1, 31)),
    ]


def test_columns_are_resolved_by_header_not_position(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("clv_range,id\n1. Low,7\n")
    df = read_manual_file(
        spark, str(tmp_path / "swapped.csv"), "id string, clv_range string"
    )
    assert listed(df) == [("7", "1. Low")]


def test_reads_compressed_part_files(make, folder):
    path = (folder / "input.csv").path
    make.table("note string, id string", ("x", "007")).write.csv(
        path, header=True, compression="gzip"
    )
    assert listed(read_manual_file(make.spark, path, "id string")) == [("007",)]


def test_part_files_with_different_headers_are_read_in_filename_order(spark, tmp_path):
    part_files = {
        "clv/a z.csv": 'Office,No.,Class\nx,7,"1. Low,\nreally"\n',
        "clv/a#.csv": "Class,,No.,\n" + "4. Top,y,007,z\n" * 200,
        "reactivations/2026.CSV": "No.,reactivated_on\n7,2026-01-31\n7.0,2026-01-02\n7,\nx,2026-01-02\n",
    }
    for name, text in part_files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    paths = {sheet: str(tmp_path / sheet) for sheet in ("clv", "reactivations")}
    headers = {
        "clv": {"id": "No.", "clv_range": "Class"},
        "reactivations": {"id": "No."},
    }
    assert listed(
        get_clv_labels(get_clv_ratings(read_sheets(spark, *paths.values(), headers)))
    ) == [("7", "Low,\nreally")]
    df = clean_sheets(read_numbered_sheets(spark, paths, headers))
    expected = [
        ("clv", 1, "7", "Low,\nreally", None, True),
        ("reactivations", 1, "7", None, "202601", True),
    ]
    assert (listed(df.filter("kept")), df.count()) == (expected, 205)
    (tmp_path / "clv" / "b.csv").write_text("No.,Rating\n8,1. Low\n")
    with pytest.raises(MissingInputError, match="b.csv lacks the columns Class"):
        read_numbered_sheets(spark, paths, headers)


def test_parquet_sheet_with_missing_columns_is_rejected(make, folder):
    write_parquet(
        make.table("id string, rating string", ("7", "1. Low")), folder / "clv.parquet"
    )
    with pytest.raises(
        MissingInputError, match="clv.parquet lacks the columns clv_range"
    ):
        read_sheets(
            make.spark, (folder / "clv.parquet").path, (folder / "clv.parquet").path
        )


def test_source_columns_are_renamed_and_cast(make):
    source_df = make.table(
        "`Member No` double, client boolean, amount int", (1234567890.0, True, 3)
    )
    df = conform(
        source_df, "amount double, id string, client string", {"id": "Member No"}
    )
    assert (df.columns, listed(df)) == (
        ["amount", "id", "client"],
        [(3.0, "1234567890", "1")],
    )


@pytest.fixture
def model():
    scorecard = DEFAULT_SCORECARD.with_labels("clv_band", ["Pequeño", "Grande"])
    bounds = {"balance": Bounds(3, 0.1 + 0.2, 1e300), "avg_paid": Bounds()}
    reweighted = scorecard.with_weights(dict.fromkeys(scorecard.weights, 0.2))
    return Model(
        "v1.0", JULY, reweighted, bounds, Thresholds(44, 53), Thresholds(1 / 3, 2 / 3)
    )


def test_model_versions_round_trip_and_are_immutable(folder, model):
    store = ModelStore(folder / "models")
    store.publish(model)
    store.publish(replace(model, version="v2", band_cuts=Thresholds(1, 2)))
    with pytest.raises(VersionExistsError):
        store.publish(replace(model, band_cuts=Thresholds(1, 2)))
    assert (store.versions(), store.load("v1.0")) == (["v1.0", "v2"], model)


def test_partially_written_version_cannot_be_loaded_but_can_be_republished(
    folder, model
):
    store = ModelStore(folder)
    Path(folder.path, "v1.0.json.draft-0").write_text('{"version": ')
    assert store.versions() == []
    with pytest.raises(MissingInputError):
        store.load("v1.0")
    store.publish(model)
    assert store.load("v1.0") == model


@pytest.mark.parametrize("version", ["", "..", "../v1", "a/b", "v*"])
def test_version_name_validation_prevents_path_traversal(folder, version):
    with pytest.raises(ConfigError):
        ModelStore(folder).load(version)


@pytest.mark.parametrize("path", ["", "/", "/data/run[1]", "/data/*"])
def test_root_and_wildcard_paths_are_rejected(spark, path):
    with pytest.raises(ConfigError):
        Location(spark, path)


def test_scratch_folder_requires_checkpoint_dir():
    # Stub a session with no checkpoint directory.
    stub_session = SimpleNamespace(
        conf={}, sparkContext=SimpleNamespace(getCheckpointDir=lambda: None)
    )
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        create_scratch_folder(stub_session)


def test_default_checkpoint_dir_is_used_only_when_none_is_configured(
    spark, folder, monkeypatch
):
    checkpoint_dirs = []
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    set_default_checkpoint_dir(folder)
    assert checkpoint_dirs == folder.children() == []
    monkeypatch.setattr("rekindle.session._named_folder", lambda _: None)
    set_default_checkpoint_dir(folder)
    assert checkpoint_dirs == [(folder / name).path for name in folder.children()] != []


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    failed, finished = threading.Event(), []

    def fail():
        failed.set()
        raise KeyError

    with pytest.raises(KeyError):
        run_concurrently(fail, lambda: finished.append(failed.wait(10)))
    assert finished == [True]


@pytest.fixture(scope="module")
def database_url(spark):
    """Return the JDBC URL of an embedded, in-memory Derby database with synthetic rows. No port is opened."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    statement = spark._jvm.java.sql.DriverManager.getConnection(url).createStatement()
    statement.execute(
        "CREATE TABLE log (seq BIGINT, member VARCHAR(20), loaded DATE, made TIMESTAMP)"
    )
    members = [f"'{number}'" for number in range(120)] + ["'o''neil'", "''", "NULL"]
    load_dates = [f"'2026-0{7 + n % 2}-{31 - n % 30:02d}'" for n in range(122)] + [
        "NULL"
    ]
    rows = (
        f"({n}, {member}, {load_dates[n]}, '2026-03-08 02:30:00')"
        for n, member in enumerate(members)
    )
    statement.execute(f"INSERT INTO log VALUES {', '.join(rows)}")
    statement.execute(
        "CREATE VIEW busy AS SELECT seq, '9' AS id, loaded AS load_date FROM log"
    )
    return url
