"""Tests for per-file source validation and month partition pruning. All file corruption is simulated."""

import csv
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.csv as arrow_csv
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from rekindle import Month, Sources, run_validation
from rekindle.cli import main
from rekindle.errors import (
    InvalidSourceFileError,
    MissingInputError,
    UnsupportedFormatError,
)
from rekindle.functions.calendar import date_to_period
from rekindle.sources import footers
from rekindle.sources.files import read_file
from rekindle.sources.location import Location
from rekindle.sources.monthly_table import MonthlyTable
from rekindle.sources.schemas import SOURCE_SCHEMAS, can_conform
from tests.builders import listed

MAY, JUNE, JULY, AUGUST = Month.parse("202605").through(Month.parse("202608"))


def write_savings_plan(file: Path, month: Month = JULY, /, **overrides) -> None:
    """Write one savings plan to Parquet, using the file stem as its id. An override of None omits that column."""
    columns = {
        "id": [file.stem],
        "capitalized": pa.array([Decimal("1.50")], pa.decimal128(18, 2)),
        "maturity_date": [date(2030, 1, 1)],
        "load_date": [month.first_day],
    }
    file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(
            {
                name: data
                for name, data in (overrides | columns | overrides).items()
                if data
            }
        ),
        file,
    )


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans(tmp_path) -> Path:
    return tmp_path / "lake a+b" / "member_plans"


@pytest.fixture
def sources(spark, plans) -> Sources:
    return Sources(spark, str(plans.parent))


@pytest.mark.parametrize("place", "abc")
@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (
            lambda file: write_savings_plan(file, capitalized=None, value=[1]),
            "lacks the columns capitalized",
        ),
        (
            lambda file: write_savings_plan(file, capitalized=["1.50"]),
            "holds capitalized as string",
        ),
        (lambda file: file.write_bytes(file.read_bytes()[:-20]), "cannot be read"),
        (lambda file: file.write_bytes(file.read_bytes()[-40:]), "cannot be read"),
        (lambda file: file.write_bytes(b""), "cannot be read"),
    ],
)
def test_error_identifies_invalid_part_file_in_any_position(
    sources, plans, place, damage, complaint
):
    for name in "abc":
        write_savings_plan(plans / f"{name}.parquet")
    damage(plans / f"{place}.parquet")
    with pytest.raises(
        InvalidSourceFileError,
        match=f"table member_plans {complaint}.*a.b/member_plans/{place}.parquet$",
    ):
        sources["member_plans"]


@pytest.mark.parametrize(
    ("declared", "usable", "unusable"),
    [
        (
            "decimal(18,2)",
            ["decimal(10,2)", "decimal(20,0)", "int", "void"],
            ["decimal(18,3)", "double", "string"],
        ),
        ("int", ["tinyint", "bigint"], ["float", "boolean", "date"]),
        ("double", ["float", "bigint", "decimal(38,10)"], ["string"]),
        (
            "string",
            ["bigint", "double", "boolean"],
            ["date", "binary", "array<string>"],
        ),
        ("date", ["timestamp", "timestamp_ntz"], ["string", "int", "timestamp[ns]"]),
    ],
)
def test_only_safe_casts_are_allowed(declared, usable, unusable):
    assert [
        source_type
        for source_type in usable + unusable
        if can_conform(source_type, declared)
    ] == usable


def test_part_files_may_differ_in_column_order_case_extra_columns_and_type_width(
    sources, plans
):
    write_savings_plan(plans / "a.parquet")
    write_savings_plan(
        plans / "b.parquet",
        load_date=[datetime(2026, 7, 2, 9)],
        note=["x"],
        maturity_date=[None],
    )
    write_savings_plan(
        plans / "c.parquet", id=None, ID=[7.0], capitalized=pa.array([2], pa.uint16())
    )
    assert listed(sources["member_plans"]) == [
        ("7", Decimal("2.00"), date(2030, 1, 1), date(2026, 7, 1)),
        ("a", Decimal("1.50"), date(2030, 1, 1), date(2026, 7, 1)),
        ("b", Decimal("1.50"), None, date(2026, 7, 2)),
    ]


def test_reads_partition_column_from_directory_names(sources, plans):
    write_savings_plan(plans / "load_date=2026-06-30" / "a.parquet", load_date=None)
    write_savings_plan(plans / "load_date=2026-07-01" / "b.parquet", load_date=None)
    assert listed(sources.snapshots("member_plans", [JULY]), "id", "load_date") == [
        ("b", JULY.first_day)
    ]


def test_reads_long_multiline_csv_header(spark, tmp_path):
    (tmp_path / "wide.csv").write_text(f'{"x" * 70_000},"two\nlines",id\n,,7\n')
    assert listed(read_file(spark, str(tmp_path / "wide.csv"), "id string")) == [("7",)]


def test_distributed_footer_read_matches_threaded_read(spark, plans, monkeypatch):
    for name in "abc":
        write_savings_plan(plans / f"{name}.parquet", **{name: [1]})
    (plans / "d.parquet").write_text("not Parquet")
    file_uris = [file.as_uri() for file in sorted(plans.iterdir())]
    threaded_footers = footers.read_footers(spark, file_uris)
    fetched_files = []
    original_fetch = footers._fetch
    monkeypatch.setattr(footers, "FILES_PER_TASK", 3)
    monkeypatch.setattr(
        footers,
        "_fetch",
        lambda file: fetched_files.append(file.name) or original_fetch(file),
    )
    assert (footers.read_footers(spark, file_uris), fetched_files) == (
        threaded_footers,
        ["d.parquet"],
    )


def test_reads_only_requested_partitions_with_pruning_and_pushdown(
    sources, plans, configure
):
    configure("spark.sql.maxMetadataStringLength", "2000")
    write_savings_plan(plans / "snapshot=202605" / "may.parquet", MAY)
    write_savings_plan(plans / "snapshot=202607" / "july.parquet")
    write_savings_plan(plans / "snapshot=202608" / "august.parquet", AUGUST, id=None)
    july_df = sources.snapshots("member_plans", [JULY]).select("id")
    assert [Path(file).name for file in july_df.inputFiles()] == ["july.parquet"]
    assert (
        "= 202607)], PushedFilters: [IsNotNull(load_date), GreaterThanOrEqual(load_date,2026-07-01)"
        in get_physical_plan(july_df)
    )
    assert "ReadSchema: struct<id:string,load_date:date>" in get_physical_plan(july_df)
    assert listed(sources.snapshots("member_plans", [MAY, JUNE, JULY]), "id") == [
        ("july",),
        ("may",),
    ]
    missing_month_df = sources.snapshots("member_plans", [JUNE])
    assert (missing_month_df.dtypes, missing_month_df.count()) == (
        sources.snapshots("member_plans", [JULY]).dtypes,
        0,
    )
    for read in (
        lambda: sources.snapshots("member_plans", [JULY, AUGUST]),
        lambda: sources["member_plans"],
    ):
        with pytest.raises(InvalidSourceFileError, match="august.parquet"):
            read()


def test_reads_parquet_csv_and_versioned_partitions_and_pins_revision_per_run(
    make, folder, tmp_path
):
    def build_snapshot(member_id: str, month: Month):
        return make.source(
            "member_plans", {"id": member_id, "load_date": month.first_day}
        )

    table = MonthlyTable(folder / "member_plans", "snapshot")
    table.load(
        build_snapshot("replaced", JULY).withColumn(
            "snapshot", date_to_period("load_date")
        )
    )
    table.replace(JULY, build_snapshot("current", JULY))
    table.revisions(AUGUST).stage(build_snapshot("unfinished", AUGUST))
    write_savings_plan(
        tmp_path / "member_plans" / "snapshot=202605" / "plain.parquet", MAY
    )
    (table.month_folder(JUNE) / "part.CSV").publish_text(
        "load_date,id,capitalized,maturity_date\n2026-06-30,csv,,\n"
    )
    sources = Sources(make.spark, folder.path)
    assert listed(sources["member_plans"], "id") == [("csv",), ("current",), ("plain",)]
    table.replace(JULY, build_snapshot("later", JULY))
    assert listed(sources.snapshots("member_plans", [JULY]), "id") == [("current",)]


@pytest.mark.parametrize("sidecar", ["_manifest.csv", ".earlier.csv.crc"])
def test_format_detection_ignores_hidden_files(sources, plans, sidecar):
    write_savings_plan(plans / f"snapshot={JULY}" / "a.parquet")
    (plans / f"snapshot={JULY}" / sidecar).write_text("file,rows\na.parquet,1\n")
    assert [row.id for row in sources.snapshots("member_plans", [JULY]).collect()] == [
        "a"
    ]


def write_dated_savings_plans(file: Path, *load_dates: date | None) -> None:
    """Write one savings plan per load date, as CSV or as Parquet with one row group per plan."""
    nulls = pa.nulls(len(load_dates))
    table = pa.table(
        {
            "id": [file.stem] * len(load_dates),
            "capitalized": nulls,
            "maturity_date": nulls,
        }
    )
    table = table.append_column("load_date", pa.array(load_dates, pa.date32()))
    file.parent.mkdir(parents=True, exist_ok=True)
    (
        arrow_csv.write_csv(table, file)
        if file.suffix == ".csv"
        else pq.write_table(table, file, row_group_size=1)
    )


@pytest.mark.parametrize("extension", ["parquet", "csv"])
def test_source_partition_reads_are_isolated_from_overwrite(
    spark, make, sources, plans, extension
):
    def read_ids(reader: Sources) -> list[tuple]:
        return listed(reader.snapshots("member_plans", [JULY]), "id")

    write_dated_savings_plans(
        plans / f"snapshot={JULY}" / f"old.{extension}", JULY.first_day
    )
    assert read_ids(sources) == [("old",)]
    revisions = MonthlyTable(Location(spark, str(plans)), "snapshot").revisions(JULY)
    draft = revisions.stage(
        make.source("member_plans", {"id": "new", "load_date": JULY.first_day})
    )
    assert (
        read_ids(Sources(spark, str(plans.parent))) == read_ids(sources) == [("old",)]
    )
    revisions.commit(draft)
    assert (read_ids(sources), read_ids(Sources(spark, str(plans.parent)))) == (
        [("old",)],
        [("new",)],
    )


@pytest.mark.parametrize("extension", ["parquet", "csv"])
@pytest.mark.parametrize("stray", [date(2026, 6, 30), date(2026, 8, 1)])
def test_row_in_wrong_partition_fails_read_and_validation(
    spark, sources, plans, tmp_path, extension, stray
):
    july_dir = plans / f"snapshot={JULY}"
    write_dated_savings_plans(
        july_dir / f"sound.{extension}", JULY.first_day, None, date(2026, 7, 31)
    )
    assert (
        Sources(spark, str(plans.parent)).snapshots("member_plans", [JULY]).count() == 2
    )
    write_dated_savings_plans(
        july_dir / f"stray.{extension}", JULY.first_day, stray, JULY.first_day
    )
    with pytest.raises(
        (InvalidSourceFileError, PySparkException), match=f"{stray}.*stray.{extension}"
    ):
        sources.snapshots("member_plans", [JULY]).count()
    report_dir = f"{tmp_path}/report"
    files_df = run_validation(
        spark,
        str(plans),
        SOURCE_SCHEMAS["member_plans"],
        report_dir,
        dated_by="load_date",
    ).files
    ((file, error),) = listed(files_df.filter("fault IS NOT NULL"), "file", "fault")
    assert Path(file).stem == "stray" and str(stray) in error


def test_malformed_month_partition_name_raises(sources, plans):
    write_savings_plan(plans / "snapshot=2026-07" / "a.parquet")
    with pytest.raises(UnsupportedFormatError, match="2026-07"):
        sources.snapshots("member_plans", [JULY])


def test_validation_rejects_entire_partitions_and_reports_each_file(
    spark, plans, tmp_path
):
    write_savings_plan(plans / "snapshot=202605" / "a.parquet")
    write_savings_plan(plans / "snapshot=202605" / "late" / "b.parquet", note=["x"])
    write_savings_plan(plans / "snapshot=202606" / "a.parquet")
    write_savings_plan(
        plans / "snapshot=202606" / "b.parquet",
        id=None,
        maturity_date=["soon"],
        member=["1"],
    )
    write_savings_plan(
        plans / "snapshot=202606" / "c.parquet", id=None, capitalized=None
    )
    write_savings_plan(plans / "one more.parquet", capitalized=[4])
    (plans / "cut.parquet").write_text("PAR1")
    original_contents = {
        file: file.read_bytes() for file in plans.rglob("*") if file.is_file()
    }
    validation = run_validation(
        spark, str(plans), SOURCE_SCHEMAS["member_plans"], f"{tmp_path}/report"
    )
    assert listed(validation.totals(["capitalized"])) == [
        ("202605", True, "", "", "note", 2, Decimal("3.00")),
        ("202606", False, "capitalized,id", "maturity_date", "member", 3, None),
        ("cut.parquet", False, "", "", "", None, None),
        ("one more.parquet", True, "", "", "", 1, Decimal("4.00")),
    ]
    (report_file,) = (tmp_path / "report").glob("*.csv")
    rows = list(csv.DictReader(report_file.read_text().splitlines()))
    failures = [
        (Path(row["file"]).name, row["missing_columns"]) for row in rows if row["fault"]
    ]
    assert (failures, len(rows)) == (
        [("cut.parquet", ""), ("b.parquet", "id"), ("c.parquet", "capitalized,id")],
        7,
    )
    assert {
        file: file.read_bytes() for file in plans.rglob("*") if file.is_file()
    } == original_contents


def test_csv_validation_checks_values_and_matches_read_failures(spark, plans, tmp_path):
    header = "id,capitalized,maturity_date,load_date\n"
    row = "1,1.50,2030-01-01,2026-07-01\n"
    contents = {
        "bare.csv": header,
        "blank.csv": "",
        "other.CSV": 'Note,LOAD_DATE,maturity_date,capitalized,id\n"two\nlines",2026-07-01,,2.25,007\n',
        "ragged.csv": header + row + "2,1.50\n",
        "renamed.csv": header.replace("capitalized", "value") + row,
        "sound.csv": header + row * 2,
        "worded.csv": header + row + "2,plenty,soon,2026-07-01\n",
    }
    plans.mkdir(parents=True)
    for name, content in contents.items():
        (plans / name).write_text(content)
    validation = run_validation(
        spark, str(plans), SOURCE_SCHEMAS["member_plans"], f"{tmp_path}/report"
    )
    assert listed(validation.totals(["capitalized"])) == [
        ("bare.csv", True, "", "", "", 0, None),
        ("blank.csv", False, "capitalized,id,load_date,maturity_date", "", "", 0, None),
        ("other.CSV", True, "", "", "Note", 1, Decimal("2.25")),
        ("ragged.csv", False, "", "", "", 2, None),
        ("renamed.csv", False, "capitalized", "", "value", 1, None),
        ("sound.csv", True, "", "", "", 2, Decimal("3.00")),
        ("worded.csv", False, "", "capitalized,maturity_date", "", 2, None),
    ]
    for name in ("blank.csv", "ragged.csv", "renamed.csv", "worded.csv"):
        with pytest.raises((InvalidSourceFileError, Py4JJavaError), match=name):
            read_file(
                spark, str(plans / name), SOURCE_SCHEMAS["member_plans"]
            ).collect()


def test_mixed_schema_partitions_aggregate_correctly_after_shuffle_join(
    spark, sources, plans, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    for month, amount in (
        (MAY, [1]),
        (JUNE, pa.array([2], pa.int32())),
        (JULY, pa.array([4], pa.int16())),
    ):
        write_savings_plan(
            plans / f"snapshot={month}" / "7.parquet", month, capitalized=amount
        )
    members_df = spark.range(100).selectExpr("string(id) AS id")
    totals_df = (
        sources["member_plans"]
        .join(members_df, "id", "left_semi")
        .groupBy("id")
        .sum("capitalized")
    )
    assert (
        listed(totals_df)
        == listed(totals_df.join(members_df, "id"))
        == [("7", Decimal(7))]
    )


def test_validation_reads_only_current_revision(spark, make, folder):
    table = MonthlyTable(folder / "plans", "snapshot")
    for amount in (1, 2):
        table.replace(JULY, make.table("amount long", (amount,)))
    validation = run_validation(
        spark, table.folder.path, "amount long", f"{folder}/report"
    )
    assert listed(validation.totals(["amount"])) == [("202607", True, "", "", "", 1, 2)]


def test_validation_rejects_missing_source_but_allows_empty_directory(
    spark, plans, tmp_path
):
    with pytest.raises(MissingInputError):
        run_validation(spark, str(plans), "id string", f"{tmp_path}/report")
    plans.mkdir(parents=True)
    assert (
        run_validation(spark, str(plans), "id int", f"{tmp_path}/report")
        .totals(["id"])
        .isEmpty()
    )


def test_cli_validate_fails_on_invalid_file(spark, tmp_path, caplog):
    command = [
        "validate",
        "member_plans",
        "--sources",
        str(tmp_path),
        "--workspace",
        f"{tmp_path}/workspace",
    ]
    write_savings_plan(tmp_path / "member_plans.parquet")
    assert main(command) == 0
    write_savings_plan(tmp_path / "member_plans.parquet", id=None)
    assert main(command) == 1
    assert "1 of the 1 files of member_plans are faulty" in caplog.text
