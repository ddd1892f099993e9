"""Tests for overwriting a month partition: atomicity of interrupted writes, revision retention and cleanup."""

import itertools
import shutil
from pathlib import Path

import pytest

from rekindle.analysis.quality import compute_revision_totals
from rekindle.cli import main
from rekindle.errors import ConcurrentWriteError, ConfigError, MissingInputError
from rekindle.months import Month
from rekindle.sources import location
from rekindle.sources.files import write_parquet
from rekindle.sources.location import Location
from rekindle.sources.monthly_table import MonthlyTable
from tests.builders import listed

JULY = Month.parse("202607")
AUGUST = Month.parse("202608")


def ids(df) -> list[str]:
    return [member_id for (member_id,) in listed(df, "id")]


def list_revision_folders(table: MonthlyTable, month: Month = JULY) -> set[str]:
    return {
        str(path) for path in Path(table.month_folder(month).path).glob("_revision=*")
    }


@pytest.fixture
def members(make):
    return lambda *names: make.table(
        "id string, period string", *((name, "202607") for name in names)
    )


@pytest.mark.parametrize("in_bulk", [False, True])
def test_month_overwrite_is_atomic_when_interrupted_at_any_step(
    members, folder, monkeypatch, in_bulk
):
    table = MonthlyTable(folder, keep=0)
    outcomes = []
    old_ids = ["first"]
    table.replace(JULY, members(*old_ids))

    def with_interrupt(operation, step_counter, fail_at: int):
        def wrapper(*args):
            if next(step_counter) == fail_at:
                raise KeyboardInterrupt
            return operation(*args)

        return wrapper

    for fail_at in itertools.count():
        new_ids, step_counter = [f"{fail_at}a", f"{fail_at}b"], itertools.count()
        with monkeypatch.context() as patch:
            for name in ("own_name", "publish_text", "move_to", "discard_if_own"):
                patch.setattr(
                    Location,
                    name,
                    with_interrupt(getattr(Location, name), step_counter, fail_at),
                )
            try:
                (
                    table.load(members(*new_ids))
                    if in_bulk
                    else table.replace(JULY, members(*new_ids))
                )
                break
            except KeyboardInterrupt:
                visible_ids = ids(table.read(JULY))
        assert visible_ids in (old_ids, new_ids)
        outcomes = [*outcomes, visible_ids == new_ids]
        old_ids = visible_ids
    assert outcomes[:4] == [False, False, False, True]
    assert (
        ids(table.read(JULY)),
        len(list_revision_folders(table)),
        table.leftovers(),
    ) == (new_ids, 1, [])


def test_retains_configured_number_of_revisions_at_stable_paths(make, members, folder):
    table = MonthlyTable(folder, keep=2)
    august_files = table.replace(AUGUST, members("other")).inputFiles()
    table.replace(JULY, members("0"))
    first_revision_df = table.read(JULY)
    table.replace(JULY, members("1", "1"))
    table.replace(JULY, members())
    assert ids(first_revision_df) == ["0"]
    assert [ids(table.read_revision(JULY, age)) for age in range(3)] == [
        [],
        ["1", "1"],
        ["0"],
    ]
    table.replace(JULY, members("3"))
    assert listed(compute_revision_totals(table, JULY, "id")) == [
        (0, 1, 3),
        (1, 0, 0),
        (2, 2, 2),
    ]
    for age in (3, -1):
        with pytest.raises(MissingInputError, match="expired"):
            table.read_revision(JULY, age)
    assert (len(list_revision_folders(table)), table.read(AUGUST).inputFiles()) == (
        3,
        august_files,
    )
    with pytest.raises(ConfigError):
        MonthlyTable(folder, keep=-1)


def test_retained_revision_can_be_diffed_and_restored_without_copying(members, folder):
    table = MonthlyTable(folder, keep=2)
    for member_ids in (["a", "a", None], ["a", "b"], []):
        table.replace(JULY, members(*member_ids))
    revisions = table.revisions(JULY)
    folders = list_revision_folders(table)
    assert (
        listed(revisions.changes()) == [("a", -1), ("b", -1)]
        and revisions.changes(0).isEmpty()
    )
    assert revisions.restore(2).count() == table.read(JULY).count() == 3
    assert [revisions.read(age).count() for age in range(3)] == [
        3,
        0,
        2,
    ] and list_revision_folders(table) == folders
    assert set(listed(revisions.changes(2))) == {("a", 1), ("b", -1), (None, 1)}
    with pytest.raises(MissingInputError, match="expired"):
        revisions.restore(3)


def test_cli_lists_and_restores_revisions(members, folder, capsys):
    table = MonthlyTable(folder / "features")
    cli_args = ["features", "202607", "--workspace", folder.path]
    table.replace(JULY, members("a", "b", "c"))
    table.replace(JULY, members("c", "d"))
    assert main(["revisions", *cli_args]) == main(["restore", *cli_args]) == 0
    assert (
        "age 1: 3 rows; since then 1 were added and 2 removed"
        in capsys.readouterr().out
    )
    assert ids(table.read(JULY)) == ["a", "b", "c"]
    assert (
        main(["restore", *cli_args, "--age", "2"])
        == main(["restore", "nothing", *cli_args[1:]])
        == 1
    )


def test_uncommitted_draft_is_invisible_and_conflicts_with_later_write(members, folder):
    table = MonthlyTable(folder)
    draft = table.revisions(JULY).stage(members("abandoned").drop("period"))
    assert (table.months(), [orphan.name for orphan in table.leftovers()]) == (
        [],
        [draft.revision.name],
    )
    table.replace(JULY, members("finished"))
    with pytest.raises(ConcurrentWriteError):
        table.revisions(JULY).commit(draft)
    assert (ids(table.read()), len(list_revision_folders(table))) == (["finished"], 1)


def test_expired_revisions_not_written_by_this_run_are_listed_not_deleted(
    members, folder, tmp_path, monkeypatch
):
    original = MonthlyTable(folder / "original", keep=0)
    copy = MonthlyTable(folder / "copy", keep=0)
    original.replace(JULY, members("old"))
    shutil.copytree(tmp_path / "original", tmp_path / "copy")
    for table in (copy, original):
        old_folders = list_revision_folders(table)
        table.replace(JULY, members("new"))
        assert (
            {orphan.path for orphan in table.leftovers()}
            == old_folders
            < list_revision_folders(table)
        )
        with pytest.raises(MissingInputError):
            table.read_revision(JULY, 1)
        # Reset ownership tracking to simulate a later run of the program.
        monkeypatch.setattr(location, "_own_names", {})
    assert not folder.discard_if_own() and folder.exists()


def test_unversioned_partitions_can_be_read_and_overwritten(members, folder):
    table = MonthlyTable(folder)
    write_parquet(members("plain").drop("period"), table.month_folder(JULY))
    table.replace(AUGUST, members("revised"))
    assert listed(table.read_all()) == [("202607", "plain"), ("202608", "revised")]
    table.load(members("next"))
    assert (
        ids(table.read(JULY)),
        ids(table.read_revision(JULY, 1)),
        table.leftovers(),
    ) == (["next"], ["plain"], [])
    table.replace(JULY, members("last"))
    assert [orphan.name[:5] for orphan in table.leftovers()] == ["part-"]


def test_load_with_invalid_month_leaves_table_unchanged(make, members, folder):
    table = MonthlyTable(folder)
    table.replace(JULY, members("old"))
    with pytest.raises(ValueError, match="202613"):
        table.load(
            make.table("id string, period string", ("new", "202607"), ("new", "202613"))
        )
    assert (listed(table.read_all()), table.leftovers()) == ([("202607", "old")], [])
