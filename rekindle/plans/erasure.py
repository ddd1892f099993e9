"""Erase members from all outputs stored by training and monthly runs."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.functions.ids import normalize_id
from rekindle.operators.broadcasts import fits_broadcast
from rekindle.operators.ordering import with_position
from rekindle.operators.rows import with_pushdown_barrier, drop_null_ids, union_by_name
from rekindle.operators.sieve import BloomFilter
from rekindle.operators.skew import count_matching_rows, salted_join
from rekindle.plans.delivery import DELIVERED_OUTPUTS
from rekindle.session import checkpoint, create_local_df, run_concurrently
from rekindle.sources.files import (
    list_stale_outputs,
    is_finished,
    read_csv_as_text,
    write_csv,
)
from rekindle.sources.location import Location
from rekindle.sources.revisions import VersionedFolder, VersionedTable
from rekindle.sources.schemas import conform
from rekindle.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Caps how many outputs share a count job and are rewritten concurrently, regardless of history length.
_OUTPUTS_PER_PASS = 32


class ErasureResult(NamedTuple):
    """The erasure report and the stale folders (`leftovers`) that must still be deleted to complete the erasure.

    `report` has `removed_rows` and the remaining `row_count` for each `version` (null for monthly output), `output`,
    `period` and revision `age`.
    """

    report: DataFrame
    leftovers: list[Location]


class _OutputPartition(NamedTuple):
    """One period of an output. `read` returns its retained revisions, newest first; `amend` rewrites them by age."""

    version: str | None
    name: str
    period: str
    read: Callable[[], list[DataFrame]]
    amend: Callable[[Mapping[int, DataFrame]], None]

    @property
    def member(self) -> Column:
        """The normalized member id. CLV ratings store raw ids; all other outputs already use the warehouse format."""
        return normalize_id(F.col("id")) if self.name == "clv" else F.col("id")


def _iter_stored_outputs(
    version: str | None, tables: Mapping[str, VersionedTable]
) -> Iterator[_OutputPartition]:
    def read_revisions(folder: VersionedFolder) -> list[DataFrame]:
        return [folder.rows(revision) for revision in folder.head().revisions]

    for name, table in tables.items():
        for period in table.started():
            folder = table.revisions(period)
            if (head := folder.head()).revisions:
                yield _OutputPartition(
                    version,
                    name,
                    period,
                    partial(read_revisions, folder),
                    partial(folder.amend, head),
                )


def _iter_delivered_outputs(
    period_folders: Iterable[Location],
) -> Iterator[_OutputPartition]:
    def read(folder: Location) -> list[DataFrame]:
        return [read_csv_as_text(folder)]

    def amend(folder: Location, revisions_by_age: Mapping[int, DataFrame]) -> None:
        write_csv(revisions_by_age[0], folder, replace=True)

    for folder in filter(
        is_finished,
        (period / name for period in period_folders for name in DELIVERED_OUTPUTS),
    ):
        name, period = f"delivered_{folder.name}", folder.parent.name
        yield _OutputPartition(
            None, name, period, partial(read, folder), partial(amend, folder)
        )


def _read_stored_ids(
    outputs: Sequence[_OutputPartition],
    revisions_by_output: Sequence[Sequence[DataFrame]],
) -> DataFrame:
    """Return each row's member `id` with its output index (`number`) and revision `age`."""
    return union_by_name(
        df.select(F.lit(index), F.lit(age), outputs[index].member).toDF(
            "number", "age", "id"
        )
        for index, revisions in enumerate(revisions_by_output)
        for age, df in enumerate(revisions)
    )


def _count_rows_by_revision(ids: DataFrame) -> Counter:
    """Count rows by output index and revision age without reading any stored columns."""
    return Counter(
        {
            (index, age): count
            for index, age, count in ids.groupBy("number", "age").count().collect()
        }
    )


class _Eraser:
    def __init__(self, members: DataFrame):
        self._members = checkpoint(
            drop_null_ids(conform(members, "id string")).distinct()
        )
        self._few = fits_broadcast(self._members)
        self._sieve = None if self._few else BloomFilter(self._members)

    def _affected(self, ids: DataFrame) -> set[tuple]:
        """Return the output index and age of each revision that contains a member to erase. Only ids are read."""
        counts_df = count_matching_rows(
            ids if self._few else self._sieve.sift(ids),
            self._members,
            ["number", "age"],
            self._few,
        )
        return {(row.number, row.age) for row in counts_df.collect() if row.listed_rows}

    def _remaining(self, output: _OutputPartition, df: DataFrame) -> DataFrame:
        keyed_df = with_pushdown_barrier(
            df.withColumn("erased_id", output.member), ["erased_id"]
        )
        erased_ids_df = self._members.select(
            F.col("id").alias("erased_id"), F.lit(True).alias("erased")
        )
        if self._few:
            remaining_df = keyed_df.join(
                F.broadcast(erased_ids_df), "erased_id", "left_anti"
            )
        else:
            joined_df = salted_join(
                self._sieve.sift(keyed_df, "erased_id"),
                erased_ids_df,
                ["erased_id"],
                df.columns,
                "left",
            )
            remaining_df = union_by_name(
                [
                    self._sieve.held_back(keyed_df, "erased_id"),
                    joined_df.filter("erased IS NULL"),
                ]
            )
        if "position" in df.columns:
            previous_positions_df = remaining_df.withColumn(
                "earlier", F.col("position").cast("long")
            ).drop("position")
            remaining_df = with_position(previous_positions_df, ["earlier"])
        return remaining_df.select(*df.columns)

    def erase(self, outputs: Sequence[_OutputPartition]) -> Iterator[tuple]:
        """Rewrite only the revisions that contain a member to erase, and yield the report rows."""
        revisions_by_output = [output.read() for output in outputs]
        ids = _read_stored_ids(outputs, revisions_by_output)
        counts_before, affected_keys = run_concurrently(
            partial(_count_rows_by_revision, ids), partial(self._affected, ids)
        )

        def rewrite_output(index: int, output: _OutputPartition) -> None:
            affected_revisions = {
                age: df
                for age, df in enumerate(revisions_by_output[index])
                if (index, age) in affected_keys
            }
            if affected_revisions:
                output.amend(
                    {
                        age: self._remaining(output, df)
                        for age, df in affected_revisions.items()
                    }
                )

        run_concurrently(
            *(
                partial(rewrite_output, index, output)
                for index, output in enumerate(outputs)
            )
        )
        counts_after = _count_rows_by_revision(
            _read_stored_ids(outputs, [output.read() for output in outputs])
        )
        for index, output in enumerate(outputs):
            for age in range(len(revisions_by_output[index])):
                yield *output[:3], age, counts_before[index, age] - counts_after[
                    index, age
                ], counts_after[index, age]


def run_erasure(
    workspace: Workspace,
    members: DataFrame | Iterable[str],
    *,
    delivery_folder: str | None = None,
    other_tables: Mapping[str, VersionedTable] | None = None,
) -> ErasureResult:
    """Delete the rows of `members` (ids or a DataFrame with `id`) from every period, version and retained revision.

    Also covers delivered files if `delivery_folder` is given, and any `other_tables` with an `id`, such as live scores.
    Priority lists keep their order and are renumbered without gaps; nothing else about other members changes. Source
    data is not modified, so a member who is still inactive there is scored again by the next run. Each version's
    bounds, cut points and reports are also unchanged.

    Each period is updated atomically, so an interrupted erasure can be rerun. Files that contained the members are
    deleted only if the current process wrote them. All others, such as drafts abandoned by earlier runs, are no longer
    readable through the workspace but still contain the members until the returned `leftovers` are deleted.
    """
    spark, other_tables = workspace.folder.spark, other_tables or {}
    eraser = _Eraser(
        members
        if isinstance(members, DataFrame)
        else create_local_df(spark, zip(members), "id string")
    )
    delivery_root = Location(spark, delivery_folder) if delivery_folder else None
    period_folders = (
        [delivery_root / period for period in delivery_root.children("[0-9]" * 6)]
        if delivery_root
        else []
    )
    outputs = [
        *_iter_stored_outputs(None, workspace.member_tables),
        *_iter_stored_outputs(None, other_tables),
    ]
    for version in workspace.training_runs():
        outputs += _iter_stored_outputs(
            version, workspace.training(version).member_tables
        )
    outputs += _iter_delivered_outputs(period_folders)

    report_rows = [
        row
        for batch in batched(outputs, _OUTPUTS_PER_PASS)
        for row in eraser.erase(batch)
    ]
    stale_folders = workspace.leftovers() + [
        folder for table in other_tables.values() for folder in table.leftovers()
    ]
    stale_folders += [
        folder for period in period_folders for folder in list_stale_outputs(period)
    ]
    if stale_folders:
        log.warning(
            "%d outdated folders may still hold the erased members, until they are deleted",
            len(stale_folders),
        )
    schema = "version string, output string, period string, age int, removed_rows long, row_count long"
    return ErasureResult(create_local_df(spark, report_rows, schema), stale_folders)
