"""Completeness checks that determine which monthly snapshot of each source is safe to score on.

Warehouse loads can be late or partial. Scoring on one would make the missing members look as if they had no
products or payments, so a run compares each snapshot with the previous month and falls back when it is too small.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rekindle.errors import IncompleteSnapshotError
from rekindle.functions.calendar import month_index
from rekindle.months import Month
from rekindle.operators.rows import drop_null_ids, union_with_source
from rekindle.rules import DEFAULT_RULES, Rules
from rekindle.sources.tables import Sources

log = logging.getLogger(__name__)

# Tables in a group are read from the same snapshot, so they must all be complete in the same month.
SOURCE_GROUPS = {
    "holdings": ("holdings",),
    "profiles": ("member_profiles",),
    "demographics": ("demographics",),
    "billing": ("invoices", "payments"),
}
GATED_TABLES = tuple(table for tables in SOURCE_GROUPS.values() for table in tables)

# 2^15 registers give HyperLogLog sketches a standard error of about 0.6%.
SKETCH_BITS = 15


def select_presence_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Select `source_table, month, id` for rows that show a member is present, excluding products no longer held."""
    filtered_tables = {
        name: df.filter("held = 1") if name == "holdings" else df
        for name, df in tables.items()
    }
    combined_df = union_with_source(
        {name: df.select("load_date", "id") for name, df in filtered_tables.items()}
    )
    return drop_null_ids(combined_df).select(
        "source_table", month_index("load_date").alias("month"), "id"
    )


def count_snapshot_members(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact count of distinct `members` per `source_table` and snapshot `month`.

    Rows are aggregated per member and year into one bitmap of months for each table, and the bits are then summed.
    """
    month_bit = F.expr("shiftleft(1, coalesce(pmod(month, 12), 0))")
    bitmask_columns = (
        F.when(F.col("source_table") == name, month_bit).otherwise(0).alias(name)
        for name in tables
    )
    bitmasks_df = select_presence_rows(tables).select(
        "id", F.expr("month - pmod(month, 12)").alias("january"), *bitmask_columns
    )
    yearly_bitmaps_df = bitmasks_df.groupBy("id", "january").agg(
        *(F.bit_or(name).alias(name) for name in tables)
    )
    count_exprs = (
        f"struct('{name}' AS source_table, january + {bit} AS month, sum(getbit(`{name}`, {bit})) AS members)"
        for name in tables
        for bit in range(12)
    )
    counts_df = yearly_bitmaps_df.groupBy("january").agg(
        F.expr(f"array({', '.join(count_exprs)})").alias("counts")
    )
    return counts_df.select(F.inline("counts")).filter("members > 0")


def approx_count_snapshot_members(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Approximate `count_snapshot_members` by shuffling small HyperLogLog sketches instead of ids."""
    return (
        select_presence_rows(tables)
        .groupBy("source_table", "month")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("id", SKETCH_BITS)).alias(
                "members_estimate"
            ),
        )
    )


def _is_complete(member_count, previous_count, rules: Rules):
    """Check completeness for either ints or Columns. Integer arithmetic keeps the result exact at the threshold."""
    return (member_count > 0) & (
        member_count * 100 >= previous_count * rules.completeness_percent
    )


def flag_complete(counts_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the previous calendar month's count (`previous_members`) and a `complete` flag to snapshot member counts."""
    month_window = Window.partitionBy("source_table").orderBy("month")
    is_consecutive = F.lag("month").over(month_window) == F.col("month") - 1
    with_previous_df = counts_df.withColumn(
        "previous_members",
        F.when(is_consecutive, F.lag("members").over(month_window)).otherwise(0),
    )
    return with_previous_df.withColumn(
        "complete", _is_complete(F.col("members"), F.col("previous_members"), rules)
    )


class SnapshotRejection(NamedTuple):
    """A snapshot that failed the completeness check, with the first failing table in its group."""

    snapshot: Month
    source_table: str
    members: int
    previous_members: int

    @property
    def reason(self) -> str:
        return "incomplete" if self.members else "empty"

    def __str__(self) -> str:
        counts = (
            f"{self.members} members against {self.previous_members} the month before"
        )
        return f"snapshot {self.snapshot} of {self.source_table} is {self.reason}, with {counts}"


class SnapshotResolution(NamedTuple):
    """The `snapshot` selected for a run, if any, and the newer snapshots that were `rejected`."""

    snapshot: Month | None
    rejected: list[SnapshotRejection]


def _count_members(
    sources: Sources, partitions: set[tuple[str, Month]]
) -> dict[tuple[str, Month], int]:
    """Count the members of each (table, month) partition in a single pass over only those months."""
    months_by_table = defaultdict(list)
    for table, month in sorted(partitions):
        months_by_table[table].append(month)
    counts_df = count_snapshot_members(
        {
            table: sources.snapshots(table, months)
            for table, months in months_by_table.items()
        }
    )
    return dict.fromkeys(partitions, 0) | {
        (row.source_table, Month(row.month)): row.members for row in counts_df.collect()
    }


def judge_snapshots(
    sources: Sources,
    periods: Sequence[Month],
    groups: Iterable[str] = SOURCE_GROUPS,
    rules: Rules = DEFAULT_RULES,
) -> dict[tuple[str, Month], SnapshotResolution]:
    """Run the completeness check and resolve the snapshot for each source group and run period.

    Older months are only counted for groups whose newer months fail, so complete loads scan two months per table.
    """
    member_counts: dict[tuple[str, Month], int] = {}

    def load_missing_counts(
        runs: Iterable[tuple[str, Month]], num_candidates: int
    ) -> None:
        group_months = (
            (group, month)
            for group, period in runs
            for month in (period - num_candidates - 1).through(period - 1)
        )
        if (
            partitions := {
                (table, month)
                for group, month in group_months
                for table in SOURCE_GROUPS[group]
            }
            - member_counts.keys()
        ):
            member_counts.update(_count_members(sources, partitions))

    def find_rejection(group: str, month: Month) -> SnapshotRejection | None:
        table_counts = (
            (table, member_counts[table, month], member_counts[table, month - 1])
            for table in SOURCE_GROUPS[group]
        )
        return next(
            (
                SnapshotRejection(month, *entry)
                for entry in table_counts
                if not _is_complete(*entry[1:], rules)
            ),
            None,
        )

    def resolve_snapshot(group: str, period: Month) -> SnapshotResolution:
        rejected = []
        for month in reversed((period - rules.max_months_back - 1).through(period - 1)):
            if not (rejection := find_rejection(group, month)):
                return SnapshotResolution(month, rejected)
            rejected.append(rejection)
        return SnapshotResolution(None, rejected)

    runs = [(group, period) for group in groups for period in periods]
    # With many runs, most fallback months are scanned for another run anyway, so a second pass would save little.
    load_missing_counts(
        runs,
        num_candidates=(
            1 if len(periods) <= rules.max_months_back else rules.max_months_back + 1
        ),
    )
    unresolved_runs = runs
    for months_back in range(1, rules.max_months_back + 1):
        unresolved_runs = [
            (group, period)
            for group, period in unresolved_runs
            if find_rejection(group, period - months_back)
        ]
        load_missing_counts(unresolved_runs, num_candidates=months_back + 1)
    return {run: resolve_snapshot(*run) for run in runs}


def find_latest_complete_snapshots(
    sources: Sources,
    periods: Sequence[Month],
    groups: Iterable[str] = SOURCE_GROUPS,
    rules: Rules = DEFAULT_RULES,
) -> dict[tuple[str, Month], Month | None]:
    """Return the latest complete snapshot in the lookback window, or None, for each source group and run period."""
    return {
        key: resolution.snapshot
        for key, resolution in judge_snapshots(sources, periods, groups, rules).items()
    }


def require_snapshots(
    sources: Sources,
    run_dates: Sequence[date],
    groups: Iterable[str] = SOURCE_GROUPS,
    rules: Rules = DEFAULT_RULES,
) -> dict[str, dict[date, Month]]:
    """Return the snapshot to read by source group and run date. Log every rejection and raise if none is complete."""
    resolutions = judge_snapshots(
        sources, [Month.of(run_date) for run_date in run_dates], groups, rules
    )
    for (_, period), (snapshot, rejected) in resolutions.items():
        for rejection in rejected:
            log.warning(
                "%s; the run of %s %s",
                rejection,
                period,
                f"reads {snapshot}" if snapshot else "stops",
            )
    for (group, period), (snapshot, rejected) in resolutions.items():
        if snapshot is None:
            message = f"{group}: none of the {len(rejected)} snapshots before {period} is complete"
            raise IncompleteSnapshotError("; ".join([message, *map(str, rejected)]))
    return {
        group: {
            run_date: resolutions[group, Month.of(run_date)].snapshot
            for run_date in run_dates
        }
        for group, _ in resolutions
    }
