"""Completeness and data quality checks for the monthly loads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rekindle.analysis.quality import (
    audit_loads,
    find_duplicate_members,
    compute_source_coverage,
)
from rekindle.functions.calendar import date_to_period, index_to_period
from rekindle.months import Month
from rekindle.operators.population import get_inactive_members
from rekindle.operators.rows import union_with_source
from rekindle.operators.sizes import compute_group_sizes
from rekindle.operators.snapshots import (
    GATED_TABLES,
    count_snapshot_members,
    approx_count_snapshot_members,
    flag_complete,
    judge_snapshots,
    find_latest_complete_snapshots,
)
from rekindle.plans.loading import run_source_load
from rekindle.queries.schedule import JUNE, SEPTEMBER
from rekindle.session import (
    checkpoint,
    create_scratch_folder,
    create_local_df,
    run_concurrently,
)
from rekindle.sources.location import Location
from rekindle.sources.schemas import SNAPSHOT_TABLES
from rekindle.sources.tables import Sources, resolve_source_path

_JUNE_TO_NOVEMBER = Month.of(JUNE).through(Month.of(SEPTEMBER) + 2)


def _with_snapshot_column(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "month", index_to_period(F.col("month"))
    ).withColumnRenamed("month", "snapshot")


def snapshot_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct members per snapshot of `GATED_TABLES` and flag whether each passes the completeness check."""
    sources = Sources(spark, data_dir)
    return _with_snapshot_column(
        flag_complete(
            count_snapshot_members({name: sources[name] for name in GATED_TABLES})
        )
    )


def approx_snapshot_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact row counts and approximate member counts per snapshot, as a cheap preliminary load check."""
    sources = Sources(spark, data_dir)
    return _with_snapshot_column(
        approx_count_snapshot_members({name: sources[name] for name in GATED_TABLES})
    )


def resolve_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the snapshot per source group for each run from June to November; null where the run would fail."""
    resolved = find_latest_complete_snapshots(
        Sources(spark, data_dir), _JUNE_TO_NOVEMBER
    )
    rows = [
        (
            str(period),
            group,
            *(
                (str(snapshot), (period - 1).index - snapshot.index)
                if snapshot
                else (None, None)
            ),
        )
        for (group, period), snapshot in resolved.items()
    ]
    return create_local_df(
        spark,
        rows,
        "period string, source_group string, snapshot string, months_back int",
    )


def snapshot_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List snapshots the June to November runs would reject, with the failing table's current and previous counts."""
    rows = [
        (
            str(period),
            group,
            str(rejection.snapshot),
            *rejection[1:],
            rejection.reason,
            str(selected) if selected else None,
        )
        for (group, period), (selected, rejections) in judge_snapshots(
            Sources(spark, data_dir), _JUNE_TO_NOVEMBER
        ).items()
        for rejection in rejections
    ]
    schema = (
        "period string, source_group string, snapshot string, source_table string, "
        "members bigint, previous_members bigint, reason string, used_snapshot string"
    )
    return create_local_df(spark, rows, schema)


def source_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, late-arriving and duplicate rows in each monthly load of the three fact tables."""
    sources = Sources(spark, data_dir)
    products = sources["lookups"].filter("kind = 'product'").select("product_key")
    concepts = sources["lookups"].filter("kind = 'concept'").select("concept")
    codes_by_table = {"holdings": products, "invoices": concepts, "payments": concepts}
    return union_with_source(
        {
            name: audit_loads(sources[name], codes)
            for name, codes in codes_by_table.items()
        }
    )


def repeated_member_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate members in snapshots of tables that should have one row per member."""
    sources = Sources(spark, data_dir)
    tables = ("member_profiles", "demographics", "segments")
    return union_with_source(
        {name: find_duplicate_members(sources[name]) for name in tables}
    )


def population_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage of September's inactive population for each monthly source and snapshot."""
    sources = Sources(spark, data_dir)
    population = checkpoint(
        get_inactive_members(
            sources["member_status"], sources["lookups"], [SEPTEMBER]
        ).select("id")
    )
    return compute_source_coverage(
        {name: sources[name] for name in (*GATED_TABLES, "segments", "member_plans")},
        population,
    )


def source_month_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every table with a load date into monthly partitions, then count the rows and members read from each."""
    landing_dir = Location(spark, data_dir)
    lake_dir = create_scratch_folder(spark)
    run_concurrently(
        *(
            partial(
                run_source_load,
                spark,
                name,
                resolve_source_path(landing_dir, name),
                lake_dir,
            )
            for name in SNAPSHOT_TABLES
        )
    )
    sources = Sources(spark, lake_dir)
    df = union_with_source(
        {name: sources[name].select("id", "load_date") for name in SNAPSHOT_TABLES},
        "source_table",
    )
    return compute_group_sizes(
        df.withColumn("snapshot", date_to_period("load_date")),
        ["source_table", "snapshot"],
    )
