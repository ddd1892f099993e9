"""Tests for exact distinct member counts on large groups with bounded task memory. All member data is synthetic."""

import pytest
from pyspark.sql import functions as F

from rekindle.analysis.quality import summarize_snapshots
from rekindle.operators.sizes import compute_group_sizes
from rekindle.queries.loads import source_month_load
from rekindle.sources.schemas import SNAPSHOT_TABLES
from tests.builders import listed, monthly
from tests.stages import recorded_stages

NUM_MONTHS = 16
# Spark allocates memory in pages, so even the smaller size must make every aggregate allocate its first page.
FEW, MANY = 10_000, 40_000


def build_member_months(spark, num_members: int):
    """Return a single-partition DataFrame with one row per member and month."""
    return spark.range(0, num_members * NUM_MONTHS, 1, 1).selectExpr(
        f"string(id div {NUM_MONTHS}) AS id",
        f"add_months(DATE'2025-01-01', int(id % {NUM_MONTHS})) AS load_date",
    )


def measure_peak_task_memory(spark, count_fn, num_members: int) -> int:
    with recorded_stages(spark) as stages:
        assert (
            listed(count_fn(num_members), "row_count", "members")
            == [(num_members, num_members)] * NUM_MONTHS
        )
    return max(stage.task_memory for stage in stages)


def test_source_month_load_memory_does_not_grow_with_member_count(
    spark, make, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")

    def load_counts(num_members: int):
        plans_df = make.source("member_plans").unionByName(
            build_member_months(spark, num_members), allowMissingColumns=True
        )
        for name in SNAPSHOT_TABLES:
            df = (
                plans_df
                if name == "member_plans"
                else make.source(name, monthly("202607"))
            )
            df.write.parquet(f"{tmp_path}/{num_members}/{name}.parquet")
        return source_month_load(session, f"{tmp_path}/{num_members}").filter(
            "source_table = 'member_plans'"
        )

    assert measure_peak_task_memory(
        spark, load_counts, MANY
    ) < 1.25 * measure_peak_task_memory(spark, load_counts, FEW)


def test_snapshot_summary_memory_does_not_grow_with_member_count(spark):
    def summarize(num_members: int):
        return summarize_snapshots(
            build_member_months(spark, num_members).withColumn(
                "snapshot", F.date_format("load_date", "yyyyMM")
            )
        )

    assert measure_peak_task_memory(
        spark, summarize, MANY
    ) < 1.25 * measure_peak_task_memory(spark, summarize, FEW)


def test_group_sizes_task_heap_does_not_grow_with_member_count(spark):
    """Check task heap usage, which includes every reserved page, unlike the operator-reported peak memory."""

    def measure_peak_task_heap(num_members: int) -> int:
        with recorded_stages(spark) as stages:
            sizes_df = compute_group_sizes(
                build_member_months(spark, num_members), ["load_date"]
            )
            assert (
                listed(sizes_df, "row_count", "members")
                == [(num_members, num_members)] * NUM_MONTHS
            )
        return max(stage.task_heap for stage in stages)

    assert measure_peak_task_heap(MANY) < 1.1 * measure_peak_task_heap(FEW)


@pytest.mark.parametrize(
    ("kind", "ids"),
    [("string", ["a", "A", "\u00e9", "e\u0301", "a\0"]), ("long", [-7, 0, 7])],
)
def test_distinct_count_compares_ids_exactly(make, kind, ids):
    df = make.table(
        f"month int, id {kind}", *((1, member_id) for member_id in [*ids, *ids, None])
    )
    assert listed(compute_group_sizes(df, ["month"])) == [
        (1, 2 * len(ids) + 1, len(ids))
    ]


@pytest.mark.parametrize("rows_per_task", [400, 2_000, 1_000_000])
def test_group_sizes_are_exact_with_null_keys_duplicates_and_over_64_groups(
    spark, make, rows_per_task
):
    generated_df = spark.range(0, 9_000, 1, 3).selectExpr(
        "element_at(array('a', '', NULL), int(id % 3) + 1) AS kind",
        "nullif(id % 47, 0) AS month",
        "CASE WHEN id % 5 = 0 THEN 'busy' WHEN id % 11 > 0 THEN string(pmod(hash(id), 90)) END AS id",
    )
    edge_cases = [
        ("nameless", 1, None),
        *(("spelled", 1, member_id) for member_id in ("7", "07", "7 ", "")),
    ]
    df = generated_df.union(
        make.table("kind string, month long, id string", *edge_cases)
    )
    max_id = F.max("id").alias("last")
    expected_df = df.groupBy("kind", "month").agg(
        F.count("*"), F.count_distinct("id"), max_id
    )
    sizes_df = compute_group_sizes(
        df, ["kind", "month"], max_id, rows_per_task=rows_per_task
    )
    assert sizes_df.columns == ["kind", "month", "row_count", "members", "last"]
    assert listed(sizes_df) == listed(expected_df)


def test_empty_input_returns_no_groups(make):
    assert (
        listed(compute_group_sizes(make.table("kind string, id string"), ["kind"]))
        == []
    )


def test_skewed_member_rows_are_aggregated_before_shuffle(spark):
    df = spark.range(0, 20_000, 1, 2).selectExpr(
        "id % 2 AS month", "if(id < 100, string(id), 'busy') AS id"
    )
    with recorded_stages(spark) as stages:
        assert listed(compute_group_sizes(df, ["month"], rows_per_task=5_000)) == [
            (0, 10_000, 51),
            (1, 10_000, 51),
        ]
    assert max(stage.shuffled_rows for stage in stages) < 200
