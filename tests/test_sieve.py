"""Populations that are too large to broadcast. All members are made up."""

import pytest
from pyspark.sql import functions as F

from rekindle import Sources
from rekindle.operators.extraction import Extraction
from rekindle.operators.sieve import BloomFilter
from rekindle.operators.snapshots import GATED_TABLES
from rekindle.sources.schemas import SOURCE_SCHEMAS
from tests.builders import INACTIVE, RUN_DATE, listed, monthly
from tests.stages import recorded_stages


def ids(spark, *range_args: int):
    return spark.range(*range_args).select(F.col("id").cast("string"))


@pytest.mark.parametrize(
    ("limit", "most_passed"),
    [("10MB", 1300), ("1k", 1600), ("100", 6002), ("-1", 6002)],
)
def test_bloom_filter_has_no_false_negatives_and_loses_no_rows(
    spark, make, configure, limit, most_passed
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    members_df = ids(spark, 0, 3000, 5)
    all_ids_df = ids(spark, 3000).union(make.table("id string", None))
    bloom_filter = BloomFilter(members_df)
    df = all_ids_df.union(all_ids_df)
    passed_rows = listed(bloom_filter.sift(df))
    rejected_rows = listed(bloom_filter.held_back(df))
    assert sorted(passed_rows + rejected_rows, key=repr) == listed(df)
    assert (
        set(listed(members_df)).isdisjoint(rejected_rows)
        and len(passed_rows) <= most_passed
    )


def test_bloom_filter_passes_all_rows_on_id_type_mismatch(spark):
    assert BloomFilter(ids(spark, 10)).sift(spark.range(100)).count() == 100


def test_non_member_rows_are_filtered_before_shuffle_for_large_population(
    spark, make, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    holdings = [
        monthly("202608", id=str(member_id), product_key=3) for member_id in range(3000)
    ]
    rows_by_table = dict.fromkeys(GATED_TABLES, holdings[:1]) | {"holdings": holdings}
    tables = {
        name: make.source(name, *rows_by_table.get(name, [])) for name in SOURCE_SCHEMAS
    }
    statuses = (
        monthly("202609", id=str(member_id), status_key=INACTIVE)
        for member_id in range(100)
    )
    tables |= {
        "lookups": make.lookups,
        "member_status": make.source("member_status", *statuses),
    }
    history_df = Extraction(Sources(spark, tables=tables), [RUN_DATE]).table(
        "product_history"
    )
    with recorded_stages(spark) as stages:
        assert listed(history_df, "id", "product_count") == sorted(
            ((str(i), 2) for i in range(100)), key=repr
        )
    assert 0 < sum(stage.shuffled_rows for stage in stages) < 1000
