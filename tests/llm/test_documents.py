from collections import Counter

import pytest
from pyspark.sql import functions as F

from rekindle.llm.documents import row_key, join_results
from rekindle.session import checkpoint
from tests.llm.support import add_conflicting_columns

NUM_ROWS = 240_000


@pytest.fixture(scope="module")
def crowded(spark):
    """Return skewed documents (a third are duplicates with a null ID) and results for the null and even IDs."""
    doc_id = F.when(F.col("id") % 3 > 0, F.col("id"))
    documents_df = spark.range(NUM_ROWS, numPartitions=16).select(
        doc_id.alias("doc_id"), F.lit("same").alias("text")
    )
    counts_df = (
        documents_df.filter("doc_id IS NULL OR doc_id % 2 = 0")
        .groupBy(row_key())
        .agg(F.count("*").alias("rows"))
    )
    return documents_df, checkpoint(
        counts_df.withColumn("answer", F.coalesce("row_key.doc_id", F.lit(-1)))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_each_row_once(crowded, no_broadcasts, how):
    documents_df, results_df = crowded
    joined_df = join_results(
        add_conflicting_columns(documents_df, "rows", "row_key", "answer"),
        row_key(),
        results_df,
        how,
    )
    assert joined_df.columns == [
        "doc_id",
        "text",
        "rows",
        "row_key",
        "odd.name",
        "answer",
    ]
    actual = (
        joined_df.groupBy("rows", F.expr("answer = coalesce(doc_id, -1)"))
        .count()
        .collect()
    )
    expected_unmatched = {("mine", None, NUM_ROWS // 3)} if how == "left" else set()
    assert (
        set(map(tuple, actual))
        == {("mine", True, 2 * NUM_ROWS // 3)} | expected_unmatched
    )


def test_skewed_key_is_spread_across_partitions(crowded, no_broadcasts, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    documents_df, results_df = crowded
    partitions_df = join_results(documents_df, row_key(), results_df).select(
        "doc_id", F.spark_partition_id().alias("task")
    )
    rows_per_task = Counter(
        row["task"]
        for row in partitions_df.toArrow().to_pylist()
        if row["doc_id"] is None
    )
    assert (
        rows_per_task.total() == NUM_ROWS // 3
        and max(rows_per_task.values()) < rows_per_task.total() / 3
    )


def test_left_join_with_empty_results_keeps_all_rows(crowded, no_broadcasts):
    documents_df, results_df = crowded
    joined_df = join_results(documents_df, row_key(), results_df.limit(0), "left")
    assert tuple(joined_df.agg(F.count("*"), F.count("answer")).first()) == (
        NUM_ROWS,
        0,
    )
