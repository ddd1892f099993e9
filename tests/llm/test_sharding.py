import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rekindle.errors import ConfigError
from rekindle.llm.feistel import FeistelPermutation
from rekindle.llm.queries import shard_listing
from rekindle.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    assert_no_python_udfs,
    add_conflicting_columns,
    generate_text,
    collect_sorted_tuples,
)


def assert_balanced_and_contiguous(
    assignments: list[tuple[int, int]], num_shards: int
) -> None:
    assert sorted(assignments) == sorted(
        (position % num_shards, position // num_shards)
        for position in range(len(assignments))
    )


def collect_permuted_positions(spark, permutation: FeistelPermutation) -> list[int]:
    return [
        row[0]
        for row in spark.range(permutation.size)
        .select(permutation.forward(F.col("id")))
        .collect()
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 7, 16, 17, 91, 1025, 10_101])
def test_permutation_is_invertible_for_any_size(spark, size):
    permutation = FeistelPermutation(size, seed=size)
    permuted_df = spark.range(-1, size + 1).select(
        "id", permutation.forward(F.col("id")).alias("position")
    )
    rows = permuted_df.withColumn(
        "back", permutation.backward(F.col("position"))
    ).collect()
    assert sorted(row.position for row in rows[1:-1]) == list(range(size))
    assert [row.back for row in rows] == [None, *range(size), None]


def test_positions_match_reference_feistel_with_unbounded_cycle_walking(spark):
    size, height, width = 91, 10, 10
    hashes_df = spark.range(8 * width).selectExpr(
        f"pmod(xxhash64(5L, int(id DIV {width}), id % {width}), {height})"
    )
    shifts = np.array(hashes_df.collect()).reshape(8, width)

    def cycle_walk(index: int) -> int:
        left, right = divmod(index, width)
        for round_shifts in shifts:
            left, right = right, (left + round_shifts[right]) % height
        return (
            position
            if (position := left * width + right) < size
            else cycle_walk(position)
        )

    assert collect_permuted_positions(spark, FeistelPermutation(size, seed=5)) == [
        cycle_walk(index) for index in range(size)
    ]


def test_indices_beyond_32_bits_round_trip(spark):
    permutation = FeistelPermutation(30_000_000_007)
    permuted_df = spark.range(0, permutation.size, 29_999_999).withColumn(
        "position", permutation.forward(F.col("id"))
    )
    assert permuted_df.filter(
        ~permutation.backward(F.col("position")).eqNullSafe(F.col("id"))
    ).isEmpty()


def test_positions_are_uncorrelated_across_adjacent_rows_and_seeds(spark):
    first, second = (
        np.array(collect_permuted_positions(spark, FeistelPermutation(20_000, seed)))
        for seed in (0, 1)
    )
    for a, b in [(np.arange(20_000), first), (first[1:], first[:-1]), (first, second)]:
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.03
    bucket_counts = Counter(first[:2000] % 10)
    assert 150 < min(bucket_counts.values()) <= max(bucket_counts.values()) < 250


def test_assigns_all_edge_case_rows_independently_of_partitioning(docs):
    rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (1, "b"),
        (2, generate_text(0, 200_000)),
        *[(3, "same")] * 30,
        (-4, None),
    ]
    df = add_conflicting_columns(
        docs(*rows), "shard", "slot", "row_number", "position", "slice", "row", "copy"
    )
    df = df.withColumn("tags", F.create_map(F.lit("k"), "doc_id"))
    sharded_df, layout = assign_shards(df, 5, seed=3)
    assert_no_python_udfs(sharded_df)
    assert_balanced_and_contiguous(
        collect_sorted_tuples(sharded_df.select("shard", "slot")), 5
    )
    added_columns = ("shard", "slot", "row_number")
    assert collect_sorted_tuples(
        sharded_df.drop(*added_columns)
    ) == collect_sorted_tuples(df.drop(*added_columns))
    assert collect_sorted_tuples(
        assign_shards(df.repartition(7), 5, seed=3).documents
    ) == collect_sorted_tuples(sharded_df)
    assert (
        sharded_df.filter(
            layout.row_number(F.col("shard"), F.col("slot")) == F.col("row_number")
        ).count()
        == 36
    )


def test_numbers_rows_in_storage_order_without_shuffle(spark, tmp_path, configure):
    path = str(tmp_path / "documents")
    df = add_conflicting_columns(
        spark.range(0, 3000, 1, 3).selectExpr("id AS doc_id", "string(id) AS text"),
        "row_number",
        "end",
    )
    df.write.option("parquet.block.size", 1024).parquet(path)
    whole_files_df = assign_shards(
        spark.read.parquet(path), 7, as_stored=True
    ).documents
    assert (
        "Exchange hash"
        not in whole_files_df._jdf.queryExecution().executedPlan().toString()
    )
    expected = collect_sorted_tuples(
        assign_shards(df, 7).documents.select(
            "doc_id", "row_number", "shard", "slot", "end"
        )
    )
    assert (
        collect_sorted_tuples(
            whole_files_df.select("doc_id", "row_number", "shard", "slot", "end")
        )
        == expected
    )
    configure("spark.sql.files.maxPartitionBytes", "4096")
    split_files_df = assign_shards(
        spark.read.parquet(path), 7, as_stored=True
    ).documents
    assert (
        collect_sorted_tuples(
            split_files_df.select("doc_id", "row_number", "shard", "slot", "end")
        )
        == expected
    )
    with pytest.raises(ConfigError, match="filtered"):
        assign_shards(spark.read.parquet(path).filter("doc_id != 5"), 7, as_stored=True)


def test_shard_file_name_order_matches_slot_order(docs, tmp_path):
    sharded = assign_shards(add_conflicting_columns(docs(*map(str, range(100)))), 3)
    assert collect_sorted_tuples(
        write_shards(sharded, f"{tmp_path}/out", file_rows=8)
    ) == collect_sorted_tuples(sharded.documents)
    for shard, row_count in enumerate([34, 33, 33]):
        tables = [
            pq.read_table(path)
            for path in sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        ]
        assert [slot for table in tables for slot in table["slot"].to_pylist()] == list(
            range(row_count)
        )
        assert max(map(len, tables)) == 8


@pytest.mark.parametrize("count", [0, 2])
@pytest.mark.parametrize("as_stored", [False, True])
def test_handles_fewer_rows_than_shards(spark, docs, tmp_path, count, as_stored):
    docs(*["a"] * count).write.parquet(f"{tmp_path}/in")
    sharded = assign_shards(
        spark.read.parquet(f"{tmp_path}/in"), 40, as_stored=as_stored
    )
    assert collect_sorted_tuples(
        write_shards(sharded, f"{tmp_path}/out").select("shard", "slot")
    ) == [(n, 0) for n in range(count)]


def test_listing_matches_source_documents(spark, sample_dir, sample_documents):
    listing = shard_listing(spark, sample_dir).collect()
    assert_balanced_and_contiguous([(row.shard, row.slot) for row in listing], 40)
    texts = {
        document["doc_id"]: document["text"].encode() for document in sample_documents
    }
    expected = {
        doc_id: (len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: (row.size, row.text_crc32, row.law, row.grown_shard)
        for row in listing
    } == expected
