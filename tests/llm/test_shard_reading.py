import shutil

import pytest

from rekindle.errors import ConfigError, MissingInputError
from rekindle.llm.shard_reading import open_shards, publish_shards, get_remaining_rows
from rekindle.llm.sharding import ShardLayout, assign_shards
from tests.llm.support import collect_sorted_tuples

ROWS, SHARDS = 23, 4


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    shards_dir = tmp_path_factory.mktemp("published") / "shards"
    documents_df = spark.range(ROWS).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, NULL, 'same') AS text", "'x' AS turn"
    )
    publish_shards(
        assign_shards(documents_df, SHARDS, seed=5), str(shards_dir), file_rows=3
    )
    return shards_dir


@pytest.fixture(scope="module")
def opened(spark, published):
    return open_shards(spark, str(published))


def collect_ids_in_read_order(df) -> list[int]:
    return [
        doc_id
        for _, _, doc_id in sorted(df.select("turn", "reader", "doc_id").collect())
    ]


@pytest.mark.parametrize(
    ("consumed", "readers"),
    [(0, 1), (6, 3), (8, 4), (13, 7), (22, 30), (23, 2), (10**12, 2)],
)
def test_resumes_from_offset_with_any_reader_count(opened, consumed, readers):
    shuffled_ids = [
        doc_id
        for _, _, doc_id in sorted(
            opened.documents.select("slot", "shard", "doc_id").collect()
        )
    ]
    remaining_df = get_remaining_rows(opened, consumed, readers)
    assert collect_ids_in_read_order(remaining_df) == shuffled_ids[consumed:]
    assert sorted(remaining_df.select("turn", "reader").collect()) == [
        divmod(n, readers) for n in range(ROWS - consumed)
    ]


@pytest.mark.parametrize("readers", [2, 3])
def test_each_reader_gets_exactly_its_assigned_rows(opened, readers):
    all_readers_df = get_remaining_rows(opened, 5, readers)
    for reader in range(readers):
        assert collect_sorted_tuples(
            get_remaining_rows(opened, 5, readers, reader)
        ) == collect_sorted_tuples(all_readers_df.filter(f"reader = {reader}"))


def test_reader_prunes_partitions_and_pushes_down_slot_filter(opened, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    plan = (
        get_remaining_rows(opened, 13, SHARDS, 2)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    partition_filters, pushed_filters = plan.partition("PartitionFilters")[2].split(
        "PushedFilters"
    )
    assert (
        "= 3)" in partition_filters
        and "GreaterThanOrEqual(slot,3)" in pushed_filters
        and "Exchange" not in plan
    )


def test_open_raises_on_missing_manifest_or_shard(spark, published, opened, tmp_path):
    assert opened.layout == ShardLayout(ROWS, SHARDS, seed=5)
    for excluded_name, expected_error in (
        ("_manifest.json", "no published shards"),
        ("shard=3", "18 rows, but 23"),
    ):
        incomplete_dir = shutil.copytree(
            published,
            tmp_path / expected_error[:2],
            ignore=shutil.ignore_patterns(excluded_name),
        )
        with pytest.raises(MissingInputError, match=expected_error):
            open_shards(spark, str(incomplete_dir))


def test_empty_dataset_round_trips(spark, docs, tmp_path):
    publish_shards(assign_shards(docs(), 2), f"{tmp_path}/none")
    assert get_remaining_rows(open_shards(spark, f"{tmp_path}/none")).isEmpty()


@pytest.mark.parametrize("arguments", [(-1, 1), (0, 0), (0, 2, 2), (0, 2, -1)])
def test_rejects_invalid_offset_and_reader_arguments(opened, arguments):
    with pytest.raises(ConfigError):
        get_remaining_rows(opened, *arguments)
