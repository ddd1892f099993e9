"""Exact distinct member counts for a few large groups, such as table snapshots, with bounded memory per task.

`count_distinct` holds state for every member of every group in both its map and reduce tasks, and Spark sizes both by
compressed bytes. Here the map tasks hold no per-member state, and the reduce tasks are sized by row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.operators.broadcasts import broadcast_small_lookup
from rekindle.operators.rows import drop_null_ids, union_by_name
from rekindle.session import checkpoint

ROWS_PER_TASK = 5_000_000

# A member is a hot key within a group once it reaches about 1% of a task's rows: 5 of the 500 sampled per task.
_SAMPLE_ROWS_PER_TASK = 500
_HOT_KEY_SAMPLE_THRESHOLD = 5
_WORD_BITS = 64


def _assign_group_numbers(
    df: DataFrame, groups_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `id` and `group_no` for each row with a non-null id. The join on the group keys is null-safe."""
    lookup_df = groups_df.select(
        "group_no", *(F.col(key).alias(f"group_{key}") for key in keys)
    )
    join_conditions = [F.col(key).eqNullSafe(F.col(f"group_{key}")) for key in keys]
    return (
        drop_null_ids(df.select("id", *keys))
        .join(F.broadcast(lookup_df), join_conditions)
        .select("id", "group_no")
    )


def _deduplicate_hot_members(members_df: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Deduplicate the (member, group) pairs in `members_df` that are frequent in `sample_df`, to avoid task skew.

    A hot key that the sample misses just keeps its duplicates, so the distinct rows do not depend on the sample.
    """
    sample_counts_df = sample_df.groupBy(*members_df.columns).count()
    hot_keys_df = checkpoint(
        sample_counts_df.filter(F.col("count") >= _HOT_KEY_SAMPLE_THRESHOLD).drop(
            "count"
        )
    )
    return union_by_name(
        [
            members_df.join(
                broadcast_small_lookup(hot_keys_df), members_df.columns, "left_anti"
            ),
            hot_keys_df,
        ]
    )


def _count_members_by_group(members_df: DataFrame, num_partitions: int) -> DataFrame:
    """Count distinct members per group: partition by id, build a bitmap of each member's groups and sum the bits."""
    word_index = F.expr(f"group_no div {_WORD_BITS}")
    bitmask = F.expr(f"shiftleft(1L, int(group_no % {_WORD_BITS}))")
    # Group on binary ids: string keys would reserve a memory page for an extra hash map too small for a task's members.
    binary_ids_df = members_df.withColumn(
        "id", F.col("id").cast("string").cast("binary")
    )
    # Set the partition count explicitly, or Spark would coalesce partitions based on their compressed size.
    bitmaps_df = (
        binary_ids_df.repartition(num_partitions, "id")
        .groupBy("id", word_index.alias("word"))
        .agg(F.bit_or(bitmask).alias("bits"))
    )
    bit_sums = F.expr(
        f"array({', '.join(f'sum(getbit(bits, {bit}))' for bit in range(_WORD_BITS))})"
    )
    word_counts_df = bitmaps_df.groupBy("word").agg(bit_sums.alias("counts"))
    bit_counts_df = word_counts_df.select(
        "word", F.posexplode("counts").alias("place", "members")
    )
    return bit_counts_df.selectExpr(
        f"word * {_WORD_BITS} + place AS group_no", "members"
    )


def compute_group_sizes(
    df: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Group by `keys` and return `row_count`, the distinct `members` count and any `extra_aggs`.

    `df` is scanned three times. The groups must be few enough to broadcast, but can have any number of rows and members.
    """
    sizes_df = df.groupBy(*keys).agg(F.count("*").alias("row_count"), *extra_aggs)
    groups_df = checkpoint(
        sizes_df.coalesce(1).withColumn("group_no", F.monotonically_increasing_id())
    )
    total_rows = groups_df.agg(F.sum("row_count")).first()[0] or 0
    num_partitions = max(
        total_rows // rows_per_task + 1, df.sparkSession.sparkContext.defaultParallelism
    )
    sample_df = df.sample(min(_SAMPLE_ROWS_PER_TASK / rows_per_task, 1.0), seed=0)
    members_df = _deduplicate_hot_members(
        _assign_group_numbers(df, groups_df, keys),
        _assign_group_numbers(sample_df, groups_df, keys),
    )
    counts_df = groups_df.join(
        _count_members_by_group(members_df, num_partitions), "group_no", "left"
    ).fillna(0, ["members"])
    return counts_df.select(
        *keys, "row_count", "members", *sizes_df.columns[len(keys) + 1 :]
    )
