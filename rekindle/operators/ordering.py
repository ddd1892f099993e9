"""Global row numbers and running totals, without moving all rows to a single partition.

Rows are range-partitioned and sorted, each partition is processed independently, and the totals of preceding
partitions are added as offsets. Partitions are checkpointed, so losing an executor cannot reassign rows between them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rekindle.session import checkpoint, create_local_df


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort and checkpoint, adding `slice` (partition id, in sort order) and `serial` (consecutive within a partition)."""
    index_cols = {
        "slice": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    return checkpoint(df.orderBy(*order_by).withColumns(index_cols))


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add `position`, a 1-based global row number ordered by `order_by`, which must have no ties."""
    sorted_df = _range_partition_and_sort(df, order_by)
    partition_stats = sorted_df.groupBy("slice").agg(
        F.count("*").alias("size"), F.min("serial").alias("first_serial")
    )
    offsets, next_position = [], 1
    for partition in sorted(partition_stats.collect()):
        offsets.append((partition.slice, next_position - partition.first_serial))
        next_position += partition.size
    broadcast_offsets = F.broadcast(
        create_local_df(df.sparkSession, offsets, "slice int, shift long")
    )
    return sorted_df.join(broadcast_offsets, "slice").select(
        *df.columns, F.expr("serial + shift").alias("position")
    )


def compute_running_totals(
    df: DataFrame, group_col: str, order_col: str, amount_cols: Sequence[str]
) -> DataFrame:
    """Replace `amount_cols` with their cumulative sums per `group_col`, ordered by `order_col` and including ties.

    Intended for a few very large groups. Use a regular window for many small ones.
    """
    sorted_df = _range_partition_and_sort(df, [group_col, order_col])
    preceding_partitions = (
        Window.partitionBy(group_col)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sorted_df.groupBy(group_col, "slice").agg(
        *(
            F.coalesce(F.sum(F.sum(name)).over(preceding_partitions), F.lit(0)).alias(
                f"carried_{name}"
            )
            for name in amount_cols
        )
    )
    within_partition = Window.partitionBy(group_col, "slice").orderBy(order_col)
    totals = {
        name: F.sum(name).over(within_partition) + F.col(f"carried_{name}")
        for name in amount_cols
    }
    broadcast_offsets = F.broadcast(offsets)
    return (
        sorted_df.join(broadcast_offsets, [group_col, "slice"])
        .withColumns(totals)
        .select(*df.columns)
    )
