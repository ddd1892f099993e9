"""Skew-resistant joins that distribute the rows of a hot key across many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.operators.broadcasts import fits_broadcast
from rekindle.operators.rows import union_with_source
from rekindle.session import checkpoint, shuffle_partitions

TILE_COLUMNS = ["left_block", "right_block"]

# Salts are hash partitioned, so with only one salt per partition some partitions would get several and others none.
_SALTS_PER_PARTITION = 8


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have one row per join key. `df` is scanned twice.

    Rows are salted with a hash of `salt_columns`. Each lookup row is replicated once per salt that its key actually
    uses, so ordinary keys are not replicated.
    """
    salt = F.pmod(
        F.xxhash64(*salt_columns),
        F.lit(_SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)),
    )
    salted_df = df.withColumn("salt", salt)
    salted_lookup_df = (
        salted_df.select(*join_keys, "salt").distinct().join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "salt"], how).drop("salt")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if the measured size of `lookup_df` allows it, and `salted_join` otherwise.

    Callers should checkpoint either side if it is expensive to recompute.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, salt_columns, how)


def count_matching_rows(
    df: DataFrame,
    members_df: DataFrame,
    group_keys: Sequence[str],
    broadcast_members: bool,
) -> DataFrame:
    """Group by `group_keys` and count all rows (`row_count`) and those whose `id` is in `members_df` (`listed_rows`).

    `members_df` must have distinct ids. Set `broadcast_members` only after measuring its size. Without a broadcast,
    rows are pre-aggregated by id before the join.
    """
    lookup_df = members_df.select("id", F.lit(1).alias("listed"))
    if broadcast_members:
        joined_df = df.withColumn("size", F.lit(1)).join(
            F.broadcast(lookup_df), "id", "left"
        )
    else:
        joined_df = (
            df.groupBy("id", *group_keys)
            .agg(F.count("*").alias("size"))
            .join(lookup_df, "id", "left")
        )
    matched_count = F.expr("sum(size * coalesce(listed, 0))")
    return joined_df.groupBy(*group_keys).agg(
        F.sum("size").alias("row_count"), matched_count.alias("listed_rows")
    )


def replicate_to_tiles(
    df: DataFrame,
    side: str,
    salt_columns: Sequence[str],
    block_counts: Sequence[Column],
) -> DataFrame:
    """Add `TILE_COLUMNS` to the 'left' or 'right' `side` of a join, given the `block_counts` of both sides.

    Each row is hashed into one block on its own side and replicated once per block on the other side.
    """
    counts_by_column = dict(
        zip(TILE_COLUMNS, (count.cast("long") for count in block_counts), strict=True)
    )
    hashed_column, exploded_column = (
        TILE_COLUMNS if side == "left" else reversed(TILE_COLUMNS)
    )
    hashed_df = df.withColumn(
        hashed_column,
        F.pmod(F.xxhash64(*salt_columns), counts_by_column[hashed_column]),
    )
    return hashed_df.withColumn(
        exploded_column,
        F.explode(F.sequence(F.lit(0), counts_by_column[exploded_column] - 1)),
    )


def find_hot_keys(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    rows_per_block: int,
) -> DataFrame:
    """Return the keys that exceed `rows_per_block` on either side, with the `left_blocks` and `right_blocks` needed."""
    combined_df = union_with_source(
        {"left": left_df.select(*join_keys), "right": right_df.select(*join_keys)},
        "side",
    )
    block_counts = (
        F.greatest(
            F.ceil(F.count_if(F.col("side") == side) / rows_per_block), F.lit(1)
        ).alias(f"{side}_blocks")
        for side in ("left", "right")
    )
    return checkpoint(
        combined_df.groupBy(*join_keys)
        .agg(*block_counts)
        .filter("left_blocks > 1 OR right_blocks > 1")
    )


def tile_by_key(
    df: DataFrame,
    side: str,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    hot_keys_df: DataFrame,
) -> DataFrame:
    """Apply `replicate_to_tiles` per key, using multiple tiles for keys in `hot_keys_df` and one for any other."""
    joined_df = join_lookup(df, hot_keys_df, join_keys, salt_columns, "left")
    block_counts = [
        F.coalesce(name, F.lit(1)) for name in ("left_blocks", "right_blocks")
    ]
    tiled_df = replicate_to_tiles(joined_df, side, salt_columns, block_counts).select(
        *df.columns, *TILE_COLUMNS
    )
    # Set the partition count explicitly, or Spark would coalesce the tiles: it sizes tasks by input, not output.
    return tiled_df.repartition(
        shuffle_partitions(df.sparkSession), *join_keys, *TILE_COLUMNS
    )


def tiled_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    rows_per_block: int = 500,
) -> DataFrame:
    """Inner join two DataFrames, distributing each hot key across tasks. Both sides are scanned more than once.

    Each side of a hot key is hashed into blocks of about `rows_per_block` rows, and every pair of left and right
    blocks is joined in its own tile. No single task ever holds all of the key's rows, even during tile assignment.
    """
    hot_keys_df = find_hot_keys(left_df, right_df, join_keys, rows_per_block)
    if hot_keys_df.isEmpty():
        return left_df.join(right_df.hint("merge"), list(join_keys))
    left_tiles_df = tile_by_key(
        left_df, "left", join_keys, left_df.columns, hot_keys_df
    )
    right_tiles_df = tile_by_key(
        right_df, "right", join_keys, right_df.columns, hot_keys_df
    )
    return left_tiles_df.join(
        right_tiles_df.hint("merge"), [*join_keys, *TILE_COLUMNS]
    ).drop(*TILE_COLUMNS)
