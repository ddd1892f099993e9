"""Shuffle a corpus deterministically into equal-sized shards.

Each row gets a global row number, which a Feistel permutation maps to its position in the shuffled corpus. Positions
are assigned to shards round-robin, so the mapping between row number and (shard, slot) is pure arithmetic in both
directions. Rows are not partitioned by text or source, so the shards cannot be skewed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.errors import ConfigError
from rekindle.llm.documents import (
    row_key,
    temp_column_name,
    with_struct_fields,
    join_results,
    with_row_numbers,
)
from rekindle.llm.feistel import FeistelPermutation
from rekindle.llm.spans import let
from rekindle.operators.ordering import compute_running_totals
from rekindle.session import checkpoint


@dataclass(frozen=True)
class ShardLayout:
    """Parameters that map a row number to its shard and slot, and back again when a reader resumes."""

    rows: int
    shards: int
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shards < 1:
            raise ConfigError("there must be at least one shard")

    def place(self, row_number: Column) -> Column:
        """Return a struct of the row's `shard` and its `slot` within that shard."""

        def to_shard_and_slot(position: Column) -> Column:
            slot = F.call_function("div", position, F.lit(self.shards))
            return F.struct(
                (position % self.shards).cast("int").alias("shard"), slot.alias("slot")
            )

        return let(
            FeistelPermutation(self.rows, self.seed).forward(row_number),
            to_shard_and_slot,
        )

    def row_number(self, shard: Column, slot: Column) -> Column:
        """Return the row number at the given shard and slot, or null past the end of the shard."""
        return FeistelPermutation(self.rows, self.seed).backward(
            slot.cast("long") * self.shards + shard
        )


class ShardedDataset(NamedTuple):
    documents: DataFrame
    layout: ShardLayout


def _number_rows_by_file_order(documents: DataFrame) -> tuple[DataFrame, int]:
    """Number rows by in-file index plus the row count of all earlier files. Only per-file counts are shuffled."""
    metadata = documents.metadataColumn("_metadata")
    offset_col = temp_column_name()
    count_exprs = F.count("*").alias("rows"), (F.max(metadata.row_index) + 1).alias(
        "end"
    )
    file_counts_df = checkpoint(
        documents.groupBy(metadata.file_path.alias("row_key")).agg(*count_exprs)
    )
    row_count, stored_count = file_counts_df.agg(F.sum("rows"), F.sum("end")).first()
    if row_count != stored_count:
        raise ConfigError(
            "rows can be numbered as stored only if none has been filtered out"
        )
    cumulative_df = compute_running_totals(
        file_counts_df.withColumn("corpus", F.lit(0)), "corpus", "row_key", ["end"]
    )
    offsets_df = checkpoint(
        cumulative_df.select(
            "row_key", "rows", (F.col("end") - F.col("rows")).alias(offset_col)
        )
    )
    indexed_df = documents.withColumn(
        "row_number", F.struct(metadata.file_path, metadata.row_index)
    )
    joined_df = join_results(indexed_df, F.col("row_number.file_path"), offsets_df)
    return (
        joined_df.withColumn(
            "row_number", F.col(offset_col) + F.col("row_number.row_index")
        ).drop(offset_col),
        row_count or 0,
    )


def _number_rows_by_id(documents: DataFrame) -> tuple[DataFrame, int]:
    return with_row_numbers(documents, "row_number", row_key()), documents.count()


def assign_shards(
    documents: DataFrame, shards: int, seed: int = 0, *, as_stored: bool = False
) -> ShardedDataset:
    """Add `row_number`, `shard` and `slot` (the index within the shard). All three are 0-based and contiguous.

    Shard sizes differ by at most one row, with the larger shards first. Rows are numbered by `doc_id` and then by
    content, which requires a sort but makes the result depend only on the rows and `seed`. With `as_stored`,
    `documents` must be read directly from Parquet and is numbered by file name and in-file index. That is independent
    of how files are split across tasks, and avoids shuffling the rows as long as the file list can be broadcast.

    Every row gets a unique position, including duplicates and rows with a null id or text. Texts of any length pass
    through unchanged. Existing columns with the output names are overwritten. Empty input produces empty output.
    """
    numbered_df, row_count = (
        _number_rows_by_file_order(documents)
        if as_stored
        else _number_rows_by_id(documents)
    )
    layout = ShardLayout(row_count, shards, seed)
    return ShardedDataset(
        with_struct_fields(numbered_df, layout.place(F.col("row_number"))), layout
    )


def write_shards(
    dataset: ShardedDataset, path: str, file_rows: int = 20_000
) -> DataFrame:
    """Write each shard under `<path>/shard=N` and return the rows read back. `path` must not already exist.

    Reading a shard's Parquet files in name order yields its rows in slot order. Each file is written by one task and
    has at most `file_rows` rows, so shards can be arbitrarily large. Empty shards get no partition directory.
    """
    if file_rows < 1:
        raise ConfigError("a file must hold at least one row")
    documents, layout = dataset
    files_per_shard = max(1, math.ceil(layout.rows / layout.shards / file_rows))
    file_id = F.col("shard") * files_per_shard + F.expr(f"int(slot DIV {file_rows})")
    sorted_df = documents.repartitionById(
        layout.shards * files_per_shard, file_id
    ).sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    stored_df = documents.sparkSession.read.schema(documents.schema).parquet(path)
    return stored_df.select(
        *(f"`{name.replace('`', '``')}`" for name in documents.columns)
    )
