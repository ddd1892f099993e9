"""Read stored shards in shuffled order, resuming a training run from any offset with any number of readers.

A row's position in the shuffled corpus is `slot * shards + shard`. The unconsumed rows therefore form a range of
slots, and Parquet statistics let the scan skip the earlier rows.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rekindle.errors import ConfigError, MissingInputError
from rekindle.llm.sharding import ShardLayout, ShardedDataset, write_shards
from rekindle.sources.location import Location

_MANIFEST_FILE = "_manifest.json"


def publish_shards(
    dataset: ShardedDataset, path: str, file_rows: int = 20_000
) -> ShardedDataset:
    """Write the shards, then a manifest of their layout and schema so other jobs can load them with `open_shards`."""
    stored_df = write_shards(dataset, path, file_rows)
    manifest = {
        "layout": asdict(dataset.layout),
        "schema": stored_df.schema.jsonValue(),
    }
    (Location(stored_df.sparkSession, path) / _MANIFEST_FILE).publish_text(
        json.dumps(manifest, indent=2)
    )
    return ShardedDataset(stored_df, dataset.layout)


def open_shards(spark: SparkSession, path: str) -> ShardedDataset:
    """Load a dataset written by `publish_shards`. Raise if the manifest is missing or the row count does not match."""
    manifest_file = Location(spark, path) / _MANIFEST_FILE
    if not manifest_file.exists():
        raise MissingInputError(f"{path} holds no published shards")
    manifest = json.loads(manifest_file.read_text())
    layout = ShardLayout(**manifest["layout"])
    documents = spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(path)
    if (row_count := documents.count()) != layout.rows:
        raise MissingInputError(
            f"{path} holds {row_count} rows, but {layout.rows} were published"
        )
    return ShardedDataset(documents, layout)


def get_remaining_rows(
    dataset: ShardedDataset,
    consumed: int = 0,
    num_readers: int = 1,
    reader_id: int | None = None,
) -> DataFrame:
    """Return the rows after the first `consumed` positions, assigned round-robin to a 0-based `reader` and `turn`.

    After `t` turns of all readers, `t * num_readers` more positions are consumed, so a run can resume with a different
    reader count and still read every row exactly once. Passing `reader_id` returns only that reader's rows and prunes
    the shards that hold none of them. Readers scan disjoint shards if the shard count is a multiple of `num_readers`.
    No shuffle is needed, and the output is unordered.

    Null and duplicate rows are assigned like any others. Existing `reader` and `turn` columns are overwritten. The
    result is empty if `consumed` is at or past the end.
    """
    if consumed < 0 or not 0 <= (reader_id or 0) < num_readers:
        raise ConfigError(
            "the position cannot be negative, and a reader's number must be below the number of readers"
        )
    documents = dataset.documents
    num_shards = dataset.layout.shards
    slot, shard = divmod(consumed, num_shards)
    remaining_df = documents.filter(
        (F.col("slot") >= slot) & ((F.col("slot") > slot) | (F.col("shard") >= shard))
    )
    offset = F.col("slot") * num_shards + F.col("shard") - consumed
    assigned_df = remaining_df.withColumns(
        {
            "reader": (offset % num_readers).cast("int"),
            "turn": F.call_function("div", offset, F.lit(num_readers)),
        }
    )
    if reader_id is None:
        return assigned_df
    reader_shards = sorted(
        {
            (consumed + reader_id + turn * num_readers) % num_shards
            for turn in range(num_shards)
        }
    )
    return assigned_df.filter(
        F.col("shard").isin(reader_shards) & (F.col("reader") == reader_id)
    )
