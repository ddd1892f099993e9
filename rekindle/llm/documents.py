"""Shared helpers for document operators: building row keys and joining results back to the input rows."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.operators.broadcasts import fits_broadcast
from rekindle.operators.ordering import with_position
from rekindle.session import shuffle_partitions

_MAX_CHUNKS_PER_TASK = 16
_ROWS_PER_SALT = 10_000
_MAX_SALTED_KEYS = 100_000


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def to_valid_utf8(column: str = "text") -> Column:
    """Return `text_or_empty` with invalid UTF-8 bytes replaced, so that it can be decoded safely."""
    return F.make_valid_utf8(text_or_empty(column))


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def row_key(*extra_columns: str) -> Column:
    """Build a row key that tolerates null or duplicate ids. Rows equal in id, text and `extra_columns` share a key."""
    hash_inputs = [
        expr
        for name in ("text", *extra_columns)
        for expr in (F.col(name), F.isnull(name))
    ]
    return F.struct(document_id(), F.xxhash64(*hash_inputs).alias("digest")).alias(
        "row_key"
    )


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"work_{uuid.uuid4().hex}"


def with_struct_fields(documents: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing those of the same name.

    The struct is exploded from a single-element array so that later filters and projections do not re-evaluate it.
    """
    temp_col = temp_column_name()
    struct_df = documents.withColumn(temp_col, F.explode(F.array(struct_col)))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_results(
    documents: DataFrame, key: Column, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `results` to `documents`, replacing columns of the same name.

    `results` has one row per `row_key`, with that key's row count in `rows`; neither column is added to the output.
    It is broadcast if its measured size is small enough. Otherwise both sides are shuffled and hot keys are salted.
    """
    key_col = temp_column_name()
    payload_df = results.drop("rows")
    keyed_df = documents.withColumn(key_col, key).drop(
        *payload_df.drop("row_key").columns
    )
    lookup_df = results.withColumnRenamed("row_key", key_col)
    if fits_broadcast(payload_df):
        return keyed_df.join(F.broadcast(lookup_df.drop("rows")), key_col, how).drop(
            key_col
        )
    return _salted_join(keyed_df, lookup_df, key_col, how).drop(key_col)


def _salted_join(
    documents: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Run a salted join, using the per-key `rows` counts in `lookup_df` so that `documents` is scanned only once.

    Hashing cannot separate identical rows, so the salt comes from the partition id. Unlike a sequential id, it is
    stable when a retried task reads its rows in a different order.
    """
    total_rows, max_key_rows = (
        count or 0 for count in lookup_df.agg(F.sum("rows"), F.max("rows")).first()
    )
    # Fewer than _MAX_SALTED_KEYS keys can exceed this row count, which bounds the broadcast below.
    rows_per_salt = max(_ROWS_PER_SALT, math.ceil(total_rows / _MAX_SALTED_KEYS))
    if max_key_rows <= rows_per_salt:
        return documents.join(lookup_df.drop("rows"), key, how)
    salt = temp_column_name()
    num_salts = F.ceil(F.col("rows") / rows_per_salt)
    hot_keys = F.broadcast(
        lookup_df.filter(num_salts > 1).select(key, num_salts.alias(salt))
    )
    salted_df = documents.join(hot_keys, key, "left").withColumn(
        salt, F.spark_partition_id() % F.coalesce(salt, F.lit(1))
    )
    replicated_df = lookup_df.withColumn(
        salt, F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("rows")
    return salted_df.join(replicated_df, [key, salt], how).drop(salt)


def with_row_numbers(documents: DataFrame, output_col: str, key: Column) -> DataFrame:
    """Add or replace `output_col` with zero-based row numbers, ordered by `row_key` and then by content.

    Identical rows are interchangeable, so an arbitrary unique id can break ties and spread them across partitions.
    """
    row = F.struct("*")
    tiebreaker = F.monotonically_increasing_id().alias("copy")
    metadata_hash = F.xxhash64(F.to_json(row.dropFields("text"))).alias("others")
    keyed_df = documents.drop(output_col).select(
        row.alias("row"), key, metadata_hash, tiebreaker
    )
    ordered_df = with_position(
        keyed_df, ["row_key.doc_id", "row_key.digest", "others", "copy"]
    )
    return ordered_df.select("row.*", (F.col("position") - 1).alias(output_col))


def with_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace `text`, and keep `n_chars` in sync if that column exists."""
    updates = {"text": text}
    if "n_chars" in documents.columns:
        length = F.length(text).cast(documents.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(
            text.eqNullSafe(F.col("text")), F.col("n_chars")
        ).otherwise(length)
    return documents.withColumns(updates)


def assign_chunks(
    df: DataFrame, row_bytes: Column, chunk_bytes: int, chunk_rows: int
) -> tuple[DataFrame, int]:
    """Add a `chunk` id and return the DataFrame with the number of chunks.

    Chunks average at most `chunk_bytes` bytes and `chunk_rows` rows. The id is a hash of the whole row, so it is
    independent of the input partitioning, and duplicate texts with different ids are distributed like any other rows.
    """
    total_bytes, row_count = df.agg(F.sum(row_bytes), F.count("*")).first()
    num_chunks = max(
        1,
        math.ceil((total_bytes or 0) / chunk_bytes),
        math.ceil(row_count / chunk_rows),
    )
    return (
        df.withColumn(
            "chunk", F.pmod(F.xxhash64(*df.columns), F.lit(num_chunks)).cast("int")
        ),
        num_chunks,
    )


def repartition_by_chunk(df: DataFrame, chunk_col: str, num_chunks: int) -> DataFrame:
    """Assign chunks to partitions round-robin. Hash partitioning on so few keys would cause skew."""
    num_partitions = max(
        shuffle_partitions(df.sparkSession),
        math.ceil(num_chunks / _MAX_CHUNKS_PER_TASK),
    )
    return df.repartitionById(num_partitions, chunk_col)


def hash_sample(df: DataFrame, key: str, sample_size: int, row_count: int) -> DataFrame:
    """Return up to `sample_size` of the `row_count` rows, in ascending order of the hash of their unique `key`.

    Rows are prefiltered by hash; otherwise every partition would send `sample_size` rows to the final top-k.
    """
    uniform_hash = F.shiftrightunsigned(F.xxhash64(key), 11) / 2.0**53
    return (
        df.filter(uniform_hash * row_count <= 2 * sample_size + 100)
        .orderBy(uniform_hash, key)
        .limit(sample_size)
    )
