"""Broadcast size checks for tables joined directly to source data.

Source data is skewed towards a few products, concepts and accounts, so a shuffle join would be slow and produce skewed
partitions. Spark cannot be relied on to broadcast automatically because it has no size estimate for database tables.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rekindle.session import create_local_df

# A lookup table with this many rows uses a few megabytes on each executor.
MAX_LOOKUP_ROWS = 50_000


def collect_small_lookup(lookup_df: DataFrame) -> list[Row] | None:
    """Collect a lookup table to the driver, or return None if it exceeds `MAX_LOOKUP_ROWS`."""
    rows = lookup_df.take(MAX_LOOKUP_ROWS + 1)
    return rows if len(rows) <= MAX_LOOKUP_ROWS else None


def materialize_small_lookup(lookup_df: DataFrame) -> DataFrame:
    """Inline a small lookup table in the query plan so that size checks and later uses do not reread its source."""
    rows = collect_small_lookup(lookup_df)
    return (
        lookup_df
        if rows is None
        else create_local_df(lookup_df.sparkSession, rows, lookup_df.schema.toDDL())
    )


def broadcast_small_lookup(lookup_df: DataFrame) -> DataFrame:
    """Mark a small lookup table for broadcast. Larger tables fall back to a shuffle join and Spark's skew handling."""
    return (
        lookup_df
        if collect_small_lookup(lookup_df.select()) is None
        else F.broadcast(lookup_df)
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes. A non-positive value means it is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    size, unit = re.fullmatch(
        r"(-?[0-9]+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(size) * 1024 ** ("bkmgtp".index(unit or "b"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of `df` is within the session's broadcast threshold.

    Rows are measured as JSON, where the column names and punctuation approximate hash table overhead.
    """
    threshold = broadcast_limit(df.sparkSession)
    return (
        threshold > 0
        and (df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0)
        <= threshold
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark `df` for broadcast if it passes `fits_broadcast`; otherwise fall back to a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df) else df
