"""Dropping other people's rows at the scan, for a set of members that is too large to broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.operators.broadcasts import broadcast_limit
from rekindle.session import checkpoint

# Each id sets four bits of one 64-bit word. The false positive rate is about 2% at six ids per word and over 50% at 32.
_ID_BITMASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(id_hash, {shift}) & 63))" for shift in (0, 6, 12, 18)
)
_IDS_PER_WORD = 6
_MAX_IDS_PER_WORD = 32
_BYTES_PER_WORD = 16


class BloomFilter:
    """A Bloom filter on the `id` column of `members`, sized to fit the session's broadcast threshold.

    It has false positives but no false negatives, so it is only a pre-filter for a subsequent exact join. Building it
    scans `members` twice. If the threshold is too low for a selective filter, it is not built and all rows pass.
    """

    def __init__(self, members: DataFrame):
        member_count = members.count()
        max_words = broadcast_limit(members.sparkSession) // _BYTES_PER_WORD
        self._id_type = members.schema["id"].dataType
        self._length = min(member_count // _IDS_PER_WORD + 1, max_words)
        self._words = None
        if member_count < max_words * _MAX_IDS_PER_WORD:
            hashed_df = members.select(F.xxhash64("id").alias("id_hash"))
            grouped_by_word = hashed_df.groupBy(self._word().alias("sieve_word"))
            self._words = checkpoint(
                grouped_by_word.agg(
                    F.bit_or(F.expr(_ID_BITMASK_SQL)).alias("sieve_bits")
                )
            )

    def _word(self) -> Column:
        return F.shiftrightunsigned("id_hash", 24) % self._length

    def _join(self, df: DataFrame, key: str, how: str) -> DataFrame | None:
        """Join `df` to the filter.

        Return None if the filter was not built, or if `key` has a different data type and would hash differently.
        """
        if self._words is None or df.select(key).schema[0].dataType != self._id_type:
            return None
        might_contain = (self._word() == F.col("sieve_word")) & F.expr(
            f"(({_ID_BITMASK_SQL}) & ~sieve_bits) = 0"
        )
        hashed_df = df.withColumn("id_hash", F.xxhash64(key))
        return hashed_df.join(F.broadcast(self._words), might_contain, how).drop(
            "id_hash", *self._words.columns
        )

    def sift(self, df: DataFrame, key: str = "id") -> DataFrame:
        """Return the rows whose `key` might be a member id, without a shuffle."""
        candidates_df = self._join(df, key, "inner")
        return df if candidates_df is None else candidates_df

    def held_back(self, df: DataFrame, key: str = "id") -> DataFrame:
        """Return the rows that `sift` filters out, which are guaranteed not to match any member."""
        unmatched_df = self._join(df, key, "left_anti")
        return df.limit(0) if unmatched_df is None else unmatched_df
