"""Near-duplicate text detection using SimHash and deletion-variant signatures.

If two fingerprints are within Hamming distance `d` and are split into `d // 2 + 1` segments, some segment differs in
at most one bit. Each segment is therefore indexed both unchanged and with each bit replaced by a wildcard. Joining on
these variants yields candidate pairs, whose full distance is then verified. This has no false negatives, and the
segments are nearly twice as long, and so far more selective, than exact segment matching would allow.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.errors import ConfigError
from rekindle.llm.components import (
    rank_by_id,
    build_spanning_forest,
    with_component_leaders,
)
from rekindle.llm.documents import row_key, temp_column_name, text_or_empty
from rekindle.operators.broadcasts import broadcast_if_small
from rekindle.session import checkpoint

FINGERPRINT_BITS = 64
_SEED = 42
_VOTE_BATCH_SIZE = 65_535
_LINK_BATCH_SIZE = 500_000


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).tobytes()


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a non-null text as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles. Words are split on
    ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words forms a single shingle, and
    one with no words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(_simhash(value.as_py(), shingle_words) for value in texts),
                np.int64,
            )
        )

    return simhash(text.cast("binary"))


def _build_segment_blocks(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Group distinct fingerprints that share a segment value into blocks of at most `block_size` `members`.

    Sorting spreads a skewed segment value across several tasks and blocks. `bits` is the segment width, and `in_all`
    and `in_any` are the bitwise AND and OR of the members.
    """
    num_segments = max(2, max_distance // 2 + 1)
    boundaries = [
        FINGERPRINT_BITS * index // num_segments for index in range(num_segments + 1)
    ]
    segments = (
        F.struct(
            F.lit(low).alias("segment"),
            F.lit(high - low).alias("bits"),
            F.shiftrightunsigned("fingerprint", low)
            .bitwiseAND((1 << (high - low)) - 1)
            .alias("value"),
        )
        for low, high in pairwise(boundaries)
    )
    sorted_df = (
        fingerprints.distinct()
        .select("*", F.inline(F.array(*segments)))
        .orderBy("segment", "value", "fingerprint")
    )
    numbered_df = sorted_df.withColumn("serial", F.monotonically_increasing_id())
    blocks_df = numbered_df.groupBy(
        "segment", "bits", "value", F.expr(f"serial DIV {block_size}").alias("run")
    ).agg(
        F.min("serial").alias("block"),
        F.collect_list("fingerprint").alias("members"),
        F.bit_and("fingerprint").alias("in_all"),
        F.bit_or("fingerprint").alias("in_any"),
    )
    return checkpoint(blocks_df.drop("run"))


def _generate_signature_variants(blocks_df: DataFrame, hidden_bit: int) -> DataFrame:
    """Generate a `signature` for each block's exact segment, plus a wildcard variant per bit equal to `hidden_bit`."""
    wildcard = F.expr("if(position = bits, 0L, shiftleft(1L, position))")
    positions_df = blocks_df.select(
        "*", F.explode(F.sequence(F.lit(0), "bits")).alias("position")
    )
    variants_df = positions_df.filter(
        F.col("value").bitwiseAND(wildcard) == wildcard * hidden_bit
    )
    signature = (
        F.col("value").bitwiseOR(wildcard) * FINGERPRINT_BITS + F.col("segment")
    ) * FINGERPRINT_BITS + F.col("position")
    return variants_df.select(signature.alias("signature"), "block", "in_all", "in_any")


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances across paired blocks, emitting a spanning forest instead of every matching pair."""
    edge_buffer, edge_count = [], 0
    for batch in batches:
        for low, high in zip(batch["low_members"], batch["high_members"], strict=True):
            left = low.values.to_numpy()
            right = high.values.to_numpy()
            rows, columns = np.nonzero(
                np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                <= max_distance
            )
            if len(rows):
                edge_buffer.append((left[rows], right[columns]))
                edge_count += len(rows)
            if edge_count > _LINK_BATCH_SIZE:
                yield from build_spanning_forest(
                    *np.concatenate(edge_buffer, axis=1)
                ).to_batches()
                edge_buffer, edge_count = [], 0
    if edge_buffer:
        yield from build_spanning_forest(
            *np.concatenate(edge_buffer, axis=1)
        ).to_batches()


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, block_size: int = 1024
) -> DataFrame:
    """Return edges spanning the connected components formed by `fingerprint` pairs within `max_distance` bits."""
    blocks_df = _build_segment_blocks(
        fingerprints.select("fingerprint"), max_distance, block_size
    )
    # Count the bits in which every member of one block differs from every member of the other. For two singleton
    # blocks, which account for most false positives, this is the exact Hamming distance.
    distance_lower_bound = F.expr(
        "bit_count((low.in_all & ~high.in_any) | (high.in_all & ~low.in_any))"
    )
    has_distinct_pair = F.expr(
        "low.block < high.block OR (low.block = high.block AND low.in_all != low.in_any)"
    )
    pairs_df = (
        _generate_signature_variants(blocks_df, hidden_bit=0)
        .alias("low")
        .join(
            _generate_signature_variants(blocks_df, hidden_bit=1)
            .hint("merge")
            .alias("high"),
            "signature",
        )
        .filter(has_distinct_pair & (distance_lower_bound <= max_distance))
        .select(
            F.col("low.block").alias("low_block"),
            F.col("high.block").alias("high_block"),
        )
    )
    for side in ("low", "high"):
        members_df = blocks_df.select("block", "members").toDF(
            f"{side}_block", f"{side}_members"
        )
        pairs_df = pairs_df.join(members_df.hint("merge"), f"{side}_block")
    return pairs_df.mapInArrow(
        partial(_verify_candidates, max_distance), "node long, root long"
    )


def _group_by_fingerprint(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's fingerprint as `node`, its `rank`, and the rank of its component's `leader`."""
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ConfigError(
            f"a shingle needs a word, and the distance must be from 0 to {FINGERPRINT_BITS - 1} bits"
        )
    key = row_key()
    rank = rank_by_id(key.doc_id, key.digest)
    node = fingerprint(text_or_empty(), shingle_words)
    nodes_df = checkpoint(documents.select(rank.alias("rank"), node.alias("node")))
    return with_component_leaders(
        nodes_df,
        link_fingerprints(
            nodes_df.select(F.col("node").alias("fingerprint")), max_distance
        ),
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each input row's `doc_id`, `fingerprint` (a long) and `component_id` (the smallest id in its group).

    Documents are linked when their fingerprints differ in at most `max_distance` bits, and each group is a connected
    component. Texts are never truncated. Null and blank texts have fingerprint 0 and are linked like any other.
    Rows with duplicate ids are each grouped by their own text. Rows with a null id are linked but never supply the
    `component_id`, so it is null for a group of only such rows. Other columns are ignored. Empty input produces empty
    output.
    """
    return _group_by_fingerprint(documents, shingle_words, max_distance).select(
        F.col("rank.id").alias("doc_id"),
        F.col("node").alias("fingerprint"),
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep only the row with the smallest id in each group from `find_near_duplicate_groups`, with all its columns.

    Ties between rows with equal or null ids are broken by content hash.
    """
    key_col = temp_column_name()
    groups_df = _group_by_fingerprint(documents, shingle_words, max_distance)
    key_expr = F.struct(
        F.col("rank.id").alias("doc_id"), F.col("rank.tiebreak").alias("digest")
    ).alias(key_col)
    # Join only the keys that have rows to drop. If they are few enough to broadcast, the texts are not shuffled.
    drop_keys_df = checkpoint(
        groups_df.groupBy(key_expr)
        .agg(F.expr("count_if(rank = leader)").alias("led"))
        .filter("led != 1")
    )
    keyed_df = documents.withColumn(key_col, row_key())
    tied_keys_df = drop_keys_df.filter("led > 1").select(key_col)
    unique_df = keyed_df.join(
        broadcast_if_small(drop_keys_df.select(key_col)), key_col, "left_anti"
    ).drop(key_col)
    if tied_keys_df.isEmpty():
        return unique_df
    row = F.struct("*").dropFields(key_col)
    tied_df = keyed_df.join(
        broadcast_if_small(tied_keys_df), key_col, "left_semi"
    ).select(key_col, row.alias("row"))
    canonical_row = F.min_by(
        "row", F.col("row").dropFields("text").cast("string")
    ).alias("row")
    return unique_df.union(tied_df.groupBy(key_col).agg(canonical_row).select("row.*"))
