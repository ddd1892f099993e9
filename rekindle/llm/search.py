"""Exact top-k search by inner product, with columnar branch-and-bound.

Each tile pairs a block of queries with a block of candidates. It stores the candidates in columnar layout and
accumulates a query's scores one block of dimensions at a time. The product of the suffix norms bounds the contribution
of the remaining dimensions, so after each block the candidates that cannot reach the top k are pruned and the rest are
compacted. The per-tile top-k results are then merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rekindle.errors import ConfigError
from rekindle.llm.arrays import as_matrix, column
from rekindle.llm.documents import repartition_by_chunk
from rekindle.operators.skew import replicate_to_tiles

# Widen bounds by this fraction of the largest possible score, which far exceeds any rounding error.
_ROUNDING_TOLERANCE = 1e-9
_INT64_INFO = np.iinfo(np.int64)


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), F.lit(False)
    )


def _suffix_norms(blocks: list[np.ndarray]) -> np.ndarray:
    """Return each vector's norm from each block of dimensions onward, followed by a row of zeros."""
    squares = [np.square(block).sum(axis=0) for block in blocks]
    return np.sqrt(np.cumsum([np.zeros_like(squares[0]), *reversed(squares)], axis=0))[
        ::-1
    ]


class VerticalBlock:
    """Vectors laid out as one array per block of dimensions, with a column per vector."""

    def __init__(self, vectors: np.ndarray, block_dimensions: int):
        by_dimension = np.ascontiguousarray(vectors.T, np.float64)
        self.blocks = np.split(
            by_dimension, range(block_dimensions, len(by_dimension), block_dimensions)
        )
        self.remaining = _suffix_norms(self.blocks)

    def contenders(
        self, queries: VerticalBlock, query_idx: int, active: np.ndarray, k: int
    ) -> np.ndarray:
        """Prune the `active` candidate indices to those in a query's top `k`, within rounding tolerance."""
        partial_scores = np.zeros(len(active))
        threshold = -np.inf
        tolerance = (
            _ROUNDING_TOLERANCE
            * queries.remaining[0, query_idx]
            * self.remaining[0].max()
        )
        pairs = [
            (q_block[:, query_idx], block)
            for q_block, block in zip(queries.blocks, self.blocks, strict=True)
        ]
        for next_block, (weights, values) in enumerate(pairs, 1):
            if len(active) <= k:
                break
            partial_scores += weights @ values.take(active, axis=1)
            # Fully score the current top k to get a lower bound on the final k-th best score.
            top_k = np.argpartition(partial_scores, -k)[-k:]
            suffix_scores = sum(
                q_weights @ block[:, active[top_k]]
                for q_weights, block in pairs[next_block:]
            )
            threshold = max(threshold, (partial_scores[top_k] + suffix_scores).min())
            upper_bound = (
                partial_scores
                + queries.remaining[next_block, query_idx]
                * self.remaining[next_block, active]
            )
            keep_mask = ~(upper_bound + tolerance < threshold)
            active, partial_scores = active[keep_mask], partial_scores[keep_mask]
        return active


def _exact_scores(query: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    if query.dtype.kind == "f":
        # Sum strictly left to right so that identical vectors get identical scores in every tile.
        return np.cumsum(candidates * query, axis=1)[:, -1]
    if (
        np.abs(candidates.astype(float)) @ np.abs(query.astype(float))
        < _INT64_INFO.max / 2
    ).all():
        return candidates @ query
    scores = candidates.astype(object) @ query.astype(object)
    if not _INT64_INFO.min <= scores.min() <= scores.max() <= _INT64_INFO.max:
        raise OverflowError(
            "an inner product does not fit a long; scale the vectors down or search them as doubles"
        )
    return scores.astype(np.int64)


def _search_tile(
    queries: pa.Table,
    candidates: pa.Table,
    k: int,
    block_dimensions: int,
    exclude_self: bool,
) -> pa.Table:
    query_ids = column(queries, "vec_id")
    ids = column(candidates, "vec_id")
    width = max(1, as_matrix(queries["embedding"]).shape[1])
    query_vectors = as_matrix(queries["embedding"], width)
    vectors = as_matrix(candidates["embedding"], width)
    query_block = VerticalBlock(query_vectors, block_dimensions)
    block = VerticalBlock(vectors, block_dimensions)
    hits = [(query_ids[:0], ids[:0], vectors[:0, 0])]
    for query_idx, query_id in enumerate(query_ids if len(ids) else ()):
        eligible = (
            np.flatnonzero(ids != query_id) if exclude_self else np.arange(len(ids))
        )
        active = block.contenders(query_block, query_idx, eligible, k)
        scores = _exact_scores(query_vectors[query_idx], vectors[active])
        top_k = np.lexsort((ids[active], -scores))[:k]
        hits.append((np.full(len(top_k), query_id), ids[active[top_k]], scores[top_k]))
    return pa.table(
        [np.concatenate(parts) for parts in zip(*hits, strict=True)],
        ["query_id", "vec_id", "score"],
    )


def _filter_valid_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{element_type}>")
    )
    return typed_df.filter(
        F.col("vec_id").isNotNull() & is_finite_vector(F.col("embedding"))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    *,
    skip_own: bool = True,
    block_dimensions: int = 16,
    query_rows: int = 8192,
    candidate_rows: int = 8192,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. `skip_own` excludes candidates with the
    query's id. Ties go to the smaller id. Integer vectors produce exact long scores and raise on overflow; other
    types produce doubles. Each tile holds about `query_rows` queries and `candidate_rows` candidates.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Candidates are not deduplicated
    by id or by content, and queries with the same id share one ranking. Short vectors are zero-padded. The result is
    empty if either input is empty.
    """
    if min(k, block_dimensions, query_rows, candidate_rows) < 1:
        raise ConfigError("k and the block sizes must be at least 1")
    inputs = (queries, candidates)
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in inputs
    )
    element_type = "long" if is_integral else "double"
    counts = [
        max(1, math.ceil(queries.count() / query_rows)),
        max(1, math.ceil(candidates.count() / candidate_rows)),
    ]

    def group_by_tile(vectors: DataFrame, side: str) -> GroupedData:
        # Salt with the source partition id to spread exact duplicates across tiles.
        valid_df = _filter_valid_vectors(vectors, element_type).withColumn(
            "origin", F.spark_partition_id()
        )
        tiled_df = replicate_to_tiles(
            valid_df, side, valid_df.columns, [F.lit(count) for count in counts]
        )
        tile = (
            (F.col("left_block") * counts[1] + F.col("right_block"))
            .cast("int")
            .alias("tile")
        )
        return repartition_by_chunk(
            tiled_df.select("vec_id", "embedding", tile), "tile", math.prod(counts)
        ).groupBy("tile")

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, candidate_table, k, block_dimensions, skip_own)

    cogrouped = group_by_tile(queries, "left").cogroup(
        group_by_tile(candidates, "right")
    )
    hits_df = cogrouped.applyInArrow(
        search, f"query_id long, vec_id long, score {element_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
