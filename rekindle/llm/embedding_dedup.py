"""Near-duplicate embedding detection using a product-quantised inverted index (IVF-PQ) and exact cosine reranking.

Identical vectors are indexed once. Each vector is stored in one inverted list. It probes that list and every later list
whose boundary is close enough for it to contain a neighbour; pairs with earlier lists are found from the other side.
Within a list, lookup tables give the distance to each member's PQ code. A member is pruned only if that distance minus
its quantisation error is too large, so probe selection is the only source of missed links.

Adjacent lists are grouped into regions. A vector is shuffled once to each region it probes, as both query and member.
"""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from rekindle.errors import ConfigError
from rekindle.llm.arrays import as_matrix, column, group_indices, lengths_to_offsets
from rekindle.llm.components import find_local_roots, rank_by_id, with_component_leaders
from rekindle.llm.documents import hash_sample
from rekindle.llm.quantiser import ProductQuantiser
from rekindle.llm.search import is_finite_vector
from rekindle.operators.skew import (
    TILE_COLUMNS,
    find_hot_keys,
    join_lookup,
    tile_by_key,
)
from rekindle.session import checkpoint, shuffle_partitions

_ENCODED_SCHEMA = "own_list long, probes array<int>, code binary, error float"
_BATCH_ROWS = 1024
_SAMPLE_ROWS_PER_LIST = 8
_BLOCKING_KEYS = ["label", "width"]
_REGION_KEYS = [*_BLOCKING_KEYS, "region"]
_EMPTY_LINKS = pa.schema(
    dict.fromkeys(("node", "root", "links"), pa.int64())
).empty_table()
# Allows for rounding error in single-precision distances between unit vectors.
_ROUNDING_TOLERANCE = 5e-3


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = as_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _with_width_and_digest(embeddings: DataFrame) -> DataFrame:
    """Add `width` and a 128-bit `digest` of label and vector. The digest is null for rows that cannot link."""
    vector, label = F.col("embedding"), F.col("label")
    can_link = (
        label.isNotNull()
        & is_finite_vector(vector)
        & F.exists(vector, lambda x: x != 0)
    )
    digest = F.struct(
        F.xxhash64(label, vector).alias("high"),
        F.xxhash64(F.lit(1), vector, label).alias("low"),
    )
    derived_columns = {"width": F.size(vector), "digest": F.when(can_link, digest)}
    return embeddings.select(F.col("vec_id").cast("long"), label, vector).withColumns(
        derived_columns
    )


def _fit_quantiser(
    vectors: DataFrame, sample_rows: int, subspace_dimensions: int
) -> ProductQuantiser:
    keyed_df = vectors.withColumn("key", F.struct("vec_id", "digest"))
    row_count = vectors.count()
    sample = (
        hash_sample(keyed_df, "key", sample_rows, row_count)
        .select("embedding")
        .toArrow()["embedding"]
    )
    num_lists = max(1, min(math.isqrt(row_count), len(sample) // _SAMPLE_ROWS_PER_LIST))
    return ProductQuantiser.fit(
        _normalize_vectors(sample) if len(sample) else np.ones((1, 1)),
        num_lists,
        subspace_dimensions,
    )


def _build_index(
    vectors: DataFrame, quantiser_broadcast: Broadcast, margin: float
) -> DataFrame:
    def encode_batch(batch: pa.Array) -> pa.StructArray:
        quantiser = ProductQuantiser(*quantiser_broadcast.value)
        unit_vectors = quantiser.conform(_normalize_vectors(batch))
        list_ids, probe_mask = quantiser.probe(unit_vectors, margin)
        probe_mask &= np.arange(probe_mask.shape[1]) >= list_ids[:, None]
        codes, error = quantiser.encode(unit_vectors, list_ids)
        probes = pa.ListArray.from_arrays(
            lengths_to_offsets(probe_mask.sum(axis=1)),
            np.nonzero(probe_mask)[1].astype(np.int32),
        )
        fields = [list_ids, probes, pa.array(map(bytes, codes), pa.binary()), error]
        return pa.StructArray.from_arrays(
            fields, ["own_list", "probes", "code", "error"]
        )

    @F.arrow_udf(_ENCODED_SCHEMA)
    def encode_udf(batch: pa.Array) -> pa.Array:
        starts = range(0, max(1, len(batch)), _BATCH_ROWS)
        return pa.concat_arrays(
            [encode_batch(batch[start : start + _BATCH_ROWS]) for start in starts]
        )

    return checkpoint(
        vectors.withColumn("coded", encode_udf("embedding")).select(
            *vectors.columns, "coded.*"
        )
    )


def _assign_regions(index: DataFrame, num_lists: int, block_rows: int) -> DataFrame:
    """Return one row per vector and probed `region`, with its `probes` and `home` list (if any) in that region.

    A label that fits in one tile gets one region. Larger labels are split into regions averaging half a tile.
    """
    label_stats = index.groupBy(*_BLOCKING_KEYS).agg(
        F.count("*").alias("rows"), F.sum(F.size("probes")).alias("probes")
    )
    num_regions = F.least(
        F.ceil(2 * F.col("probes") / block_rows), F.lit(num_lists)
    ).alias("regions")
    region_counts = checkpoint(
        label_stats.filter(F.col("rows") > block_rows).select(
            *_BLOCKING_KEYS, num_regions
        )
    )

    def get_region(list_id: Column) -> Column:
        return F.floor(list_id * F.coalesce("regions", F.lit(1)) / num_lists)

    def is_in_region(list_id: Column) -> Column:
        return get_region(list_id) == F.col("region")

    joined_df = join_lookup(index, region_counts, _BLOCKING_KEYS, ["node"], "left")
    region_df = joined_df.withColumn(
        "region", F.explode(F.array_distinct(F.transform("probes", get_region)))
    )
    home_list = F.when(is_in_region(F.col("own_list")), F.col("own_list"))
    return region_df.withColumns(
        {"probes": F.filter("probes", is_in_region), "home": home_list}
    ).drop("regions")


def _assign_tiles(region_df: DataFrame, block_rows: int) -> DataFrame:
    """Add `tile`, splitting each skewed region into a grid with one tile per pair of query and member blocks."""
    is_member = F.col("home").isNotNull()
    hot_keys = find_hot_keys(
        region_df, region_df.filter(is_member), _REGION_KEYS, block_rows
    )
    height, width = (
        F.coalesce(name, F.lit(1)) for name in ("left_blocks", "right_blocks")
    )
    query_block, member_block = (
        F.pmod(F.xxhash64("node"), num_blocks) for num_blocks in (height, width)
    )
    query_tiles = F.sequence(query_block * width, (query_block + 1) * width - 1)
    member_tiles = F.when(
        is_member, F.sequence(member_block, height * width - 1, width)
    ).otherwise(F.array())
    joined_df = join_lookup(region_df, hot_keys, _REGION_KEYS, ["node"], "left")
    tile = F.col("tile")
    role_columns = {
        "probes": F.when(F.floor(tile / width) == query_block, F.col("probes")),
        "home": F.when(tile % width == member_block, F.col("home")),
    }
    tiled_df = joined_df.withColumn(
        "tile", F.explode(F.array_union(query_tiles, member_tiles))
    )
    return tiled_df.withColumns(role_columns).select(*region_df.columns, "tile")


def _find_links_in_tile(
    tile: pa.Table, quantiser: ProductQuantiser, threshold: float
) -> pa.Table:
    """Return the `_summarise_links` output for every probed list in a tile, processing both sides in batches."""
    tile = tile.combine_chunks()
    probed_lists, query_rows = (
        func(tile["probes"]).to_numpy()
        for func in (pc.list_flatten, pc.list_parent_indices)
    )
    home_lists = column(tile, "home")
    summaries = [_EMPTY_LINKS]

    def take_batches(indices: np.ndarray) -> list[pa.Table]:
        return [
            tile.take(indices[start : start + _BATCH_ROWS])
            for start in range(0, len(indices), _BATCH_ROWS)
        ]

    for probes in group_indices(probed_lists):
        list_id = probed_lists[probes[0]]
        for queries, members in product(
            take_batches(query_rows[probes]),
            take_batches(np.flatnonzero(home_lists == list_id)),
        ):
            pairs = _find_links_in_list(queries, members, list_id, quantiser, threshold)
            if len(pairs[0]):
                summaries.append(_summarise_links(queries, members, *pairs))
    return pa.concat_tables(summaries).combine_chunks()


def _find_links_in_list(
    queries: pa.Table,
    members: pa.Table,
    list_id: int,
    quantiser: ProductQuantiser,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of linked pairs. If both belong to the list, only the smaller node acts as the query."""
    unit_vectors = _normalize_vectors(queries["embedding"])
    codes = np.frombuffer(b"".join(members["code"].to_pylist()), np.uint8).reshape(
        len(members), -1
    )
    pq_distances = quantiser.distances(quantiser.conform(unit_vectors), list_id, codes)
    is_candidate = (
        pq_distances - column(members, "error")
        <= _cosine_to_euclidean(threshold) + _ROUNDING_TOLERANCE
    )
    in_other_list = column(queries, "own_list") != list_id
    is_candidate &= np.where(in_other_list, -1, column(queries, "node"))[
        :, None
    ] < column(members, "node")
    query_rows = np.flatnonzero(is_candidate.any(axis=1))
    member_rows = np.flatnonzero(is_candidate.any(axis=0))
    if not len(query_rows):
        return query_rows, member_rows
    cosines = (
        unit_vectors[query_rows]
        @ _normalize_vectors(members["embedding"].take(member_rows)).T
    )
    linked_queries, linked_members = np.nonzero(
        is_candidate[np.ix_(query_rows, member_rows)] & (cosines >= threshold)
    )
    return query_rows[linked_queries], member_rows[linked_members]


def _summarise_links(
    queries: pa.Table,
    members: pa.Table,
    query_rows: np.ndarray,
    member_rows: np.ndarray,
) -> pa.Table:
    """Aggregate pairs into one row per linked node, with its local component `root` and its number of linked rows."""
    left = column(queries, "node")[query_rows]
    right = column(members, "node")[member_rows]
    nodes, roots = find_local_roots(left, right)
    neighbour_copies = np.concatenate(
        (column(members, "copies")[member_rows], column(queries, "copies")[query_rows])
    )
    link_counts = np.bincount(
        np.searchsorted(nodes, np.concatenate((left, right))),
        neighbour_copies,
        len(nodes),
    )
    return pa.table(
        {"node": nodes, "root": roots, "links": link_counts.astype(np.int64)}
    )


def _cosine_to_euclidean(threshold: float) -> float:
    """Return the Euclidean distance between unit vectors whose cosine similarity is `threshold`."""
    return math.sqrt(2 - 2 * threshold)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    *,
    probe_reach: float = 0.35,
    sample_rows: int = 32_768,
    subspace_dimensions: int = 8,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` (the smallest id in its connected component) and `kept` for each row.

    Rows link when they share a `label` and their double-precision cosine similarity is at least `threshold`, so there
    are no false positives. A vector probes the lists whose boundary is within `probe_reach` times the link distance.
    A value of 1 guarantees full recall, but a neighbour rarely lies directly across a boundary; use
    `estimate_link_recall` to evaluate lower values. The index is trained on at most `sample_rows` vectors and contains
    all vectors. A task compares at most about `block_rows` queries with as many members at a time, regardless of skew
    in labels or lists.

    A row has no links if its label or vector is null, or the vector is empty, zero, or has a null or non-finite
    element. Vectors of different dimensions never link. Duplicate rows link to each other like any identical vectors
    and get the same `kept` value. A row with a null id can link but never supplies a component's id. Other columns are
    ignored, and empty input returns an empty result.
    """
    if not (
        -1 <= threshold <= 1
        and probe_reach >= 0
        and min(sample_rows, subspace_dimensions, block_rows) >= 1
    ):
        raise ConfigError(
            "the threshold must be a cosine, the reach not negative, and the sizes at least 1"
        )
    hashed_df = _with_width_and_digest(embeddings)
    spark = embeddings.sparkSession
    valid_df = hashed_df.filter("digest IS NOT NULL")
    quantiser = _fit_quantiser(valid_df, sample_rows, subspace_dimensions)
    quantiser_broadcast = spark.sparkContext.broadcast(tuple(quantiser))
    distinct_df = valid_df.groupBy("digest", *_BLOCKING_KEYS, "embedding").agg(
        F.count("*").alias("copies")
    )
    numbered_df = distinct_df.withColumn("node", F.monotonically_increasing_id())
    index = _build_index(
        numbered_df, quantiser_broadcast, probe_reach * _cosine_to_euclidean(threshold)
    )

    def find_links(tile: pa.Table) -> pa.Table:
        return _find_links_in_tile(
            tile, ProductQuantiser(*quantiser_broadcast.value), threshold
        )

    tiled_df = _assign_tiles(
        _assign_regions(index.drop("digest"), len(quantiser.centres), block_rows),
        block_rows,
    )
    # Set the partition count explicitly, or AQE would coalesce the tiles: it sizes tasks by input, not compute cost.
    tile_groups = tiled_df.repartition(
        shuffle_partitions(spark), *_REGION_KEYS, "tile"
    ).groupBy(*_REGION_KEYS, "tile")
    links_df = checkpoint(
        tile_groups.applyInArrow(find_links, "node long, root long, links long")
    )

    degrees = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    nodes = checkpoint(
        index.join(degrees, "node", "left").select("digest", "node", n_links)
    )
    ranked_df = hashed_df.select(
        "digest", rank_by_id(F.col("vec_id"), F.col("digest")).alias("rank")
    )
    components = with_component_leaders(
        join_lookup(ranked_df, nodes, ["digest"], ["rank"], "left"),
        links_df.select("node", "root"),
    )
    return components.select(
        F.col("rank.id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.col("leader.id").alias("component_id"),
        F.col("rank.id").eqNullSafe(F.col("leader.id")).alias("kept"),
    )


def estimate_link_recall(
    embeddings: DataFrame,
    components: DataFrame,
    threshold: float = 0.98,
    every: int = 100,
    block_rows: int = 2048,
) -> float:
    """Estimate the link recall of `components`, the output of `find_near_duplicate_vectors`; 1 if no true links exist.

    Rows whose id is divisible by `every` are compared with all rows by brute force. Ids must be unique.
    """
    valid_df = (
        _with_width_and_digest(embeddings)
        .filter("digest IS NOT NULL")
        .select("label", "width", "embedding", "vec_id")
    )
    valid_df = valid_df.withColumnRenamed("vec_id", "node")
    queries = checkpoint(valid_df.filter(F.col("node") % every == 0))
    hot_keys = find_hot_keys(queries, valid_df, _BLOCKING_KEYS, block_rows)

    def group_by_tile(vectors: DataFrame, side: str) -> GroupedData:
        tiled_df = tile_by_key(vectors, side, _BLOCKING_KEYS, ["node"], hot_keys)
        # Re-alias the columns to avoid self-join ambiguity between the two sides.
        return tiled_df.toDF(*tiled_df.columns).groupBy(*_BLOCKING_KEYS, *TILE_COLUMNS)

    def count_links(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not (len(queries) and len(candidates)):
            return pa.table({"links": [0]})
        is_match = (
            _normalize_vectors(queries["embedding"])
            @ _normalize_vectors(candidates["embedding"]).T
            >= threshold
        )
        return pa.table(
            {
                "links": [
                    (
                        is_match
                        & (
                            column(queries, "node")[:, None]
                            != column(candidates, "node")
                        )
                    ).sum()
                ]
            }
        )

    cogrouped = group_by_tile(queries, "left").cogroup(group_by_tile(valid_df, "right"))
    true_links = (
        cogrouped.applyInArrow(count_links, "links long").agg(F.sum("links")).first()[0]
    )
    found_links = (
        components.filter(F.col("vec_id") % every == 0).agg(F.sum("n_links")).first()[0]
    )
    return found_links / true_links if true_links else 1.0
