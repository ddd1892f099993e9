"""Connected components for grouping near-duplicate pairs into clusters."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.llm.arrays import column
from rekindle.operators.skew import join_lookup
from rekindle.session import checkpoint


def find_local_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of an edge list and the smallest node in each node's component."""
    nodes, endpoints = np.unique(np.concatenate((left, right)), return_inverse=True)
    (src, dst), parents = np.split(endpoints, 2), np.arange(len(nodes))
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        src, dst = parents[src], parents[dst]
        src, dst = src[src != dst], dst[src != dst]
    return nodes, nodes[parents]


def build_spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Reduce an edge list to at most one edge per node, from `node` to a smaller `root`, preserving connectivity."""
    nodes, roots = find_local_roots(left, right)
    return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})


def _contract_edges(links: pa.Table) -> pa.Table:
    return build_spanning_forest(column(links, "node"), column(links, "root"))


def connected_components(
    links: DataFrame, edges_per_bucket: int = 250_000
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Root nodes have no row of their own.

    `links` is an edge list with two long columns. Each iteration hashes edges into buckets of about `edges_per_bucket`,
    contracts each bucket to star graphs, and applies one pointer-jumping step. The first iteration buckets by edge,
    leaving each node at most one edge per bucket. Later ones bucket by the larger endpoint to avoid skew on the roots
    of large components.
    """
    edges_df = checkpoint(
        links.select(
            F.greatest(*links.columns).alias("node"),
            F.least(*links.columns).alias("root"),
        )
    )
    bucket_keys = ["node", "root"]
    while num_edges := edges_df.count():
        num_buckets = math.ceil(num_edges / edges_per_bucket)
        bucketed_df = edges_df.withColumn(
            "bucket", F.pmod(F.xxhash64(*bucket_keys), F.lit(num_buckets))
        )
        stars_df = checkpoint(
            bucketed_df.groupBy("bucket").applyInArrow(
                _contract_edges, "node long, root long"
            )
        )
        if num_buckets == 1:
            return stars_df
        parents_df = stars_df.groupBy("node").agg(F.min("root")).toDF("root", "above")
        joined_df = checkpoint(
            join_lookup(stars_df, parents_df, ["root"], ["node"], "left")
        )
        edges_df = joined_df.select(
            "node", F.coalesce("above", "root").alias("root")
        ).distinct()
        is_unresolved = (F.count("above") > 0) | (F.min("root") < F.max("root"))
        if (
            joined_df.groupBy("node")
            .agg(is_unresolved.alias("unsettled"))
            .filter("unsettled")
            .isEmpty()
        ):
            break
        bucket_keys = ["node"]
    return edges_df


def with_component_leaders(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add a `leader` column with the minimum `rank` in each row's connected component.

    Multiple rows, such as exact duplicates, may share a `node`. A row with a null `node` is its own leader.
    """
    roots_df = connected_components(links)
    labeled_df = join_lookup(df, roots_df, ["node"], ["rank"], "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    labeled_df = checkpoint(labeled_df)
    components_df = labeled_df.groupBy("root").agg(
        F.min("rank").alias("leader"), F.count("*").alias("members")
    )
    leaders_df = checkpoint(components_df.filter("members > 1").drop("members"))
    joined_df = join_lookup(labeled_df, leaders_df, ["root"], ["rank"], "left")
    return joined_df.select(*df.columns, F.coalesce("leader", "rank").alias("leader"))


def rank_by_id(id_col: Column, tiebreaker: Column) -> Column:
    """Build a `rank` struct that sorts by ascending ID with nulls last, then by `tiebreaker`."""
    return F.struct(
        id_col.isNull().alias("nameless"),
        id_col.alias("id"),
        tiebreaker.alias("tiebreak"),
    )
