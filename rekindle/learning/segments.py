"""K-means segmentation of members by dimension scores, since equal overall scores can have very different drivers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.learning.inputs import as_vector, repartition_deterministically
from rekindle.session import create_local_df
from rekindle.sources.files import write_parquet
from rekindle.sources.location import Location

Centres = Sequence[Sequence[float]]


def _squared_distances(dimensions: Sequence[str], centres: Centres) -> Column:
    def build_distance_sql(centre: Sequence[float]) -> str:
        return " + ".join(
            f"pow({name} - {float(coord)!r}D, 2)"
            for name, coord in zip(dimensions, centre, strict=True)
        )

    return F.expr(f"array({', '.join(map(build_distance_sql, centres))})").cast(
        "array<double>"
    )


def assign_segments(
    points_df: DataFrame, dimensions: Sequence[str], centres: Centres
) -> DataFrame:
    """Add `segment`, the index of the nearest cluster centre. Pass saved centres to segment a later month's members."""
    nearest_index = F.expr("int(array_position(distances, array_min(distances))) - 1")
    distances_df = points_df.withColumn(
        "distances", _squared_distances(dimensions, centres)
    )
    return distances_df.withColumn("segment", nearest_index).drop("distances")


def load_centres(model_dir: Location) -> Centres:
    return [
        row.centre
        for row in sorted(model_dir.spark.read.parquet(model_dir.path).collect())
    ]


def _compute_segment_means(
    points_df: DataFrame, dimensions: Sequence[str], centres: Centres
) -> dict[int, list[float]]:
    means_df = (
        assign_segments(points_df, dimensions, centres)
        .groupBy("segment")
        .avg(*dimensions)
    )
    return {segment: mean for segment, *mean in sorted(means_df.collect())}


def _fit_clusters(
    points_df: DataFrame, dimensions: Sequence[str], k: int, seed: int
) -> tuple[Centres, Centres]:
    """Fit k-means and return the centres used for assignment and the mean of each cluster.

    k-means can return too few centres or an empty cluster. The point farthest from its nearest centre is then added.
    """
    features_df = points_df.select(as_vector(dimensions).alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=30, tol=1e-3).fit(features_df)
    centres = sorted(centre.tolist() for centre in model.clusterCenters())
    while True:
        means = _compute_segment_means(points_df, dimensions, centres)
        centres = [centres[segment] for segment in means]
        if len(centres) == k:
            break
        nearest_distance = F.array_min(_squared_distances(dimensions, centres))
        distance, *farthest_point = points_df.agg(
            F.max(F.struct(nearest_distance, *dimensions))
        ).first()[0]
        if distance == 0:
            break
        centres.append(farthest_point)
    return centres, list(means.values())


def segment_members(
    scores_df: DataFrame,
    dimensions: Sequence[str],
    model_dir: Location,
    num_segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return each scored member's `segment` and `distance` to the segment mean. Save the means to a new `model_dir`."""
    points_df = repartition_deterministically(
        scores_df.select("id", *dimensions)
    ).dropna()
    centres, means = (
        ([], [])
        if points_df.isEmpty()
        else _fit_clusters(points_df, dimensions, num_segments, seed)
    )
    write_parquet(
        create_local_df(
            model_dir.spark, enumerate(means), "segment int, centre array<double>"
        ).coalesce(1),
        model_dir,
    )
    distance = F.sqrt(_squared_distances(dimensions, means)[F.col("segment")])
    return assign_segments(points_df, dimensions, centres).select(
        "id", "segment", distance.alias("distance")
    )
