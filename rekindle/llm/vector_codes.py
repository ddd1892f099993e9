"""Product quantization to one byte per subvector, with codebooks fitted on all rows in exact integer arithmetic.

Each vector is scaled to integers and split into subvectors, and each subvector is encoded as the index of the nearest
centroid in its subspace's codebook. The search uses cached grid cells. Each k-means iteration is one scan in which
tasks return only per-centroid partial sums; encoding takes one more scan, with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.errors import ConfigError
from rekindle.llm.arrays import as_matrix, column
from rekindle.llm.documents import with_struct_fields
from rekindle.llm.grid_cells import GridCellCache
from rekindle.llm.search import is_finite_vector

_MAX_CODEBOOK_ENTRIES = 256


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids in units of 1 / `scale`. `entries` is indexed by (subspace, centroid, dimension)."""

    entries: np.ndarray
    scale: float


def _to_quantized_subvectors(
    vectors: pa.Array | pa.ChunkedArray, parts: int, subvector_dim: int, scale: float
) -> np.ndarray:
    """Quantize vectors to integers and split them into an array indexed by (subspace, row, dimension)."""
    if (max_dim := as_matrix(vectors).shape[1]) > parts * subvector_dim:
        raise ValueError(
            f"a vector has {max_dim} components, but the codebooks cover only {parts * subvector_dim}"
        )
    quantized = np.floor(as_matrix(vectors, parts * subvector_dim) * scale)
    # Leave overflow headroom for the farthest corner of the largest grid cell and for summing over all components.
    if np.abs(quantized).max(initial=0) > 2**29 / (subvector_dim * math.sqrt(parts)):
        raise OverflowError(
            "a component is too large for exact squared distances; use a smaller scale"
        )
    return (
        quantized.astype(np.int64)
        .reshape(len(quantized), parts, subvector_dim)
        .swapaxes(0, 1)
    )


def _assign_nearest_centroids(
    batches: Iterator[pa.Array], codebooks: Codebooks
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield subvectors, nearest centroids and squared distances by (subspace, row), reusing caches across batches."""
    parts, _, subvector_dim = codebooks.entries.shape
    caches = [GridCellCache(centroids) for centroids in codebooks.entries]
    for vectors in filter(len, batches):
        subvectors = _to_quantized_subvectors(
            vectors, parts, subvector_dim, codebooks.scale
        )
        assignments, distances = zip(
            *(
                cache.nearest(points)
                for cache, points in zip(caches, subvectors, strict=True)
            ),
            strict=True,
        )
        yield subvectors, np.array(assignments), np.array(distances)


def _update_centroids(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Update each centroid to the mean of its assigned subvectors, rounded down."""
    shape = codebooks.entries.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((2, *shape), np.int64)
        for subvectors, assignments, _ in _assign_nearest_centroids(
            (batch["embedding"] for batch in batches), codebooks
        ):
            for subspace, centroid_ids in enumerate(assignments):
                counts[subspace] += np.bincount(centroid_ids, minlength=shape[1])[
                    :, None
                ]
                for dim in range(shape[2]):
                    np.add.at(
                        totals[subspace, :, dim],
                        centroid_ids,
                        subvectors[subspace, :, dim],
                    )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            [
                nonzero_indices,
                totals.flat[nonzero_indices],
                counts.flat[nonzero_indices],
            ],
            ["component", "total", "count"],
        )

    partial_sums = vectors.select("embedding").mapInArrow(
        aggregate_partition, "component long, total long, count long"
    )
    sums = (
        partial_sums.groupBy("component")
        .agg(F.sum("total").alias("total"), F.sum("count").alias("count"))
        .toArrow()
    )
    centroids = codebooks.entries.copy()
    centroids.flat[column(sums, "component")] = column(sums, "total") // column(
        sums, "count"
    )
    return replace(codebooks, entries=centroids)


def _filter_finite_embeddings(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(is_finite_vector(F.col("embedding")))


def _embedding_as_doubles() -> Column:
    return F.col("embedding").cast("array<double>")


def fit_codebooks(
    embeddings: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: float = 256,
) -> Codebooks:
    """Fit a codebook for each of `parts` equal-sized subspaces, quantizing each component `x` to `floor(scale * x)`.

    Centroids are initialized from the vectors with the smallest ids, so each codebook has `entries` centroids, capped at
    the row count (zero for empty input). Each k-means iteration assigns all rows and updates the centroids to their
    cluster means. Centroids of empty clusters are left unchanged.

    Null vectors and vectors with a null or non-finite component are skipped. Vectors are zero-padded to the smallest
    multiple of `parts` that fits the longest. Rows are not deduplicated. During initialization, null ids sort last and
    ties are broken by vector. Components large enough to overflow a squared distance raise an error. Other columns
    are ignored.
    """
    if not (
        parts >= 1
        and 1 <= entries <= _MAX_CODEBOOK_ENTRIES
        and rounds >= 0
        and 0 < scale < math.inf
    ):
        raise ConfigError(
            f"codebooks need parts, 1 to {_MAX_CODEBOOK_ENTRIES} entries, 0 or more rounds and a positive scale"
        )
    vectors = _filter_finite_embeddings(embeddings).select(
        "vec_id", _embedding_as_doubles()
    )
    subvector_dim = max(
        1, math.ceil((vectors.agg(F.max(F.size("embedding"))).first()[0] or 0) / parts)
    )
    initial_vectors = (
        vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(entries)
        .toArrow()
    )
    codebooks = Codebooks(
        _to_quantized_subvectors(
            initial_vectors["embedding"], parts, subvector_dim, scale
        ),
        scale,
    )
    for _ in range(rounds):
        codebooks = _update_centroids(vectors, codebooks)
    return codebooks


def encode_vectors(embeddings: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add each vector's `code` (one byte per subvector) and squared reconstruction `error` in quantized units.

    Ties go to the lowest centroid index. Rows that `fit_codebooks` skips are dropped; the rest are encoded independently,
    so ids may be null or duplicated. Short vectors are zero-padded, and vectors longer than the codebooks cover raise
    an error. Existing output columns are overwritten, and empty input returns an empty DataFrame.
    """

    @F.arrow_udf("code binary, error long")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, assignments, distances in _assign_nearest_centroids(batches, codebooks):
            codes = pa.array(map(bytes, assignments.T.astype(np.uint8)), pa.binary())
            yield pa.StructArray.from_arrays(
                [codes, distances.sum(axis=0)], ["code", "error"]
            )

    return with_struct_fields(
        _filter_finite_embeddings(embeddings), encode(_embedding_as_doubles())
    )


def decode_vector(code: Column, codebooks: Codebooks) -> Column:
    """Reconstruct a vector from its code, using the midpoint of each component's quantization interval."""
    parts, _, subvector_dim = codebooks.entries.shape

    @F.arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        centroid_ids = np.frombuffer(
            b"".join(codes.fill_null(bytes(parts)).to_pylist()), np.uint8
        ).reshape(-1, parts)
        components = (
            codebooks.entries[np.arange(parts), centroid_ids].ravel() + 0.5
        ) / codebooks.scale
        offsets = np.arange(len(codes) + 1, dtype=np.int32) * parts * subvector_dim
        return pa.ListArray.from_arrays(offsets, components, mask=codes.is_null())

    return decode(code)
