"""A product quantiser (IVF-PQ) for unit vectors: coarse inverted lists, with one residual code byte per subspace."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

_CODEBOOK_SIZE = 256
_BATCH_ROWS = 1024
_ROWS_PER_CENTRE = 32
_K_MEANS_ITERATIONS = 8


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    distances = points @ (-2 * centres.T)
    distances += np.square(centres).sum(axis=1)
    distances += np.square(points).sum(axis=1)[:, None]
    return np.maximum(distances, 0, out=distances)


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    batches = np.split(points, range(_BATCH_ROWS, len(points), _BATCH_ROWS))
    return np.concatenate(
        [_squared_distances(batch, centres).argmin(axis=1) for batch in batches]
    )


def _fit_k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Fit at most `k` distinct centres using Lloyd's algorithm. The points must be in random order."""
    points, centres = points[: k * _ROWS_PER_CENTRE], points[:k]
    for _ in range(_K_MEANS_ITERATIONS):
        _, assignments, sizes = np.unique(
            _find_nearest_centres(points, centres),
            return_inverse=True,
            return_counts=True,
        )
        centres = np.stack(
            [np.bincount(assignments, values) / sizes for values in points.T],
            axis=1,
            dtype=np.float32,
        )
    return np.unique(centres, axis=0)


def _order_by_locality(centres: np.ndarray) -> np.ndarray:
    """Order centres by recursively bisecting them along their first principal component."""
    if len(centres) <= 2:
        return centres
    centred = centres - centres.mean(axis=0)
    principal_axis = np.linalg.svd(centred, full_matrices=False).Vh[0]
    halves = np.array_split(
        centres[np.argsort(centred @ principal_axis, kind="stable")], 2
    )
    return np.concatenate([_order_by_locality(half) for half in halves])


class ProductQuantiser(NamedTuple):
    """Coarse `centres` (one per inverted list, ordered by locality) and `codebooks` (one per subspace)."""

    centres: np.ndarray
    codebooks: list[np.ndarray]

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: int, subspace_dimensions: int
    ) -> ProductQuantiser:
        """Fit at most `lists` coarse centres and the residual codebooks to a shuffled `sample` of unit vectors."""
        sample = sample.astype(np.float32)
        centres = _order_by_locality(_fit_k_means(sample, lists))
        residuals = sample - centres[_find_nearest_centres(sample, centres)]
        subspaces = np.array_split(
            residuals, math.ceil(sample.shape[1] / subspace_dimensions), axis=1
        )
        return cls(
            centres,
            [_fit_k_means(subvectors, _CODEBOOK_SIZE) for subvectors in subspaces],
        )

    def conform(self, vectors: np.ndarray) -> np.ndarray:
        """Zero-pad or truncate to the fitted width. Truncation only reduces distances, so no neighbour is missed."""
        width = self.centres.shape[1]
        return np.pad(
            vectors[:, :width], ((0, 0), (0, max(0, width - vectors.shape[1])))
        ).astype(np.float32)

    def probe(
        self, vectors: np.ndarray, margin: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest list and a mask of the lists to probe.

        A list is probed if its boundary with the nearest list lies within `margin` of the vector.
        """
        distances = _squared_distances(vectors, self.centres)
        list_ids = distances.argmin(axis=1)
        centre_distances = np.sqrt(
            _squared_distances(self.centres[list_ids], self.centres)
        )
        return (
            list_ids,
            distances - distances.min(axis=1, keepdims=True)
            <= 2 * margin * centre_distances + 1e-5,
        )

    def _residuals(
        self, vectors: np.ndarray, lists: np.ndarray | int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        subspaces = np.array_split(
            vectors - self.centres[lists], len(self.codebooks), axis=1
        )
        return list(zip(subspaces, self.codebooks, strict=True))

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode vectors relative to their assigned lists, returning the codes and L2 reconstruction errors."""
        codes, squared_error = [], 0.0
        for subvectors, codebook in self._residuals(vectors, list_ids):
            codes.append(_find_nearest_centres(subvectors, codebook))
            squared_error += np.square(subvectors - codebook[codes[-1]]).sum(axis=1)
        return np.stack(codes, axis=1).astype(np.uint8), np.sqrt(squared_error)

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from each query to each code in a list, with one table lookup per subspace."""
        squared = np.zeros((len(codes), len(queries)), np.float32)
        for (subvectors, codebook), code in zip(
            self._residuals(queries, list_id), codes.T, strict=True
        ):
            squared += _squared_distances(codebook, subvectors)[code]
        return np.sqrt(squared.T)
