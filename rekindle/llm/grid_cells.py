"""Exact nearest-neighbour search in a small integer codebook, with candidate entries cached per grid cell.

The space is divided into a coarse grid. An entry is dominated in a cell if its minimum distance to the cell exceeds
another entry's maximum distance, so it cannot be nearest to any point there, even in a tie. The remaining candidates
are computed on the first lookup of a cell and cached. Each point is then compared only with its cell's candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from rekindle.llm.arrays import run_start_mask


def estimate_cell_size(entries: np.ndarray) -> int:
    """Return half the median nearest-neighbour distance, which balances candidates per cell against cache hit rate."""
    squared_distances = np.square(entries[:, None] - entries).sum(axis=2)
    nearest_squared = [row[row > 0].min() for row in squared_distances if row.any()]
    return (
        max(1, int(np.sqrt(np.median(nearest_squared)) / 2)) if nearest_squared else 1
    )


class GridCellCache:
    """Nearest-neighbour lookup over `entries`. The cache is cleared above `max_cells`, which affects only speed."""

    def __init__(
        self, entries: np.ndarray, side: int | None = None, max_cells: int = 1 << 15
    ):
        self.entries = entries
        self.side = side or estimate_cell_size(entries)
        self.max_cells = max_cells
        self.known: dict[bytes, bytes] = {}

    def undominated(self, cells: np.ndarray) -> np.ndarray:
        """Return a (cell, entry) mask of the entries that could be nearest to some point in each cell."""
        min_distances, max_distances = np.zeros(
            (2, len(cells), len(self.entries)), np.int64
        )
        for lower_bounds, coordinates in zip(
            cells.T * self.side, self.entries.T, strict=True
        ):
            below = lower_bounds[:, None] - coordinates
            above = coordinates - (lower_bounds[:, None] + self.side - 1)
            min_distances += np.square(np.maximum(below, above).clip(min=0))
            max_distances += np.square(np.minimum(below, above))
        return min_distances <= max_distances.min(axis=1, keepdims=True)

    def contenders(self, points: np.ndarray) -> np.ndarray:
        """Return the `undominated` mask for each point's cell, using cached results where available."""
        cells = np.ascontiguousarray(points // self.side, np.int64)
        num_dims = points.shape[1]
        cell_bytes = pa.Array.from_buffers(
            pa.binary(8 * num_dims), len(cells), [None, pa.py_buffer(cells)]
        )
        encoded_cells = cell_bytes.dictionary_encode()
        keys = encoded_cells.dictionary.to_pylist()
        if len(self.known) > self.max_cells:
            self.known.clear()
        if missing_keys := [key for key in keys if key not in self.known]:
            masks = self.undominated(
                np.frombuffer(b"".join(missing_keys), np.int64).reshape(-1, num_dims)
            )
            self.known.update(
                zip(missing_keys, map(bytes, np.packbits(masks, axis=1)), strict=True)
            )
        packed_masks = np.frombuffer(
            b"".join(map(self.known.get, keys)), np.uint8
        ).reshape(len(keys), -1)
        return np.unpackbits(
            packed_masks[encoded_cells.indices.to_numpy()],
            axis=1,
            count=len(self.entries),
        ).view(bool)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest entry's index (lowest on ties) and squared distance for each of one or more points."""
        point_indices, entry_indices = np.nonzero(self.contenders(points))
        differences = points[point_indices] - self.entries[entry_indices]
        distances = np.einsum("ij,ij->i", differences, differences)
        min_distances = np.minimum.reduceat(
            distances, np.flatnonzero(run_start_mask(point_indices))
        )
        is_nearest = distances == min_distances[point_indices]
        return (
            entry_indices[is_nearest][run_start_mask(point_indices[is_nearest])],
            min_distances,
        )
