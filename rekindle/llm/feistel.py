"""A seeded permutation of [0, size) for any size, built from column expressions with no lookup table or sort.

Each index is treated as a cell in the smallest near-square grid that holds the whole range. Each round of a Feistel
network shifts one coordinate by a hash of the other and then swaps them, which permutes the grid. Cycle walking maps
out-of-range results back into the range.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rekindle.llm.spans import let

_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation of the integers from 0 to `size` - 1, determined by `seed`. Out-of-range values map to null."""

    size: int
    seed: int = 0

    @property
    def _grid(self) -> tuple[int, int]:
        height = math.isqrt(max(self.size, 1) - 1) + 1
        return height, -(-max(self.size, 1) // height)

    def forward(self, index: Column) -> Column:
        """Return the permuted position of `index`."""
        height, width = self._grid

        def apply_round(cell: Column, round_id: Column) -> Column:
            return (
                cell % width * height
                + (_integer_divide(cell, width) + self._shift(cell % width, round_id))
                % height
            )

        return self._walk(
            index,
            lambda cell: F.aggregate(F.lit(list(range(_ROUNDS))), cell, apply_round),
        )

    def backward(self, position: Column) -> Column:
        """Return the index that maps to `position` (the inverse of `forward`)."""
        height, width = self._grid

        def invert_round(cell: Column, round_id: Column) -> Column:
            coordinate = _integer_divide(cell, height)
            return (
                F.pmod(cell - self._shift(coordinate, round_id), F.lit(height)) * width
                + coordinate
            )

        return self._walk(
            position,
            lambda cell: F.aggregate(
                F.lit(list(reversed(range(_ROUNDS)))), cell, invert_round
            ),
        )

    def _shift(self, coordinate: Column, round_id: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed).cast("long"), round_id, coordinate),
            F.lit(self._grid[0]),
        )

    def _walk(self, start: Column, permute: Callable[[Column], Column]) -> Column:
        """Cycle-walk until in range. There are fewer than sqrt(size) padding cells, each visited at most once."""
        iterations = F.sequence(F.lit(0), F.lit(math.prod(self._grid) - self.size))

        def advance(cell: Column, _: Column) -> Column:
            return F.when(cell < self.size, cell).otherwise(permute(cell))

        def cycle_walk(cell: Column) -> Column:
            return F.when(cell < self.size, cell).otherwise(
                F.aggregate(iterations, cell, advance)
            )

        return F.when(
            start.between(0, self.size - 1),
            let(permute(start.cast("long")), cycle_walk),
        )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
