"""Compute Burrows-Wheeler transforms (BWTs) of string shards and merge them by interleave refinement.

The merge follows Holt and McMillan (2014). Each pass sorts the suffixes of all shards by a few more symbols, using
only the BWTs. The pass in which two adjacent rows split into separate blocks gives their longest common prefix (LCP)
length. Singleton blocks are skipped in later passes, as described by Egidi and Manzini (2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from rekindle.llm.arrays import lengths_to_offsets, run_start_mask

# Terminator appended to every string. Text is encoded as 16-bit symbols, with each byte stored as its value plus one.
END = 0

_ALPHABET_SIZE = 257
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7
# Pruning resolved rows costs a third of a pass, so defer it until the unresolved fraction drops below this threshold.
_SKIP_THRESHOLD = 0.85


class BwtShard(NamedTuple):
    """A shard's BWT and suffix array. The `r`-th smallest suffix starts at `suffixes[r]`, preceded by `bwt[r]`."""

    bwt: np.ndarray
    suffixes: np.ndarray


def compute_bwt(text: np.ndarray) -> BwtShard:
    """Compute a shard's BWT and suffix array, repeatedly re-sorting ties by as many ranks as fit in one sort key."""
    size = len(text)
    rank_bits = max(size.bit_length(), 1)
    depth = (63 - rank_bits) // _SYMBOL_BITS
    ranks_per_key = 63 // rank_bits
    padded = np.concatenate((text + 1, np.zeros(depth, np.int64)))
    keys = np.zeros(size, np.int64)
    for shift in range(depth):
        keys <<= _SYMBOL_BITS
        keys |= padded[shift : shift + size]
    suffixes, keys = _dealt_by_symbol(keys)
    tied_rows = np.arange(size)
    tied_suffixes = suffixes
    rank = np.zeros(size + 1, np.int64)
    while len(tied_rows):
        is_block_start = run_start_mask(keys)
        rank[tied_suffixes] = keys = (
            np.maximum.accumulate(tied_rows * is_block_start) + 1
        )
        still_tied = np.flatnonzero(_non_singleton_mask(is_block_start))
        tied_rows = _take_unchecked(tied_rows, still_tied)
        tied_suffixes = _take_unchecked(tied_suffixes, still_tied)
        keys = _take_unchecked(keys, still_tied)
        for offset in range(depth, ranks_per_key * depth, depth):
            keys <<= rank_bits
            keys |= rank[min(offset, size) :].take(tied_suffixes, mode="clip")
        # Rows are only out of order within each tied group, and a stable sort is fast on nearly sorted input.
        order = np.argsort(keys, kind="stable")
        suffixes[tied_rows] = tied_suffixes = _take_unchecked(tied_suffixes, order)
        keys = _take_unchecked(keys, order)
        depth = ranks_per_key * depth
    return BwtShard(_take_unchecked(text, suffixes - 1), suffixes)


def _non_singleton_mask(is_block_start: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that belong to a block with more than one row."""
    mask = ~is_block_start
    mask[:-1] |= ~is_block_start[1:]
    return mask


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `values[indices]` without bounds checking, which costs as much as the lookup itself."""
    return values.take(indices, mode="wrap")


def _dealt_by_symbol(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort the symbols using packed (symbol, index) keys. Return the sort indices and the sorted symbols."""
    index_bits = len(symbols).bit_length()
    keys = symbols.astype(np.int64, copy=False) << index_bits
    keys |= np.arange(len(keys))
    keys.sort()
    return keys & ((1 << index_bits) - 1), keys >> index_bits


def _argsort_symbols(symbols: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the symbols. NumPy uses a linear-time radix sort for types up to 16 bits."""
    return (
        np.argsort(symbols, kind="stable")
        if symbols.itemsize <= 2
        else _dealt_by_symbol(symbols)[0]
    )


def _block_ranks(order: np.ndarray, is_block_start: np.ndarray) -> np.ndarray:
    """Map each original position to its block index after sorting by `order`, using the smallest dtype that fits."""
    ranks = np.empty(len(order), np.min_scalar_type(np.count_nonzero(is_block_start)))
    ranks[order] = np.cumsum(is_block_start, dtype=ranks.dtype) - 1
    return ranks


def _lf_mapping(bwt: np.ndarray) -> np.ndarray:
    """Compute the last-to-first (LF) mapping from each row to the row of the suffix starting one symbol earlier."""
    rows = np.empty(len(bwt), np.int64)
    rows[_argsort_symbols(bwt)] = np.arange(len(bwt))
    return rows


def _sort_by_leading_symbols(
    symbols: np.ndarray, lf_map: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows by the leading symbols of their suffixes. Return the row indices and the sorted prefixes.

    Rows are already sorted within each shard, so a stable sort only has to merge them.
    """
    prefixes = np.empty_like(symbols)
    prefixes[lf_map] = symbols
    rows = np.argsort(prefixes, kind="stable")
    return rows, _take_unchecked(prefixes, rows)


def _fits_sort_key(max_value: int, num_rows: int) -> bool:
    """Check whether a value, a flag bit and a row index fit in one int64 sort key."""
    return 2 * max_value << num_rows.bit_length() < 1 << 63


def _double_step(
    symbols: np.ndarray, lf_map: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Double the step of a `_build_multistep_mapping` result. Rank-encoding each half preserves order in fewer bits."""
    rows, prefixes = _sort_by_leading_symbols(symbols, lf_map)
    ranks = _take_unchecked(_block_ranks(rows, run_start_mask(prefixes)), lf_map)
    has_end = symbols.astype(np.uint8) & 1
    rank_pairs = _take_unchecked(ranks, lf_map).astype(np.int64) * len(ranks) + ranks
    return rank_pairs << 1 | (
        has_end | _take_unchecked(has_end, lf_map)
    ), _take_unchecked(lf_map, lf_map)


def _build_multistep_mapping(
    transforms: Sequence[np.ndarray], step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's `step` preceding symbols, packed (low bit set if any is `END`), and the `step`-fold LF map."""
    offsets = lengths_to_offsets([len(shard) for shard in transforms])
    if not _fits_sort_key(_ALPHABET_SIZE**step, int(offsets[-1])):
        return _double_step(*_build_multistep_mapping(transforms, step // 2))
    bwt = np.concatenate(transforms)
    single_step_map = np.concatenate(
        [_lf_mapping(shard) + offset for shard, offset in zip(transforms, offsets)]
    )
    symbols = bwt.astype(np.int64)
    has_end = bwt == END
    lf_map = single_step_map
    for distance in range(1, step):
        preceding_symbols = _take_unchecked(bwt, lf_map)
        has_end |= preceding_symbols == END
        symbols += _take_unchecked(
            np.arange(_ALPHABET_SIZE) * _ALPHABET_SIZE**distance, preceding_symbols
        )
        lf_map = _take_unchecked(single_step_map, lf_map)
    return symbols << 1 | has_end, lf_map


def max_step_size(num_rows: int, depth: int) -> int:
    """Return the largest step that divides `depth` and fits in one sort key, as packed symbols or a pair of ranks."""
    steps = [
        step
        for step in range(1, _SYMBOLS_PER_KEY + 1)
        if _fits_sort_key(_ALPHABET_SIZE**step, num_rows)
    ]
    if _fits_sort_key(num_rows**2, num_rows):
        steps += [2 * step for step in steps]
    return max(step for step in steps if depth % step == 0)


def merge(
    transforms: Sequence[np.ndarray], depth: int, step: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the shards' rows, sorted by the first `depth` symbols of their suffixes, `step` symbols per pass.

    Rows are numbered consecutively across shards. Returns the row at each merged position and its LCP length with
    the previous row, rounded down to a multiple of `step` and capped at `depth`. Common prefixes never include `END`.
    """
    symbols, lf_map = _build_multistep_mapping(transforms, step)
    # The first pass starts a new block wherever prefixes differ or contain `END`. Later passes only need their ranks.
    interleave, prefixes = _sort_by_leading_symbols(symbols, lf_map)
    is_run_start = run_start_mask(prefixes)
    ranks = _take_unchecked(_block_ranks(interleave, is_run_start), lf_map)
    target_boundaries = is_run_start | (prefixes.astype(np.uint8) & 1).view(bool)
    boundaries = target_boundaries.copy()
    lcp = np.where(target_boundaries, 0, depth)
    # `sources` and `targets` are the active read and write positions, and `target_boundaries` marks the targets known
    # to start a block. All three arrays only ever shrink.
    sources = targets = np.arange(len(symbols))
    for prefix_length in range(step, depth, step):
        rows = _take_unchecked(interleave, sources)
        source_boundaries = _take_unchecked(boundaries, sources)
        order = _argsort_symbols(_take_unchecked(ranks, rows))
        block_ids = _take_unchecked(np.cumsum(source_boundaries, dtype=np.int32), order)
        interleave[targets] = _take_unchecked(lf_map, _take_unchecked(rows, order))
        updated_boundaries = target_boundaries | run_start_mask(block_ids)
        split_positions = targets.compress(updated_boundaries & ~target_boundaries)
        boundaries[split_positions], lcp[split_positions], target_boundaries = (
            True,
            prefix_length,
            updated_boundaries,
        )
        is_unresolved = _non_singleton_mask(source_boundaries)
        if prefix_length + step < depth and np.count_nonzero(
            is_unresolved
        ) < _SKIP_THRESHOLD * len(sources):
            source_idx = np.flatnonzero(is_unresolved)
            target_idx = np.flatnonzero(_take_unchecked(is_unresolved, order))
            sources = _take_unchecked(sources, source_idx)
            targets = _take_unchecked(targets, target_idx)
            target_boundaries = _take_unchecked(target_boundaries, target_idx)
        if not len(sources):
            break
    return interleave, lcp


def smallest_owners(
    text: np.ndarray, owners: np.ndarray, length: int, shard_size: int
) -> np.ndarray:
    """For each position in `text`, return the minimum of `owners` over all occurrences of its next `length` symbols.

    Shards of about `shard_size` symbols are sorted independently to fit in the CPU cache, then merged.
    Adjacent suffixes with an LCP of at least `length` form one repeat interval.
    """
    ends = np.flatnonzero(text == END) + 1
    starts = np.concatenate(([0], ends[:-1]))
    offsets = starts[run_start_mask(starts // shard_size)]
    shards = [compute_bwt(shard_text) for shard_text in np.split(text, offsets[1:])]
    interleave, lcp = merge(
        [shard.bwt for shard in shards], length, max_step_size(len(text), length)
    )
    positions = np.concatenate(
        [shard.suffixes + offset for shard, offset in zip(shards, offsets, strict=True)]
    )[interleave]
    interval_starts = np.flatnonzero(lcp < length)
    min_owners = np.empty_like(owners)
    interval_sizes = np.diff(interval_starts, append=len(text))
    min_owners[positions] = np.repeat(
        np.minimum.reduceat(owners[positions], interval_starts), interval_sizes
    )
    return min_owners
