"""Split a chunk of texts into passages so that identical windows anywhere in the corpus get the same anchor.

A window is a fixed-length byte sequence. Its *anchor* is its minimizer: the smallest hash among its substrings of half
that length, which depends only on the window's own bytes. Adjacent windows usually share an anchor, and such a run
forms a *passage*. Bucketing passages by anchor co-locates all copies of every window.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from rekindle.llm.arrays import lengths_to_offsets, run_start_mask, concat_ranges

MAX_WINDOWS = 32

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_BATCH_BYTES = 1 << 15


class Passages(NamedTuple):
    """Passages sorted by start. Passage `i` spans `windows[i]` windows from byte offset `starts[i]` of a chunk."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def select(self, indexer: np.ndarray) -> Passages:
        return Passages(*(values[indexer] for values in self))

    def split(self, max_windows: np.ndarray | int) -> Passages:
        """Split passages into parts of at most `max_windows` windows, given as a scalar or per passage."""
        part_counts = -(-self.windows // max_windows)
        parent_indices = np.repeat(np.arange(len(part_counts)), part_counts)
        parents = self.select(parent_indices)
        step = np.broadcast_to(max_windows, part_counts.shape)[parent_indices]
        offsets = concat_ranges(0, part_counts) * step
        return Passages(
            parents.starts + offsets,
            np.minimum(parents.windows - offsets, step),
            parents.anchors,
        )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values with `combine`, doubling the covered span at each step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:], span)
        span = span + step
    return values


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    byte_hashes = (data.astype(np.uint64) + 1) * np.uint64(_HASH_MULTIPLIER)
    return _sliding_reduce(
        byte_hashes,
        width,
        lambda left, right, span: left * np.uint64(pow(_HASH_MULTIPLIER, span, 1 << 64))
        + right,
    )


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of minimizer hashes to remove their bias towards small values."""
    values = (values ^ (values >> 29)) * np.uint64(_HASH_MULTIPLIER)
    return values ^ (values >> 32)


def to_arrow_keys(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a byte matrix to a fixed-size binary Arrow array."""
    return pa.Array.from_buffers(
        pa.binary(matrix.shape[1]),
        len(matrix),
        [None, pa.py_buffer(matrix.reshape(-1))],
    )


def find_unique_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending first-occurrence indices of a byte matrix's distinct rows, and the inverse indices."""
    inverse = to_arrow_keys(matrix).dictionary_encode().indices.to_numpy()
    return np.flatnonzero(run_start_mask(np.maximum.accumulate(inverse))), inverse


class TextChunk:
    """Texts concatenated in id order, so that byte offsets are stable across passes."""

    def __init__(self, texts: pa.Table, window: int):
        texts = texts.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.window = window
        self.doc_ids = texts["doc_id"].combine_chunks()
        self.offsets = lengths_to_offsets(pc.binary_length(texts["text"]).to_numpy())
        self.size = int(self.offsets[-1])
        self.data = np.frombuffer(
            b"".join([*texts["text"].to_pylist(), bytes(window + MAX_WINDOWS)]),
            np.uint8,
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return self.doc_ids.take(self.text_at(positions)).to_numpy()

    def passages(self) -> Passages:
        """Return passages covering every window that lies within a single text with a non-null id."""
        ngram_size = (self.window + 1) // 2
        batches = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
        for start in range(0, self.size, _BATCH_BYTES):
            end = min(start + _BATCH_BYTES, self.size)
            # Include the previous window to detect whether this batch's first window continues a passage.
            scan_start = max(start - 1, 0)
            hashes = _rolling_hashes(
                self.data[scan_start : end + self.window - 1], ngram_size
            )
            minimizers = _sliding_reduce(
                hashes,
                self.window - ngram_size + 1,
                lambda left, right, _: np.minimum(left, right),
            )
            is_start = run_start_mask(minimizers)
            is_start[0] = False
            is_start[
                self.offsets[slice(*np.searchsorted(self.offsets, [start, end]))]
                - scan_start
            ] = True
            start_indices = np.flatnonzero(is_start)
            batches.append(
                (start_indices + scan_start, _mix_hash_bits(minimizers[start_indices]))
            )
        starts, anchors = (
            np.concatenate(values) for values in zip(*batches, strict=True)
        )
        text_indices = self.text_at(starts)
        windows = (
            np.minimum(
                np.append(starts[1:], self.size),
                self.offsets[text_indices + 1] - self.window + 1,
            )
            - starts
        )
        has_id = self.doc_ids.is_valid().to_numpy(zero_copy_only=False)[text_indices]
        return (
            Passages(starts, windows, anchors)
            .select(has_id & (windows > 0))
            .split(MAX_WINDOWS)
        )

    def cells(self, passages: Passages) -> np.ndarray:
        """Encode each passage as a fixed-width row: its bytes, zero padding, and its window count in the last byte."""
        width = self.window + MAX_WINDOWS
        matrix = sliding_window_view(self.data, width)[passages.starts]
        matrix *= (
            np.arange(width) < np.arange(MAX_WINDOWS + 1)[:, None] + self.window - 1
        )[passages.windows]
        matrix[:, -1] = passages.windows
        return matrix

    def scattered(self, passages: Passages, mask: np.ndarray) -> Passages:
        """Split the passages in `mask` into single windows anchored by their own hash, to spread them over buckets."""
        split_passages = passages.split(np.where(mask, 1, MAX_WINDOWS))
        needs_rehash = np.repeat(mask, np.where(mask, passages.windows, 1))
        starts = split_passages.starts[needs_rehash]
        hashes = np.zeros(needs_rehash.sum(), np.uint64)
        for offset in range(self.window):
            hashes = (hashes + self.data[starts + offset]) * np.uint64(_HASH_MULTIPLIER)
        split_passages.anchors[needs_rehash] = _mix_hash_bits(hashes)
        return split_passages
