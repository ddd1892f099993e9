"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first element is always True."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def group_indices(keys: np.ndarray) -> list[np.ndarray]:
    """Return the sorted indices of each distinct key, in ascending key order."""
    order = np.argsort(keys, kind="stable")
    return np.split(order, np.flatnonzero(run_start_mask(keys[order])))[1:]


def column(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return table[name].to_numpy(zero_copy_only=False)


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert numeric lists to matrix rows, truncated or zero-padded to `width` (default: the maximum list length)."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    matrix = np.zeros(
        (len(lengths), max(lengths.max(initial=0), width or 0)), values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = 4 << 20
) -> Iterator[pa.Array]:
    """Yield consecutive batches of about `batch_bytes` to limit memory usage. Individual texts are never split."""
    batch_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // batch_bytes
    )
    for start, end in pairwise(
        [0, *np.flatnonzero(run_start_mask(batch_ids))[1:], len(texts)]
    ):
        yield texts[start:end]


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words in text order. Word `i` is `distinct[index[i]]` and belongs to text `owner[i]`."""

    distinct: pa.Array
    index: np.ndarray
    owner: np.ndarray


def split_words(texts: pa.Array) -> TokenizedWords:
    """Split texts on ASCII whitespace. `texts` must not contain nulls."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    text_indices = pc.list_parent_indices(word_lists).to_numpy()
    is_nonempty = word_ids != encoded.dictionary.index("").as_py()
    return TokenizedWords(
        encoded.dictionary, word_ids[is_nonempty], text_indices[is_nonempty]
    )
