"""Pack examples into training sequences by vector bin packing, with the dot-product heuristic.

A sequence has three capacities: tokens, segments, and loss tokens (tokens that contribute to the loss). It is filled
greedily: among the pieces that fit, each step picks the one whose demand has the largest dot product with the
remaining capacity, both normalised by the limits. A sequence with little loss capacity left therefore favours
prompt-heavy examples, and vice versa. If no whole piece fits and too much padding would remain, the sequence is filled
with a prefix of a plain (promptless) document.

Examples are hash-partitioned into pools of bounded size, and each pool is tokenised and packed by one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rekindle.errors import ConfigError
from rekindle.llm.documents import (
    repartition_by_chunk,
    document_id,
    assign_chunks,
    to_valid_utf8,
)
from rekindle.llm.encoding import Encoder

_NUMERIC_COLUMNS = (
    "doc_id",
    "example_id",
    "start",
    "length",
    "loss_tokens",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("ids", pa.binary())]
)
_IDS_PER_POOL = 1 << 32


class SequenceLimits(NamedTuple):
    """Capacity limits for a single sequence."""

    tokens: int = 2048
    segments: int = 1024
    loss_tokens: int = 2048


DEFAULT_LIMITS = SequenceLimits()


def split_example(
    size: int, prompt_size: int, limits: SequenceLimits
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, length and loss-token count of each piece. An example that fits one sequence is not split."""
    start = 0
    while start < size:
        loss_start = max(start, prompt_size)
        end = min(size, start + limits.tokens, loss_start + limits.loss_tokens)
        yield start, end - start, max(0, end - loss_start)
        start = end


class PlacedPiece(NamedTuple):
    """A slice of `piece` from `start`, and its position in a sequence. The last `loss` tokens are loss tokens."""

    piece: int
    start: int
    length: int
    loss: int
    sequence: int
    offset: int


def _longest_fitting_prefixes(
    lengths: np.ndarray, loss_counts: np.ndarray, capacity: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and loss-token count of each piece's longest prefix that fits `capacity`."""
    prompt_lengths = lengths - loss_counts
    prefix_lengths = np.minimum(
        prompt_lengths + np.minimum(loss_counts, capacity.loss_tokens), capacity.tokens
    )
    return prefix_lengths, np.maximum(prefix_lengths - prompt_lengths, 0)


def place(
    lengths: np.ndarray,
    loss_counts: np.ndarray,
    limits: SequenceLimits,
    max_padding: int,
) -> Iterator[PlacedPiece]:
    """Assign pieces to sequences numbered from 0. Each piece must fit `limits`, and ties go to the first piece.

    A piece is split only to fill a sequence that has more than `max_padding` unused tokens but fits no whole piece.
    """
    pending_tokens, pending_loss, sequence = lengths.copy(), loss_counts.copy(), 0

    def place_best(
        pieces: np.ndarray,
        length: np.ndarray,
        loss: np.ndarray,
        capacity: SequenceLimits,
    ) -> PlacedPiece:
        # Every piece takes one segment, so that term of the dot product is constant and can be omitted.
        best = np.argmax(
            length * (capacity.tokens / limits.tokens**2)
            + loss * (capacity.loss_tokens / limits.loss_tokens**2)
        )
        piece = pieces[best]
        offset = limits.tokens - capacity.tokens
        placed = PlacedPiece(
            piece,
            lengths[piece] - pending_tokens[piece],
            length[best],
            loss[best],
            sequence,
            offset,
        )
        pending_tokens[piece] -= placed.length
        pending_loss[piece] -= placed.loss
        return placed

    while len(candidates := np.flatnonzero(pending_tokens)):
        capacity = limits
        while capacity.segments and len(candidates):
            length, loss = pending_tokens[candidates], pending_loss[candidates]
            yield (placed := place_best(candidates, length, loss, capacity))
            capacity = SequenceLimits(
                capacity.tokens - placed.length,
                capacity.segments - 1,
                capacity.loss_tokens - placed.loss,
            )
            candidates = candidates[
                (length <= capacity.tokens)
                & (loss <= capacity.loss_tokens)
                & (candidates != placed.piece)
            ]
        if capacity.segments and capacity.tokens > max_padding:
            length, loss = _longest_fitting_prefixes(
                pending_tokens, pending_loss, capacity
            )
            if length.any():
                yield place_best(np.arange(len(pending_tokens)), length, loss, capacity)
        sequence += 1


def _pack_pool(
    pool: pa.Table,
    encoder: Encoder,
    limits: SequenceLimits,
    max_padding: int,
    end_id: int,
) -> pa.Table:
    pool = pool.sort_by([(name, "ascending") for name in ("doc_id", "prompt", "text")])
    prompt_ids, prompt_offsets = encoder.encode(pool["prompt"].combine_chunks())
    text_ids, text_offsets = encoder.encode(pool["text"].combine_chunks())
    end_token = np.array([end_id], np.uint32)
    pieces = []
    example_tokens = []
    for example in range(len(pool)):
        prompt = prompt_ids[prompt_offsets[example] : prompt_offsets[example + 1]]
        ids = np.concatenate(
            (
                prompt,
                text_ids[text_offsets[example] : text_offsets[example + 1]],
                end_token,
            ),
            dtype="<u4",
        )
        pieces += [
            (example, *piece, len(ids))
            for piece in split_example(len(ids), len(prompt), limits)
        ]
        example_tokens.append(ids)
    piece_examples, piece_starts, *demands, sizes = np.array(pieces, np.int64).T.copy()
    piece, slice_starts, lengths, loss_counts, sequences, offsets = np.array(
        list(place(*demands, limits, max_padding))
    ).T.copy()
    examples = piece_examples[piece]
    starts = piece_starts[piece] + slice_starts
    token_bytes = [
        example_tokens[example][start:end].tobytes()
        for example, start, end in zip(examples, starts, starts + lengths)
    ]
    base_id = pool["chunk"][0].as_py() * _IDS_PER_POOL
    numeric_columns = [
        base_id + examples,
        starts,
        lengths,
        loss_counts,
        sizes[piece],
        base_id + sequences,
        offsets,
    ]
    return pa.table(
        [pool["doc_id"].take(examples), *numeric_columns, token_bytes],
        schema=_PIECE_SCHEMA,
    )


def pack_sequences(
    documents: DataFrame,
    tokenizer_file: str,
    limits: SequenceLimits = DEFAULT_LIMITS,
    *,
    end_id: int = 1,
    prompt: str | None = None,
    max_padding: int = 16,
    pool_bytes: int = 7 << 20,
    pool_rows: int = 8192,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece. Every token belongs to exactly one piece.

    An example consists of the token ids of its `prompt` column, if given, then those of `text`, then `end_id`. All
    tokens outside the prompt contribute to the loss. Examples with a `prompt` are split only if they exceed `limits`
    on their own. Plain documents are also split to fill a sequence that would otherwise have more than `max_padding`
    unused tokens. `tokenizer_file` is the path to a `tokenizers` definition on the driver.

    Each row has `doc_id`, `example_id`, the piece's `start` and `length` within the example's `doc_tokens`, its number
    of trailing `loss_tokens`, its `sequence_id` and `offset` (pieces in a sequence are contiguous), and `ids` as
    little-endian unsigned 32-bit integers. Sequence and example ids are unique but not consecutive. The result does
    not depend on partitioning.

    A null or blank text produces only `end_id`, and a long text is split into as many pieces as needed. Ties go to the
    smaller id. Every input row gets its own `example_id`, even if `doc_id` is null or duplicated, as it is after
    mixing. Other columns are ignored, and empty input produces empty output.
    """
    if min(*limits, pool_bytes, pool_rows) < 1:
        raise ConfigError("limits and pool sizes must be at least 1")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def pack(pool: pa.Table) -> pa.Table:
        # Workers keep broadcast values between tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"]
            )
        return _pack_pool(
            pool,
            tokenizer_broadcast.value["encoder"],
            limits,
            limits.tokens if prompt else max_padding,
            end_id,
        )

    prompt_text = to_valid_utf8(prompt) if prompt else F.lit("")
    examples = documents.select(
        document_id(), prompt_text.alias("prompt"), to_valid_utf8().alias("text")
    )
    pooled, n_pools = assign_chunks(
        examples,
        F.octet_length("prompt") + F.octet_length("text"),
        pool_bytes,
        pool_rows,
    )
    return (
        repartition_by_chunk(pooled, "chunk", n_pools)
        .groupBy("chunk")
        .applyInArrow(pack, from_arrow_schema(_PIECE_SCHEMA))
    )
