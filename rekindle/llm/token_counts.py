"""Count tokens with a unigram vocabulary, using a trie to share Viterbi computation across words.

The best segmentation of a prefix does not depend on the rest of the word. Each task therefore builds a byte-level trie
from the distinct pre-tokens in a few megabytes of text, computes each node's forward score and token count once, level
by level, and looks up each word's count at its terminal node. No shuffle is required.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rekindle.errors import ConfigError
from rekindle.llm.arrays import (
    iter_text_batches,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    split_words,
)
from rekindle.llm.documents import to_valid_utf8, with_struct_fields

WORD_START = "▁"

# Each byte of an out-of-vocabulary character scores this much lower than the rarest piece.
_FALLBACK_PENALTY = 10.0
# Scores are quantized to multiples of this step so that sums are exact and equally likely segmentations tie.
_SCORE_STEP = 2.0**-16

# One (keys, scores) pair per piece suffix length in bytes. A suffix's key is 256 times the index of the next shorter
# suffix plus its leading byte. Its score is the piece's score if the suffix is a complete piece, otherwise -inf.
PieceMatches = list[tuple[np.ndarray, np.ndarray]]


class UnigramVocabulary(NamedTuple):
    """Log-probabilities of the `pieces`, plus the per-byte fallback score for out-of-vocabulary characters."""

    pieces: dict[str, float]
    byte_score: float

    @classmethod
    def from_scores(cls, scores: Mapping[str, float]) -> UnigramVocabulary:
        """Build a vocabulary from piece log-probabilities. Word-initial pieces start with `WORD_START`."""
        pieces = {
            piece: round(score / _SCORE_STEP) * _SCORE_STEP
            for piece, score in scores.items()
            if piece
        }
        if not pieces:
            raise ConfigError("a vocabulary needs at least one piece")
        return cls(pieces, min(pieces.values()) - _FALLBACK_PENALTY)

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> UnigramVocabulary:
        """Load a vocabulary from a SentencePiece model file on the submitting machine.

        Unigram model scores are used directly. A BPE model has only integer merge ranks, so its piece
        probabilities are derived from rank order using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            index
            for index in range(model.vocab_size())
            if not any(check(index) for check in special_checks)
        ]
        scores = np.array([model.get_score(index) for index in ids])
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        return cls.from_scores(
            dict(zip(model.id_to_piece(ids), scores.tolist(), strict=True))
        )

    def endings(self) -> PieceMatches:
        """Build suffix lookup tables for matching pieces right to left, with `WORD_START` replaced by a space."""
        scores = {
            piece.replace(WORD_START, " ").encode(): score
            for piece, score in self.pieces.items()
        }
        levels, suffix_ids = [], {b"": 0}
        for length in range(1, max(map(len, scores)) + 1):
            suffixes = sorted(
                {piece[-length:] for piece in scores if len(piece) >= length}
            )
            keys = np.array(
                [256 * suffix_ids[suffix[1:]] + suffix[0] for suffix in suffixes],
                np.int32,
            )
            levels.append(
                (keys, np.array([scores.get(suffix, -math.inf) for suffix in suffixes]))
            )
            suffix_ids = {suffix: index for index, suffix in enumerate(suffixes)}
        return levels


class PrefixTrie:
    """A trie of non-empty words, numbered breadth-first from root 0. `terminals` holds each word's terminal node.

    Words are inserted in sorted order. Each word adds one node per byte after its longest common prefix with the
    previous word.
    """

    def __init__(self, words: pa.Array):
        order = pc.sort_indices(words).to_numpy()
        sorted_words = words.take(order)
        lengths = pc.binary_length(sorted_words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        self._depths = concat_ranges(0, lengths)
        self._bytes = np.frombuffer(sorted_words.buffers()[2], np.uint8, offsets[-1])
        prev_lengths = np.repeat(np.append(0, lengths)[:-1], lengths)
        is_mismatch = (self._depths >= prev_lengths) | (
            self._bytes != self._bytes[np.arange(offsets[-1]) - prev_lengths]
        )
        cumulative_mismatches = lengths_to_offsets(is_mismatch)
        is_new_node = cumulative_mismatches[1:] > np.repeat(
            cumulative_mismatches[offsets[:-1]], lengths
        )

        level_order = np.argsort(
            self._depths.astype(np.min_scalar_type(lengths.max(initial=0))),
            kind="stable",
        )
        self._node_at = np.empty(offsets[-1], np.int32)
        self._node_at[level_order] = np.cumsum(is_new_node[level_order], dtype=np.int32)
        self._last_bytes = level_order.compress(is_new_node[level_order])
        self.terminals = np.empty(len(order), np.int32)
        self.terminals[order] = self._node_at[offsets[1:] - 1]

    def __len__(self) -> int:
        return 1 + len(self._last_bytes)

    def _steps(
        self, suffix_tables: PieceMatches, byte_score: float
    ) -> list[np.ndarray]:
        """Return the target node, source node and score of each piece or byte-fallback transition, sorted by target."""
        nodes, end_offsets = np.arange(1, len(self), dtype=np.int32), self._last_bytes
        depths, suffix_ids = self._depths[end_offsets], np.zeros(len(nodes), np.int32)

        def get_ancestors(indices: np.ndarray | slice, distance: int) -> np.ndarray:
            return self._node_at[end_offsets[indices] - distance] * (
                depths[indices] >= distance
            )

        transitions = [
            (nodes, get_ancestors(slice(None), 1), np.full(len(nodes), byte_score))
        ]
        for length, (keys, scores) in enumerate(suffix_tables, 1):
            suffix_ids = (
                pc.index_in(
                    256 * suffix_ids + self._bytes[end_offsets - length + 1],
                    pa.array(keys),
                )
                .fill_null(-1)
                .to_numpy()
            )
            matches = np.flatnonzero(
                (suffix_ids >= 0) & np.isfinite(scores)[suffix_ids]
            )
            transitions.append(
                (
                    nodes[matches],
                    get_ancestors(matches, length),
                    scores[suffix_ids[matches]],
                )
            )
            active = np.flatnonzero((suffix_ids >= 0) & (depths >= length))
            nodes, end_offsets, depths, suffix_ids = (
                nodes[active],
                end_offsets[active],
                depths[active],
                suffix_ids[active],
            )
        columns = [np.concatenate(parts) for parts in zip(*transitions, strict=True)]
        node_order = np.argsort(columns[0], kind="stable")
        return [values[node_order] for values in columns]

    def forward(
        self, suffix_tables: PieceMatches, byte_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the score and token count of the best segmentation of each node's prefix (Viterbi forward pass)."""
        targets, sources, scores = self._steps(suffix_tables, byte_score)
        node_offsets = np.append(np.flatnonzero(run_start_mask(targets)), len(targets))
        level_offsets = np.append(
            np.flatnonzero(run_start_mask(self._depths[self._last_bytes])),
            len(self) - 1,
        )
        # Complex numbers compare by real part first, so this maximizes the score and breaks ties by fewest tokens.
        best = np.zeros(len(self), complex)
        for start, end in pairwise(level_offsets):
            transitions = slice(node_offsets[start], node_offsets[end])
            candidates = best[sources[transitions]] + (scores[transitions] - 1j)
            best[start + 1 : end + 1] = np.maximum.reduceat(
                candidates, node_offsets[start:end] - transitions.start
            )
        return best.real, -best.imag


def _count_batch_tokens(
    texts: pa.Array, suffix_tables: PieceMatches, byte_score: float
) -> pa.StructArray:
    words = split_words(texts)
    trie = PrefixTrie(
        pc.binary_join_element_wise(
            " ", pc.replace_substring(words.distinct, WORD_START, " "), ""
        )
    )
    scores, token_counts = (
        node_values[trie.terminals]
        for node_values in trie.forward(suffix_tables, byte_score)
    )
    totals = [
        np.bincount(words.owner, minlength=len(texts)),
        np.bincount(words.owner, token_counts[words.index], len(texts)).astype(
            np.int64
        ),
        np.bincount(words.owner, scores[words.index], len(texts)).astype(np.float64),
    ]
    return pa.StructArray.from_arrays(
        totals, ["n_pretokens", "n_tokens", "log_probability"]
    )


def count_tokens(
    documents: DataFrame, vocabulary: UnigramVocabulary, portion_bytes: int = 4 << 20
) -> DataFrame:
    """Add `n_pretokens`, and the `n_tokens` and `log_probability` of each text's most likely segmentation.

    Pre-tokens are split on ASCII whitespace and prefixed with `WORD_START`. Out-of-vocabulary characters fall back to
    one token per UTF-8 byte. Ties go to the segmentation with fewer tokens. Each trie covers about `portion_bytes` of
    text, which bounds task memory without affecting the counts.

    Texts and words are never truncated; null and blank texts yield zeros. Rows are processed independently, so ids
    may be null or duplicated. Existing output columns are overwritten, and empty input returns an empty DataFrame.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(
        (vocabulary.endings(), vocabulary.byte_score)
    )

    @F.arrow_udf("n_pretokens long, n_tokens long, log_probability double")
    def count_unigram_tokens(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _count_batch_tokens(batch, *broadcast_vocab.value)
                for batch in iter_text_batches(texts, portion_bytes)
            ]
        )

    return with_struct_fields(documents, count_unigram_tokens(to_valid_utf8()))
