"""Encode text to token ids with a `tokenizers` definition, caching the ids of each distinct word."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rekindle.llm.arrays import iter_text_batches, lengths_to_offsets, split_words

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WORDS_PER_CALL = 256
_REMEMBERED_WORDS = 1_000_000
_TRAILING_PUNCTUATION = ".,;:!?"


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word in two: 'Word,' becomes 'word' and ','. A word with a non-alphabetic stem gives itself and ''."""
    last_char = pc.utf8_slice_codeunits(words, -1)
    has_punct = pc.is_in(last_char, pa.array(list(_TRAILING_PUNCTUATION)))
    stems = pc.if_else(has_punct, pc.utf8_slice_codeunits(words, 0, -1), words)
    is_alpha = pc.utf8_is_alpha(stems)
    parts = [
        pc.if_else(is_alpha, pc.ascii_lower(stems), words),
        pc.if_else(pc.and_(is_alpha, has_punct), last_char, ""),
    ]
    return pa.concat_arrays(parts).take(
        np.arange(2 * len(words)).reshape(2, -1).T.reshape(-1)
    )


class Encoder:
    """Produces the same ids as tokenizing whole texts, without special tokens, truncation or padding.

    If the tokenizer discards whitespace, a word's ids do not depend on its context, so they are cached. Frequent words
    appear early, so a full cache stops growing instead of evicting. If the tokenizer is also case-insensitive and
    splits off punctuation, variants of a word share one cache entry. Any other tokenizer is run on whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe_text = " It's  one,\ttwo\r\n3\x0b\x0cfour . "
        self._by_word = self._splits_alike(probe_text, probe_text.split())
        variants = [
            word + punct
            for word in ("A", "The", "QuixotÉ", "ÉtéS")
            for punct in _TRAILING_PUNCTUATION
        ]
        self._by_stem = self._splits_alike(
            " ".join(variants),
            _split_trailing_punctuation(pa.array(variants)).to_pylist(),
        )
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and the offsets that delimit each text."""
        encode_batch = self._encode_by_word if self._by_word else self._encode_whole
        ids, counts = zip(
            *map(encode_batch, iter_text_batches(texts.cast(pa.string()), 8 << 20)),
            strict=True,
        )
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(counts))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _splits_alike(self, text: str, parts: list[str]) -> bool:
        return self._ids(text) == [
            token_id for part in parts for token_id in self._ids(part)
        ]

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = pa.array(
            [np.array(self._ids(text), np.uint32) for text in texts.to_pylist()],
            _TOKEN_IDS_TYPE,
        )
        return id_lists.flatten().to_numpy(), id_lists.value_lengths().to_numpy()

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        if not len(words.index):
            return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        if self._by_stem:
            parts = _split_trailing_punctuation(words.distinct).dictionary_encode()
            ids_by_part = self._recall(parts.dictionary).take(parts.indices)
            ids_by_word = pa.ListArray.from_arrays(
                ids_by_part.offsets[::2], ids_by_part.values
            )
        else:
            ids_by_word = self._recall(words.distinct)
        id_lists = ids_by_word.take(words.index)
        counts = np.bincount(
            words.owner, id_lists.value_lengths().to_numpy(), len(texts)
        )
        return id_lists.flatten().to_numpy(), counts.astype(np.int64)

    def _recall(self, distinct_words: pa.Array) -> pa.ListArray:
        # Build the hash table from the requested words rather than the cache, to keep it small.
        match_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        # Group alphabetic words together so that most batches contain nothing else and can take the fast path.
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[
            pc.sort_indices(pc.utf8_is_alpha(distinct_words.take(misses))).to_numpy()
        ]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        ids_by_word = pa.concat_arrays([self._word_ids, self._encode_words(new_words)])
        if len(self._words) < _REMEMBERED_WORDS:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                ids_by_word,
            )
        return ids_by_word.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids = [np.empty(0, np.uint32)]
        counts = [np.empty(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch_ids, batch_counts = self._encode_together(
                words[start : start + _WORDS_PER_CALL].to_pylist()
            )
            ids.append(batch_ids)
            counts.append(batch_counts)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.concatenate(counts)), np.concatenate(ids)
        )

    def _encode_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-word token counts. Uses a fast path when the tokens mark word boundaries."""
        if self._ends_word.any() and all(map(str.isalpha, words)):
            (encoded,) = self._tokenizer.encode_batch_fast(
                [" ".join(words)], add_special_tokens=False
            )
            ids = np.array(encoded.ids, np.uint32)
            word_ends = np.flatnonzero(self._ends_word[ids])
            if len(word_ends) == len(words) and word_ends[-1] == len(ids) - 1:
                return ids, np.diff(word_ends, prepend=-1)
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoded.ids, np.uint32), np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )
