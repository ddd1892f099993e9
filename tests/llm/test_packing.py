import operator
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rekindle.llm.encoding import Encoder
from rekindle.llm.packing import SequenceLimits, pack_sequences, place
from rekindle.llm.queries import PACKING_TOKENIZER, packed_pieces, tokenizer_path
from rekindle.session import create_local_df
from tests.llm.support import (
    add_conflicting_columns,
    generate_text,
    collect_sorted_tuples,
)

EDGE_CASE_TEXTS = [
    "",
    " \t",
    "It's  ΣΊΣΥΦΟΣ's 12!",
    "e \u0301a\u00a0b\x1cc\x0bd",
    "😀" + "z" * 9000,
]
EDGE_CASE_TEXTS += ["a<|endoftext|>b <|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def group_contiguous_pieces(pieces, key_col, offset_col):
    """Group pieces by example or sequence, asserting that each group is contiguous."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == sum(
            previous.length for previous in groups[piece[key_col]]
        )
        groups[piece[key_col]].append(piece)
    return list(groups.values())


def reassemble_examples(pieces):
    examples = group_contiguous_pieces(pieces, "example_id", "start")
    concatenated = (
        (group[0].doc_id, b"".join(piece.ids for piece in group)) for group in examples
    )
    return sorted(
        ((doc_id, np.frombuffer(ids, "<u4").tolist()) for doc_id, ids in concatenated),
        key=repr,
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
@pytest.mark.parametrize("remembered", [1, 100_000])
def test_encoder_ids_match_tokenizer(monkeypatch, name, remembered):
    monkeypatch.setattr("rekindle.llm.encoding._REMEMBERED_WORDS", remembered)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str())
    for texts in (
        [generate_text(1, 600)],
        EDGE_CASE_TEXTS,
        [*EDGE_CASE_TEXTS, generate_text(1, 900)],
        [""],
    ):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_encoder_cache_is_correct_for_arbitrary_unicode(encode):
    encoder = Encoder(Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER)).to_str())
    characters = st.sampled_from("aAsSJİΣé가'.,! \n\u030c\u11a8\u00a0") | st.characters(
        codec="utf-8"
    )

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.text(characters, max_size=30))
    def assert_matches_tokenizer(text):
        assert encoder.encode(pa.array([text]))[0].tolist() == encode(text)

    assert_matches_tokenizer()


def test_dot_product_heuristic_pairs_long_answers_with_long_prompts():
    # Packing by length alone would pair the two long prompts and then need a sequence for each remaining example.
    placements = place(
        np.array([50, 50, 45, 45]),
        np.array([5, 5, 45, 45]),
        SequenceLimits(100, 10, 50),
        max_padding=100,
    )
    assert [piece.sequence for piece in sorted(placements)] == [0, 1, 0, 1]


def reference_placement(pieces, limits, max_padding):
    """Run the packing heuristic on per-token loss masks, using all three terms of the dot product."""
    pending, placements, sequence_id = (
        [[0] * prompt_len + [1] * answer_len for prompt_len, answer_len in pieces],
        [],
        0,
    )

    def compute_demand(mask):
        return len(mask), 1, sum(mask)

    def place_best_candidate(candidates):
        feasible = [
            (n, mask)
            for n, mask in candidates
            if mask and all(map(operator.le, compute_demand(mask), capacity))
        ]
        if feasible:
            weights = [
                remaining / limit**2 for remaining, limit in zip(capacity, limits)
            ]
            index, mask = max(
                feasible,
                key=lambda candidate: sum(
                    map(operator.mul, compute_demand(candidate[1]), weights)
                ),
            )
            start = sum(pieces[index]) - len(pending[index])
            placements.append(
                (
                    index,
                    start,
                    len(mask),
                    sum(mask),
                    sequence_id,
                    limits.tokens - capacity[0],
                )
            )
            capacity[:], pending[index] = (
                map(operator.sub, capacity, compute_demand(mask)),
                pending[index][len(mask) :],
            )
        return feasible

    while any(pending):
        capacity = list(limits)
        while place_best_candidate(enumerate(pending)):
            pass
        if capacity[0] > max_padding:
            place_best_candidate(
                (index, mask[:end])
                for index, mask in enumerate(pending)
                for end in range(len(mask))
            )
        sequence_id += 1
    return placements


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 16), st.integers(1, 16)), min_size=1),
    st.sampled_from([0, 3, 32]),
)
def test_placement_matches_reference(pieces, max_padding):
    prompt_lens, answer_lens = np.array(pieces).T
    limits = SequenceLimits(32, 4, 16)
    assert list(
        place(prompt_lens + answer_lens, answer_lens, limits, max_padding)
    ) == reference_placement(pieces, limits, max_padding)


@pytest.mark.parametrize(("count", "tokens"), [(400, 1101), (8000, 5)])
def test_packs_pathological_lengths_efficiently(docs, encode, count, tokens):
    text = "the " * (tokens - 2) + "end"
    pieces = pack_sequences(
        docs(*[text] * count), tokenizer_path(PACKING_TOKENIZER)
    ).collect()
    assert reassemble_examples(pieces) == sorted(
        zip(range(count), [encode(text) + [1]] * count), key=repr
    )
    assert (
        count
        * tokens
        / (2048 * len(group_contiguous_pieces(pieces, "sequence_id", "offset")))
        > 0.95
    )


def test_respects_all_sequence_limits_and_preserves_tokens(spark, encode):
    # Synthetic prompts and answers.
    rows = [
        (
            doc_id,
            generate_text(doc_id, doc_id * 7 % 23),
            generate_text(-doc_id, doc_id * 5 % 13),
        )
        for doc_id in range(1, 300)
    ]
    df = create_local_df(spark, rows, "doc_id long, question string, text string")
    limits = SequenceLimits(96, 3, 40)
    packed_df = pack_sequences(
        df, tokenizer_path(PACKING_TOKENIZER), limits, prompt="question", pool_rows=100
    )
    pieces = packed_df.collect()
    assert reassemble_examples(pieces) == sorted(
        ((n, encode(prompt) + encode(answer) + [1]) for n, prompt, answer in rows),
        key=repr,
    )
    assert sum(piece.loss_tokens for piece in pieces) == sum(
        len(encode(answer)) + 1 for _, _, answer in rows
    )
    sequence_usage = [
        (
            sum(piece.length for piece in group),
            len(group),
            sum(piece.loss_tokens for piece in group),
        )
        for group in group_contiguous_pieces(pieces, "sequence_id", "offset")
    ]
    assert tuple(np.max(sequence_usage, axis=0)) == limits
    short_doc_ids = {
        n
        for n, prompt, answer in rows
        if len(encode(answer)) < 40 and len(encode(f"{prompt} {answer}")) < 96
    }
    assert short_doc_ids and all(
        piece.length == piece.doc_tokens
        for piece in pieces
        if piece.doc_id in short_doc_ids
    )


def test_packs_all_edge_case_rows_independently_of_partitioning(docs, encode):
    rows = [
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
        (2, None),
        (3, generate_text(3, 20_000)),
        *enumerate(EDGE_CASE_TEXTS, 4),
    ]
    df = add_conflicting_columns(docs(*rows), "chunk", "prompt", "ids")
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER)
    packed_df = pack_sequences(df, tokenizer_file, pool_rows=4)
    assert reassemble_examples(packed_df.collect()) == sorted(
        ((doc_id, encode(text) + [1]) for doc_id, text in rows), key=repr
    )
    assert collect_sorted_tuples(
        pack_sequences(df.repartition(5), tokenizer_file, pool_rows=4)
    ) == collect_sorted_tuples(packed_df)
    assert pack_sequences(docs(), tokenizer_file).collect() == []


def test_report_covers_all_tokens_with_low_padding(
    spark, sample_dir, sample_documents, encode
):
    token_ids = {
        row["doc_id"]: np.array(encode(row["text"]) + [1], "<u4")
        for row in sample_documents
    }
    pieces = packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length].tobytes()
        )
        assert (
            piece.doc_tokens == len(token_ids[piece.doc_id])
            and piece.offset + piece.length <= 2048
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert (
        len(group_contiguous_pieces(pieces, "doc_id", "start")) == len(token_ids)
        and sum(piece.length for piece in pieces) == total_tokens
    )
    assert (
        total_tokens
        / (2048 * len(group_contiguous_pieces(pieces, "sequence_id", "offset")))
        > 0.98
    )
