import os
import random
import re
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rekindle.llm import bwt
from rekindle.llm.bwt import END, merge, smallest_owners, compute_bwt
from rekindle.llm.mail import Mail, decode_messages
from rekindle.llm.queries import repeated_substring_report
from rekindle.llm.substrings import remove_repeated_substrings
from tests.llm.support import add_conflicting_columns, generate_text

SHARDS = st.lists(st.text("ab", max_size=20), min_size=1, max_size=4)


def reference_substring_dedup(rows, window):
    """Return each row's ID, byte length, removed spans and retained bytes, using a dictionary of all windows."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    results = []
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - window + 1):
            min_id_by_window.setdefault(text[start : start + window], doc_id)
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if (
                doc_id is not None
                and min_id_by_window[text[start : start + window]] < doc_id
            ):
                duplicate_mask[start : start + window] = b"x" * window
        retained = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(text),
                [run.span() for run in re.finditer(b"x+", duplicate_mask)],
                retained,
            )
        )
    return sorted(results, key=repr)


def run_substring_dedup(table, window, **options):
    rows = remove_repeated_substrings(table, window, **options).collect()
    return sorted(
        (
            (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
            for row in rows
        ),
        key=repr,
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(SHARDS, min_size=1, max_size=4),
    st.integers(1, 22),
    st.sampled_from([1, 2, 3, 5, 8, 10]),
)
def test_merge_order_and_lcp_match_full_sort(shards, passes, step):
    depth = passes * step
    texts = [
        [symbol for string in strings for symbol in (*string.encode(), END)]
        for strings in shards
    ]
    bwt_shards = [compute_bwt(np.array(text, np.uint16)) for text in texts]
    prefixes = [
        text[start : text.index(END, start)][:depth]
        for text, shard in zip(texts, bwt_shards)
        for start in shard.suffixes
    ]
    interleave, lcp = merge([shard.bwt for shard in bwt_shards], depth, step)
    merged = [prefixes[row] for row in interleave]
    assert sorted(interleave) == list(range(len(prefixes))) and merged == sorted(
        prefixes
    )
    assert lcp.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) // step * step for pair in pairwise(merged)),
    ]


@pytest.mark.parametrize("size", [1, 700, 40_000, 2_200_000])
def test_suffix_array_is_sorted_for_any_shard_size(size):
    text = np.random.default_rng(size).choice(
        np.array([END, 1, 255, 256], np.uint16), size
    )
    text[size - size // 100 :] = text[: size // 100]
    suffixes = compute_bwt(text).suffixes
    rank = np.zeros(size + 1, np.int64)
    rank[suffixes] = np.arange(1, size + 1)
    assert (
        rank[:-1].all()
        and (
            np.diff(text[suffixes] * np.int64(size + 1) + rank[suffixes + 1]) > 0
        ).all()
    )


@pytest.mark.parametrize("strings", [3, 300, 3000])
def test_finds_smallest_owners_for_any_alphabet_size(strings):
    symbols = np.random.default_rng(strings).integers(1, 257, (strings, 51), np.uint16)
    symbols[:, -1] = END
    text = np.tile(symbols.reshape(-1), 2)
    owners = np.repeat(np.arange(2 * strings), 51)
    expected = np.where(np.arange(len(text)) % 51, owners, owners % strings)
    assert np.array_equal(smallest_owners(text, owners, 50, 1 << 14), expected)


def test_comparison_sort_count_is_independent_of_merge_depth(monkeypatch):
    shards = [
        compute_bwt(np.array([*generate_text(1, 40).encode(), END], np.uint16)).bwt
    ] * 2
    sort_calls = []
    original_sort = bwt._dealt_by_symbol
    monkeypatch.setattr(
        bwt,
        "_dealt_by_symbol",
        lambda symbols: sort_calls.append(depth) or original_sort(symbols),
    )
    for depth in (10, 50):
        merge(shards, depth, 10)
    assert sort_calls.count(50) == sort_calls.count(10)


def test_cross_chunk_deduplication_requires_merge(docs, monkeypatch):
    df = docs(*[generate_text(1, 40)] * 3)
    assert [len(row[2]) for row in run_substring_dedup(df, 50, chunk_bytes=10)] == [
        0,
        1,
        1,
    ]
    monkeypatch.setattr(
        "rekindle.llm.substrings.smallest_owners", lambda text, owners, *args: owners
    )
    assert [len(row[2]) for row in run_substring_dedup(df, 50, chunk_bytes=10)] == [
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("parties", [1, 50, 51, 2500, 170_000])
def test_routing_limits_fan_out_and_delivers_all_records(parties):
    router = Mail.among(parties, fan_out=50)
    sender = parties // 3
    destinations = np.random.default_rng(0).integers(0, parties, 400)
    messages = router.post(sender, "numbers", destinations, destinations)
    assert len(messages) <= 50
    for hop in range(1, router.hops):
        receivers = enumerate(messages["to"].to_pylist())
        messages = pa.concat_tables(
            router.relay(receiver, messages.slice(row, 1), hop)
            for row, receiver in receivers
        )
    for row, receiver in enumerate(messages["to"].to_pylist()):
        records, senders = decode_messages(
            messages.slice(row, 1), "numbers", destinations.dtype
        )
        assert records.tolist() == [receiver] * np.count_nonzero(
            destinations == receiver
        ) and set(senders) == {sender}
    assert len(messages) == len(set(destinations))


def test_matches_use_original_text_and_respect_document_boundaries(docs):
    rows = [
        (1, "abcd"),
        (2, "efgh"),
        (3, "cdef"),
        (4, "xabcdy"),
        (5, "bcdyz"),
        (6, "abcdefgh"),
        (7, "qrstqrst"),
    ]
    retained = [row[3] for row in run_substring_dedup(docs(*rows), 4)]
    assert retained == [b"abcd", b"efgh", b"cdef", b"xy", b"z", b"", b"qrstqrst"]


@pytest.mark.parametrize(("window", "fan_out"), [(2, 100), (9, 2), (11, 100), (50, 4)])
def test_matches_reference_with_small_chunks_shards_and_skew_threshold(
    docs, window, fan_out
):
    rng = random.Random(window)
    phrases = [generate_text(seed, rng.randint(1, 14)) for seed in range(25)] + [
        "a" * 120,
        "\x00" * 70,
        "ab" * 45,
        "😀",
    ]
    texts = [
        "".join(rng.choices(phrases, k=rng.randint(0, 6)))[rng.randrange(9) :]
        for _ in range(200)
    ]
    rows = list(zip(rng.sample(range(-500, 500), 200), texts))
    options = {
        "chunk_bytes": 3000,
        "shard_bytes": 700,
        "merge_bytes": 20_000,
        "crowded_above": 25,
    }
    assert run_substring_dedup(
        docs(*rows), window, fan_out=fan_out, **options
    ) == reference_substring_dedup(rows, window)


def test_handles_edge_case_rows(docs):
    shared_text = generate_text(1, 30)
    other_text = generate_text(2, 30)
    long_text = generate_text(3, 40_000)
    rows = [
        (None, shared_text),
        (5, shared_text),
        (5, shared_text),
        (2**63 - 1, shared_text),
        (None, other_text),
        (7, other_text),
        (8, None),
        (9, ""),
    ]
    rows += [
        (10, long_text),
        (11, long_text[1000:150_000] + "!" + long_text[150_000:]),
        (12, "z" * 100_000),
        (13, "z" * 50),
    ]
    assert run_substring_dedup(
        add_conflicting_columns(docs(*rows), "chunk", "to", "kept"), 50
    ) == reference_substring_dedup(rows, 50)


@pytest.mark.parametrize(
    "rows", [[], [(None, None)], [(1, ""), (2, "short")], [(1, generate_text(1, 99))]]
)
def test_handles_input_without_duplicates(docs, rows):
    assert run_substring_dedup(docs(*rows), 50) == reference_substring_dedup(rows, 50)


def test_report_matches_reference(spark, sample_dir, sample_documents):
    reference_rows = reference_substring_dedup(
        [(row["doc_id"], row["text"]) for row in sample_documents], 50
    )
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained).hexdigest())
        for doc_id, size, spans, retained in reference_rows
    ]
    assert sorted(
        map(tuple, repeated_substring_report(spark, sample_dir).collect())
    ) == sorted(expected)
