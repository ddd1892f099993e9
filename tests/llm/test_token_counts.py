import pyarrow as pa
import pytest

from rekindle.llm.queries import (
    COUNTING_VOCABULARY,
    tokenizer_path,
    unigram_token_counts,
)
from rekindle.llm.token_counts import (
    WORD_START,
    PrefixTrie,
    UnigramVocabulary,
    count_tokens,
)
from tests.llm.support import add_conflicting_columns, collect_sorted_tuples

SMALL_VOCABULARY = UnigramVocabulary.from_scores(
    {"▁": -1, "a": -2, "b": -2, "c": -9, "▁a": -3, "ab": -3, "bc": -2, "▁abc": -20}
)


def reference_token_counts(text, vocabulary):
    """Return the word count, token count and log probability, using a backward Viterbi pass over each word."""
    words = (text or "").encode().split()
    num_tokens = 0
    log_probability = 0.0
    for word in (WORD_START + word.decode() for word in words):
        best = {len(word): (0.0, 0)}
        for start in reversed(range(len(word))):
            num_bytes = len(word[start].encode())
            edges = [(start + 1, num_bytes * vocabulary.byte_score, num_bytes)]
            ends = range(start + 1, min(len(word), start + 20) + 1)
            pieces = ((end, word[start:end]) for end in ends)
            edges += [
                (end, vocabulary.pieces[piece], 1)
                for end, piece in pieces
                if piece in vocabulary.pieces
            ]
            best[start] = max(
                (best[end][0] + score, best[end][1] - count)
                for end, score, count in edges
            )
        num_tokens = num_tokens - best[0][1]
        log_probability = log_probability + best[0][0]
    return len(words), num_tokens, log_probability


def test_selects_optimal_segmentation_over_greedy(docs):
    counts_df = count_tokens(docs("abc", "a", "é"), SMALL_VOCABULARY).select(
        "doc_id", "n_tokens", "log_probability"
    )
    assert collect_sorted_tuples(counts_df) == [
        (0, 2, -5.0),
        (1, 1, -3.0),
        (2, 3, -61.0),
    ]


def test_shared_prefix_is_scored_once():
    trie = PrefixTrie(pa.array([" abab", " abac", " ab", " abab"]))
    scores, token_counts = trie.forward(
        SMALL_VOCABULARY.endings(), SMALL_VOCABULARY.byte_score
    )
    assert len(scores) == 1 + len(" abab") + 1 and token_counts[
        trie.terminals
    ].tolist() == [3, 4, 2, 3]


def test_counts_edge_case_rows_without_truncation(docs):
    rows = [
        (None, "ab ab"),
        (1, None),
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "ab😀\x00c\u00a0a"),
        (5, "abc" * 20_000),
    ]
    counts_df = count_tokens(
        add_conflicting_columns(docs(*rows), "n_tokens"),
        SMALL_VOCABULARY,
        portion_bytes=4,
    )
    expected = sorted(
        (
            (doc_id, *reference_token_counts(text, SMALL_VOCABULARY))
            for doc_id, text in rows
        ),
        key=repr,
    )
    assert (
        collect_sorted_tuples(
            counts_df.select("doc_id", "n_pretokens", "n_tokens", "log_probability")
        )
        == expected
    )
    assert count_tokens(docs(), SMALL_VOCABULARY).collect() == []
    assert count_tokens(docs(None), SMALL_VOCABULARY).first().n_tokens == 0


def test_report_matches_per_word_reference(spark, sample_dir, sample_documents):
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_path(COUNTING_VOCABULARY)
    )
    actual = {
        row.doc_id: tuple(row[1:])
        for row in unigram_token_counts(spark, sample_dir).collect()
    }
    assert len(actual) == len(sample_documents)
    for row in sample_documents:
        assert actual[row["doc_id"]] == pytest.approx(
            reference_token_counts(row["text"], vocabulary), abs=1e-9
        )
