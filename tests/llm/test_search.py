import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from rekindle.llm.queries import best_inner_products
from rekindle.llm.search import VerticalBlock, top_inner_products
from rekindle.session import create_local_df
from tests.llm.support import add_conflicting_columns


def brute_force_search(queries, candidates, k):
    hits = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(hits)


def search(spark, queries, candidates, element_type="long", **options):
    input_dfs = (
        create_local_df(spark, rows, f"vec_id long, embedding array<{element_type}>")
        for rows in (queries, candidates)
    )
    result_df = top_inner_products(
        *(
            add_conflicting_columns(df, "score", "rank", "left_block")
            for df in input_dfs
        ),
        **options,
    )
    return sorted(map(tuple, result_df.collect()))


@pytest.mark.parametrize(("number", "scale"), [("long", 1), ("double", 0.25)])
def test_matches_brute_force_with_small_tiles_and_many_ties(spark, number, scale):
    vectors = list(
        enumerate(
            (np.random.default_rng(0).integers(-2, 3, (200, 11)) * scale).tolist()
        )
    )
    vectors += [(200 + i, vectors[0][1]) for i in range(100)]
    options = {"k": 7, "block_dimensions": 3, "query_rows": 12, "candidate_rows": 70}
    assert search(
        spark, vectors[::10], vectors, number, **options
    ) == brute_force_search(vectors[::10], vectors, 7)


def test_bounds_prune_candidates_to_top_k():
    vectors = np.random.default_rng(1).normal(size=(2000, 32))
    block = VerticalBlock(vectors, 8)
    assert sorted(block.contenders(block, 0, np.arange(2000), 5)) == sorted(
        np.argsort(vectors @ vectors[0])[-5:]
    )


def test_scores_are_exact_beyond_double_precision_and_raise_on_overflow(spark):
    candidates = [(vec_id, [2**30, vec_id]) for vec_id in range(1, 30)] + [
        (30, [2**33, -1])
    ]
    assert search(spark, [(0, [2**30, 1])], candidates, k=2) == [
        (0, 1, 30, 2**63 - 1),
        (0, 2, 29, 2**60 + 29),
    ]
    with pytest.raises(PythonException, match="does not fit a long"):
        search(spark, [(0, [2**30, 1])], [*candidates, (31, [2**33, 0])], k=2)


def test_searches_all_rows_with_duplicate_ids(spark):
    queries = [(0, [1, 1])]
    candidates = [(1, [1, 0]), (1, [9, 9]), (2, [3, 3]), (2, [3, 3]), (3, [2, 2])]
    assert search(
        spark, queries, candidates, k=4, candidate_rows=2
    ) == brute_force_search(queries, candidates, 4)
    assert search(spark, [(0, [1, 0]), (0, [0, 2])], candidates, k=2) == [
        (0, 1, 1, 18),
        (0, 2, 1, 9),
    ]


def test_handles_edge_case_vectors(spark):
    valid_rows = [(0, [1.0, 2.0]), (1, [3.0]), (2, []), (3, [1.0, 1.0, 9.0])]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan, 1.0]),
        (7, [math.inf, 1.0]),
        (None, [5.0, 5.0]),
    ]
    rows = [*valid_rows, *invalid_rows]
    assert search(
        spark, rows, rows, "double", query_rows=3, candidate_rows=3
    ) == brute_force_search(valid_rows, valid_rows, 5)
    assert search(spark, [], rows, "double") == search(spark, rows, [], "double") == []


def test_report_matches_brute_force(spark, sample_dir):
    embedding_rows = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    vectors = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in embedding_rows
    ]
    expected = brute_force_search(
        [row for row in vectors if row[0] % 50 == 0], vectors, 5
    )
    assert (
        sorted(map(tuple, best_inner_products(spark, sample_dir).collect())) == expected
    )
