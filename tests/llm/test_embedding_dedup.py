import math

import numpy as np
import pytest

from rekindle.llm.embedding_dedup import (
    estimate_link_recall,
    find_near_duplicate_vectors,
)
from rekindle.llm.quantiser import ProductQuantiser
from rekindle.llm.queries import embedding_groups
from rekindle.session import checkpoint, create_local_df
from tests.llm.support import (
    add_conflicting_columns,
    reference_connected_components,
    collect_sorted_tuples,
)

SCHEMA = "vec_id long, embedding array<float>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def planted():
    """Return rows and ground truth for pairs around the threshold, a near-duplicate cluster and exact duplicates."""
    rng = np.random.default_rng(0)
    originals = rng.normal(size=(500, 64))
    cluster = originals[0] + 0.13 * rng.normal(size=(300, 64))
    parts = (
        originals,
        originals + 0.19 * rng.normal(size=(500, 64)),
        cluster,
        cluster[:50],
        3 * originals[:50],
    )
    vectors = np.concatenate(parts).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    unit_vectors = normalize_vectors(vectors.astype(float))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, int(adjacency[i].sum()), components[i], components[i] == i)
        for i in sorted(components)
    ]
    return list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())), expected


def test_full_probe_reach_matches_brute_force_with_small_blocks(
    spark, planted, no_broadcasts
):
    rows, expected = planted
    result_df = find_near_duplicate_vectors(
        create_local_df(spark, rows, SCHEMA),
        probe_reach=1.0,
        sample_rows=200,
        block_rows=100,
    )
    assert sorted(map(tuple, result_df.collect())) == expected


def test_report_has_high_recall_and_no_false_positives(spark, planted, tmp_path):
    rows, expected_rows = planted
    df = create_local_df(spark, rows, SCHEMA)
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    groups_df = checkpoint(embedding_groups(spark, str(tmp_path)))
    actual = np.array([row.n_links for row in sorted(groups_df.collect())])
    expected = np.array([row[1] for row in expected_rows])
    assert (
        (actual <= expected).all()
        and actual[expected == 1].mean() > 0.95
        and actual.sum() / expected.sum() > 0.95
    )
    assert (
        estimate_link_recall(df, groups_df, every=10, block_rows=400)
        == actual[::10].sum() / expected[::10].sum()
    )


def test_approximate_distances_are_within_quantisation_error():
    vectors = normalize_vectors(
        np.random.default_rng(1).normal(size=(3000, 20))
    ).astype(np.float32)
    quantiser = ProductQuantiser.fit(vectors, lists=5, subspace_dimensions=3)
    list_ids, probe_mask = quantiser.probe(vectors, margin=0.0)
    members = vectors[list_ids == 2]
    codes, error = quantiser.encode(members, list_ids[list_ids == 2])
    exact_distances = np.linalg.norm(vectors[:50, None] - members, axis=2)
    assert probe_mask[np.arange(3000), list_ids].all() and error.mean() < 0.3
    assert (
        np.abs(quantiser.distances(vectors[:50], 2, codes) - exact_distances)
        <= error + 1e-4
    ).all()


def test_handles_edge_case_vectors_ids_and_labels(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(30, [1.0, 0.0], None), (31, [1.0, 0.0], None), (32, [1.0, 0.0], 2)]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (None, [3e38, 1.0], 1),
        (2, [1, 0, 0], 1),
        (3, [1e-30, 0, 0], 1),
    ]
    expected_linked = [
        (1, 2, 1, True),
        (1, 2, 1, True),
        (None, 2, 1, False),
        (2, 1, 2, True),
        (3, 1, 2, False),
    ]
    df = add_conflicting_columns(
        create_local_df(spark, rows, SCHEMA), "node", "digest", "kept", "list"
    )
    assert collect_sorted_tuples(find_near_duplicate_vectors(df)) == sorted(
        expected_singletons + expected_linked, key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(create_local_df(spark, [], SCHEMA)).collect() == []
    )
