import random

import pytest

from rekindle.llm.components import connected_components
from rekindle.session import create_local_df
from tests.llm.support import reference_connected_components


@pytest.mark.parametrize("bucket_links", [10_000, 150])
def test_chains_hubs_and_duplicate_edges_resolve_to_min_node(
    spark, no_broadcasts, bucket_links
):
    chain = random.Random(1).sample(range(-500, 500), 200)
    hub_edges = [(5000, node) for node in range(1000, 1200)] + [
        (2000, node) for node in range(2001, 2200)
    ]
    edges = [
        *zip(chain, chain[1:]),
        *hub_edges,
        (7000, 7000),
        (8000, 8001),
        (8001, 8000),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_local_df(spark, edges, "a long, b long"), bucket_links
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_empty_input_returns_no_components(spark):
    assert (
        connected_components(create_local_df(spark, [], "a long, b long")).collect()
        == []
    )
