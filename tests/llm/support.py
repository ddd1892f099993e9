"""Brute-force helpers and assertions shared across operator tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words that are very unlikely to overlap between seeds."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzéü"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(4, 8))) for _ in range(num_words)
    )


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    neighbours, root_by_node = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in root_by_node:
                root_by_node[node] = root
                stack += neighbours[node]
    return root_by_node


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's column names, plus one whose name needs quoting."""
    return df.select("*", *(F.lit("mine").alias(name) for name in (*names, "odd.name")))


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, df.collect()), key=repr)


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )
