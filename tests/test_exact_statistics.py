import math
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from rekindle.operators.ordering import compute_running_totals, with_position
from rekindle.operators.quantiles import exact_quantiles
from tests.builders import listed

QUANTILE_LEVELS = [
    Fraction(0),
    Fraction(1, 20),
    Fraction(1, 3),
    Fraction(1, 2),
    Fraction(19, 20),
    Fraction(1),
]


@pytest.fixture
def many_slices(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def _generate_edge_case_series() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(3)
    return {
        "both signs": rng.normal(0, 100, 5000),
        "long tail": rng.lognormal(0, 30, 5000),
        "one value is a third": np.where(
            rng.random(6000) < 1 / 3, 7.0, rng.uniform(6.9, 7.1, 6000)
        ),
        "neighbouring doubles": np.append(1 + np.arange(3000) * 2.0**-52, 1.01),
        "nested clusters": 5 + 10.0 ** rng.uniform(-14, -2, 4000),
        "tiny": np.arange(-50, 50) * 5e-324,
        "huge": rng.uniform(1e307, 1.7e308, 100),
        "zeros": np.array([0.0, -0.0, 0.0]),
        "single": np.array([3.5]),
    }


@pytest.mark.parametrize("partitions", [1, 7])
def test_quantiles_match_sort_based_reference(make, partitions):
    series = _generate_edge_case_series()
    rows = [(name, float(value)) for name, values in series.items() for value in values]
    df = make.table("name string, value double", *rows)
    quantiles = exact_quantiles(df.repartition(partitions), ["name"], QUANTILE_LEVELS)
    for name, values in series.items():
        sorted_values = [Fraction(value) for value in sorted(values)]
        positions = [level * (len(values) - 1) for level in QUANTILE_LEVELS]
        expected = [
            float(
                sorted_values[math.floor(p)] * (1 - p % 1)
                + sorted_values[math.ceil(p)] * (p % 1)
            )
            for p in positions
        ]
        assert quantiles[(name,)].n == len(values)
        assert quantiles[(name,)].values == pytest.approx(
            expected, rel=1e-15, abs=5e-324
        ), name


def test_quantiles_ignore_null_and_non_finite_values(make):
    valid_rows = [("a", value) for value in (1.0, 2.0, 3.0, 4.0, 100.0)]
    df = make.table(
        "name string, value double",
        *valid_rows,
        ("a", None),
        ("a", math.nan),
        ("a", math.inf),
        ("b", None),
    )
    quantiles = exact_quantiles(df, ["name"], [Fraction(5, 100), Fraction(95, 100)])
    assert list(quantiles) == [("a",)]
    assert quantiles[("a",)].values == pytest.approx((1.2, 80.8))


def test_positions_are_consecutive_across_partitions(make, many_slices):
    rows = [
        (f"{number:04d}", 0.5 if number % 3 else number / 1000) for number in range(900)
    ]
    numbered_df = with_position(
        make.table("id string, score double", *rows).repartition(5),
        [F.desc("score"), "id"],
    )
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    assert [tuple(row) for row in numbered_df.collect()] == [
        (*row, position) for position, row in enumerate(sorted_rows, 1)
    ]


def test_with_position_handles_empty_input(make):
    numbered_df = with_position(make.table("id string"), ["id"])
    assert (numbered_df.dtypes, numbered_df.count()) == (
        [("id", "string"), ("position", "bigint")],
        0,
    )


def test_running_totals_restart_for_each_group(make, many_slices):
    group_sizes = {"large": 600, "one": 1, "small": 40}
    rows = [
        (name, step, step % 7)
        for name, size in group_sizes.items()
        for step in range(size)
    ]
    totals_df = compute_running_totals(
        make.table("name string, step int, amount long", *rows),
        "name",
        "step",
        ["amount"],
    )
    expected = [
        (name, step, running_total)
        for name, size in group_sizes.items()
        for step, running_total in enumerate(
            accumulate(step % 7 for step in range(size))
        )
    ]
    assert listed(totals_df) == sorted(expected, key=repr)
