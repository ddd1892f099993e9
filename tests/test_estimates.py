"""Test that approximate queries match the exact results within their stated error bounds."""

import math

import pytest

from rekindle.queries import (
    fitting,
    fitting_sql,
    history,
    history_sql,
    loads,
    loads_sql,
)
from tests.comparison import run_sql

pytestmark = pytest.mark.usefixtures("shared_features")


def index_by_key(table, num_key_columns: int) -> dict[tuple, tuple]:
    rows = (tuple(row.values()) for row in table.to_pylist())
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def assert_counts_close(estimated: dict, exact: dict, relative_error: float) -> None:
    assert estimated.keys() == exact.keys()
    for key, (exact_value, member_count) in exact.items():
        assert estimated[key] == (
            exact_value,
            pytest.approx(member_count, rel=relative_error, abs=3),
        )


def assert_near_rank(
    estimate: float | None, sorted_values: list[float], level: float, rank_error: float
) -> None:
    if not sorted_values:
        assert estimate is None
        return
    min_index = math.floor((level - rank_error) * len(sorted_values)) - 1
    max_index = math.ceil((level + rank_error) * len(sorted_values))
    # The two engines sum score components in different orders, so a member's score can differ in the last bit.
    assert (
        sorted_values[max(min_index, 0)] - 1e-12
        <= estimate
        <= sorted_values[min(max_index, len(sorted_values) - 1)] + 1e-12
    )


@pytest.fixture(params=["rough", "large"])
def data_dir(request, rough_dir, data_root) -> str:
    """Return the dirty or the largest dataset; the latter is needed because sketches are exact on small inputs."""
    return rough_dir if request.param == "rough" else f"{data_root}/sf0.1"


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (loads.approx_snapshot_census, loads_sql.SNAPSHOT_SIZES),
        (history.approx_trailing_holders, history_sql.TRAILING_HOLDERS),
    ],
    ids=["census", "trailing holders"],
)
def test_distinct_count_estimate(spark, data_dir, query, sql):
    assert_counts_close(
        index_by_key(query(spark, data_dir).toArrow(), 2),
        index_by_key(run_sql(sql, data_dir), 2),
        0.03,
    )


def test_bounds_estimate(spark, data_dir):
    estimated = index_by_key(fitting.approx_scaler_bounds(spark, data_dir).toArrow(), 1)
    exact = index_by_key(run_sql(fitting_sql.SORTED_FITTED_VALUES, data_dir), 1)
    assert estimated.keys() == exact.keys()
    for key, (n, lo, hi) in estimated.items():
        (sorted_values,) = exact[key]
        assert n == len(sorted_values)
        assert_near_rank(lo, sorted_values, 0.05, 0.002)
        assert_near_rank(hi, sorted_values, 0.95, 0.002)


def test_median_estimate(spark, data_dir):
    estimated = index_by_key(fitting.approx_band_medians(spark, data_dir).toArrow(), 2)
    exact = index_by_key(run_sql(fitting_sql.SORTED_BAND_VALUES, data_dir), 2)
    assert estimated.keys() == exact.keys()
    for key, (n, median) in estimated.items():
        (sorted_values,) = exact[key]
        assert n == len(sorted_values)
        assert_near_rank(median, sorted_values, 0.5, 0.002)
