import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rekindle.errors import FitError
from rekindle.months import Month
from rekindle.scorecard.bounds import Bounds, fit_bounds, scale, winsorize_by_month
from rekindle.scorecard.cuts import (
    Thresholds,
    ScoreStats,
    compute_band_thresholds,
    assign_band,
    compute_priority_thresholds,
    assign_priority,
    compute_score_stats,
)
from rekindle.scorecard.definition import (
    DEFAULT_SCORECARD,
    Dimension,
    Feature,
    Scaling,
    Scorecard,
)
from rekindle.scorecard.model import Model
from rekindle.scorecard.profiling import band_profile, compute_histogram, pivot_profile
from tests.builders import listed

SCORECARD = Scorecard(
    (
        Dimension(
            "usage",
            0.75,
            (
                Feature("visits", Scaling.LINEAR, null_is_zero=True),
                Feature("spend", Scaling.LINEAR),
            ),
        ),
        Dimension("risk", 0.25, (Feature("alert", Scaling.NONE, inverted=True),)),
    ),
    priority_features=("visits",),
)
MODEL = Model(
    version="test",
    trained_period=Month.parse("202606"),
    scorecard=SCORECARD,
    bounds=dict.fromkeys(["visits", "spend"], Bounds(9, 0.0, 10.0)),
    band_cuts=Thresholds(30, 60),
    priority_cuts=Thresholds(0.6, 0.9),
)
MEMBER_SCHEMA = "id string, visits int, spend double, alert int"


def fit_and_scale(
    make, feature: Feature, train_values: list, test_values: list | None = None
) -> list:
    schema = f"x {'string' if feature.labels else 'double'}"
    bounds = fit_bounds(make.table(schema, *train_values), [feature])
    return [
        row.x
        for row in scale(
            make.table(schema, *(test_values or train_values)), [feature], bounds
        ).collect()
    ]


def test_zero_inflated_bounds_are_fit_on_positive_values_only(make):
    df = make.table("x double", None, -1.0, 0.0, 0.0, 1.0, 2.0, 3.0, 4.0, 100.0)
    bounds = fit_bounds(df, [Feature("x", Scaling.ZERO_INFLATED)])["x"]
    assert (bounds.n, bounds.lo, bounds.hi) == pytest.approx((5, 1.2, 80.8))


def test_inverted_constant_feature_scales_to_one(make):
    feature = Feature("x", Scaling.LINEAR, inverted=True)
    assert fit_and_scale(make, feature, [5.0, 5.0], [4.0, 6.0, None]) == [1, 1, None]


def test_all_null_training_feature_scales_to_null(make):
    assert fit_and_scale(make, Feature("x", Scaling.LOG), [None], [3.0]) == [None]


def test_positive_value_without_bounds_raises(make):
    feature = Feature("x", Scaling.ZERO_INFLATED)
    assert fit_and_scale(make, feature, [0.0, None]) == [0, 0]
    with pytest.raises(PySparkException, match="no positive value in training"):
        fit_and_scale(make, feature, [0.0], [1.0])


def test_log_scaling_requires_lower_bound_above_minus_one(make):
    with pytest.raises(FitError, match="log scale"):
        fit_and_scale(make, Feature("x", Scaling.LOG), [-1.0, -1.0, 5.0])


def test_unknown_training_labels_shift_lowest_label_above_zero(make):
    feature = Feature("x", Scaling.ORDINAL, labels=("a", "b", "c"))
    assert fit_and_scale(make, feature, ["a", "b", "c"], ["a", "b", "c", "?"]) == [
        0,
        0.5,
        1,
        0,
    ]
    assert fit_and_scale(make, feature, ["a", "b", "c", None]) == pytest.approx(
        [1 / 3, 2 / 3, 1, 0]
    )


def test_winsorize_uses_per_month_percentiles(make):
    rows = [("may", value) for value in (1.0, 2.0, 3.0, 4.0, 100.0, None)] + [
        ("june", 1e9),
        ("july", None),
    ]
    winsorized_df = winsorize_by_month(
        make.table("month string, x double", *rows), ["x"], "month"
    )
    assert [row.x for row in winsorized_df.collect()] == pytest.approx(
        [1.2, 2, 3, 4, 80.8, None, 1e9, None]
    )


@pytest.mark.parametrize(
    "changes",
    [{"d5_external": 0.2}, {"d1_severity": -0.1, "d2_engagement": 0.54}, {"d6": 0}],
)
def test_rejects_invalid_weights(changes):
    with pytest.raises(ValueError):
        DEFAULT_SCORECARD.with_weights(DEFAULT_SCORECARD.weights | changes)


def test_band_thresholds_round_half_to_even(make):
    assert compute_band_thresholds(
        compute_score_stats(make.table("score double", 40.0, 49.0, 58.0, None))
    ) == Thresholds(44, 54)


@pytest.mark.parametrize(
    "spread",
    [
        ScoreStats(None, None),
        ScoreStats(50, None),
        ScoreStats(50, 0.5),
        ScoreStats(1, 2),
        ScoreStats(99, 2),
    ],
)
def test_rejects_invalid_band_thresholds(spread):
    with pytest.raises(FitError):
        compute_band_thresholds(spread)


def test_score_at_threshold_gets_lower_band(make):
    scores = [-1.0, 0.0, 44 + 1e-12, 44.01, 53.0, 53.01, 100 + 1e-12, 101.0, None]
    bands = make.evaluate(
        assign_band(F.col("s"), Thresholds(44, 53)), "s double", *scores
    )
    assert bands == [None, "Low", "Low", "Medium", "Medium", "High", "High", None, None]


def test_priority_score_at_threshold_gets_lower_priority(make):
    priorities = make.evaluate(
        assign_priority(F.col("s"), Thresholds(0.3, 0.7)),
        "s double",
        0.1 + 0.2,
        0.31,
        0.7,
        0.8,
        None,
    )
    assert priorities == [3, 2, 2, 1, None]


@pytest.mark.parametrize(
    "scores", [[], [0.5], [0.1, 0.5, 0.5, 0.5, 0.9], [0.1, 0.1, 0.1, 0.5, 0.9]]
)
def test_rejects_invalid_priority_thresholds(make, scores):
    with pytest.raises(FitError):
        compute_priority_thresholds(make.table("priority_score double", *scores))


def test_score_skips_null_features_but_propagates_null_dimensions(make):
    members_df = make.table(
        MEMBER_SCHEMA, ("a", 10, None, 0), ("b", None, 10.0, 1), ("c", 10, 10.0, None)
    )
    assert listed(
        MODEL.apply(members_df),
        "id",
        "usage",
        "score",
        "band",
        "priority_score",
        "priority",
    ) == [
        ("a", 1, 100, "High", 1, 1),
        ("b", 0.5, 37.5, "Medium", None, None),
        ("c", 1, None, None, None, None),
    ]


def test_worklist_orders_by_priority_then_score_then_id_as_string(make):
    rows = [
        ("9", 10, 9.0, 0),
        ("10", 50, 9.0, 0),
        ("2", 5, 9.0, 0),
        ("3", 8, 9.0, 0),
        ("4", 0, 0.0, 1),
    ]
    members_df = make.table(MEMBER_SCHEMA, *rows)
    worklist_df = MODEL.worklist(MODEL.apply(members_df)).select(
        "position", "id", "visits", "priority"
    )
    assert worklist_df.collect() == [
        (1, "10", 50, 1),
        (2, "9", 10, 1),
        (3, "3", 8, 2),
        (4, "2", 5, 3),
    ]


def test_histogram_keeps_empty_bins_and_includes_max_in_last_bin(make):
    histogram_df = compute_histogram(
        make.table("score double", 0.0, 2 - 1e-12, 4.0, None), Thresholds(1, 3), bins=4
    )
    assert listed(histogram_df, "bin", "lower_edge", "members") == [
        (1, 0, 1),
        (2, 1, 0),
        (3, 2, 1),
        (4, 3, 1),
    ]
    assert set(listed(histogram_df, "cut_low", "cut_high", "total")) == {(1, 3, 4)}


def test_histogram_widens_range_for_constant_scores(make):
    histogram_df = compute_histogram(
        make.table("score double", 50.0, 50.0), Thresholds(1, 3), bins=2
    )
    assert listed(histogram_df, "lower_edge", "upper_edge", "members") == [
        (49.5, 50, 0),
        (50, 50.5, 2),
    ]


@pytest.fixture(scope="module")
def profiled(make):
    members_df = make.table(
        "band string, score double, flag int, nearly_flag int, months_inactive int, unknown double, label string",
        ("Low", 0.0, 0, 0, 1, None, "b"),
        ("Low", 0.0, 0, 0, 1, None, "a"),
        ("Low", 2.0, 0, 0, 2, None, "b"),
        ("Low", 2.0000001, 1, 1, 9, None, "a"),
        ("Low", None, None, None, None, None, None),
        ("High", 7.0, 0, 0, 1, None, None),
        (None, None, 1, 2, 1, None, "c"),
    )
    return members_df, band_profile(members_df)


def test_band_profile_statistics(profiled):
    stats = {(row.variable, row.band): tuple(row)[2:] for row in profiled[1].collect()}
    assert len(stats) == 12
    assert stats["score", "Low"] == pytest.approx((4, 1, 1, 0.4, 0, None, 0))
    assert stats["unknown", "Low"] == (0, None, None, 0, None, None, None)
    assert stats["label", "Low"] == (4, None, None, None, None, "a", None)
    assert stats["label", "High"] == (0, None, None, None, None, None, None)


def test_pivot_profile_selects_summary_statistic_and_keeps_empty_bands(profiled):
    members_df, profile_df = profiled
    assert listed(pivot_profile(profile_df, members_df.dtypes[1:])) == [
        ("High", 1, 7, 0, 0, 1, None, None),
        ("Low", 4, 0, 0, 0.25, 1.5, None, "a"),
        ("Medium", None, None, None, None, None, None, None),
    ]
