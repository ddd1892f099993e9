"""Test the ML models against reference solutions on small synthetic inputs and by held-out metrics on the datasets."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rekindle.learning.natural_cuts import refine_cuts
from rekindle.learning.propensity import cross_fit_propensity
from rekindle.learning.segments import assign_segments, load_centres, segment_members
from rekindle.learning.weights import fit_dimension_weights
from rekindle.operators.features import FEATURE_TYPES
from rekindle.queries import challengers
from rekindle.queries.challengers_sql import TRAINING_OUTCOMES
from rekindle.queries.fitting_sql import ENGAGEMENT_SCORES
from rekindle.scorecard.cuts import Thresholds
from rekindle.scorecard.definition import DEFAULT_SCORECARD
from tests.builders import listed
from tests.comparison import run_sql

pytestmark = pytest.mark.usefixtures("shared_features")

DIMENSIONS = list(DEFAULT_SCORECARD.weights)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    concordant_pairs = (
        scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    )
    return concordant_pairs / (positives * (len(labels) - positives))


def fit_logistic_newton(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    design = np.column_stack([np.ones(len(features)), features])
    ridge = np.diag([0] + [2 * penalty] * features.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probs - labels) / len(labels) + ridge @ weights
        weights -= np.linalg.solve(
            (design.T * probs * (1 - probs)) @ design / len(labels) + ridge, gradient
        )
    return weights


def test_thresholds_converge_between_clusters_or_are_unchanged_if_band_is_empty(make):
    scores = make.table("score double", 10.0, 12.0, 40.0, 44.0, 80.0, 90.0, None)
    assert refine_cuts(scores, Thresholds(11, 41)) == Thresholds(26.5, 63.5)
    assert refine_cuts(scores, Thresholds(20, 30)) == Thresholds(20, 30)


def test_weights_minimise_regularised_loss(spark, rough_dir):
    scored = run_sql(TRAINING_OUTCOMES, rough_dir).to_pandas().dropna(subset="score")
    fitted = challengers.learned_dimension_weights(spark, rough_dir).toPandas()
    expected = fit_logistic_newton(
        scored[DIMENSIONS].to_numpy(), scored.back.to_numpy(), 0.0005
    )
    assert list(fitted.term) == ["intercept", *DIMENSIONS]
    assert list(fitted.coefficient) == pytest.approx(list(expected), abs=0.002)
    assert set(zip(fitted.members, fitted.returned)) == {
        (len(scored), scored.back.sum())
    }


def test_weights_handle_constant_dimension_and_perfect_separation(make):
    rows = [(0, 0.1, 0.5), (0, 0.2, 0.5), (0, 0.2, 0.5), (1, 0.9, 0.5)]
    fitted = fit_dimension_weights(
        make.table("returned int, a double, b double", *rows, (1, None, 0.5)),
        ["a", "b"],
    )
    expected = fit_logistic_newton(np.array(rows)[:, 1:], np.array(rows)[:, 0], 0.0005)
    assert [row.coefficient for row in fitted.collect()] == pytest.approx(
        list(expected), abs=0.002
    )


def test_weights_are_null_for_single_class_labels(make):
    fitted = fit_dimension_weights(
        make.table("returned int, a double", (1, 0.1), (1, 0.9)), ["a"]
    )
    assert listed(fitted) == [("a", None, 2, 2), ("intercept", None, 2, 2)]


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.62), ("sf0.1", 0.70)])
def test_propensity_meets_minimum_held_out_auc_and_is_calibrated(
    spark, data_root, scale, least_area
):
    predictions = challengers.reactivation_propensity(
        spark, f"{data_root}/{scale}"
    ).toPandas()
    outcomes = run_sql(TRAINING_OUTCOMES, f"{data_root}/{scale}").to_pandas()
    assert sorted(zip(predictions.id, predictions.returned)) == sorted(
        zip(outcomes.id, outcomes.back)
    )
    assert predictions.probability.between(0, 1).all()
    assert area_under_curve(predictions.returned, predictions.probability) >= least_area
    assert predictions.probability.mean() == pytest.approx(
        predictions.returned.mean(), abs=0.03
    )
    assert list(predictions.fold.value_counts(normalize=True)) == pytest.approx(
        [1 / 3] * 3, abs=0.01
    )


def build_members_with_balances(make, outcomes: list[int]):
    """Build members whose only non-null feature is a balance that tends to be higher for reactivated members."""
    rows = [
        (str(i), returned, float(i % 7 + 3 * returned))
        for i, returned in enumerate(outcomes)
    ]
    null_features = {
        name: F.lit(None).cast(dtype)
        for name, dtype in FEATURE_TYPES.items()
        if name != "balance"
    }
    return make.table("id string, returned int, balance double", *rows).withColumns(
        null_features
    )


def test_cross_fitting_prevents_label_leakage(make, folder):
    members = build_members_with_balances(make, [0, 0, 1] * 20)
    relabelled = members.withColumn(
        "returned", F.expr("if(id = '0', 1, returned)")
    ).repartition(3)
    before = (
        cross_fit_propensity(members, folder / "earlier").toPandas().set_index("id")
    )
    after = (
        cross_fit_propensity(relabelled, folder / "models").toPandas().set_index("id")
    )
    same_fold = before.fold == before.fold["0"]
    assert before.probability[same_fold].equals(after.probability[same_fold])
    assert (before.probability[~same_fold] != after.probability[~same_fold]).all()
    models = (
        make.spark.read.parquet((folder / "models").path).toPandas().set_index("fold")
    )
    for fold, rows in after.groupby("fold"):
        assert models.held_out_auc[fold] == pytest.approx(
            area_under_curve(rows.returned, rows.probability), abs=1e-3
        )


def test_propensity_handles_extreme_amounts(make, folder):
    extreme_balance = F.expr(
        "CASE id WHEN '0' THEN -1e300 WHEN '1' THEN 1e300 WHEN '2' THEN -1e9 ELSE balance END"
    )
    members = build_members_with_balances(make, [0, 0, 1] * 20).withColumn(
        "balance", extreme_balance
    )
    assert (
        cross_fit_propensity(members, folder / "models")
        .toPandas()
        .probability.between(0, 1)
        .all()
    )


@pytest.mark.parametrize("outcomes", [[1], [0] * 9, [1] + [0] * 8])
def test_propensity_handles_degenerate_training_data(make, folder, outcomes):
    predictions = cross_fit_propensity(
        build_members_with_balances(make, outcomes), folder / "models"
    ).collect()
    assert len(predictions) == len(outcomes) and all(
        0 <= row.probability <= 1 for row in predictions
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_members_are_assigned_to_nearest_centroid(
    spark, data_root, scale
):
    assignments = challengers.behaviour_segments(
        spark, f"{data_root}/{scale}"
    ).toPandas()
    scored = (
        run_sql(ENGAGEMENT_SCORES, f"{data_root}/{scale}")
        .to_pandas()
        .dropna(subset="score")
    )
    members = scored.merge(assignments, on="id", how="outer", validate="one_to_one")
    points = members[DIMENSIONS].to_numpy()
    centroids = members.groupby("segment")[DIMENSIONS].mean()
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert members.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(members)), members.segment], abs=1e-9
    )
    assert (distances.argmin(axis=1) == members.segment).mean() >= 0.95
    assert (members.distance**2).sum() <= 0.55 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 5])
def test_rare_points_form_separate_segments(make, folder, distinct_points):
    cluster_sizes = [300, 1, 1, 1, 1][:distinct_points]
    rows = [
        (f"{cluster}-{i}", 1e-3**cluster, 0.5)
        for cluster, size in enumerate(cluster_sizes)
        for i in range(size)
    ]
    points = make.table("id string, a double, b double", *rows, ("unscored", 0.5, None))
    assignments = segment_members(points, ["a", "b"], folder / "centres").collect()
    assert len(assignments) == len(rows)
    assert {row.segment for row in assignments} == set(range(distinct_points))
    assert all(row.distance < 1e-12 for row in assignments)


def test_segments_are_independent_of_row_order_and_reproducible_from_saved_centroids(
    make, folder
):
    rng = np.random.default_rng(5)
    rows = [
        (str(i), i % 5 + rng.normal(0, 0.05), rng.normal(0, 0.05)) for i in range(200)
    ]
    points, reordered = (
        make.table("id string, a double, b double", *ordering)
        for ordering in (rows, rows[::-1])
    )
    assignments = segment_members(points, ["a", "b"], folder / "centres")
    assert listed(
        segment_members(reordered.repartition(3), ["a", "b"], folder / "again")
    ) == listed(assignments)
    reassignments = assign_segments(
        points, ["a", "b"], load_centres(folder / "centres")
    )
    assert listed(reassignments, "id", "segment") == listed(
        assignments, "id", "segment"
    )
