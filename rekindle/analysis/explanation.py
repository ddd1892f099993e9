"""Score explainability and scorecard sensitivity analysis."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.functions.numbers import total
from rekindle.scorecard.cuts import Thresholds, assign_band
from rekindle.scorecard.definition import Scorecard
from rekindle.scorecard.model import weighted_score
from rekindle.session import create_local_df

# A scaled feature whose range is below this tolerance is treated as constant, so its correlation is undefined.
_CONSTANT_RANGE_TOLERANCE = 1e-9


def compute_feature_contributions(
    scaled_df: DataFrame, scorecard: Scorecard
) -> DataFrame:
    """Return each non-null feature's contribution per scored member, as `points` out of `max_points`.

    A dimension's weight is split evenly across the member's non-null features, so the points sum to the score.
    """
    max_points_exprs = {
        dimension.name: F.try_divide(
            F.lit(100 * dimension.weight),
            total(F.isnotnull(f.name).cast("int") for f in dimension.features),
        )
        for dimension in scorecard.dimensions
    }
    contribution_structs = ", ".join(
        f"struct('{f.name}' AS feature, '{d.name}' AS dimension, {d.name} * {f.name} AS points, {d.name} AS max_points)"
        for d in scorecard.dimensions
        for f in d.features
    )
    scored_df = scaled_df.withColumns(max_points_exprs).dropna(
        subset=list(max_points_exprs)
    )
    return scored_df.selectExpr("id", f"inline(array({contribution_structs}))").filter(
        "points IS NOT NULL"
    )


def attribute_score_changes(
    before_df: DataFrame, after_df: DataFrame, weights: Mapping[str, float]
) -> DataFrame:
    """Return the score `change` and each dimension's contribution to it, for members scored in both runs."""

    def select_score_struct(scores: DataFrame, name: str) -> DataFrame:
        return scores.filter("score IS NOT NULL").select(
            "id", F.struct("score", *weights).alias(name)
        )

    def delta(column: str) -> Column:
        return F.col("after")[column] - F.col("before")[column]

    contributions = (
        (delta(name) * (100 * weight)).alias(name) for name, weight in weights.items()
    )
    return (
        select_score_struct(before_df, "before")
        .join(select_score_struct(after_df, "after"), "id")
        .select("id", delta("score").alias("change"), *contributions)
    )


def build_weight_scenarios(weights: Mapping[str, float]) -> dict[str, dict[str, float]]:
    """Build an equal-weight scenario and a leave-one-out scenario per dimension, with renormalised weights."""
    scenarios = {"equal": dict.fromkeys(weights, 1 / len(weights))}
    for index, excluded in enumerate(weights, start=1):
        remaining = {
            name: weight for name, weight in weights.items() if name != excluded
        }
        if sum(remaining.values()):
            scenarios[f"without_d{index}"] = {
                name: weight / sum(remaining.values())
                for name, weight in remaining.items()
            }
    return scenarios


def simulate_band_migration(
    scores: DataFrame,
    scenarios: Mapping[str, Mapping[str, float]],
    thresholds: Thresholds,
) -> DataFrame:
    """Count members per `band` and `new_band` under each weight scenario, holding the thresholds fixed."""
    scenario_scores = F.create_map(
        *(
            expr
            for name, w in scenarios.items()
            for expr in (F.lit(name), weighted_score(w))
        )
    )
    return (
        scores.select(
            "band",
            F.explode(F.when(F.isnotnull("score"), scenario_scores)).alias(
                "scenario", "new_score"
            ),
        )
        .groupBy(
            "scenario",
            "band",
            assign_band(F.col("new_score"), thresholds).alias("new_band"),
        )
        .agg(F.count("*").alias("members"), F.avg("new_score").alias("mean_score"))
    )


def compute_pairwise_correlations(
    scaled_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the Pearson correlation for each column pair, using the rows where both are non-null.

    Covariances are partially aggregated within each task, so only a fixed number of sums per pair is shuffled.
    MLlib's correlation matrix would require dropping every row that contains a null.
    """
    pairs = list(combinations(sorted(columns), 2))
    stack_args = ", ".join(
        f"{index}, `{a}`, `{b}`" for index, (a, b) in enumerate(pairs)
    )
    both_vary = (
        F.least(F.max("a") - F.min("a"), F.max("b") - F.min("b"))
        >= _CONSTANT_RANGE_TOLERANCE
    )
    coefficient = F.covar_pop("a", "b") / (F.stddev_pop("a") * F.stddev_pop("b"))
    correlations = (
        scaled_df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)")
        .dropna()
        .groupBy("pair")
        .agg(
            F.count("*").alias("n"), F.when(both_vary, coefficient).alias("correlation")
        )
    )
    pair_rows = [(index, *pair) for index, pair in enumerate(pairs)]
    pairs_df = create_local_df(
        scaled_df.sparkSession,
        pair_rows,
        "pair int, feature_a string, feature_b string",
    )
    return pairs_df.join(correlations, "pair", "left").fillna({"n": 0}).drop("pair")
