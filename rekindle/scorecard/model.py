"""Fitted scorecard model. Fitting runs a few aggregations; scoring is a projection with no shuffle."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.functions.numbers import mean_ignoring_nulls, total
from rekindle.months import Month
from rekindle.operators.ordering import with_position
from rekindle.operators.rows import with_pushdown_barrier
from rekindle.scorecard.bounds import Bounds, fit_bounds, scale_feature
from rekindle.scorecard.cuts import (
    HIGH,
    Thresholds,
    assign_band,
    fit_thresholds,
    assign_priority,
)
from rekindle.scorecard.definition import DEFAULT_SCORECARD, Scorecard
from rekindle.session import checkpoint


def weighted_score(weights: Mapping[str, float]) -> Column:
    """Return 100 times the weighted sum of the dimension columns, or null if any dimension is null."""
    return total(F.col(name) * weight for name, weight in weights.items()) * 100


def with_scores(
    features_df: DataFrame, scorecard: Scorecard, bounds: Mapping[str, Bounds]
) -> DataFrame:
    """Add the dimension columns, `score` and `priority_score` to every row, leaving feature columns unscaled."""
    scaled_cols = {
        f"scaled_{feature.name}": scale_feature(feature, bounds)
        for feature in scorecard.features
    }
    groups = {
        dimension.name: [feature.name for feature in dimension.features]
        for dimension in scorecard.dimensions
    }
    groups["priority_score"] = list(scorecard.priority_features)
    means = {
        column: mean_ignoring_nulls([f"scaled_{name}" for name in names])
        for column, names in groups.items()
    }
    scored_df = (
        features_df.withColumns(scaled_cols)
        .withColumns(means)
        .withColumn("score", weighted_score(scorecard.weights))
    )
    return with_pushdown_barrier(scored_df.drop(*scaled_cols), [*means, "score"])


@dataclass(frozen=True)
class Model:
    """A fitted model. Its weights, label order, bounds and thresholds are interdependent and versioned together."""

    version: str
    trained_period: Month
    scorecard: Scorecard
    bounds: dict[str, Bounds]
    band_cuts: Thresholds
    priority_cuts: Thresholds

    @property
    def score_columns(self) -> list[str]:
        """The column names of a scores table."""
        return ["period", "id", *self.scorecard.weights, "score", "band"]

    def apply(self, features_df: DataFrame) -> DataFrame:
        """Add the dimensions, `score`, `band`, `model_version` and, for High members, `priority_score` and `priority`.

        Each row is scored independently, so a member gets the same result in any batch or stream.
        """
        return self.classify(with_scores(features_df, self.scorecard, self.bounds))

    def classify(self, scored_df: DataFrame) -> DataFrame:
        """Assign band, priority and model version to rows already scored by `with_scores` with this model's bounds."""
        return (
            scored_df.withColumns(
                {
                    "band": assign_band(F.col("score"), self.band_cuts),
                    "model_version": F.lit(self.version),
                }
            )
            .withColumn(
                "priority_score", F.when(F.col("band") == HIGH, F.col("priority_score"))
            )
            .withColumn(
                "priority", assign_priority(F.col("priority_score"), self.priority_cuts)
            )
        )

    def worklist(self, scored_df: DataFrame) -> DataFrame:
        """Return the High band members from `apply`'s output in contact order, numbered by `position`."""
        high_band_df = scored_df.filter(F.col("band") == HIGH)
        # Checkpoint first: a global sort samples its input, which would otherwise recompute every score.
        worklist_df = checkpoint(
            high_band_df.select(
                "id", *self.scorecard.priority_features, "priority_score", "priority"
            )
        )
        return with_position(
            worklist_df, ["priority", F.round("priority_score", 9).desc(), "id"]
        )


def fit_model(
    features_df: DataFrame,
    version: str,
    period: Month,
    scorecard: Scorecard = DEFAULT_SCORECARD,
) -> Model:
    """Fit bounds, then band thresholds, then priority thresholds on one period's stored or checkpointed features."""
    bounds = fit_bounds(features_df, scorecard.features)
    scored_df = checkpoint(
        with_scores(features_df, scorecard, bounds).select("score", "priority_score")
    )
    return Model(version, period, scorecard, bounds, *fit_thresholds(scored_df))
