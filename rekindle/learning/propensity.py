"""Reactivation propensity model for inactive members, trained on observed outcomes."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.learning.inputs import repartition_deterministically
from rekindle.operators.features import FEATURE_TYPES
from rekindle.scorecard.definition import DEFAULT_SCORECARD, Scorecard
from rekindle.session import create_local_df, run_concurrently
from rekindle.sources.files import write_parquet
from rekindle.sources.location import Location

# The L2 penalty acts as a prior worth this many members, so it decreases as the training set grows. The minimum
# penalty prevents highly correlated features from slowing convergence on large populations.
_PRIOR_MEMBERS = 100
_MIN_PENALTY = 0.01


def build_predictors(scorecard: Scorecard = DEFAULT_SCORECARD) -> dict[str, Column]:
    """Build the model inputs: signed-log numeric features with null indicators, and one-hot encoded categoricals.

    These transforms require no fitting, so they cannot leak held-out data into the model.
    """
    labels = {feature.name: feature.labels for feature in scorecard.features}
    predictors = {}
    for name, data_type in FEATURE_TYPES.items():
        if data_type == "string":
            predictors |= {
                f"{name}={label}": F.col(name).eqNullSafe(label).cast("double")
                for label in labels[name]
            }
        else:
            predictors[name] = F.expr(
                f"coalesce(signum({name}) * log1p(abs({name})), 0D)"
            )
            predictors[f"{name} unknown"] = F.expr(f"double({name} IS NULL)")
    return predictors


@dataclass(frozen=True)
class PropensityModel:
    """A logistic regression model over the features from `build_predictors`."""

    intercept: float
    coefficients: tuple[float, ...]

    def probability(self, features_col: str) -> Column:
        """Compute the reactivation probability from the array column `features_col`."""
        log_odds = " + ".join(
            f"{features_col}[{i}] * {weight!r}D"
            for i, weight in enumerate(self.coefficients)
        )
        return 1 / (1 + F.exp(-(F.expr(log_odds) + self.intercept)))


def _fit_propensity_model(train_df: DataFrame, num_features: int) -> PropensityModel:
    count, num_returned = train_df.agg(
        F.count("*"), F.expr("count_if(returned = 1)")
    ).first()
    if not 0 < num_returned < count:
        smoothed_odds = (num_returned + 0.5) / (count - num_returned + 0.5)
        return PropensityModel(math.log(smoothed_odds), (0.0,) * num_features)
    estimator = LogisticRegression(
        labelCol="returned",
        regParam=max(_PRIOR_MEMBERS / count, _MIN_PENALTY),
        tol=1e-4,
    )
    model = estimator.fit(
        train_df.select("returned", array_to_vector(F.col("inputs")).alias("features"))
    )
    return PropensityModel(
        model.intercept, tuple(model.coefficients.toArray().tolist())
    )


def cross_fit_propensity(
    outcomes_df: DataFrame,
    model_dir: Location,
    num_folds: int = 3,
    scorecard: Scorecard = DEFAULT_SCORECARD,
) -> DataFrame:
    """Return out-of-fold predictions with columns `id, returned, fold, probability`.

    Members are assigned to folds round-robin, in an order that depends only on their IDs. The models and their
    held-out AUC are written to `model_dir`, which must not already exist.
    """
    predictors = build_predictors(scorecard)
    df = repartition_deterministically(
        outcomes_df.select(
            "id", "returned", F.array(*predictors.values()).alias("inputs")
        )
    )
    df = df.withColumn("fold", (F.col("serial") % num_folds).cast("int"))

    def fit_and_evaluate(test_fold: int) -> tuple[PropensityModel, float]:
        model = _fit_propensity_model(
            df.filter(F.col("fold") != test_fold), len(predictors)
        )
        scored_df = df.filter(F.col("fold") == test_fold).select(
            "returned", model.probability("inputs").alias("p")
        )
        return model, BinaryClassificationEvaluator(
            rawPredictionCol="p", labelCol="returned"
        ).evaluate(scored_df)

    results = dict(
        enumerate(
            run_concurrently(
                *(partial(fit_and_evaluate, fold) for fold in range(num_folds))
            )
        )
    )
    models_df = create_local_df(
        model_dir.spark,
        [
            (fold, list(predictors), list(m.coefficients), m.intercept, auc)
            for fold, (m, auc) in results.items()
        ],
        "fold int, terms array<string>, coefficients array<double>, intercept double, held_out_auc double",
    )
    write_parquet(models_df.coalesce(1), model_dir)
    predictions = (
        F.when(F.col("fold") == fold, model.probability("inputs"))
        for fold, (model, _) in results.items()
    )
    return df.select(
        "id", "returned", "fold", F.coalesce(*predictions).alias("probability")
    )
