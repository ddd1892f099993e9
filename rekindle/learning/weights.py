"""Estimate how strongly each dimension predicts reactivation, for comparison with the manually chosen weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rekindle.learning.inputs import as_vector
from rekindle.session import checkpoint, create_local_df


def fit_dimension_weights(
    outcomes_df: DataFrame, dimensions: Sequence[str], penalty: float = 0.0005
) -> DataFrame:
    """Fit a logistic regression of `returned` on the scored members' dimensions and return one row per `term`.

    Minimizes the mean log loss plus `penalty` times the sum of squared coefficients, excluding the intercept. The
    coefficients are null when all members have the same outcome, since no model can be fitted.
    """
    train_df = checkpoint(outcomes_df.select("returned", *dimensions)).dropna()
    num_members, num_returned = train_df.agg(
        F.count("*"), F.expr("count_if(returned = 1)")
    ).first()
    coefficients = [None] * (1 + len(dimensions))
    if 0 < num_returned < num_members:
        # MLlib's L2 penalty is regParam / 2 times the sum of squared coefficients.
        estimator = LogisticRegression(
            labelCol="returned", regParam=2 * penalty, standardization=False, tol=1e-9
        )
        model = estimator.fit(
            train_df.select("returned", as_vector(dimensions).alias("features"))
        )
        coefficients = [model.intercept, *model.coefficients.toArray().tolist()]
    terms = zip(["intercept", *dimensions], coefficients, strict=True)
    return create_local_df(
        outcomes_df.sparkSession,
        [(term, coefficient, num_members, num_returned) for term, coefficient in terms],
        "term string, coefficient double, members long, returned long",
    )
