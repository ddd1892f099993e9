"""Fit clipping bounds and use them to scale features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.errors import FitError
from rekindle.functions.numbers import clip
from rekindle.functions.scaling import (
    encode_label,
    scale_linear,
    scale_log,
    scale_zero_inflated,
)
from rekindle.operators.quantiles import unpivot_series, column_quantiles
from rekindle.operators.rows import with_pushdown_barrier
from rekindle.scorecard.definition import Feature, Scaling
from rekindle.session import create_local_df

# Winsorize at the 5th and 95th percentiles so that outliers do not compress the rest of the scale.
CLIP_LEVELS = (Fraction(5, 100), Fraction(95, 100))

_SCALERS = {
    Scaling.LINEAR: scale_linear,
    Scaling.ORDINAL: scale_linear,
    Scaling.LOG: scale_log,
    Scaling.ZERO_INFLATED: scale_zero_inflated,
}


@dataclass(frozen=True)
class Bounds:
    """A feature's bounds in its original units, fitted on `n` values. Both bounds are None when `n` is 0."""

    n: int = 0
    lo: float | None = None
    hi: float | None = None


def _to_numeric(feature: Feature) -> Column:
    value = F.col(feature.name)
    if feature.scaling is Scaling.ORDINAL:
        return encode_label(value, feature.labels)
    return F.coalesce(value, F.lit(0)) if feature.null_is_zero else value


def _get_fit_columns(features: Sequence[Feature]) -> dict[str, Column]:
    """Return the expressions used to fit bounds. Zero-inflated features use only their positive values."""

    def get_fit_column(feature: Feature) -> Column:
        value = _to_numeric(feature)
        return (
            F.when(value > 0, value)
            if feature.scaling is Scaling.ZERO_INFLATED
            else value
        )

    return {feature.name: get_fit_column(feature) for feature in features}


def select_fit_values(df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Unpivot features into the `variable, value` rows used to fit bounds."""
    return unpivot_series(df, _get_fit_columns(features))


def fit_bounds(df: DataFrame, features: Sequence[Feature]) -> dict[str, Bounds]:
    """Fit exact bounds for all scaled features in shared passes. Ordinal features use their observed min and max."""
    features_to_scale = [
        feature for feature in features if feature.scaling is not Scaling.NONE
    ]
    quantiles = column_quantiles(
        df,
        _get_fit_columns(features_to_scale),
        (Fraction(0), *CLIP_LEVELS, Fraction(1)),
    )
    bounds = {}
    for feature in features_to_scale:
        if (feature.name,) not in quantiles:
            bounds[feature.name] = Bounds()
            continue
        n, (minimum, lo, hi, maximum) = quantiles[(feature.name,)]
        if feature.scaling is Scaling.LOG and lo <= -1:
            raise FitError(
                f"{feature.name} cannot be put on a log scale: its lower bound is {lo}"
            )
        bounds[feature.name] = (
            Bounds(n, minimum, maximum)
            if feature.scaling is Scaling.ORDINAL
            else Bounds(n, lo, hi)
        )
    return bounds


def estimate_bounds(
    df: DataFrame, features: Sequence[Feature], rank_error: float = 0.001
) -> DataFrame:
    """Estimate `feature, n, lo, hi` in one pass. Each bound is within `rank_error` * n ranks of the exact value."""
    estimates = F.percentile_approx(
        "value", [float(level) for level in CLIP_LEVELS], round(1 / rank_error)
    )
    return (
        select_fit_values(df, features)
        .groupBy(F.col("variable").alias("feature"))
        .agg(
            F.count("value").alias("n"),
            estimates[0].alias("lo"),
            estimates[1].alias("hi"),
        )
    )


def scale_feature(feature: Feature, bounds: Mapping[str, Bounds]) -> Column:
    """Scale a feature to [0, 1], inverting it if needed so that higher is always better."""
    value = _to_numeric(feature)
    if feature.scaling is Scaling.NONE:
        scaled = value.cast("double")
    elif bounds[feature.name].n:
        scaled = _SCALERS[feature.scaling](
            value, bounds[feature.name].lo, bounds[feature.name].hi
        )
    elif feature.scaling is Scaling.ZERO_INFLATED:
        unfitted_error = F.raise_error(
            f"{feature.name} had no positive value in training but has one now; retrain"
        )
        scaled = F.when(value > 0, unfitted_error).otherwise(0.0)
    else:
        scaled = F.lit(None).cast("double")
    return 1 - scaled if feature.inverted else scaled


def scale(
    df: DataFrame, features: Sequence[Feature], bounds: Mapping[str, Bounds]
) -> DataFrame:
    """Replace each feature column with its scaled value."""
    scaled_cols = {feature.name: scale_feature(feature, bounds) for feature in features}
    return with_pushdown_barrier(df.withColumns(scaled_cols), list(scaled_cols))


def winsorize_by_month(
    df: DataFrame, columns: Sequence[str], month_col: str
) -> DataFrame:
    """Clip `columns` to their exact percentiles within each month in `month_col`."""
    quantiles = column_quantiles(
        df, {name: F.col(name) for name in columns}, CLIP_LEVELS, by=[month_col]
    )
    limits = [
        (
            period,
            *(
                quantiles[name, period].values if (name, period) in quantiles else None
                for name in columns
            ),
        )
        for period in {period for _, period in quantiles}
    ]
    schema = ", ".join(
        [f"{month_col} string", *(f"{name}_limits array<double>" for name in columns)]
    )
    limits_df = F.broadcast(create_local_df(df.sparkSession, limits, schema))
    clipped = {
        name: clip(F.col(name), F.col(f"{name}_limits")[0], F.col(f"{name}_limits")[1])
        for name in columns
    }
    return (
        df.join(limits_df, month_col, "left").withColumns(clipped).select(*df.columns)
    )
