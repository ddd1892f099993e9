"""Thresholds that bucket scores into bands and split the High band into contact priorities."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.errors import FitError
from rekindle.operators.quantiles import unpivot_series, exact_quantiles

LOW, MEDIUM, HIGH = BANDS = ("Low", "Medium", "High")
PRIORITIES = (1, 2, 3)
UNSCORED = "Unscored"

# Treat values this close to a threshold as equal to it, so floating-point error cannot change their bucket.
EDGE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Thresholds:
    """Two thresholds that define three buckets. A value equal to a threshold falls in the lower bucket."""

    low: float
    high: float


class ScoreStats(NamedTuple):
    """The mean and sample standard deviation of the scores."""

    mean: float | None
    sd: float | None


class BandSummary(NamedTuple):
    members: int = 0
    mean_score: float | None = None


def assign_band(score: Column, thresholds: Thresholds) -> Column:
    """Return Low, Medium or High, or null if the score is null or outside [0, 100]."""
    return (
        F.when(score < -EDGE_TOLERANCE, None)
        .when(score <= thresholds.low + EDGE_TOLERANCE, LOW)
        .when(score <= thresholds.high + EDGE_TOLERANCE, MEDIUM)
        .when(score <= 100 + EDGE_TOLERANCE, HIGH)
    )


def assign_priority(priority_score: Column, thresholds: Thresholds) -> Column:
    """Return 1 (contact first) above the high threshold, 2 between the thresholds and 3 at or below the low one."""
    return (
        F.when(priority_score > thresholds.high + EDGE_TOLERANCE, 1)
        .when(priority_score > thresholds.low + EDGE_TOLERANCE, 2)
        .when(priority_score.isNotNull(), 3)
    )


def tier_label() -> Column:
    """Combine `band` and `priority` into one label: 'Low', 'Medium', 'High 1' to 'High 3', or 'Unscored'."""
    return F.concat_ws(" ", F.coalesce("band", F.lit(UNSCORED)), "priority")


def summarize_bands(
    scored_df: DataFrame, thresholds: Thresholds
) -> dict[str, BandSummary]:
    """Return the member count and mean score of each band, including empty bands."""
    rows = (
        scored_df.groupBy(assign_band(F.col("score"), thresholds))
        .agg(F.count("*"), F.avg("score"))
        .collect()
    )
    summaries = {
        band: BandSummary(member_count, mean) for band, member_count, mean in rows
    }
    return {band: summaries.get(band, BandSummary()) for band in BANDS}


def compute_score_stats(scored_df: DataFrame) -> ScoreStats:
    return ScoreStats(*scored_df.agg(F.avg("score"), F.stddev_samp("score")).first())


def compute_band_thresholds(stats: ScoreStats) -> Thresholds:
    """Return thresholds at the mean +/- half a standard deviation, rounded to integers (half to even)."""
    if stats.sd is None:
        raise FitError("band cuts need at least two scored members")
    thresholds = Thresholds(
        float(round(stats.mean - stats.sd / 2)), float(round(stats.mean + stats.sd / 2))
    )
    if not 0 < thresholds.low < thresholds.high < 100:
        raise FitError(
            f"cuts at {thresholds.low} and {thresholds.high} do not make three bands"
        )
    return thresholds


def compute_priority_thresholds(high_band_df: DataFrame) -> Thresholds:
    """Return the exact terciles of `priority_score`."""
    series_df = unpivot_series(
        high_band_df, {"priority_score": F.col("priority_score")}
    )
    quantiles = exact_quantiles(
        series_df, ["variable"], [Fraction(i, 3) for i in range(4)]
    )
    if not quantiles:
        raise FitError("priority cuts need members in the High band")
    min_score, low, high, max_score = quantiles[("priority_score",)].values
    if not min_score < low < high < max_score:
        raise FitError(
            f"cuts at {low} and {high} do not split scores of {min_score} to {max_score} in three"
        )
    return Thresholds(low, high)


def fit_thresholds(scored_df: DataFrame) -> tuple[Thresholds, Thresholds]:
    """Fit band, then priority thresholds on stored or checkpointed rows with `score` and `priority_score`."""
    band_thresholds = compute_band_thresholds(compute_score_stats(scored_df))
    return band_thresholds, compute_priority_thresholds(
        scored_df.filter(assign_band(F.col("score"), band_thresholds) == HIGH)
    )
