"""Band thresholds derived from score clusters instead of the standard deviation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rekindle.scorecard.cuts import EDGE_TOLERANCE, Thresholds, summarize_bands


def refine_cuts(
    scores_df: DataFrame, thresholds: Thresholds, max_iterations: int = 20
) -> Thresholds:
    """Refine thresholds with 1D k-means, moving each to the midpoint of its adjacent band means until convergence.

    Each iteration aggregates `scores_df`, so checkpoint it first. Stops early if a band is empty.
    """
    for _ in range(max_iterations):
        low, medium, high = (
            band.mean_score for band in summarize_bands(scores_df, thresholds).values()
        )
        if None in (low, medium, high):
            break
        previous, thresholds = thresholds, Thresholds(
            (low + medium) / 2, (medium + high) / 2
        )
        if (
            max(
                abs(thresholds.low - previous.low), abs(thresholds.high - previous.high)
            )
            <= EDGE_TOLERANCE
        ):
            break
    return thresholds
