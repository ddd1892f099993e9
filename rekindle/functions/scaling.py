"""Feature scaling to [0, 1] using previously fitted bounds.

The bounds are literals, so a member's scaled value does not depend on the other rows in the scoring batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum scaled value for positive amounts, to distinguish them from zero.
POSITIVE_FLOOR = 0.1


def _saturate_at_bounds(
    value: Column, lo: float, hi: float, scaled_value: Column
) -> Column:
    if lo == hi:
        return F.when(value.isNotNull(), 0.0)
    return F.when(value <= lo, 0.0).when(value >= hi, 1.0).otherwise(scaled_value)


def scale_linear(value: Column, lo: float, hi: float) -> Column:
    """Apply min-max scaling, clipped to [0, 1]. Return 0 if the bounds are equal; nulls are preserved."""
    return _saturate_at_bounds(value, lo, hi, (value - lo) / (hi - lo))


def scale_log(value: Column, lo: float, hi: float) -> Column:
    """Scale like `scale_linear`, but on ln(1 + value), for long-tailed amounts."""
    log_lo = F.log1p(F.lit(lo))
    log_hi = F.log1p(F.lit(hi))
    return _saturate_at_bounds(
        value, lo, hi, (F.log1p(value) - log_lo) / (log_hi - log_lo)
    )


def scale_zero_inflated(value: Column, lo: float, hi: float) -> Column:
    """Log-scale the positive values of a zero-inflated feature to [0.1, 1]. Null and non-positive values become 0."""
    return F.when(
        value > 0, scale_log(value, lo, hi) * (1 - POSITIVE_FLOOR) + POSITIVE_FLOOR
    ).otherwise(0.0)


def encode_label(label: Column, labels: Sequence[str]) -> Column:
    """Return the label's zero-based index in `labels`, or -1 if it is unknown or null."""
    return F.coalesce(F.array_position(F.lit(list(labels)), label), F.lit(0)) - 1
