"""Declarative scorecard definition shared by fitting, scoring, prioritisation and score explanations."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from enum import StrEnum


class Scaling(StrEnum):
    LINEAR = "linear"
    LOG = "log"
    ZERO_INFLATED = "zero_inflated"
    ORDINAL = "ordinal"
    NONE = "none"


@dataclass(frozen=True)
class Feature:
    """An input column and the settings used to scale it to [0, 1].

    `inverted` marks features where higher is worse. `labels` lists an ordinal feature's values from worst to best.
    """

    name: str
    scaling: Scaling
    inverted: bool = False
    null_is_zero: bool = False
    labels: tuple[str, ...] = ()


@dataclass(frozen=True)
class Dimension:
    """One aspect of member behaviour, scored as the unweighted mean of its non-null scaled features."""

    name: str
    weight: float
    features: tuple[Feature, ...]


@dataclass(frozen=True)
class Scorecard:
    """The weighted dimensions of the score, and the features that rank the High band for contact."""

    dimensions: tuple[Dimension, ...]
    priority_features: tuple[str, ...]

    def __post_init__(self) -> None:
        weights = self.weights.values()
        if not math.isclose(math.fsum(weights), 1, abs_tol=1e-9) or min(weights) < 0:
            raise ValueError(
                f"weights must not be negative and must sum to 1, but are {self.weights}"
            )
        unknown_features = set(self.priority_features) - {
            feature.name for feature in self.features
        }
        if unknown_features:
            raise ValueError(
                f"priority features must be part of the score, unlike {sorted(unknown_features)}"
            )

    @property
    def features(self) -> tuple[Feature, ...]:
        return tuple(
            feature for dimension in self.dimensions for feature in dimension.features
        )

    @property
    def clipped_features(self) -> tuple[Feature, ...]:
        """The features clipped to percentile bounds, which excludes ordinal features and flags."""
        return tuple(
            feature
            for feature in self.features
            if feature.scaling not in (Scaling.ORDINAL, Scaling.NONE)
        )

    @property
    def weights(self) -> dict[str, float]:
        return {dimension.name: dimension.weight for dimension in self.dimensions}

    def with_weights(self, weights: Mapping[str, float]) -> Scorecard:
        if set(weights) != set(self.weights):
            raise ValueError(
                f"give exactly one weight for each of {list(self.weights)}"
            )
        return replace(
            self,
            dimensions=tuple(
                replace(d, weight=weights[d.name]) for d in self.dimensions
            ),
        )

    def with_labels(self, name: str, labels: Sequence[str]) -> Scorecard:
        """Return a copy of the scorecard with a new label order for an ordinal feature."""
        if not any(
            feature.name == name and feature.scaling is Scaling.ORDINAL
            for feature in self.features
        ):
            raise ValueError(f"{name} is not an ordinal feature")

        def relabel(features: Sequence[Feature]) -> tuple[Feature, ...]:
            return tuple(
                replace(f, labels=tuple(labels)) if f.name == name else f
                for f in features
            )

        return replace(
            self,
            dimensions=tuple(
                replace(d, features=relabel(d.features)) for d in self.dimensions
            ),
        )


DEFAULT_SCORECARD = Scorecard(
    dimensions=(
        Dimension(
            "d1_severity",
            0.22,
            (
                Feature("months_inactive", Scaling.LINEAR, inverted=True),
                Feature("arrears_ratio", Scaling.LINEAR, inverted=True),
                Feature("avg_paid", Scaling.ZERO_INFLATED),
                Feature("exit_intents", Scaling.ZERO_INFLATED, inverted=True),
            ),
        ),
        Dimension(
            "d2_engagement",
            0.22,
            (
                Feature("product_count", Scaling.LINEAR, null_is_zero=True),
                Feature("company_count", Scaling.LINEAR, null_is_zero=True),
                Feature("protection_ratio", Scaling.LOG),
                Feature("total_events", Scaling.LOG),
                Feature("capitalized_value", Scaling.LOG),
            ),
        ),
        Dimension(
            "d3_recency",
            0.22,
            (
                Feature("months_since_reactivation", Scaling.LOG),
                Feature("months_since_upgrade", Scaling.LINEAR, inverted=True),
                Feature("branch_visits", Scaling.ZERO_INFLATED),
                Feature("ticket_count", Scaling.ZERO_INFLATED, inverted=True),
            ),
        ),
        Dimension(
            "d4_bond",
            0.22,
            (
                Feature("paid_ratio", Scaling.LINEAR),
                Feature("reactivation_count", Scaling.LINEAR, inverted=True),
                Feature(
                    "clv_band", Scaling.ORDINAL, labels=("Low", "Medium", "High", "Top")
                ),
                Feature("balance", Scaling.LOG),
                Feature("maturity_near", Scaling.NONE),
            ),
        ),
        Dimension(
            "d5_external",
            0.12,
            (
                Feature("alert_payment", Scaling.NONE, inverted=True),
                Feature("alert_credit", Scaling.NONE, inverted=True),
                Feature("alert_capacity", Scaling.NONE, inverted=True),
            ),
        ),
    ),
    priority_features=("product_count", "paid_ratio", "balance", "capitalized_value"),
)
