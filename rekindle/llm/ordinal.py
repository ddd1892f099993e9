"""Cumulative-link ordinal regression on sparse features.

Each example has a single score. Its grade exceeds `k` with probability `sigmoid(score - thresholds[k])`, so all grades
share the same weights and differ only in their increasing thresholds.

An example consists of one or more windows. Each window is scored by the weighted sum of its features, and the scores
are pooled with log-mean-exp, so the example's odds are the mean of its windows' odds. Weak signals spread over a long
example therefore do not accumulate, while one high-scoring window among `n` loses only `log(n)` of its score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rekindle.llm.arrays import lengths_to_offsets

_TRAINING_STEPS = 500
_INITIAL_LEARNING_RATE = 0.5
_MIN_THRESHOLD_GAP = 1e-3


class SparseRows(NamedTuple):
    """A window-by-feature matrix in COO format. `windows` holds the number of consecutive rows in each example."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    windows: np.ndarray
    features: int

    def pooled(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each example's pooled score and each window's softmax weight within its example."""
        offsets = lengths_to_offsets(self.windows)
        window_scores = np.bincount(
            self.rows, self.values * weights[self.columns], offsets[-1]
        )
        max_scores = np.maximum.reduceat(window_scores, offsets[:-1])
        odds = np.exp(window_scores - np.repeat(max_scores, self.windows))
        totals = np.add.reduceat(odds, offsets[:-1])
        return max_scores + np.log(totals / self.windows), odds / np.repeat(
            totals, self.windows
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return self.pooled(weights)[0]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return `P(grade > k)` for each score and each threshold `k`. Each row sums to the expected grade."""
    return _sigmoid(scores[:, None] - thresholds)


def loss_gradient(
    examples: SparseRows,
    grades: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Return the gradient of the negative log-likelihood with respect to the weights, then the thresholds."""
    (scores, pooling_weights), edges = examples.pooled(weights), np.concatenate(
        ([-np.inf], thresholds, [np.inf])
    )
    prob_above = _sigmoid(scores - edges[grades + 1])
    prob_below = _sigmoid(edges[grades] - scores)
    gap_term = (1 / np.expm1(np.diff(edges)))[grades]
    window_grad = np.repeat(prob_above - prob_below, examples.windows) * pooling_weights
    weight_grad = np.bincount(
        examples.columns, examples.values * window_grad[examples.rows], len(weights)
    )
    lower_edge_terms = np.bincount(grades, prob_below + gap_term, len(edges) - 1)[1:]
    upper_edge_terms = np.bincount(grades, prob_above + gap_term, len(edges) - 1)[:-1]
    return np.concatenate((weight_grad, lower_edge_terms - upper_edge_terms))


def fit_ordinal(
    examples: SparseRows, grades: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds to zero-based `grades` using projected gradient descent with Adam updates.

    Weights are constrained to be non-negative and L1-regularised by `penalty`, so most end up exactly zero.
    """
    n_features = examples.features
    params = np.concatenate(
        (np.zeros(n_features), np.arange(max(1, grades.max()), dtype=float))
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    weights = params[:n_features]
    thresholds = params[n_features:]
    spacing = _MIN_THRESHOLD_GAP * np.arange(len(thresholds))
    for step in range(1, _TRAINING_STEPS + 1):
        gradient = loss_gradient(examples, grades, weights, thresholds)
        gradient[:n_features] += penalty
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        params -= _INITIAL_LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
        weights[:] = np.maximum(weights, 0)
        thresholds[:] = np.maximum.accumulate(thresholds - spacing) + spacing
    return weights, thresholds
