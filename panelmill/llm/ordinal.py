"""Cumulative-link ordinal regression on sparse binary features: P(grade > k) = sigmoid(weights . x - thresholds[k])."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class OrdinalModel(NamedTuple):
    """A fitted model: sorted `grades`, ascending `thresholds` between them, and one shared weight per feature."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def exceedance(self, scores: np.ndarray) -> np.ndarray:
        """Return P(grade > k) for each linear score and every grade k except the highest."""
        return _sigmoid(scores[:, None] - self.thresholds)


def fit_ordinal(
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    labels: np.ndarray,
    prior_means: np.ndarray,
    prior_stddevs: np.ndarray,
    steps: int = 300,
) -> OrdinalModel:
    """Fit a maximum a posteriori (MAP) model to `labels`, with a normal prior on each feature weight.

    Features are in sparse coordinate format: example `row_indices[i]` has feature `feature_indices[i]`. To keep the
    thresholds ordered, they are parameterized as the first threshold and the log gaps between consecutive ones. Empty
    input produces a model with the single grade 0.
    """
    n_features = len(prior_means)
    grades, grade_indices, counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    if len(grades) < 2:
        return OrdinalModel(
            grades if len(grades) else np.zeros(1, int),
            np.empty(0),
            np.zeros(n_features),
        )

    # A single weight may need to move a score across all thresholds, so scale the prior by the threshold count.
    variances = (prior_stddevs * (len(grades) - 1)) ** 2
    cumulative_counts = np.cumsum(counts)[:-1]
    logits = np.log(cumulative_counts / (len(labels) - cumulative_counts))
    parameters = np.concatenate([prior_means, logits[:1], np.log(np.diff(logits))])
    weights = parameters[:n_features]
    spacing = parameters[n_features:]
    squared_grad_sum = np.full(len(parameters), 1.0)
    for step in range(steps):
        scores = np.bincount(row_indices, weights[feature_indices], len(labels))
        score_grad, threshold_grad = _compute_gradients(
            scores, _spacing_to_thresholds(spacing), grade_indices
        )
        spacing_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.exp(spacing[1:])
        )
        weight_grad = (
            np.bincount(feature_indices, score_grad[row_indices], n_features)
            + (weights - prior_means) / variances
        )
        gradient = np.concatenate([weight_grad, spacing_grad])
        # Scale each step by recent gradients (RMSProp-style), so rare features are learned as fast as frequent ones.
        squared_grad_sum = np.maximum(0.95 * squared_grad_sum + gradient**2, 1)
        parameters -= (1 - step / steps) * gradient / np.sqrt(squared_grad_sum)
    return OrdinalModel(grades, _spacing_to_thresholds(spacing), weights)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _spacing_to_thresholds(spacing: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(spacing[0], np.exp(spacing[1:])))


def _compute_gradients(
    scores: np.ndarray, thresholds: np.ndarray, grade_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to each example's score and each threshold.

    Let a and b be an example's upper and lower thresholds minus its score. Its likelihood, sigmoid(a) - sigmoid(b), is
    rewritten as sigmoid(a) * sigmoid(-b) * (1 - exp(b - a)) to avoid catastrophic cancellation.
    """
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    prob_above = _sigmoid(scores - edges[grade_indices + 1])
    prob_below = _sigmoid(edges[grade_indices] - scores)
    gap_term = (np.exp(-np.diff(edges)) / -np.expm1(-np.diff(edges)))[grade_indices]
    upper_grad = np.bincount(grade_indices, -prob_above - gap_term)
    lower_grad = np.bincount(grade_indices, prob_below + gap_term)
    return prob_above - prob_below, upper_grad[:-1] + lower_grad[1:]
