"""Positive-unlabelled (PU) logistic regression using the non-negative risk estimator of Kiryo et al. (2017).

The unlabelled data is a mixture of positives, with class prior `prior`, and negatives. Since no negatives are labelled,
an unbiased estimate of their loss is obtained by subtracting the positives' contribution from the loss on all data:

    risk = prior * E_positive[loss(z)] + max(0, E_unlabelled[loss(-z)] - prior * E_positive[loss(-z)])

Clamping at zero stops the model from driving that estimate negative by overfitting the positives. With the logistic
loss, the risk is the maximum of two convex functions, and Newton steps on both reach its minimum in a few scans.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

# Bin edges of the score histogram used to estimate the class prior.
SCORE_BIN_EDGES = np.linspace(-12, 12, 481)
# Class prior for the preliminary fits, which only need to rank the examples.
INITIAL_PRIOR = 0.5

# Probability that a proportion in either sample falls outside the confidence margin used to estimate the prior.
_ERROR_RATE = 0.1
_MAX_SCANS, _TOLERANCE = 30, 1e-4


class SampleStats(NamedTuple):
    """Statistics of a sample at given weights. All fields except `n` and `score_counts` are means over `n` examples.

    `loss` is the logistic loss for the negative class, log(1 + exp(z)). `gradient` and `curvature` are its gradient
    and Hessian with respect to the weights.
    """

    n: float
    loss: float
    features: np.ndarray
    gradient: np.ndarray
    curvature: np.ndarray
    score_counts: np.ndarray

    @staticmethod
    def sizes(n_weights: int) -> list[int]:
        return [
            1,
            1,
            n_weights,
            n_weights,
            n_weights * n_weights,
            len(SCORE_BIN_EDGES) + 1,
        ]

    @staticmethod
    def sums(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the per-field sums as one flat array that can be added across batches."""
        scores = features @ weights
        probs = sigmoid(scores)
        scaled = features * np.sqrt(probs * (1 - probs))[:, None]
        counts = np.bincount(
            np.searchsorted(SCORE_BIN_EDGES, scores), minlength=len(SCORE_BIN_EDGES) + 1
        )
        totals = [len(scores), np.logaddexp(0, scores).sum()]
        return np.concatenate(
            [
                totals,
                features.sum(axis=0),
                probs @ features,
                (scaled.T @ scaled).ravel(),
                counts,
            ]
        )

    @classmethod
    def of(cls, sums: np.ndarray, n_weights: int) -> SampleStats:
        (n,), *field_sums, counts = np.split(sums, np.cumsum(cls.sizes(n_weights))[:-1])
        (loss,), features, gradient, hessian = (
            field_sum / max(n, 1) for field_sum in field_sums
        )
        return cls(
            n, loss, features, gradient, hessian.reshape(n_weights, n_weights), counts
        )


class Scan(NamedTuple):
    """Statistics of the positive and unlabelled samples, evaluated at the same weights."""

    weights: np.ndarray
    positive: SampleStats
    unlabelled: SampleStats

    def risks(self, prior: float) -> tuple[float, float]:
        """Return the positive risk and the unbiased estimate of the negative risk, using loss(z) = loss(-z) - z."""
        positive_risk = prior * (
            self.positive.loss - self.positive.features @ self.weights
        )
        return positive_risk, self.unlabelled.loss - prior * self.positive.loss

    def objective(self, prior: float, l2_penalties: np.ndarray) -> float:
        positive_risk, negative_risk = self.risks(prior)
        return (
            positive_risk + max(0.0, negative_risk) + l2_penalties @ self.weights**2 / 2
        )


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -scores))


def fit_weights(
    scan_fn: Callable[[int | None, np.ndarray], Scan],
    weight_stddevs: np.ndarray,
    prior: float | None = None,
) -> tuple[np.ndarray, float]:
    """Return the risk-minimising weights and the class prior. The weights are zero if there are no positives.

    Args:
        scan_fn: Computes statistics of both samples at the given weights, for fold 0, fold 1 or all rows (None).
        weight_stddevs: Expected scale of each weight, which sets its L2 penalty. The regularisation weakens as the
            number of positives grows.
        prior: Fraction of positives in the unlabelled data. If None, it is estimated from two-fold out-of-fold
            scores. A model ranks its training positives above similar unlabelled examples, so in-sample scores
            would severely underestimate the prior.
    """
    weights = np.zeros(len(weight_stddevs))
    if prior is None:
        fold_weights = [
            _fit_with_prior(
                partial(scan_fn, fold), weights, weight_stddevs, INITIAL_PRIOR
            )
            for fold in (0, 1)
        ]
        held_out_scans = [scan_fn(fold, fold_weights[1 - fold]) for fold in (0, 1)]
        positive_counts = sum(scan.positive.score_counts for scan in held_out_scans)
        unlabelled_counts = sum(scan.unlabelled.score_counts for scan in held_out_scans)
        weights, prior = sum(fold_weights) / 2, (
            estimate_prior(positive_counts, unlabelled_counts)
            if positive_counts.any()
            else INITIAL_PRIOR
        )
    return (
        _fit_with_prior(partial(scan_fn, None), weights, weight_stddevs, prior),
        prior,
    )


def _fit_with_prior(
    scan_fn: Callable[[np.ndarray], Scan],
    initial_weights: np.ndarray,
    weight_stddevs: np.ndarray,
    prior: float,
) -> np.ndarray:
    current = scan_fn(initial_weights)
    if not current.positive.n:
        return initial_weights
    return minimise_risk(
        scan_fn, current, prior, 1 / (current.positive.n * weight_stddevs**2)
    ).weights


def estimate_prior(positive_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled data using best-bin estimation (Garg et al., 2021).

    Above a score threshold that no negative reaches, the unlabelled tail fraction equals the prior times the positive
    tail fraction; above any other threshold it is larger. The estimate is therefore the minimum ratio of the two,
    after penalising ratios that are based on few examples.

    Overestimating the prior forces the model to accept negatives, while underestimating it only slightly lowers the
    scores of positives. The ratio is therefore reduced by its standard error.
    """
    tail_counts = np.cumsum([positive_counts[::-1], unlabelled_counts[::-1]], axis=1)
    totals = tail_counts[:, -1]
    # Each fold is scored by a model fitted to the other, so their errors correlate and the usual margin is too narrow.
    margin = 2 * np.sqrt(np.log(4 / _ERROR_RATE) / 2 / totals).sum()
    tail_counts = tail_counts[:, tail_counts[0] > 0]
    positive_tail, unlabelled_tail = tail_counts / totals[:, None]
    best_bin = np.argmin((unlabelled_tail + margin) / positive_tail)
    relative_error = np.sqrt(
        (1 / np.maximum(tail_counts[:, best_bin], 1) - 1 / totals).sum()
    )
    return float(
        min(
            unlabelled_tail[best_bin]
            / positive_tail[best_bin]
            * np.exp(-relative_error),
            1,
        )
    )


def minimise_risk(
    scan_fn: Callable[[np.ndarray], Scan],
    current: Scan,
    prior: float,
    l2_penalties: np.ndarray,
) -> Scan:
    """Run Newton's method from `current` until the predicted decrease is negligible, halving unsuccessful steps."""
    step, predicted_decrease = _newton_step(current, prior, l2_penalties)
    for _ in range(_MAX_SCANS):
        if predicted_decrease < _TOLERANCE:
            break
        candidate = scan_fn(current.weights + step)
        if candidate.objective(prior, l2_penalties) < current.objective(
            prior, l2_penalties
        ):
            current, (step, predicted_decrease) = candidate, _newton_step(
                candidate, prior, l2_penalties
            )
        else:
            step = step / 2
            predicted_decrease = predicted_decrease / 2
    return current


def _newton_step(
    current: Scan, prior: float, l2_penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the step that minimises the objective with both risks approximated as quadratic, and the decrease.

    max(0, r) is the maximum of `multiplier * r` over multipliers in [0, 1]. The negative risk counts in full if it
    stays non-negative. Otherwise, bisection finds the multiplier for which that risk is zero after the step.
    """
    weights, positive, unlabelled = current
    _, negative_risk = current.risks(prior)
    gradient = prior * (positive.gradient - positive.features) + l2_penalties * weights
    hessian = prior * positive.curvature + np.diag(l2_penalties)
    negative_risk_gradient = unlabelled.gradient - prior * positive.gradient
    negative_risk_hessian = unlabelled.curvature - prior * positive.curvature

    def solve_step(multiplier: float) -> tuple[np.ndarray, float]:
        step = -np.linalg.solve(
            hessian + multiplier * negative_risk_hessian,
            gradient + multiplier * negative_risk_gradient,
        )
        return step, negative_risk + step @ (
            negative_risk_gradient + negative_risk_hessian @ step / 2
        )

    low, high = 0.0, 1.0
    for _ in range(30):
        multiplier = (low + high) / 2
        low, high = (
            (multiplier, high) if solve_step(multiplier)[1] > 0 else (low, multiplier)
        )
    step, new_negative_risk = solve_step(high)
    return step, max(0.0, negative_risk) - max(0.0, new_negative_risk) - step @ (
        gradient + hessian @ step / 2
    )
