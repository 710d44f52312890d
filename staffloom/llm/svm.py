"""Support vector machine with naive Bayes features (NBSVM; Wang and Manning 2012).

Each example is a sorted array of its active feature indices.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

COST = 1.0
SMOOTHING = 1.0

# Features seen in fewer examples would leak the labels through their log-count ratios.
MIN_EXAMPLES = 3

_MAX_EPOCHS = 30
_TOLERANCE = 0.1
_MAX_NEWTON_STEPS = 50


@dataclass(frozen=True)
class NaiveBayesSvm:
    """Linear SVM over binary features scaled by their log-count ``ratios``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, examples: Sequence[np.ndarray], labels: np.ndarray, n_features: int
    ) -> NaiveBayesSvm:
        """Fit the model to boolean ``labels``. Feature indices must be below ``n_features``."""
        ratios = log_count_ratios(examples, labels, n_features)
        values = [_clip_to_unit_norm(ratios[features]) for features in examples]
        weights, bias = dual_coordinate_descent(
            examples, values, np.where(labels, 1.0, -1.0), n_features
        )
        return cls(ratios, weights.astype(np.float32), bias)

    def margin(self, features: np.ndarray) -> float:
        """Return the decision value: roughly >= 1 for positive examples and <= -1 for negative."""
        return (
            float(self.weights[features] @ _clip_to_unit_norm(self.ratios[features]))
            + self.bias
        )


def log_count_ratios(
    examples: Sequence[np.ndarray], labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Compute the log ratio of each feature's rate in positive versus negative examples.

    Both rates are smoothed towards the overall rate to avoid spurious evidence for a rare class.
    """
    counts = np.zeros((2, n_features), np.float32)
    for features, label in zip(examples, labels):
        counts[int(label), features] += 1
    totals = counts.sum(axis=0)
    is_frequent = totals >= MIN_EXAMPLES
    prior = SMOOTHING * len(labels) / totals[is_frequent]
    class_sizes = np.bincount(labels, minlength=2)[:, None]
    rates = (counts[:, is_frequent] + SMOOTHING) / (class_sizes + prior)
    ratios = np.zeros(n_features, np.float32)
    ratios[is_frequent] = np.log(rates[1] / rates[0])
    return ratios


def dual_coordinate_descent(
    examples: Sequence[np.ndarray],
    values: Sequence[np.ndarray],
    signed_labels: np.ndarray,
    n_features: int,
    cost: float = COST,
    tolerance: float = _TOLERANCE,
    max_epochs: int = _MAX_EPOCHS,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize L2-regularized hinge loss (Hsieh et al. 2008).

    Each step solves exactly for one example's Lagrange multiplier, bounded by 0 and ``cost``.
    """
    weights, bias = np.zeros(n_features), 0.0
    alphas = [0.0] * len(examples)
    hessian_diag = [float(row @ row) + 1.0 for row in values]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_violation = 0.0
        for i in rng.permutation(len(examples)).tolist():
            gradient = (
                signed_labels[i] * (weights[examples[i]] @ values[i] + bias) - 1.0
            )
            step = (
                min(max(alphas[i] - gradient / hessian_diag[i], 0.0), cost) - alphas[i]
            )
            if step:
                alphas[i] += step
                weights[examples[i]] += step * signed_labels[i] * values[i]
                bias += step * signed_labels[i]
                max_violation = max(max_violation, abs(step) * hessian_diag[i])
        if max_violation < tolerance:
            break
    return weights, float(bias)


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to positive-class probabilities (Platt 1999)."""
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(params: np.ndarray) -> float:
        return float(
            np.sum(np.logaddexp(0, design @ params) - targets * (design @ params))
        )

    params = np.zeros(2)
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(design @ params)
        hessian = (design.T * (probs * (1 - probs))) @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (probs - targets))
        params = min(
            (params - step / 2**halvings for halvings in range(8)), key=log_loss
        )
    if params[0] < 0:
        # The margins are uninformative, so fall back to the positive-class base rate.
        return 0.0, float(np.log(targets.mean() / (1 - targets.mean())))
    return float(params[0]), float(params[1])


def sigmoid(values):
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(values / 2))


def _clip_to_unit_norm(vector: np.ndarray) -> np.ndarray:
    """Clip the L2 norm to 1. Smaller vectors are unchanged to avoid amplifying weak evidence."""
    return vector / max(float(vector @ vector) ** 0.5, 1.0)
