"""L2-regularised logistic regression on a small sparse matrix, fitted with L-BFGS."""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

import numpy as np

_MAX_ITERATIONS = 150
_TOLERANCE = 1e-6


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    width: int,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit ``width`` weights and an intercept to a sparse feature matrix in coordinate (COO) format."""

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = (
            np.bincount(rows, values * weights[columns], len(labels)) + weights[-1]
        )
        errors = sigmoid(margins) - labels
        gradient = np.append(
            np.bincount(columns, values * errors[rows], width), errors.sum()
        )
        log_loss = (np.logaddexp(0, margins) - labels * margins).sum()
        return log_loss + penalty / 2 * weights @ weights, gradient + penalty * weights

    weights, history = np.zeros(width + 1), deque(maxlen=10)
    loss, gradient = loss_and_gradient(weights)
    for _ in range(_MAX_ITERATIONS):
        step = -_lbfgs_direction(gradient, history)
        while (trial := loss_and_gradient(weights + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step /= 2
        if loss - trial[0] <= _TOLERANCE * loss:
            break
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return weights[:-1], float(weights[-1])


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from recent steps (two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
