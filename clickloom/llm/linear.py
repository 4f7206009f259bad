"""Logistic regression with sparse features and probabilistic labels."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from clickloom.llm.label_model import sigmoid


class SparseRows(NamedTuple):
    """A matrix in compressed sparse row (CSR) format. Every row must be non-empty."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * weights[self.columns], self.offsets[:-1])


def fit_logistic(
    features: SparseRows,
    targets: np.ndarray,
    width: int,
    penalty: float = 1.0,
    max_iterations: int = 60,
) -> np.ndarray:
    """Fit `width` weights by minimising cross-entropy plus the L2 term `penalty * ||w||^2 / 2`."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.times(weights)
        residuals = np.repeat(sigmoid(logits) - targets, np.diff(features.offsets))
        loss = np.sum(np.logaddexp(0, logits) - targets * logits)
        gradient = np.bincount(features.columns, residuals * features.values, width)
        return loss + penalty * weights @ weights / 2, gradient + penalty * weights

    return _minimise_lbfgs(objective, np.zeros(width), max_iterations)


def _minimise_lbfgs(
    objective: Callable, point: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with backtracking line search."""
    history = deque(maxlen=8)
    loss, gradient = objective(point)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, history)
        if -(gradient @ step) < 1e-6:
            break
        while (trial := objective(point + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        history.append((step, trial[1] - gradient))
        point, (loss, gradient) = point + step, trial
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
