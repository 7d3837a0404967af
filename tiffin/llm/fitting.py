"""Numerical helpers for fitting small models."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 10


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int = 200,
) -> np.ndarray:
    """Minimize a smooth function using L-BFGS with backtracking line search, and return the final iterate.

    `objective` must return `(value, gradient)`.
    """
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        next_value, next_gradient = objective(x + step)
        while not next_value <= value + 1e-4 * (gradient @ step):
            step /= 2
            next_value, next_gradient = objective(x + step)
        if step @ (next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        converged = value - next_value <= 1e-6 * max(abs(value), 1)
        x = x + step
        value = next_value
        gradient = next_gradient
        if converged:
            break
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append((step @ direction) / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - (gradient_delta @ direction) / (step @ gradient_delta)
        ) * step
    return direction
