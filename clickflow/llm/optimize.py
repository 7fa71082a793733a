"""Numerical utilities shared by the lightweight models."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def minimize(
    objective: Objective,
    point: np.ndarray,
    max_iterations: int = 100,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS. ``objective`` returns (value, gradient)."""
    value, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_iterations):
        step = -_inverse_hessian_times(gradient, history)
        for _ in range(40):
            new_value, new_gradient = objective(point + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
            step /= 2
        if not value - new_value > tolerance * max(1.0, abs(value)):
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        point = point + step
        value = new_value
        gradient = new_gradient
    return point


def _inverse_hessian_times(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / max(1.0, np.linalg.norm(vector))
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ vector / (step @ gradient_delta))
        vector = vector - alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    vector = vector * (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        vector = vector + step * (
            alpha - gradient_delta @ vector / (step @ gradient_delta)
        )
    return vector
