"""Limited-memory BFGS (Nocedal, 1980) with an ask-and-tell interface.

The caller evaluates each trial point, so many optimizers can share a single pass over the data.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

HISTORY_SIZE = 20
INITIAL_STEP_SIZE = 0.25


class LbfgsOptimizer:
    """Minimize a convex function starting from the origin. Evaluate ``trial`` and call ``report`` until ``done``."""

    def __init__(self, dimensions: int, tolerance: float) -> None:
        self.best = self.trial = self.gradient = np.zeros(dimensions)
        self.value = np.inf
        self.tolerance = tolerance
        self.done = False
        self.history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=HISTORY_SIZE)

    def report(
        self,
        value: float,
        gradient: np.ndarray,
        precondition: Callable[[np.ndarray], np.ndarray],
    ) -> None:
        """Update with the value and gradient at ``trial``. ``precondition`` applies an approximate inverse Hessian."""
        step = self.trial - self.best
        predicted_change = self.gradient @ step
        if value > self.value + 1e-4 * predicted_change:
            self.trial = self.best + step * np.clip(
                predicted_change / 2 / (self.value + predicted_change - value), 0.1, 0.5
            )
            return
        if step @ (gradient - self.gradient) > 0:
            self.history.append((step, gradient - self.gradient))
        self.best, self.value, self.gradient = self.trial, value, gradient
        self.done = gradient @ precondition(gradient) <= self.tolerance * value
        self.trial = self.best + self._next_step(precondition)

    def _next_step(
        self, precondition: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        direction = -self.gradient
        alphas = []
        scale = INITIAL_STEP_SIZE
        for step, gradient_diff in reversed(self.history):
            alphas.append(step @ direction / (step @ gradient_diff))
            direction = direction - alphas[-1] * gradient_diff
        if self.history:
            step, gradient_diff = self.history[-1]
            scale = step @ gradient_diff / (gradient_diff @ precondition(gradient_diff))
        direction = scale * precondition(direction)
        for (step, gradient_diff), alpha in zip(self.history, reversed(alphas)):
            direction = (
                direction
                + (alpha - gradient_diff @ direction / (step @ gradient_diff)) * step
            )
        return direction
