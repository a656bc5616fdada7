"""Logistic regression on a bounded sample of dense feature rows."""

from __future__ import annotations

import numpy as np


class LogisticModel:
    """Standardises the features and fits an L2-penalised model by Newton steps."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 30):
        self.mean, self.scale = rows.mean(axis=0), rows.std(axis=0)
        self.scale[self.scale < 1e-9] = 1.0
        x = self._design(rows)
        self.weights = np.zeros(x.shape[1])
        ridge = np.full(x.shape[1], float(penalty))
        ridge[-1] = 1e-6  # the intercept
        for _ in range(steps):
            chances = sigmoid(x @ self.weights)
            curvature = (x * (chances * (1 - chances))[:, None]).T @ x + np.diag(ridge)
            move = np.linalg.solve(curvature, x.T @ (labels - chances) - ridge * self.weights)
            self.weights += np.clip(move, -5, 5)
            if np.abs(move).max() < 1e-8:
                break

    def _design(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip((rows - self.mean) / self.scale, -20, 20), np.ones(len(rows))])

    def margins(self, rows: np.ndarray) -> np.ndarray:
        return self._design(rows) @ self.weights

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return sigmoid(self.margins(rows))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
