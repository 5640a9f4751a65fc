"""Logistic regression for fitting this package's classifiers on small, bounded samples."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

NEWTON_STEPS = 50
GRADIENT_TOLERANCE = 1e-4


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format: non-zero ``values`` with their row and column indices."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int

    @classmethod
    def of_sets(
        cls, column_indices: Sequence[Sequence[int]], width: int
    ) -> SparseMatrix:
        """Build a multi-hot matrix with one row per list of column indices."""
        rows = np.repeat(
            np.arange(len(column_indices)), np.fromiter(map(len, column_indices), int)
        )
        columns = np.concatenate([[], *column_indices]).astype(int)
        return cls(rows, columns, np.ones(len(rows)), len(column_indices), width)

    def beside(self, dense: np.ndarray) -> SparseMatrix:
        """Return this matrix with the columns of ``dense`` appended."""
        rows, columns = np.indices(dense.shape).reshape(2, -1)
        entries = map(np.append, self[:3], (rows, columns + self.width, dense))
        return SparseMatrix(*entries, self.height, self.width + dense.shape[1])

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.height)

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.width
        )


def sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def fit_logistic(
    features: SparseMatrix,
    targets: np.ndarray,
    weights: np.ndarray,
    penalty: float = 1.0,
) -> np.ndarray:
    """Fit coefficients that minimise weighted log loss with an L2 ``penalty``. Targets may be probabilities."""

    def compute_loss(coefficients: np.ndarray) -> float:
        margins = features.times(coefficients)
        return (
            weights @ (np.logaddexp(0, margins) - targets * margins)
            + penalty * coefficients @ coefficients / 2
        )

    coefficients = np.zeros(features.width)
    for _ in range(NEWTON_STEPS):
        probabilities = sigmoid(features.times(coefficients))
        gradient = (
            features.column_sums(weights * (probabilities - targets))
            + penalty * coefficients
        )
        if np.linalg.norm(gradient) < GRADIENT_TOLERANCE:
            break
        step = _newton_step(
            features, weights * probabilities * (1 - probabilities), penalty, gradient
        )
        current_loss = compute_loss(coefficients)
        while compute_loss(coefficients - step) > current_loss:
            step /= 2
        coefficients -= step
    return coefficients


def _newton_step(
    features: SparseMatrix, curvature: np.ndarray, penalty: float, gradient: np.ndarray
) -> np.ndarray:
    """Approximately solve ``Hessian @ step = gradient`` using the conjugate gradient method."""
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient
    while (residual_norm_sq := residual @ residual) > 0.01 * gradient @ gradient:
        hessian_product = (
            features.column_sums(curvature * features.times(direction))
            + penalty * direction
        )
        step_size = residual_norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + residual @ residual / residual_norm_sq * direction
    return step
