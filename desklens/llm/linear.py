"""Logistic regression on a bounded sample of sparse rows."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply this matrix by a dense matrix."""
        product = np.zeros((self.shape[0], dense.shape[1]))
        for col_idx, dense_col in enumerate(np.ascontiguousarray(dense.T)):
            terms = self.values * dense_col.take(self.columns)
            product[:, col_idx] = np.bincount(self.rows, terms, self.shape[0])
        return product

    def transposed(self) -> SparseRows:
        """Return the transpose of this matrix."""
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])

    def only_rows(self, row_mask: np.ndarray) -> SparseRows:
        """Select the rows where ``row_mask`` is true."""
        mask = row_mask[self.rows]
        new_indices = np.cumsum(row_mask) - 1
        shape = int(row_mask.sum()), self.shape[1]
        return SparseRows(
            new_indices[self.rows[mask]], self.columns[mask], self.values[mask], shape
        )

    def scaled(self, factors: np.ndarray) -> SparseRows:
        """Return a copy with each column multiplied by its scale factor."""
        values = self.values * factors[self.columns]
        nonzero = values != 0
        return SparseRows(
            self.rows[nonzero], self.columns[nonzero], values[nonzero], self.shape
        )

    def beside(self, dense: np.ndarray) -> SparseRows:
        """Return a copy with the columns of ``dense`` appended on the right."""
        rows, columns = np.nonzero(dense)
        return SparseRows(
            np.concatenate([self.rows, rows]),
            np.concatenate([self.columns, columns + self.shape[1]]),
            np.concatenate([self.values, dense[rows, columns]]),
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )


@dataclass(frozen=True)
class LinearModel:
    """A linear model of the log-odds of classes 1, 2, ... relative to reference class 0."""

    weights: np.ndarray
    bias: np.ndarray

    def log_odds(self, features: SparseRows) -> np.ndarray:
        """Return the log-odds, with one row per example and one column per class other than 0."""
        return features.times(self.weights) + self.bias


def log_probabilities(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds relative to class 0 into log-probabilities for all classes, including 0."""
    logits = np.column_stack([np.zeros(len(log_odds)), log_odds])
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def fit_logistic(
    features: SparseRows,
    labels: np.ndarray,
    num_classes: int,
    *,
    penalty: float,
    max_iter: int = 100,
) -> LinearModel:
    """Fit a multinomial logistic regression with an L2 ``penalty`` on the weights."""
    shape = features.shape[1] + 1, num_classes - 1
    one_hot = np.eye(num_classes)[labels]
    features_t = features.transposed()

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params.reshape(shape)[:-1]
        bias = params.reshape(shape)[-1]
        log_probs = log_probabilities(features.times(weights) + bias)
        errors = (np.exp(log_probs) - one_hot)[:, 1:]
        gradient = np.vstack(
            [features_t.times(errors) + penalty * weights, errors.sum(axis=0)]
        )
        return (
            penalty / 2 * np.sum(weights**2) - np.sum(log_probs * one_hot),
            gradient.ravel(),
        )

    solution = _minimize_lbfgs(
        loss_and_gradient, np.zeros(shape).ravel(), max_iter
    ).reshape(shape)
    return LinearModel(solution[:-1], solution[-1])


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize a convex function using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * _dot(
            gradient, step
        ):
            step /= 2
        params = params + step
        grad_delta = trial[1] - gradient
        loss_decrease = loss - trial[0]
        loss, gradient = trial
        if loss_decrease <= _TOLERANCE * max(loss, 1) or _dot(step, grad_delta) <= 0:
            break
        history.append((step, grad_delta, _dot(step, grad_delta)))
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(_dot(gradient, gradient) ** 0.5, 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    direction *= curvature / _dot(grad_delta, grad_delta)
    for step, grad_delta, curvature in history:
        direction += (alphas.pop() - _dot(grad_delta, direction) / curvature) * step
    return direction


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product. Unlike BLAS, the summation order is independent of thread count."""
    return float(np.sum(a * b))
