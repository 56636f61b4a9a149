"""Logistic regression on a bounded sample. The classifiers fit dozens of such models, too small for a job each."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 300
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-6
# Keeps the bias finite when a class has no examples.
_BIAS_PENALTY = 1e-3


@dataclass(frozen=True)
class SparseMatrix:
    """A matrix given by the ``rows``, ``columns`` and ``values`` of its non-zero entries."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        products = (
            np.bincount(self.rows, self.values * column[self.columns], self.shape[0])
            for column in dense.T
        )
        return np.column_stack(list(products))

    def __getitem__(self, chosen: np.ndarray) -> SparseMatrix:
        """The rows for which ``chosen`` is true."""
        kept = chosen[self.rows]
        places = np.cumsum(chosen) - 1
        shape = int(chosen.sum()), self.shape[1]
        return SparseMatrix(
            places[self.rows[kept]], self.columns[kept], self.values[kept], shape
        )

    def transpose(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def scaled(self, factors: np.ndarray) -> SparseMatrix:
        """Each column times its factor."""
        values = self.values * factors[self.columns]
        kept = values != 0
        return SparseMatrix(
            self.rows[kept], self.columns[kept], values[kept], self.shape
        )

    def beside(self, dense: np.ndarray) -> SparseMatrix:
        """With the columns of ``dense`` appended."""
        rows, columns = np.indices(dense.shape).reshape(2, -1)
        return SparseMatrix(
            np.append(self.rows, rows),
            np.append(self.columns, self.shape[1] + columns),
            np.append(self.values, dense),
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )


@dataclass(frozen=True)
class LinearModel:
    """The log-odds of one or more classes against a base class: a column of ``weights`` and a ``bias`` for each."""

    weights: np.ndarray
    bias: np.ndarray

    def log_odds(self, features: np.ndarray | SparseMatrix) -> np.ndarray:
        return features @ self.weights + self.bias

    def then(self, following: LinearModel) -> LinearModel:
        """The model that feeds these log-odds to ``following``."""
        return LinearModel(
            self.weights @ following.weights, following.log_odds(self.bias)
        )


def to_probabilities(log_odds: np.ndarray) -> np.ndarray:
    """The probability of each class. What a row lacks of 1 is that of the base class."""
    return np.exp(log_odds - _log_normalizer(log_odds))


def fit_logistic(
    features: np.ndarray | SparseMatrix, targets: np.ndarray, penalty: float
) -> LinearModel:
    """Minimise the summed log loss plus ``penalty`` times half the squared weights.

    ``targets`` has a column with the probability of each class but the base class.
    """
    penalties = np.append(np.full(features.shape[1], penalty), _BIAS_PENALTY)[:, None]
    transposed = features.transpose()

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = _log_loss(features @ parameters[:-1] + parameters[-1], targets)
        gradient = np.vstack([transposed @ errors, errors.sum(axis=0)])
        return (
            loss + (penalties * parameters**2).sum() / 2,
            gradient + penalties * parameters,
        )

    fitted = _minimise(objective, np.zeros((len(penalties), targets.shape[1])))
    return LinearModel(fitted[:-1], fitted[-1])


def fit_calibration(log_odds: np.ndarray, targets: np.ndarray) -> LinearModel:
    """Platt scaling: one factor and one shift for log-odds that were predicted on unseen rows."""
    soft = smooth_targets(targets)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = _log_loss(log_odds * parameters[0] + parameters[1], soft)
        return loss, np.array([(errors * log_odds).sum(), errors.sum()])

    factor, shift = _minimise(objective, np.array([1.0, 0.0]))
    return LinearModel(
        factor * np.eye(targets.shape[1]), np.full(targets.shape[1], shift)
    )


def smooth_targets(targets: np.ndarray) -> np.ndarray:
    """Targets of 0 and 1 moved inwards by the rule of succession, so that a clean split gives finite odds."""
    in_base = ~targets.any(axis=1, keepdims=True)
    base, others = in_base.sum(), (~in_base).sum()
    return np.where(
        in_base,
        1 / (base + 2) / targets.shape[1],
        targets * (others + 1) / (others + 2),
    )


def _log_normalizer(log_odds: np.ndarray) -> np.ndarray:
    top = log_odds.max(axis=1, keepdims=True, initial=0)
    return top + np.log(
        np.exp(-top) + np.exp(log_odds - top).sum(axis=1, keepdims=True)
    )


def _log_loss(log_odds: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """The loss, and its derivative by each of the log-odds."""
    log_total = _log_normalizer(log_odds)
    return (
        log_total.sum() - (targets * log_odds).sum(),
        np.exp(log_odds - log_total) - targets,
    )


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Limited-memory BFGS with a backtracking line search, for a convex function and its gradient."""
    value, gradient = objective(point)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(point + step))[0] > value + 1e-4 * (
            gradient * step
        ).sum():
            step /= 2
        gain = value - trial[0]
        change = trial[1] - gradient
        point, (value, gradient) = point + step, trial
        if gain <= _TOLERANCE * max(1.0, value):
            break
        if (step * change).sum() > 0:
            history.append((step, change))
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """The gradient times the inverse curvature that the earlier steps suggest."""
    if not history:
        return gradient / max(1.0, np.abs(gradient).sum())
    direction, shares = gradient.copy(), []
    for step, change in reversed(history):
        shares.append((step * direction).sum() / (step * change).sum())
        direction -= shares[-1] * change
    step, change = history[-1]
    direction *= (step * change).sum() / (change * change).sum()
    for (step, change), share in zip(history, reversed(shares)):
        direction += (share - (change * direction).sum() / (step * change).sum()) * step
    return direction
