"""Small regression models. Spark aggregates the rows, and the driver fits the model from a few summary statistics."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
COLLINEARITY_TOLERANCE = 1e-12
# Newton's method stops once the expected log-likelihood gain per observation falls below this.
CONVERGENCE_TOLERANCE = 1e-20
MAX_NEWTON_STEPS = 200
# Relative tolerance for treating two sums as equal.
SUMMATION_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LinearFit:
    """A least-squares fit. If ``unique`` is false, it is one of many equally good solutions."""

    rows: int
    intercept: float
    slopes: dict[str, float]
    unique: bool

    def prediction(self) -> Column:
        return sum(
            (F.col(name) * slope for name, slope in self.slopes.items()),
            F.lit(self.intercept),
        )


def fit_linear(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> LinearFit:
    """Fit ordinary least squares with an intercept, using means and covariances computed in a single pass.

    Unlike MLlib's solver, this reports whether the solution is unique.
    """
    names = [*feature_cols, target_col]
    index_pairs = list(combinations_with_replacement(range(len(names)), 2))
    count, means, has_variance, covariances = df.agg(
        F.count("*"),
        F.array([F.avg(name) for name in names]),
        F.array([F.min(name) < F.max(name) for name in feature_cols]),
        F.array(
            [F.covar_pop(names[row], names[column]) for row, column in index_pairs]
        ),
    ).first()
    if not count:
        return LinearFit(0, 0.0, dict.fromkeys(feature_cols, 0.0), unique=False)

    cov_matrix = np.zeros((len(names), len(names)))
    for (row, column), covariance in zip(index_pairs, covariances):
        cov_matrix[row, column] = cov_matrix[column, row] = covariance
    scale = np.array(
        [
            1 / math.sqrt(variance) if varies else 0.0
            for variance, varies in zip(cov_matrix.diagonal(), has_variance)
        ]
    )
    correlations = cov_matrix[:-1, :-1] * np.outer(scale, scale)
    solution, _, rank, _ = np.linalg.lstsq(
        correlations, cov_matrix[:-1, -1] * scale, rcond=COLLINEARITY_TOLERANCE
    )
    slopes = solution * scale
    intercept = float(means[-1] - slopes @ means[:-1])
    return LinearFit(
        count,
        intercept,
        dict(zip(feature_cols, slopes.tolist())),
        unique=int(rank) == len(feature_cols),
    )


@dataclass(frozen=True)
class LogisticCurve:
    """A logistic curve whose log-odds equal ``level`` at ``centre`` and increase by ``slope`` per unit."""

    centre: float
    level: float
    slope: float

    def log_odds(self, x: Column) -> Column:
        return self.level + self.slope * (x - self.centre)

    def probability(self, x: Column) -> Column:
        return 1 / (1 + F.exp(-self.log_odds(x)))

    def towards(self, other: LogisticCurve, fraction: float) -> LogisticCurve:
        recentred_level = self.level + self.slope * (other.centre - self.centre)
        level = recentred_level + fraction * (other.level - recentred_level)
        return LogisticCurve(
            other.centre, level, self.slope + fraction * (other.slope - self.slope)
        )


def fit_logistic(
    counts: DataFrame, x_col: str, successes_col: str, failures_col: str
) -> LogisticCurve | None:
    """Fit a maximum-likelihood logistic curve to the success and failure counts at each value of ``x_col``.

    Return None unless successes and failures overlap along ``x_col``. Each Newton step runs an aggregation, so
    ``counts`` should be staged. A backtracking line search halves any step that gains much less than expected.
    """
    success_x = F.when(F.col(successes_col) > 0, F.col(x_col))
    failure_x = F.when(F.col(failures_col) > 0, F.col(x_col))
    classes_overlap, centre, odds = counts.agg(
        (F.min(success_x) < F.max(failure_x)) & (F.min(failure_x) < F.max(success_x)),
        F.max_by(x_col, F.col(successes_col) + F.col(failures_col)),
        F.try_divide(F.sum(successes_col), F.sum(failures_col)),
    ).first()
    if not classes_overlap:
        return None

    def evaluate(curve: LogisticCurve) -> Row:
        return _compute_loss_and_derivatives(
            counts, curve, F.col(x_col), F.col(successes_col), F.col(failures_col)
        )

    curve = LogisticCurve(float(centre), math.log(odds), 0.0)
    stats = evaluate(curve)
    for _ in range(MAX_NEWTON_STEPS):
        next_curve, expected_gain = _newton_step(curve, stats)
        if expected_gain < CONVERGENCE_TOLERANCE * stats.observations:
            return next_curve
        step_size = 1.0
        previous_loss = stats.loss * (1 + SUMMATION_TOLERANCE)
        while (
            stats := evaluate(curve.towards(next_curve, step_size))
        ).loss > previous_loss - step_size * expected_gain / 2:
            step_size /= 2
        curve = curve.towards(next_curve, step_size)
    raise ArithmeticError(
        f"the logistic fit did not converge in {MAX_NEWTON_STEPS} steps"
    )


def _compute_loss_and_derivatives(
    counts: DataFrame,
    curve: LogisticCurve,
    x: Column,
    successes: Column,
    failures: Column,
) -> Row:
    """Compute the log loss and its derivatives in forms that are numerically stable for probabilities near 0 or 1."""
    log_odds = curve.log_odds(x)
    offset = x - curve.centre
    observations = successes + failures
    success_prob = 1 / (1 + F.exp(-log_odds))
    failure_prob = 1 / (1 + F.exp(log_odds))
    residual = successes * failure_prob - failures * success_prob
    weight = observations * success_prob * failure_prob
    misclassified = F.when(log_odds > 0, failures).otherwise(successes)
    return counts.agg(
        F.sum(observations).alias("observations"),
        F.sum(
            observations * F.log1p(F.exp(-F.abs(log_odds)))
            + misclassified * F.abs(log_odds)
        ).alias("loss"),
        F.sum(residual).alias("error"),
        F.sum(residual * offset).alias("error_moment"),
        F.sum(weight).alias("weight"),
        F.sum(weight * offset).alias("first_moment"),
        F.sum(weight * offset * offset).alias("second_moment"),
    ).first()


def _newton_step(curve: LogisticCurve, stats: Row) -> tuple[LogisticCurve, float]:
    """Return the next curve and its expected gain. Centring on the weighted mean of x decouples level and slope."""
    shift = stats.first_moment / stats.weight
    slope_gradient = stats.error_moment - shift * stats.error
    level_step = stats.error / stats.weight
    slope_step = slope_gradient / (stats.second_moment - shift * stats.first_moment)
    level = curve.level + curve.slope * shift + level_step
    expected_gain = (level_step * stats.error + slope_step * slope_gradient) / 2
    return (
        LogisticCurve(curve.centre + shift, level, curve.slope + slope_step),
        expected_gain,
    )
