"""Per-gas lag regression with absolute error loss, which is more robust to outliers than squared error.

The absolute value of a residual r is smoothed to sqrt(r**2 + s**2) and minimised by Newton's
method, starting from the ridge solution. Each iteration is one pass over the cached series for all
gases at once. The same pass gives a dual lower bound on the true minimum, so the optimiser stops
when the duality gap is within tolerance rather than after a fixed number of iterations.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from motecast.forecasting.pooled_ridge import compute_gram_matrices
from motecast.forecasting.pooling import (
    RIDGE_PENALTY,
    build_sample_matrix,
    solve_ridge,
    sum_by_gas,
    select_training_series,
)
from motecast.functions.literals import string_array_literal
from motecast.operators.features import MAX_WINDOW_ROWS
from motecast.operators.series import VALUE_ONLY
from motecast.session import cached
from motecast.sources.tables import create_small_df

RELATIVE_GAP = 0.001
MAX_ITERATIONS = 500

_MODEL_SCHEMA = "gas string, n_train bigint, bias double, weights array<double>, objective double, iterations int"
_NUM_COEFFICIENTS = MAX_WINDOW_ROWS + 1
_RIDGE_PENALTIES = np.concatenate([[0.0], np.full(MAX_WINDOW_ROWS, RIDGE_PENALTY)])


def _compute_iteration_sums(
    trials: dict[str, tuple[np.ndarray, float]], gas: str, batch: pa.RecordBatch
) -> np.ndarray:
    """Compute loss, gradient and Hessian sums for the gas's trial, in the layout ``_Point.from_means`` expects."""
    coefficients, smoothing = trials[gas]
    samples = build_sample_matrix(batch, VALUE_ONLY)
    design_matrix = samples[:, :-1]
    residual = samples[:, -1] - design_matrix @ coefficients
    smoothed_abs = np.hypot(residual, smoothing)
    hessians = [
        design_matrix.T @ (design_matrix * weight[:, None])
        for weight in (smoothing**2 / smoothed_abs**3, 1 / smoothed_abs)
    ]
    losses = [np.abs(residual).sum(), smoothed_abs.sum()]
    return np.concatenate(
        [losses, (residual / smoothed_abs) @ samples, np.ravel(hessians)]
    )


@dataclass(frozen=True)
class _Point:
    """Objective values and derivatives evaluated at one coefficient vector."""

    coefficients: np.ndarray
    objective: float
    smoothed_objective: float
    signed_means: (
        np.ndarray
    )  # means of the constant, lags and target, weighted by the residual's smoothed sign
    curvature: np.ndarray  # Hessian of the smoothed loss
    safe_curvature: (
        np.ndarray
    )  # Hessian of a quadratic upper bound, whose minimiser guarantees descent

    @classmethod
    def from_means(cls, coefficients: np.ndarray, means: np.ndarray) -> "_Point":
        losses, signed_means, hessians = np.split(means, [2, _NUM_COEFFICIENTS + 3])
        objectives = losses + _RIDGE_PENALTIES @ coefficients**2
        return cls(
            coefficients,
            *objectives.tolist(),
            signed_means,
            *hessians.reshape(2, _NUM_COEFFICIENTS, -1),
        )


class _OptimizerState:
    """State of the damped Newton optimiser for one gas."""

    def __init__(self, gram_matrix: np.ndarray):
        self.n_train = int(gram_matrix[0, 0])
        self.sample_means = gram_matrix[0] / self.n_train
        self.trial = solve_ridge(gram_matrix, RIDGE_PENALTY)
        self.smoothing = 0.05
        self.caution = 0.1  # damping factor: 0 is a pure Newton step, 1 a short step with guaranteed descent
        self.lower_bound = 0.0
        self.iterations = 0
        self.best: _Point | None = None
        self.accepted: _Point | None = None

    @property
    def converged(self) -> bool:
        return (
            self.best is not None
            and self.best.objective <= self.lower_bound * (1 + RELATIVE_GAP) + 1e-12
        )

    def advance(self, sums: np.ndarray) -> None:
        """Update the state from the sums at the current trial coefficients and compute the next trial."""
        point = _Point.from_means(self.trial, sums / self.n_train)
        dual_bound = self._dual_bound(point)
        self.iterations += 1
        self.lower_bound = max(self.lower_bound, dual_bound)
        if self.best is None or point.objective < self.best.objective:
            self.best = point
        if (
            self.accepted is None
            or point.smoothed_objective <= self.accepted.smoothed_objective
            or self.caution == 1
        ):
            self.accepted = point
            self.caution /= 2
            # Reduce smoothing once its slack is a significant share of the duality gap and most of the tolerance.
            if self._smoothing_slack(point) > max(
                (point.objective - dual_bound) / 20,
                0.6 * RELATIVE_GAP * point.objective,
            ):
                self.smoothing /= 2
        else:
            self.caution = min(1.0, max(self.caution * 10, 0.01))
        self.trial = self._newton_step(self.accepted)

    def _dual_bound(self, point: _Point) -> float:
        # Any zero-mean dual variables in [-1, 1] give a lower bound; centre and rescale the smoothed signs to qualify.
        offset = point.signed_means[0]
        dual_means = (point.signed_means - offset * self.sample_means) / (
            1 + abs(offset)
        )
        return dual_means[-1] - dual_means[1:-1] @ dual_means[1:-1] / (
            4 * RIDGE_PENALTY
        )

    @staticmethod
    def _smoothing_slack(point: _Point) -> float:
        """Return the part of the duality gap that can only be closed by reducing the smoothing."""
        signed_residual = (
            point.signed_means[-1] - point.signed_means[:-1] @ point.coefficients
        )
        return (
            point.objective - _RIDGE_PENALTIES @ point.coefficients**2 - signed_residual
        )

    def _newton_step(self, point: _Point) -> np.ndarray:
        damped_hessian = point.curvature + self.caution * (
            point.safe_curvature - point.curvature
        )
        gradient = 2 * _RIDGE_PENALTIES * point.coefficients - point.signed_means[:-1]
        return point.coefficients - np.linalg.solve(
            damped_hessian + np.diag(2 * _RIDGE_PENALTIES), gradient
        )


def fit_absolute_error(vectors_df: DataFrame) -> DataFrame:
    """Fit each gas's bias and weights (newest lag first) to within 0.1 percent of the optimal objective."""
    with cached(select_training_series(vectors_df, VALUE_ONLY)) as series_df:
        states = {
            gas: _OptimizerState(gram_matrix)
            for gas, gram_matrix in compute_gram_matrices(series_df).items()
        }
        while trials := {
            gas: (state.trial, state.smoothing)
            for gas, state in states.items()
            if not state.converged
        }:
            if any(states[gas].iterations >= MAX_ITERATIONS for gas in trials):
                raise ArithmeticError(
                    f"no convergence within {MAX_ITERATIONS} passes for {', '.join(trials)}"
                )
            unconverged_df = series_df.where(
                f"array_contains({string_array_literal(trials)}, gas)"
            )
            for gas, sums in sum_by_gas(
                unconverged_df, partial(_compute_iteration_sums, trials)
            ).items():
                states[gas].advance(sums)
    rows = []
    for gas, state in states.items():
        bias, *weights = state.best.coefficients.tolist()
        rows.append(
            (
                gas,
                state.n_train,
                bias,
                weights[::-1],
                state.best.objective,
                state.iterations,
            )
        )
    return create_small_df(vectors_df.sparkSession, rows, _MODEL_SCHEMA)
