"""Newton's method for maximizing likelihoods. Each evaluation runs a Spark job, so it uses as few as possible."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class ConvergenceError(ArithmeticError):
    """Raised when the optimizer does not converge; ``point`` is the last accepted iterate."""

    def __init__(self, point: np.ndarray, evaluations: int):
        super().__init__(f"No maximum was found in {evaluations} evaluations.")
        self.point = point


class HessianOperator(NamedTuple):
    """A positive definite matrix too large to materialize, represented by its diagonal and matrix-vector product."""

    diagonal: np.ndarray
    times: Callable[[np.ndarray], np.ndarray]


class Evaluation(NamedTuple):
    """The objective's value, gradient and information matrix (negative Hessian) at a point."""

    value: float
    gradient: np.ndarray
    information: np.ndarray | HessianOperator

    def is_finite(self) -> bool:
        entries = (
            self.information.diagonal
            if isinstance(self.information, HessianOperator)
            else self.information
        )
        return bool(np.isfinite(entries).all())

    def step(self) -> np.ndarray:
        if isinstance(self.information, HessianOperator):
            return _solve_conjugate_gradient(self.information, self.gradient)
        return np.linalg.lstsq(self.information, self.gradient, rcond=1e-13)[0]


def maximize(
    evaluate: Callable[[np.ndarray], Evaluation],
    start: np.ndarray,
    max_evaluations: int = 60,
) -> np.ndarray:
    """Return the point that maximizes a concave function, or raise ``ConvergenceError``.

    Uses a backtracking line search that halves any step that overshoots. No step is taken along flat directions.
    """
    point, current = start, evaluate(start)
    step, step_size = current.step(), 1.0
    for _ in range(max_evaluations):
        # Near the maximum the remaining error is far smaller than the step, so the final step needs no evaluation.
        if np.abs(step).max(initial=0) < 1e-6:
            return point + step
        candidate = evaluate(point + step_size * step)
        if candidate.is_finite() and candidate.value >= current.value - 1e-11 * abs(
            current.value
        ):
            point = point + step_size * step
            current = candidate
            step = candidate.step()
            step_size = 1.0
        else:
            step_size /= 2
    raise ConvergenceError(point, max_evaluations)


def _solve_conjugate_gradient(matrix: HessianOperator, rhs: np.ndarray) -> np.ndarray:
    """Solve a linear system by Jacobi-preconditioned conjugate gradient. The tolerance tightens as ``rhs`` shrinks."""
    solution, residual = np.zeros(len(rhs)), rhs
    direction = scaled_residual = residual / matrix.diagonal
    initial_error = np.abs(scaled_residual).max(initial=0)
    tolerance = max(initial_error * min(0.1, initial_error), 1e-11)
    while np.abs(scaled_residual).max(initial=0) > tolerance:
        product = matrix.times(direction)
        residual_dot = residual @ scaled_residual
        step_size = residual_dot / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        scaled_residual = residual / matrix.diagonal
        direction = (
            scaled_residual + (residual @ scaled_residual) / residual_dot * direction
        )
    return solution
