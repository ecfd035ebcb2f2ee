"""Preconditioned L-BFGS solver whose iteration count is nearly independent of the row count.

Highly correlated words, such as those in a fixed phrase, can trade weight at almost no cost beyond
the regularization penalty, while the cost of moving them together grows with the row count. A
solver with per-feature scaling, such as MLlib's, therefore needs more passes as the corpus grows.
Here the common features are preconditioned by the inverse of their Hessian block, and only the
remaining features use diagonal scaling. In the multiclass case, where passes are most expensive,
the remaining features are also mean-centred and scaled by the last computed curvature, so a regular
pass only has to aggregate the gradient.
Preconditioning speeds up convergence and does not change the optimum.
"""

from dataclasses import dataclass

import numpy as np

from reviewtone.models.objective import Curvature, Objective, ObjectivePoint

_HISTORY_SIZE = 20
_MAX_HALVINGS = 30
_SUFFICIENT_DECREASE = 1e-4
_RELATIVE_ROUNDING_TOLERANCE = 1e-12

# Computing the curvature costs several regular passes, and it changes little near convergence.
_CURVATURE_ITERATIONS = (4, 12, 36, 108, 324)


@dataclass(frozen=True, eq=False)
class Position:
    """Solver state: the current iterate, the preconditioner and the L-BFGS history.

    ``whitening`` holds the inverse Cholesky factors of the Hessian blocks of the ``common``
    features. ``moves`` holds the most recent (weight delta, gradient delta) correction pairs, and
    ``history`` holds the objective value at the start and after each iteration.
    """

    point: ObjectivePoint
    common: np.ndarray
    curvature: Curvature
    whitening: np.ndarray
    moves: tuple[tuple[np.ndarray, np.ndarray], ...]
    history: tuple[float, ...]

    @classmethod
    def at(cls, objective: Objective, weights: np.ndarray) -> "Position":
        """Create the initial solver state from ``weights``."""
        point = objective.at(weights)
        curvature = objective.curvature(weights)
        whitening = _inverse_cholesky(curvature.pairs)
        return cls(point, objective.common, curvature, whitening, (), (point.value,))

    @property
    def distance(self) -> float:
        """The estimated maximum distance of any weight from its optimal value."""
        return float(np.abs(self._scaled(self.point.slopes)).max())

    def advanced(self, objective: Objective) -> "Position | None":
        """Return the state after one iteration, or ``None`` if no step decreases the objective."""
        point = _line_search(objective, self.point, self._step())
        if point is None:
            return None
        weight_delta = point.weights - self.point.weights
        grad_delta = point.slopes - self.point.slopes
        curvature = self.curvature
        whitening = self.whitening
        corrections = self.moves
        if len(self.history) in _CURVATURE_ITERATIONS:
            curvature = objective.curvature(point.weights)
            whitening = _inverse_cholesky(curvature.pairs)
        if _dot(weight_delta, grad_delta) > 0:
            corrections = (*corrections, (weight_delta, grad_delta))[-_HISTORY_SIZE:]
        history = (*self.history, point.value)
        return Position(point, self.common, curvature, whitening, corrections, history)

    def _step(self) -> np.ndarray:
        residual, alphas = -self.point.slopes, []
        for weight_delta, grad_delta in reversed(self.moves):
            alphas.append(_dot(weight_delta, residual) / _dot(weight_delta, grad_delta))
            residual -= alphas[-1] * grad_delta
        step = self._scaled(residual)
        if self.moves:
            weight_delta, grad_delta = self.moves[-1]
            step *= _dot(weight_delta, grad_delta) / _dot(
                grad_delta, self._scaled(grad_delta)
            )
        for (weight_delta, grad_delta), alpha in zip(self.moves, reversed(alphas)):
            step += (
                alpha - _dot(grad_delta, step) / _dot(weight_delta, grad_delta)
            ) * weight_delta
        return step

    def _scaled(self, gradient: np.ndarray) -> np.ndarray:
        if len(gradient) == 1:
            return self._divided(gradient, self.point.bends)
        means = self.curvature.centres
        scaled = self._divided(
            gradient - means * gradient[:, -1:], self.curvature.bends
        )
        scaled[:, -1] -= (means * scaled).sum(axis=1)
        # Softmax is invariant to shifting all classes equally, so their weights sum to zero at the
        # optimum. Each class also benefits from the other classes' updates, so damp its own step.
        return (scaled - scaled.mean(axis=0)) * (1 - 1 / len(scaled))

    def _divided(self, gradient: np.ndarray, hessian_diag: np.ndarray) -> np.ndarray:
        scaled = gradient / hessian_diag
        whitened = np.einsum(
            "kij,kj->ki", self.whitening, gradient.take(self.common, axis=1)
        )
        scaled[:, self.common] = np.einsum("kij,ki->kj", self.whitening, whitened)
        return scaled


def _line_search(
    objective: Objective, start: ObjectivePoint, step: np.ndarray
) -> ObjectivePoint | None:
    for _ in range(_MAX_HALVINGS):
        point = objective.at(start.weights + step)
        loss_delta = point.value - start.value
        if abs(loss_delta) <= _RELATIVE_ROUNDING_TOLERANCE * start.value:
            # A change this small is lost to rounding in a long sum, so estimate it from gradients.
            loss_delta = _dot(start.slopes + point.slopes, step) / 2
        if loss_delta < _SUFFICIENT_DECREASE * _dot(start.slopes, step):
            return point
        step = step / 2
    return None


def _inverse_cholesky(matrices: np.ndarray) -> np.ndarray:
    """Return a triangular ``w`` per positive definite matrix such that ``w.T @ w`` is its inverse.

    ``np.linalg.inv`` can hang in a process that has forked, as PySpark does to start the JVM.
    """
    factors = np.zeros_like(matrices)
    for matrix, factor in zip(matrices, factors):
        for i, row in enumerate(matrix):
            leading_block = factor[:i, :i]
            cholesky_row = np.einsum("ij,j->i", leading_block, row[:i])
            pivot = max(
                row[i] - _dot(cholesky_row, cholesky_row),
                _RELATIVE_ROUNDING_TOLERANCE * row[i],
            )
            factor[i, i] = 1 / np.sqrt(pivot)
            factor[i, :i] = (
                -np.einsum("i,ij->j", cholesky_row, leading_block) * factor[i, i]
            )
    return factors


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    return (left * right).sum()
