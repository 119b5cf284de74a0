"""Matrix-free solver for the largest eigenpairs of a symmetric operator.

This is the block form of Sleijpen and van der Vorst, "A Jacobi-Davidson iteration method for linear
eigenvalue problems", 1996. Each matrix product scans a table and costs about the same for one
vector as for thirty, so all unconverged pairs are corrected together and their inner solvers share
scans.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

LinearOperator = Callable[[np.ndarray], np.ndarray]

EPSILON = np.finfo(np.float64).eps

_MAX_ITERATIONS = 500

# Inner and outer steps each cost one table scan, but only outer steps expand the search space.
_MAX_INNER_STEPS = 3

# The search space restarts from its best six blocks of vectors once it would exceed sixteen.
_KEPT_BLOCKS, _MAX_BLOCKS = 6, 16

# A unit vector with a smaller component outside the search space counts as linearly dependent.
_MIN_DIRECTION_NORM = 1e-8


def residual_tolerance(size: int) -> float:
    """Return the residual attributable to rounding error, relative to the largest eigenvalue."""
    return 16 * EPSILON * size**0.5


def largest_eigenpairs(
    matmul: LinearOperator, size: int, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues, descending, and their unit eigenvectors as columns.

    ``matmul`` applies the operator, which has ``size`` rows, to a matrix of column vectors. Leading
    Ritz pairs are locked once their residual is within ``residual_tolerance``, and the search
    continues in their orthogonal complement. Memory use is a few tens of ``size * count`` arrays.
    """
    rng = np.random.default_rng(0)
    eigenvalues = np.empty(0)
    locked = basis = images = np.empty((size, 0))
    directions = rng.standard_normal((size, count))
    for iteration in range(_MAX_ITERATIONS):
        new_basis = _orthonormalize_directions(
            directions, np.hstack([locked, basis]), rng
        )
        basis = np.hstack([basis, new_basis])
        images = np.hstack([images, matmul(new_basis)])
        ritz_values, basis, images = _rayleigh_ritz(basis, images)

        n_remaining = count - len(eigenvalues)
        residuals = _project_out(
            images[:, :n_remaining]
            - basis[:, :n_remaining] * ritz_values[:n_remaining],
            locked,
        )
        residual_norms = np.linalg.norm(residuals, axis=0)
        tolerance = (
            residual_tolerance(size) * np.abs([*eigenvalues, *ritz_values]).max()
        )
        unconverged = np.flatnonzero(residual_norms > tolerance)
        spans_full_space = locked.shape[1] + basis.shape[1] == size
        n_converged = (
            n_remaining if spans_full_space or not len(unconverged) else unconverged[0]
        )
        eigenvalues = np.append(eigenvalues, ritz_values[:n_converged])
        locked = np.hstack([locked, basis[:, :n_converged]])
        if n_converged == n_remaining:
            order = np.argsort(-eigenvalues, kind="stable")
            return eigenvalues[order], locked[:, order]

        # An eigenvalue lies within one residual norm of each Ritz value. Shifting to the top of
        # that interval keeps early, inexact corrections from converging to a smaller eigenvalue.
        directions = _solve_correction_equation(
            matmul,
            np.hstack([locked, basis[:, n_converged:n_remaining]]),
            (ritz_values[:n_remaining] + residual_norms)[n_converged:],
            residuals[:, n_converged:],
            steps=min(2 + iteration, _MAX_INNER_STEPS),
        )
        needs_restart = basis.shape[1] + n_remaining > _MAX_BLOCKS * count
        retained = slice(
            n_converged, n_converged + _KEPT_BLOCKS * count if needs_restart else None
        )
        basis = basis[:, retained]
        images = images[:, retained]
    raise ArithmeticError(
        f"{len(eigenvalues)} of {count} eigenpairs in {_MAX_ITERATIONS} iterations"
    )


def minres(matmul: LinearOperator, rhs: np.ndarray, steps: int) -> np.ndarray:
    """Run ``steps`` MINRES iterations (Paige and Saunders, 1975) on all columns of ``rhs`` at once.

    ``matmul`` may apply a different symmetric operator, definite or indefinite, to each column.
    """
    residual_norm = np.linalg.norm(rhs, axis=0)
    vector = _safe_divide(rhs, residual_norm)
    solution = prev_vector = update = prev_update = np.zeros_like(rhs)
    beta = sine = prev_sine = np.zeros_like(residual_norm)
    cosine = prev_cosine = np.ones_like(residual_norm)
    for _ in range(steps):
        # A Lanczos step gives the next column of a tridiagonal matrix.
        image = matmul(vector)
        alpha = np.sum(vector * image, axis=0)
        image = image - alpha * vector - beta * prev_vector
        next_beta = np.linalg.norm(image, axis=0)

        # Apply the previous two Givens rotations and a new one to make it upper triangular.
        second_superdiag = prev_sine * beta
        superdiag = cosine * prev_cosine * beta + sine * alpha
        unrotated_diag = cosine * alpha - sine * prev_cosine * beta
        pivot = np.hypot(unrotated_diag, next_beta)
        prev_cosine, prev_sine = cosine, sine
        cosine = _safe_divide(unrotated_diag, pivot)
        sine = _safe_divide(next_beta, pivot)

        prev_update, update = update, _safe_divide(
            vector - superdiag * update - second_superdiag * prev_update, pivot
        )
        solution = solution + cosine * residual_norm * update
        residual_norm = -sine * residual_norm
        prev_vector = vector
        vector = _safe_divide(image, next_beta)
        beta = next_beta
    return solution


def _solve_correction_equation(
    matmul: LinearOperator,
    basis: np.ndarray,
    shifts: np.ndarray,
    residuals: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Approximately solve P (A - shift) P t = -residual, where P projects out ``basis``."""

    def projected_matmul(columns: np.ndarray) -> np.ndarray:
        columns = _project_out(columns, basis)
        return _project_out(matmul(columns) - columns * shifts, basis)

    return minres(projected_matmul, -_project_out(residuals, basis), steps)


def _rayleigh_ritz(basis: np.ndarray, images: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return a subspace's Ritz values in descending order, the Ritz vectors and their images."""
    projected = basis.T @ images
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], images @ rotation[:, ::-1]


def _orthonormalize_directions(
    directions: np.ndarray, basis: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Orthonormalize directions against ``basis``, replacing dependent ones with random vectors."""
    n_new = min(directions.shape[1], len(basis) - basis.shape[1])
    normalized = _safe_divide(directions, np.linalg.norm(directions, axis=0))
    left_vectors, singular_values, _ = np.linalg.svd(
        _project_out(normalized, basis), full_matrices=False
    )
    new_basis = np.where(
        singular_values > _MIN_DIRECTION_NORM,
        left_vectors,
        rng.standard_normal(left_vectors.shape),
    )[:, :n_new]
    for _ in range(2):
        new_basis = np.linalg.qr(_project_out(new_basis, basis))[0]
    return new_basis


def _project_out(columns: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return columns - basis @ (basis.T @ columns)


def _safe_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    return values / np.where(divisors > 0, divisors, np.inf)
