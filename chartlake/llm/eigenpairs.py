"""Matrix-free solver for the leading eigenpairs of a covariance matrix.

Implements block Jacobi-Davidson (Sleijpen and van der Vorst, 1996) with MINRES (Paige and Saunders, 1975) as the
inner solver. Each matrix product is a full pass over the data, so all correction equations are batched to share it.
Working arrays have one row per data dimension, and a few times as many columns as there are requested eigenpairs.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

# Applies a linear operator to each column of a matrix.
Product = Callable[[np.ndarray], np.ndarray]

# Eigenvalues below this fraction of the largest are indistinguishable from rounding error.
_NEGLIGIBLE = 1e-18


@dataclass(frozen=True)
class JacobiDavidsonConfig:
    """Settings for the block Jacobi-Davidson eigensolver.

    Attributes:
        tolerance: residual norm at which an eigenpair is locked, relative to the geometric mean of its eigenvalue
            and the largest one. That mean is the scale of the rounding error in a product with centred data.
        guards: extra eigenpairs to refine, so that a nearby eigenvalue is not mistaken for a requested one.
        max_blocks: maximum subspace size in blocks. The solver restarts from the leading half rather than exceed it.
        inner_steps: maximum MINRES iterations per correction. Early Ritz values are too inaccurate to justify many,
            so the first expansion uses two and each later expansion adds one.
        max_expansions: maximum outer iterations, after which the solver raises rather than return unconverged pairs.
    """

    tolerance: float = 64 * np.finfo(np.float64).eps
    guards: int = 4
    max_blocks: int = 8
    inner_steps: int = 16
    max_expansions: int = 500

    def leading_pairs(
        self, multiply: Product, dimension: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` eigenvalues (descending) and unit eigenvectors as columns; fewer if the rest are zero."""
        k = min(k, dimension)
        rng = np.random.default_rng(0)
        eigvals = np.empty(0)
        locked = np.empty((dimension, 0))
        basis = _expand_basis(
            locked, rng.normal(size=(dimension, k + self.guards)), rng
        )
        for expansion in range(self.max_expansions):
            ritz_values, basis, residuals = _rayleigh_ritz(
                basis, _project_out(locked, multiply(basis))
            )
            max_eigval = max(ritz_values[0], *eigvals[:1], 0)
            is_zero = ritz_values <= _NEGLIGIBLE * max_eigval
            thresholds = self.tolerance * np.sqrt(max_eigval * np.abs(ritz_values))
            is_converged = ~is_zero & (np.linalg.norm(residuals, axis=0) <= thresholds)
            n_conv = np.logical_and.accumulate(is_converged)[: k - len(eigvals)].sum()
            eigvals = np.append(eigvals, ritz_values[:n_conv])
            locked = np.hstack([locked, basis[:, :n_conv]])
            if len(eigvals) == k or (not n_conv and is_zero[0]):
                order = np.argsort(-eigvals, kind="stable")
                return eigvals[order], locked[:, order]

            block_size = k - len(eigvals) + self.guards
            max_basis_size = self.max_blocks * (k + self.guards)
            ritz_values = ritz_values[n_conv:][:block_size]
            basis = basis[:, n_conv:]
            residuals = residuals[:, n_conv:][:, :block_size]
            if basis.shape[1] + block_size > max_basis_size:
                basis = basis[:, : max(max_basis_size // 2, block_size)]
            if len(eigvals) + basis.shape[1] < dimension:
                operator = partial(
                    _apply_correction_operator,
                    multiply,
                    np.hstack([locked, basis[:, :block_size]]),
                    ritz_values,
                )
                corrections = minres(
                    operator, -residuals, min(2 + expansion, self.inner_steps)
                )
                basis = np.hstack(
                    [basis, _expand_basis(np.hstack([locked, basis]), corrections, rng)]
                )
            basis = np.linalg.qr(_project_out(locked, basis))[0]
        raise ArithmeticError(
            f"{len(eigvals)} of {k} eigenpairs converged in {self.max_expansions} expansions."
        )


def minres(operator: Product, rhs: np.ndarray, steps: int) -> np.ndarray:
    """Return the minimum-residual solution of a symmetric system for each `rhs` column after `steps` Lanczos steps.

    `operator` may apply a different matrix to each column. The matrices may be indefinite.
    """
    residual = np.linalg.norm(rhs, axis=0)
    v = _safe_divide(rhs, residual)
    beta = np.zeros_like(residual)
    solution = prev_v = direction = prev_direction = np.zeros_like(rhs)
    cosine = prev_cosine = np.ones_like(residual)
    sine = prev_sine = np.zeros_like(residual)
    for _ in range(steps):
        w = operator(v) - beta * prev_v
        alpha = (v * w).sum(axis=0)
        w -= alpha * v
        next_beta = np.linalg.norm(w, axis=0)
        # Apply the previous two Givens rotations to the new column of the tridiagonal matrix.
        superdiagonal = sine * alpha + prev_cosine * cosine * beta
        diagonal = cosine * alpha - prev_cosine * sine * beta
        pivot = np.hypot(diagonal, next_beta)
        next_direction = _safe_divide(
            v - superdiagonal * direction - prev_sine * beta * prev_direction, pivot
        )
        prev_cosine = cosine
        cosine = _safe_divide(diagonal, pivot)
        prev_sine = sine
        sine = _safe_divide(next_beta, pivot)
        solution = solution + cosine * residual * next_direction
        residual = -sine * residual
        prev_direction = direction
        direction = next_direction
        prev_v = v
        v = _safe_divide(w, next_beta)
        beta = next_beta
    return solution


def _rayleigh_ritz(
    basis: np.ndarray, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Ritz values of a subspace in descending order, with their Ritz vectors and residuals."""
    projected = basis.T @ products
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    values, rotation = values[::-1], rotation[:, ::-1]
    vectors = basis @ rotation
    return values, vectors, products @ rotation - vectors * values


def _apply_correction_operator(
    multiply: Product, known: np.ndarray, shifts: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Apply the correction equation operator, with one shift per column, in the orthogonal complement of `known`."""
    vectors = _project_out(known, vectors)
    return _project_out(known, multiply(vectors) - vectors * shifts)


def _expand_basis(
    known: np.ndarray, candidates: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return new orthonormal vectors, up to full rank. Linearly dependent candidates are replaced by random vectors."""
    basis = known
    for candidate in candidates.T[: len(known) - known.shape[1]]:
        vector = _project_out(basis, candidate)
        if np.linalg.norm(vector) <= 1e-10 * np.linalg.norm(candidate):
            vector = _project_out(basis, rng.normal(size=len(known)))
        vector = _project_out(basis, vector / np.linalg.norm(vector))
        basis = np.column_stack([basis, vector / np.linalg.norm(vector)])
    return basis[:, known.shape[1] :]


def _project_out(known: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return vectors - known @ (known.T @ vectors)


def _safe_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the divisor is 0 (that column's system is already solved)."""
    return np.divide(values, divisors, out=np.zeros_like(values), where=divisors != 0)
