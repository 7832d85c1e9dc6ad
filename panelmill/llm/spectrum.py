"""Leading eigenpairs of a covariance matrix via spectrum slicing (Parlett, "The Symmetric Eigenvalue Problem").

By Sylvester's law of inertia, the number of positive pivots in V - shift I = L D L' equals the number of eigenvalues
above the shift. Bisection on this count isolates the k-th largest eigenvalue, Rayleigh quotient iteration within that
interval converges to it cubically, and two final counts verify that the result is the k-th largest.

The covariance matrix is first tridiagonalized by an orthogonal similarity transform. This preserves eigenvalues and
inertia, makes the factorisation stable without pivoting, and reduces the cost per shift from cubic to linear.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

_EPSILON = np.finfo(float).eps
# An eigenvalue is treated as zero unless it exceeds this multiple of the rounding error.
_NOISE_FACTOR = 16
_MAX_ITERATIONS = 200


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, with their unit eigenvectors as rows."""

    values: np.ndarray
    vectors: np.ndarray


class Tridiagonal(NamedTuple):
    """A symmetric tridiagonal matrix, stored as its diagonal and its off-diagonal (`beside`)."""

    diagonal: np.ndarray
    beside: np.ndarray

    def count_above(self, shift: float) -> int:
        """Count the eigenvalues above `shift`, i.e. the positive pivots in the shifted matrix's LDL' factorisation."""
        count, pivot = 0, 1.0
        for diag, off_diag in zip(
            self.diagonal.tolist(), [0.0, *self.beside.tolist()], strict=True
        ):
            multiplier = off_diag / pivot
            # Replace a zero pivot with a tiny negative value, as if the shift were slightly larger.
            pivot = diag - shift - multiplier * off_diag or -(_EPSILON**2)
            count += pivot > 0
        return count

    def times(self, vector: np.ndarray) -> np.ndarray:
        return (
            self.diagonal * vector
            + np.append(self.beside * vector[1:], 0)
            + np.append(0, self.beside * vector[:-1])
        )

    def solve(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve (matrix - shift I) x = rhs by elimination with partial pivoting. The shift may be an eigenvalue."""
        off_diag = [0.0, *self.beside.tolist(), 0.0]
        rows = [
            *zip(
                off_diag[:-1],
                (self.diagonal - shift).tolist(),
                off_diag[1:],
                rhs.tolist(),
                strict=True,
            )
        ]
        upper, reduced_row = [], rows[0]
        for row in [*rows[1:], (0.0, 0.0, 0.0, 0.0)]:
            other_row, (pivot, *pivot_tail) = sorted(
                [row, (*reduced_row[1:3], 0.0, reduced_row[3])],
                key=lambda entries: abs(entries[0]),
            )
            upper.append((math.copysign(max(abs(pivot), _EPSILON), pivot), *pivot_tail))
            reduced_row = [
                entry - other_row[0] / upper[-1][0] * upper_entry
                for entry, upper_entry in zip(other_row, upper[-1], strict=True)
            ]
        x_reversed = [0.0, 0.0]
        for pivot, superdiag1, superdiag2, rhs_value in reversed(upper):
            x_reversed.append(
                (rhs_value - superdiag1 * x_reversed[-1] - superdiag2 * x_reversed[-2])
                / pivot
            )
        return np.array(x_reversed[:1:-1])


class _Interval(NamedTuple):
    """The interval (low, high], with the number of eigenvalues above each endpoint."""

    low: float
    high: float
    above_low: int
    above_high: int

    @property
    def middle(self) -> float:
        return (self.low + self.high) / 2

    def halved(self, matrix: Tridiagonal, k: int) -> _Interval:
        """Bisect the interval and return the half containing the k-th largest eigenvalue."""
        n_above = matrix.count_above(self.middle)
        if n_above >= k:
            return self._replace(low=self.middle, above_low=n_above)
        return self._replace(high=self.middle, above_high=n_above)


def leading_eigenpairs(covariance: np.ndarray, n_components: int) -> Eigenpairs:
    """Return up to `n_components` of the largest nonzero eigenvalues, with their eigenvectors.

    Repeated eigenvalues get an orthonormal basis of their eigenspace. Each vector's largest-magnitude entry is positive.
    """
    size = len(covariance)
    trace = np.trace(covariance)
    if not trace > 0:
        return Eigenpairs(np.empty(0), np.empty((0, size)))
    matrix, basis = tridiagonalize(covariance / trace)
    tolerance = 4 * _EPSILON * math.sqrt(size)
    values, tridiag_vectors = [], np.empty((0, size))
    for k in range(
        1, 1 + min(n_components, matrix.count_above(_NOISE_FACTOR * tolerance))
    ):
        value, vector = _refine_eigenpair(
            matrix,
            _isolate_eigenvalue(matrix, k, tolerance),
            tridiag_vectors,
            tolerance,
        )
        values.append(value * trace)
        tridiag_vectors = np.vstack([tridiag_vectors, vector])
    vectors = tridiag_vectors @ basis.T
    signs = np.sign(
        np.take_along_axis(
            vectors, np.abs(vectors).argmax(axis=1, keepdims=True), axis=1
        )
    )
    return Eigenpairs(np.minimum.accumulate(values), signs * vectors)


def tridiagonalize(matrix: np.ndarray) -> tuple[Tridiagonal, np.ndarray]:
    """Factor a symmetric matrix as Q T Q' by Householder reflections and return (T, Q). No entry may be far above 1."""
    reduced = matrix.astype(float)
    basis = np.eye(len(matrix))
    for i in range(1, len(matrix) - 1):
        reflector = reduced[i:, i - 1].copy()
        if np.linalg.norm(reflector[1:]) > _EPSILON**2:
            reflector[0] += math.copysign(np.linalg.norm(reflector), reflector[0])
            reflector /= np.linalg.norm(reflector)
            for submatrix in (
                reduced[i - 1 :, i:],
                reduced[i:, i - 1 :].T,
                basis[:, i:],
            ):
                submatrix -= np.outer(submatrix @ reflector, 2 * reflector)
    return Tridiagonal(reduced.diagonal(), reduced.diagonal(-1)), basis


def _isolate_eigenvalue(matrix: Tridiagonal, k: int, tolerance: float) -> _Interval:
    """Return an interval containing only the k-th largest eigenvalue and any numerically indistinguishable from it."""
    interval = _Interval(0.0, 2.0, matrix.count_above(0.0), 0)
    while (
        interval.above_low - interval.above_high > 1
        and interval.high - interval.low > tolerance
    ):
        interval = interval.halved(matrix, k)
    return interval


def _refine_eigenpair(
    matrix: Tridiagonal, interval: _Interval, prev_vectors: np.ndarray, tolerance: float
) -> tuple[float, np.ndarray]:
    """Find the eigenpair in `interval` by Rayleigh quotient iteration, keeping the vector orthogonal to `prev_vectors`.

    Each Rayleigh quotient becomes the next shift. A quotient outside the interval is converging to another
    eigenvalue, so the midpoint of the bisected interval is used instead.
    """

    def orthogonalize(vector: np.ndarray) -> np.ndarray:
        return vector - prev_vectors @ vector @ prev_vectors

    k, shift = len(prev_vectors) + 1, interval.middle
    rng = np.random.default_rng(k)
    vector = orthogonalize(rng.standard_normal(len(matrix.diagonal)))
    for iteration in range(_MAX_ITERATIONS):
        # Orthogonalize twice: near a previous eigenvalue, the first pass suffers catastrophic cancellation.
        vector = orthogonalize(orthogonalize(matrix.solve(shift, vector)))
        vector /= np.linalg.norm(vector)
        matvec = matrix.times(vector)
        quotient = float(vector @ matvec)
        # Eigenvalues only a few rounding errors apart cannot be resolved to `tolerance`, so relax it gradually.
        margin = tolerance * max(1, iteration / 8)
        converged = np.linalg.norm(orthogonalize(matvec - quotient * vector)) <= margin
        if converged and matrix.count_above(
            quotient + margin
        ) < k <= matrix.count_above(quotient - margin):
            return quotient, vector
        interval = interval.halved(matrix, k)
        shift = (
            quotient if interval.low < quotient <= interval.high else interval.middle
        )
        # Add jitter: a shift exactly on a repeated eigenvalue lets one eigenvector dominate, possibly a previous one.
        shift = max(shift, interval.low + rng.uniform(0.25, 1) * tolerance)
    raise ArithmeticError(f"eigenvalue {k} could not be certified")
