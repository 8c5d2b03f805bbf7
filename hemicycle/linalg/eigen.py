"""Truncated SVD of a matrix that is only accessible through matrix products.

Implements the block Krylov method (Musco and Musco, 2015). Multiplying a block of vectors at a
time takes about ten passes over the matrix, compared with fifty for a single-vector method.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Singular values below this fraction of the largest are noise from a rank-deficient matrix.
NEGLIGIBLE_SINGULAR_VALUE = 1e-6

MAX_PASSES = 1000
_MAX_BASIS_BLOCKS = 24
_BLOCKS_AFTER_RESTART = 8
_NOISE_TOLERANCE = 1e-14


def normalise_signs(vectors: np.ndarray) -> np.ndarray:
    """Resolve sign ambiguity by making each vector's largest-magnitude component positive.

    Magnitudes are rounded to six decimals, and ties go to the first component.
    """
    signs = [np.sign(vector[np.abs(vector).round(6).argmax()]) for vector in vectors]
    return vectors * np.reshape(signs, (-1, 1))


class SingularVectorSolver:
    """Iterative solver for the top ``k`` right singular vectors of a ``width``-column matrix A.

    Multiply each row of ``probe`` by ``A.T @ A``, pass the products to :meth:`absorb`, and repeat
    until ``done``. The solver stops when every vector has converged to within ``tolerance`` or,
    if ``min_gain`` is set, when a pass increases the captured energy by less than that fraction.
    Memory usage depends only on ``width`` and ``k``. ``start`` is an optional initial guess.
    """

    def __init__(
        self,
        width: int,
        k: int,
        *,
        tolerance: float = 1e-11,
        min_gain: float = 0.0,
        start: np.ndarray | None = None,
    ):
        self._count = min(k, width)
        self._block = min(k + max(2, k // 10), width)
        self._tolerance = tolerance
        self._min_gain = min_gain
        self._basis = self._products = self._vectors = np.empty((0, width))
        self._energies = np.empty(0)
        self.passes = 0
        initial_block = np.random.default_rng(0).standard_normal((self._block, width))
        if start is not None:
            # Keep some noise so that directions missing from the warm start can still be found.
            warm_start = start[: self._count]
            noise_scale = 0.01 / np.sqrt(max(width, 1))
            initial_block[: len(warm_start)] = (
                warm_start + noise_scale * initial_block[: len(warm_start)]
            )
        self.probe = self._unexplored(initial_block)

    @property
    def done(self) -> bool:
        return len(self.probe) == 0

    def absorb(self, products: np.ndarray) -> None:
        """Update the estimates with the products for ``probe`` and compute the next probe."""
        self.passes += 1
        self._basis = np.vstack([self._basis, self.probe])
        self._products = np.vstack([self._products, products])
        eigvals, eigvecs = np.linalg.eigh(self._basis @ self._products.T)
        eigvals = eigvals[::-1][: self._block]
        eigvecs = eigvecs.T[::-1].copy()
        ritz_vectors = eigvecs[: self._block] @ self._basis
        residuals = (
            eigvecs[: self._block] @ self._products - eigvals[:, None] * ritz_vectors
        )
        # Any residual within the current subspace is rounding error that more passes cannot remove.
        residuals -= (residuals @ self._basis.T) @ self._basis
        thresholds = self._tolerance * np.abs(eigvals) + _NOISE_TOLERANCE * eigvals[0]
        unconverged = np.linalg.norm(residuals, axis=1) > thresholds

        energy = eigvals[: self._count].sum()
        stalled = (
            self._min_gain > 0 and self._energies.sum() > (1 - self._min_gain) * energy
        )
        self._energies, self._vectors = (
            eigvals[: self._count],
            ritz_vectors[: self._count],
        )
        if stalled or not unconverged[: self._count].any():
            self.probe = self.probe[:0]
            return
        if self.passes >= MAX_PASSES:
            raise ArithmeticError(
                f"The singular vectors did not settle in {MAX_PASSES} passes"
            )
        self.probe = self._unexplored(residuals[unconverged])
        if len(self._basis) >= _MAX_BASIS_BLOCKS * self._block:
            top_eigvecs = eigvecs[: _BLOCKS_AFTER_RESTART * self._block]
            self._basis, self._products = (
                top_eigvecs @ self._basis,
                top_eigvecs @ self._products,
            )

    def run(
        self, apply_gram: Callable[[np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Iterate until done, using ``apply_gram`` to multiply by ``A.T @ A``; see :meth:`result`."""
        while not self.done:
            self.absorb(apply_gram(self.probe))
        return self.result()

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the singular values in descending order and their vectors, one per row.

        Vector signs follow :func:`normalise_signs`.
        """
        values = np.sqrt(np.maximum(self._energies, 0.0))
        significant = (values > 0) & (
            values >= NEGLIGIBLE_SINGULAR_VALUE * values.max(initial=0.0)
        )
        return values[significant], normalise_signs(self._vectors[significant])

    def _unexplored(self, candidates: np.ndarray) -> np.ndarray:
        """Orthonormalise ``candidates`` against the current basis, dropping dependent directions."""
        if candidates.size == 0:
            return candidates[:0]
        new_basis = candidates / np.linalg.norm(candidates, axis=1, keepdims=True)
        # One orthogonalisation pass leaves cancellation error; a second is enough to remove it.
        for _ in range(2):
            new_basis = new_basis - (new_basis @ self._basis.T) @ self._basis
            eigvals, eigvecs = np.linalg.eigh(new_basis @ new_basis.T)
            independent = eigvals > 1e-13
            new_basis = (
                eigvecs[:, independent] / np.sqrt(eigvals[independent])
            ).T @ new_basis
        return new_basis
