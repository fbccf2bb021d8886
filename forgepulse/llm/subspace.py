"""Leading eigenpairs by Chebyshev-filtered subspace iteration (after Zhou, Saad et al., 2006).

The matrix is symmetric positive semidefinite and is accessed only through products with a few
columns at a time. Each product is a full pass over the data, so the solver minimizes their number.
"""

from collections.abc import Callable
from math import acosh, ceil, log
from typing import NamedTuple, Self

import numpy as np

LinearOperator = Callable[[np.ndarray], np.ndarray]

MAX_DEGREE = 10

# Maximum relative amplification between wanted directions before rounding error becomes a problem.
MAX_AMPLIFICATION = 1e10

# An eigenvalue cluster wider than the subspace stalls convergence. The width doubles after this many
# passes, which guarantees termination: at full width, Rayleigh-Ritz is exact.
PASSES_PER_WIDTH = 60

LANCZOS_STEPS = 30


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order (`values`) and their unit eigenvectors as columns (`vectors`).

    `residual` measures accuracy: it is the largest |Av - ev|, relative to the largest eigenvalue.
    """

    values: np.ndarray
    vectors: np.ndarray
    residual: float
    passes: int


def leading_eigenpairs(
    matmul: LinearOperator,
    dimension: int,
    count: int,
    tolerance: float = 1e-13,
    seed: int = 0,
) -> Eigenpairs:
    """Compute the `count` largest eigenpairs, or all of them if there are fewer.

    Signs are normalized so that each eigenvector's largest-magnitude entry is positive.
    """
    rng = np.random.default_rng(seed)
    multiplier = _BlockMultiplier(matmul, rng.standard_normal(dimension))
    block = np.empty((dimension, 0))
    while True:
        width = min(
            dimension,
            max(2 * count, count + 8) << multiplier.passes // PASSES_PER_WIDTH,
        )
        new_columns = rng.standard_normal((dimension, width - block.shape[1]))
        basis = np.linalg.qr(np.hstack([block, new_columns])).Q
        values, basis, image = _rayleigh_ritz(basis, multiplier(basis))
        residuals = np.linalg.norm((image - basis * values)[:, :count], axis=0) / (
            values[0] or 1
        )
        if residuals.max() <= tolerance or width == dimension:
            vectors = basis[:, :count]
            largest_entries = np.take_along_axis(
                vectors, np.abs(vectors).argmax(axis=0)[None], axis=0
            )
            vectors = vectors * np.sign(largest_entries)
            return Eigenpairs(
                values[:count], vectors, float(residuals.max()), multiplier.passes
            )

        num_converged = int((residuals > tolerance).argmax())
        interval = _DampingInterval.between(
            multiplier.lowest_value(), values[-1], tolerance * values[0]
        )
        # Early estimates of the interval are rough, so keep the degree low to re-estimate it sooner.
        degree = min(
            MAX_DEGREE,
            multiplier.passes + 1,
            ceil(
                log(2 * residuals.max() / tolerance)
                / interval.growth(values[count - 1])
            ),
            ceil(log(MAX_AMPLIFICATION) / interval.growth(values[num_converged])),
        )
        block = _apply_chebyshev_filter(
            multiplier, basis, image, num_converged, interval, degree
        )


class _DampingInterval(NamedTuple):
    """The unwanted part of the spectrum, on which the Chebyshev polynomial is bounded by 1."""

    centre: float
    radius: float

    @classmethod
    def between(cls, low: float, high: float, min_radius: float) -> Self:
        low = low if low < high else 0.0
        return cls((low + high) / 2, max((high - low) / 2, min_radius))

    def growth(self, value: float) -> float:
        """Return the log amplification per polynomial degree for an eigenvalue above the interval."""
        return acosh(max((value - self.centre) / self.radius, 1 + 1e-9))


class _BlockMultiplier:
    """Multiplies blocks, appending one Lanczos vector to estimate the spectrum's lower bound.

    Embeddings often have a flat spectrum far from zero, and damping only that range saves many passes.
    """

    def __init__(self, matmul: LinearOperator, start: np.ndarray) -> None:
        self.passes = 0
        self._multiply = matmul
        self._probes = (start / np.linalg.norm(start))[:, None]
        self._images = np.empty((len(start), 0))

    def __call__(self, block: np.ndarray) -> np.ndarray:
        self.passes += 1
        if self.passes > min(LANCZOS_STEPS, len(block)):
            return self._multiply(block)
        product, image = np.hsplit(
            self._multiply(np.hstack([block, self._probes[:, -1:]])), [-1]
        )
        next_probe = np.linalg.qr(np.hstack([self._probes, image])).Q[:, -1:]
        self._probes = np.hstack([self._probes, next_probe])
        self._images = np.hstack([self._images, image])
        return product

    def lowest_value(self) -> float:
        """Return the smallest Ritz value of the Lanczos vectors minus its residual, clamped at zero."""
        values, vectors, images = _rayleigh_ritz(self._probes[:, :-1], self._images)
        return max(
            0.0,
            values[-1] - np.linalg.norm(images[:, -1] - values[-1] * vectors[:, -1]),
        )


def _rayleigh_ritz(basis: np.ndarray, image: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the descending Ritz values of an orthonormal basis, with their vectors and images."""
    projected = basis.T @ image
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], image @ rotation[:, ::-1]


def _apply_chebyshev_filter(
    matmul: LinearOperator,
    basis: np.ndarray,
    image: np.ndarray,
    num_converged: int,
    interval: _DampingInterval,
    degree: int,
) -> np.ndarray:
    """Apply a Chebyshev polynomial by recurrence, deflating the first `num_converged` columns."""
    locked = basis[:, :num_converged]

    def shift_and_deflate(block: np.ndarray, product: np.ndarray) -> np.ndarray:
        shifted = (product - interval.centre * block) / interval.radius
        return shifted - locked @ (locked.T @ shifted)

    previous = basis[:, num_converged:]
    current = shift_and_deflate(previous, image[:, num_converged:])
    for _ in range(degree - 1):
        previous, current = (
            current,
            2 * shift_and_deflate(current, matmul(current)) - previous,
        )
    return np.hstack([locked, current])
