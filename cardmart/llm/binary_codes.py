"""One-bit vector quantization for unbiased inner product estimation (Gao and Long, 2024).

A unit vector is randomly rotated, and the signs of the result form its code. The inner product of the
normalized code and the rotated vector is the correction factor, about 0.8. Dividing the code's inner
product with another rotated vector by that factor estimates their cosine similarity.

For true cosine c and factor f, the error is sqrt(1 - c^2) * sqrt(1 - f^2) / f times one coordinate
of a random unit vector in D - 1 dimensions, which gives the confidence bound.
"""

from typing import NamedTuple

import numpy as np

# Estimates use single precision, whose rounding error stays well below this tolerance.
_ROUNDING_TOLERANCE = 1e-4


class Codes(NamedTuple):
    signs: np.ndarray
    """One row of packed sign bits per vector."""
    factors: np.ndarray

    @staticmethod
    def of(rotated: np.ndarray) -> "Codes":
        """Quantize unit vectors that have already been rotated."""
        factors = np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])
        return Codes(np.packbits(rotated > 0, axis=1), factors)

    def estimators(self, dimensions: int) -> np.ndarray:
        """Return one row per code, whose dot product with a rotated unit vector estimates their cosine similarity."""
        signs = (
            np.unpackbits(self.signs, axis=1, count=dimensions).astype(np.float32) * 2
            - 1
        )
        return signs / (self.factors[:, None] * np.sqrt(dimensions)).astype(np.float32)

    def error_bounds(
        self, dimensions: int, cosine: float, miss_rate: float
    ) -> np.ndarray:
        """Return per-code bounds on underestimating a true `cosine`, exceeded with probability at most `miss_rate`."""
        coordinate_bound = min(
            1.0, np.sqrt(-2 * np.log(miss_rate) / max(dimensions - 1, 1))
        )
        error_scale = (
            np.sqrt((1 - cosine**2) * np.maximum(1 - self.factors**2, 0)) / self.factors
        )
        return error_scale * coordinate_bound + _ROUNDING_TOLERANCE


def random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Sample a uniformly random orthogonal matrix. The seed ensures every task generates the same one."""
    q, r = np.linalg.qr(
        np.random.default_rng([seed, dimensions]).standard_normal(
            (dimensions, dimensions)
        )
    )
    return q * np.sign(np.diag(r))
