"""One-bit quantization with an error bound, based on Gao and Long's RaBitQ (SIGMOD 2024).

Each vector is centred and randomly rotated, and only the signs are kept. Its *alignment* is the cosine similarity
between that code and the vector's direction. The normalized code's inner product with a query, divided by the
alignment, is an unbiased estimate of the direction's inner product with it. The rotation makes the error
approximately normal with a known standard deviation.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

# Shorter vectors are projected up to this many dimensions, since the error scales as 1 / sqrt(bits).
MIN_BITS = 256


@dataclass(frozen=True)
class Codes:
    """The packed sign bits, distance from the centroid, and alignment of each quantized vector."""

    bits: np.ndarray
    radii: np.ndarray
    alignments: np.ndarray

    def __getitem__(self, rows: slice) -> "Codes":
        return Codes(self.bits[rows], self.radii[rows], self.alignments[rows])


class Quantizer:
    """Encodes vectors of a fixed dimensionality and estimates their distances to queries."""

    def __init__(self, centroid: np.ndarray, seed: int):
        self._centre = centroid
        self._rotation = _rotation(len(centroid), seed)
        self._bit_count = self._rotation.shape[1]

    def encode(self, vectors: np.ndarray) -> Codes:
        rotated = (vectors - self._centre) @ self._rotation
        radii = np.linalg.norm(rotated, axis=1)
        projections = np.abs(rotated).sum(axis=1) / np.sqrt(self._bit_count)
        alignments = np.divide(
            projections, radii, out=np.ones(len(radii)), where=radii > 0
        )
        return Codes(np.packbits(rotated > 0, axis=1), radii, np.minimum(alignments, 1))

    def estimate(
        self, codes: Codes, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate the squared distance from each query (row) to each encoded vector, with a standard error bound."""
        rotated = (queries - self._centre) @ self._rotation
        query_radii = np.linalg.norm(rotated, axis=1, keepdims=True)
        set_bit_sums = rotated @ np.unpackbits(codes.bits, axis=1).T.astype(float)
        inner_products = (
            2 * set_bit_sums - rotated.sum(axis=1, keepdims=True)
        ) / np.sqrt(self._bit_count)
        scale = 2 * codes.radii / codes.alignments
        error_std = np.sqrt((1 - codes.alignments**2) / (self._bit_count - 1))
        return (
            query_radii**2 + codes.radii**2 - scale * inner_products,
            query_radii * (scale * error_std),
        )


@lru_cache(maxsize=4)
def _rotation(dimensions: int, seed: int) -> np.ndarray:
    """Return a uniformly random matrix with orthonormal rows. Every task derives the same matrix from the seed."""
    num_bits = max(MIN_BITS, -(-dimensions // 64) * 64)
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((num_bits, dimensions))
    )
    return (q * np.sign(np.diag(r))).T
