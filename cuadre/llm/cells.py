"""Coarse quantization into k-means cells, with one-bit quantization of the residuals.

A code stores the sign bits of a vector's normalized, randomly rotated residual from its centroid
(RaBitQ, Gao and Long 2024). Together with two scalars per vector, it gives an unbiased estimate of
any inner product and an error bound for that estimate.
"""

from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

_DISTANCE_BATCH_SIZE = 1 << 20
_KMEANS_ITERATIONS = 8


class QuantizedVectors(NamedTuple):
    """Per-vector packed sign bits, residual norm, and cosine between the residual and its signs."""

    bits: np.ndarray
    radii: np.ndarray
    alignments: np.ndarray


@dataclass(frozen=True)
class CoarseQuantizer:
    """Centroids keyed by vector dimension. Any other dimension gets one cell at the origin."""

    centres: dict[int, np.ndarray]
    min_bits: int
    seed: int
    _rotations: dict[int, np.ndarray] = field(default_factory=dict, repr=False)

    def centres_of(self, dim: int) -> np.ndarray:
        """Return the centroids for vectors of dimension `dim`, one row per cell."""
        return self.centres.get(dim, np.zeros((1, dim)))

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, QuantizedVectors]:
        """Return each vector's nearest cell and its quantized residual in that cell."""
        centroids = self.centres_of(vectors.shape[1])
        cell_ids = nth_nearest_centroid(vectors, centroids, 1)
        norms, directions = self._rotate(vectors - centroids[cell_ids])
        alignments = np.abs(directions).sum(axis=1) / np.sqrt(directions.shape[1])
        # A vector equal to its centroid has no direction and no quantization error.
        alignments = np.where(alignments > 0, alignments, 1.0)
        return cell_ids, QuantizedVectors(
            np.packbits(directions > 0, axis=1), norms, alignments
        )

    def lower_bounds(
        self, residuals: np.ndarray, codes: QuantizedVectors, confidence: float
    ) -> np.ndarray:
        """Return probabilistic lower bounds on squared distances from queries to a cell's vectors.

        `residuals` are the queries minus the centroid, and `confidence` is in standard deviations.
        """
        query_norms, directions = self._rotate(residuals)
        n_bits = directions.shape[1]
        query_norms = query_norms[:, None]
        signs = np.where(
            np.unpackbits(codes.bits, axis=1), np.float32(1), np.float32(-1)
        )
        errors = confidence * np.sqrt(
            np.maximum(codes.alignments**-2 - 1, 1e-9) / (n_bits - 1)
        )
        dot_products = directions.astype(np.float32) @ signs.T
        cosines = dot_products / (np.sqrt(n_bits) * codes.alignments) + errors
        return query_norms**2 + codes.radii**2 - 2 * query_norms * codes.radii * cosines

    def _rotate(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each residual's norm and its unit direction after the random rotation."""
        dim = residuals.shape[1]
        if dim not in self._rotations:
            n_bits = -(-max(dim, self.min_bits) // 64) * 64
            gaussian = np.random.default_rng(self.seed).standard_normal((n_bits, dim))
            self._rotations[dim] = np.linalg.qr(gaussian)[0].T
        norms = np.linalg.norm(residuals, axis=1)
        return (
            norms,
            (residuals / np.where(norms > 0, norms, 1)[:, None]) @ self._rotations[dim],
        )


def fit_centroids(sample: np.ndarray, k: int) -> np.ndarray:
    """Fit at most `k` k-means centroids. `sample` must already be in random order."""
    centroids = np.unique(sample[:k], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        cell_ids = nth_nearest_centroid(sample, centroids, 1)
        cell_sizes = np.bincount(cell_ids)
        sums = np.column_stack(
            [np.bincount(cell_ids, component) for component in sample.T]
        )
        centroids = sums[cell_sizes > 0] / cell_sizes[cell_sizes > 0, None]
    return centroids


def nth_nearest_centroid(
    vectors: np.ndarray, centroids: np.ndarray, n: int
) -> np.ndarray:
    """Return the index of each vector's n-th nearest centroid, or the farthest if fewer exist."""
    rank = min(n, len(centroids)) - 1
    mean = centroids.mean(axis=0)
    centroids = centroids - mean
    indices = []
    squared_norms = np.square(centroids).sum(axis=1)
    for batch in np.array_split(
        vectors, len(vectors) * len(centroids) // _DISTANCE_BATCH_SIZE + 1
    ):
        distance_scores = squared_norms - 2 * (batch - mean) @ centroids.T
        indices.append(np.argpartition(distance_scores, rank, axis=1)[:, rank].copy())
    return np.concatenate(indices)
