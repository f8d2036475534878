"""Binary quantization of unit vectors (one bit per dimension) for unbiased inner product estimates with error bounds.

Each vector is randomly rotated and reduced to its signs. Its correction factor is the inner product of the vector
with the normalized sign vector. For any query vector q, signs . q / factor is an unbiased estimate of their inner
product (Gao and Long, "RaBitQ", 2024). Query vectors are quantized to one byte per dimension.
"""

from typing import NamedTuple

import numpy as np

_QUANTIZATION_LEVELS = 126


class QuantizedVectors(NamedTuple):
    """Per-vector packed `signs`, correction `factor`, and rotated coordinates quantized to `levels` of size `step`."""

    signs: np.ndarray
    factor: np.ndarray
    levels: np.ndarray
    step: np.ndarray


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, nonzero rows in double precision without overflow."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_rotation_matrix(dimensions: int, seed: int) -> np.ndarray:
    """Sample an orthogonal matrix uniformly at random."""
    orthogonal, upper_triangular = np.linalg.qr(
        np.random.default_rng([seed, 0]).normal(size=(dimensions, dimensions))
    )
    return orthogonal * np.sign(np.diag(upper_triangular))


def encode(rotated: np.ndarray, seed: int) -> QuantizedVectors:
    """Quantize rotated unit vectors. Levels are rounded with random dithering so that they are also unbiased."""
    dimensions = rotated.shape[1]
    step = (np.abs(rotated).max(axis=1) / _QUANTIZATION_LEVELS).astype(np.float32)
    levels = np.floor(
        rotated / step[:, None] + np.random.default_rng([seed, 1]).random(dimensions)
    )
    factor = np.abs(rotated).sum(axis=1) / np.sqrt(dimensions)
    return QuantizedVectors(
        np.packbits(rotated > 0, axis=1),
        factor.astype(np.float32),
        levels.astype(np.int8),
        step,
    )


def estimate_inner_products(
    vectors: QuantizedVectors, queries: QuantizedVectors
) -> np.ndarray:
    """Estimate the pairwise inner products of `vectors` (rows) and `queries` (columns)."""
    dimensions = vectors.levels.shape[1]
    signs = (
        np.unpackbits(vectors.signs, axis=1, count=dimensions).astype(np.float32) * 2
        - 1
    )
    return (signs / (vectors.factor[:, None] * dimensions**0.5)) @ (
        queries.levels * queries.step[:, None]
    ).T


def error_bound(
    vectors: QuantizedVectors,
    queries: QuantizedVectors,
    min_cosine: float,
    standard_errors: float,
) -> np.ndarray:
    """Return each vector's estimation error bound for queries with a cosine similarity of at least `min_cosine`.

    The error comes from the query's component orthogonal to the vector, so it shrinks as similarity increases. The
    one-sided probability of exceeding the bound is below exp(-standard_errors^2 / 2). The bound covers all rounding.
    """
    dimensions = vectors.levels.shape[1]
    orthogonal_norm_product = np.sqrt(
        np.maximum(1 - vectors.factor**2, 0) * (1 - max(min_cosine, 0) ** 2)
    )
    rotation_error = orthogonal_norm_product * min(
        standard_errors / max(dimensions - 1, 1) ** 0.5, 1
    )
    return (
        rotation_error + queries.step.max(initial=0) * dimensions**0.5
    ) / vectors.factor
