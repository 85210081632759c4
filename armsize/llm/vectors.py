"""Helpers for validating embedding columns and computing cosine similarity in double precision."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import expr

_ELEMENTS_PER_STEP = 1 << 18


def is_finite_nonzero(column: str) -> Column:
    """Check that a vector is non-null, has only finite components, and is not all zeros."""
    all_finite = f"forall({column}, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return expr(f"coalesce({all_finite} AND exists({column}, x -> x <> 0), false)")


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector.

    Each row is scaled by a power of two, which preserves cosine similarity and prevents overflow
    when squaring.
    """
    matrix = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def lengths(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / lengths(matrix)[:, None]


def paired_dot_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute ``left[left_idx[i]] @ right[right_idx[i]]`` for every i, batched to bound memory."""
    products = np.empty(len(left_idx), left.dtype)
    batch_size = max(_ELEMENTS_PER_STEP // left.shape[1], 1)
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left.take(left_idx[batch], 0), right.take(right_idx[batch], 0)
        )
    return products
