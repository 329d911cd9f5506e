"""Error-bounded cosine similarity on int8-quantised vectors, to prune nearly all pairs cheaply.

A unit vector is ``scale * codes + residual``, and ``error`` is the norm of its residual. By the
Cauchy-Schwarz inequality, the cosine similarity of two vectors exceeds the dot product of their
scaled codes by at most ``error1 + error2 + error1 * error2``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MAX_QUANTISED_VALUE = 127

# Allows for rounding error in the few single-precision operations that apply scales and errors.
_ROUNDING_TOLERANCE = 1e-5
_ROWS_PER_CHUNK = 128


class QuantisedVectors(NamedTuple):
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two.

    This preserves cosine similarity and avoids overflow and underflow when squaring.
    """
    vectors = vectors.astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """Normalise finite, non-zero row vectors and quantise them to int8."""
    unit_vectors = rescale_vectors(vectors)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    scales = (np.abs(unit_vectors).max(axis=1) / MAX_QUANTISED_VALUE).astype(np.float32)
    codes = np.rint(unit_vectors / scales[:, None])
    errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
    return QuantisedVectors(codes.astype(np.int8), scales, errors.astype(np.float32))


def iter_candidate_pairs(
    vectors: QuantisedVectors, split: int, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of row indices for all pairs whose cosine similarity may reach ``threshold``.

    Rows before ``split`` are paired with the remaining rows, or with each other if none remain.
    """
    codes, scales, errors = vectors
    # Dot products of codes are integers, so pick a float type that represents them exactly.
    exact_dtype = (
        np.float32 if codes.shape[1] * MAX_QUANTISED_VALUE**2 < 1 << 24 else np.float64
    )
    codes = codes.astype(exact_dtype)
    for start in range(0, split, _ROWS_PER_CHUNK):
        left_rows = slice(start, min(start + _ROWS_PER_CHUNK, split))
        right_rows = slice(split if split < len(codes) else start, len(codes))
        bounds = codes[left_rows] @ codes[right_rows].T
        bounds *= scales[right_rows]
        bounds *= scales[left_rows, None]
        bounds += errors[right_rows] * (1 + errors[left_rows].max())
        cutoffs = threshold - _ROUNDING_TOLERANCE - errors[left_rows, None]
        left, right = np.divmod(np.flatnonzero(bounds >= cutoffs), bounds.shape[1])
        left = left + start
        right = right + right_rows.start
        yield left[left < right], right[left < right]
