"""Shingling, MinHash signatures and near-duplicate matching within a single task."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidebook.guards import InputError
from tidebook.llm.batches import (
    combine_hashes,
    hash_values,
    lengths_to_offsets,
    slices,
    split_words,
)
from tidebook.llm.components import merge_labels

# Pairs with signature similarity up to this many standard errors below the threshold are still
# checked exactly.
MARGIN_STD_ERRORS = 6

_SHINGLE_BATCH_SIZE = 512
_HALF_HASH_BITS = np.uint64(32)


@dataclass(frozen=True)
class MinHash:
    """Match texts using MinHash LSH over shingles of ``shingle_words`` words.

    Two texts match if their Jaccard similarity is at least ``min_percent``. A pair with similarity
    ``s`` shares no band, and is therefore missed, with probability
    ``(1 - s ** band_rows) ** bands``. With the defaults, this false negative rate is 3 in a million
    at the threshold and 4 in ten trillion at 90%. Lower thresholds need shorter or more bands.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_rows: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_rows) < 1:
            raise InputError("shingles, signatures and bands cannot be empty")
        if not 0 < self.min_percent <= 100:
            raise InputError("min_percent must be above 0 and at most 100")

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes.

        Words are split on ASCII whitespace and A-Z are lowercased. A text with fewer than
        ``shingle_words`` words produces one shingle, and a text without words produces none.
        """
        padding = self.shingle_words - 1
        for chunk in slices(texts):
            words = split_words(pc.ascii_lower(chunk))
            # Zero-pad each text so that a short text still forms one full shingle.
            padded = np.zeros(len(words.codes) + padding * len(chunk), np.uint64)
            positions = np.arange(len(words.codes)) + padding * words.owners
            padded[positions] = hash_values(words.distinct)[words.codes]
            shingles = padded
            for shift in range(1, self.shingle_words):
                shingles = combine_hashes(shingles[:-1], padded[shift:])
            starts = words.offsets[:-1] + padding * np.arange(len(chunk))
            counts = np.maximum(words.lengths - padding, np.minimum(words.lengths, 1))
            for start, count in zip(starts, counts):
                yield _sorted_distinct(shingles[start : start + count])

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature using multiply-add-shift hash functions."""
        multipliers, addends = self._hash_functions
        minima = np.full(
            (len(shingle_sets), len(multipliers)), np.iinfo(np.uint64).max, np.uint64
        )
        for signature, shingles in zip(minima, shingle_sets):
            keys = shingles >> _HALF_HASH_BITS
            for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
                hashed = multipliers * keys[start : start + _SHINGLE_BATCH_SIZE]
                hashed += addends
                np.minimum(signature, hashed.min(axis=1), out=signature)
        return (minima >> _HALF_HASH_BITS).astype(np.uint32)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute each signature's LSH bucket keys by hashing each band's index and values."""
        banded = signatures.reshape(len(signatures), self.bands, self.band_rows)
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.band_rows):
            keys = combine_hashes(keys, banded[:, :, row])
        return keys.view(np.int64)

    def link(self, texts: pa.Array, labels: np.ndarray) -> np.ndarray:
        """Merge the component labels of matching texts, skipping pairs that already share one.

        Pairs are filtered by shared band, then by signature similarity, and finally verified by
        exact Jaccard similarity.
        """
        if (labels == labels[0]).all():
            return labels
        shingle_sets = list(self.shingle_sets(texts))
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        signatures = self.signatures(shingle_sets)
        bands = np.ascontiguousarray(self.band_keys(signatures).T)
        unique_shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        shingle_sets = np.split(shingle_ids, np.cumsum(sizes[:-1]))
        in_current_set = np.zeros(len(unique_shingles), bool)

        for row in range(len(shingle_sets) - 1, 0, -1):
            shares_bucket = (bands[:, :row] == bands[:, row, None]).any(axis=0)
            candidates = np.flatnonzero(shares_bucket & (labels[:row] != labels[row]))
            match_counts = (signatures[candidates] == signatures[row]).sum(axis=1)
            candidates = candidates[match_counts >= self._min_agreeing]
            if not len(candidates):
                continue
            in_current_set[shingle_sets[row]] = True
            hits = in_current_set[
                np.concatenate([shingle_sets[other] for other in candidates])
            ]
            in_current_set[shingle_sets[row]] = False
            overlap = np.add.reduceat(
                hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            union = sizes[candidates] + sizes[row] - overlap
            candidates = candidates[100 * overlap >= self.min_percent * union]
            labels = merge_labels(labels, candidates, np.full(len(candidates), row))
        return labels

    @cached_property
    def _hash_functions(self) -> np.ndarray:
        shape = (2, self.bands * self.band_rows, 1)
        return np.random.default_rng(self.seed).integers(0, 1 << 64, shape, np.uint64)

    @cached_property
    def _min_agreeing(self) -> float:
        n = self.bands * self.band_rows
        threshold = self.min_percent / 100
        return n * threshold - MARGIN_STD_ERRORS * math.sqrt(
            n * threshold * (1 - threshold)
        )


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
