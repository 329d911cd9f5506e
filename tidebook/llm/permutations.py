"""Permutation-based vector indexing: pivot permutations and their inverted index.

Similar vectors rank the pivots in a similar order. Maximum inner product search is reduced to
nearest neighbour search as in Bachrach et al. (2014): stored vectors get an extra component that
equalises their norms, and queries are zero-padded. The inverted index follows Amato and Savino
(2008).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tidebook.llm.batches import concat_ranges

_MATMUL_BATCH_ROWS = 1_024


class Pivots(NamedTuple):
    """Unit pivot ``points``, the maximum stored norm (``reach``) and the ``prefix`` length."""

    points: np.ndarray
    reach: float
    prefix: int

    @classmethod
    def choose(
        cls, sample: np.ndarray, reach: float, count: int, prefix: int
    ) -> Pivots:
        """Select pivots by farthest-first traversal, so a dense cluster gets only one.

        Pivots are ordered so that nearby pivots have nearby indices.
        """
        points = _augment_vectors(sample, reach)
        chosen = []
        max_sim = np.full(len(points), -np.inf, np.float32)
        for _ in range(min(count, len(points))):
            chosen.append(max_sim.argmin())
            np.maximum(
                max_sim, np.einsum("ij,j->i", points, points[chosen[-1]]), out=max_sim
            )
        return cls(
            _order_by_nearest_neighbour(points[chosen]), reach, min(prefix, len(chosen))
        )

    @property
    def dimensions(self) -> int:
        return self.points.shape[1] - 1

    def of_stored(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ``prefix`` nearest pivots of each stored vector, nearest first."""
        return self._nearest(_augment_vectors(vectors, self.reach))

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        return self._nearest(_augment_queries(vectors))

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of each stored vector's nearest pivot."""
        return (_augment_vectors(vectors, self.reach) @ self.points.T).argmax(axis=1)

    def distances(self, queries: np.ndarray) -> np.ndarray:
        """Return the query-by-pivot distance matrix. Values are comparable only within a row."""
        return -(_augment_queries(queries) @ self.points.T)

    def _nearest(self, points: np.ndarray) -> np.ndarray:
        def rank_pivots(batch: np.ndarray) -> np.ndarray:
            distances = -(batch @ self.points.T)
            top_k = np.argpartition(distances, self.prefix - 1, axis=1)[
                :, : self.prefix
            ]
            return np.take_along_axis(
                top_k, np.take_along_axis(distances, top_k, 1).argsort(1), 1
            )

        batches = np.array_split(points, 1 + len(points) // _MATMUL_BATCH_ROWS)
        return np.concatenate([rank_pivots(batch) for batch in batches]).astype(
            np.uint16
        )


class Shard(NamedTuple):
    """A partition of the indexed vectors, sorted by id, with one posting list per pivot.

    The posting list of pivot ``p`` is the slice ``starts[p]:starts[p + 1]`` of ``rows`` (the
    vectors whose permutation prefix contains ``p``) and ``positions`` (its rank in each prefix).
    """

    ids: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, pivots: Pivots) -> Shard:
        pivot_ids = pivots.of_stored(vectors).ravel()
        by_pivot = np.argsort(pivot_ids, kind="stable")
        starts = np.searchsorted(pivot_ids[by_pivot], np.arange(len(pivots.points) + 1))
        rows, positions = np.divmod(by_pivot, pivots.prefix)
        return cls(
            ids,
            vectors,
            starts,
            _downcast_integers(rows),
            _downcast_integers(positions),
        )

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each vector's Spearman footrule distance from a query's pivot permutation.

        A pivot missing from a prefix is ranked just after its last entry. Disjoint prefixes are
        therefore ``n * (n + 1)`` apart, and only the query's posting lists can reduce a distance.
        """
        length = len(permutation)
        starts = self.starts[permutation]
        sizes = self.starts[1:][permutation] - starts
        postings = concat_ranges(starts, sizes)
        query_ranks = np.repeat(np.arange(length, dtype=self.positions.dtype), sizes)
        gains = float(length) - np.maximum(self.positions[postings], query_ranks)
        return length * (length + 1) - 2 * np.bincount(
            self.rows[postings], gains, len(self.ids)
        )

    def search(
        self,
        query_id: int | None,
        query: np.ndarray,
        permutation: np.ndarray,
        k: int,
        share: float,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rerank the closest ``share`` of the shard by footrule distance, including ties.

        Returns the top ``k`` ids other than ``query_id``, their inner products, and the fraction of
        the shard with a smaller footrule distance than each.
        """
        distances = self.footrule(permutation)
        cutoff_index = min(max(round(share * len(distances)), k), len(distances) - 1)
        cutoff = np.partition(distances, cutoff_index)[cutoff_index]
        candidates = np.flatnonzero((distances <= cutoff) & (self.ids != query_id))
        # Unlike a matrix product, this gives identical vectors exactly the same score.
        scores = (self.vectors[candidates] * query.astype(np.float64)).sum(axis=1)
        best = np.argsort(-scores, kind="stable")[:k]
        ranks = np.searchsorted(
            np.sort(distances[distances < cutoff]), distances[candidates[best]]
        )
        return self.ids[candidates[best]], scores[best], ranks / len(distances)


def _augment_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors.astype(np.float64) / max_norm
    extra_component = np.sqrt(
        np.maximum(1 - np.square(scaled).sum(axis=1, keepdims=True), 0)
    )
    return np.hstack([scaled, extra_component]).astype(np.float32)


def _augment_queries(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return np.pad(scaled, [(0, 0), (0, 1)]).astype(np.float32)


def _order_by_nearest_neighbour(points: np.ndarray) -> np.ndarray:
    """Order points greedily so that each is followed by its nearest remaining neighbour."""
    points = points.copy()
    for i in range(1, len(points)):
        nearest = i + np.einsum("ij,j->i", points[i:], points[i - 1]).argmax()
        points[[i, nearest]] = points[[nearest, i]]
    return points


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))
