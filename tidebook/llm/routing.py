"""Shard assignment and query routing for a permutation index.

Vectors are clustered by their nearest pivot (the ``home`` column). The clusters are concatenated
and split into equal-sized shards, so a large cluster spans many shards and small ones share one.
A query ranks the clusters by pivot distance and probes only the shards of the nearest few.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm.batches import lengths_to_offsets


class ShardLayout(NamedTuple):
    """The number of vectors in each cluster and the target number of rows per shard."""

    sizes: np.ndarray
    shard_rows: int

    @classmethod
    def of(cls, df: DataFrame, num_pivots: int, max_shard_rows: int) -> ShardLayout:
        """Build a layout from row counts by ``home``, collecting at most one count per pivot."""
        counts = df.groupBy("home").count().toArrow()
        sizes = np.zeros(num_pivots, np.int64)
        sizes[counts["home"].to_numpy()] = counts["count"].to_numpy()
        total = max(1, int(sizes.sum()))
        return cls(sizes, math.ceil(total / math.ceil(total / max_shard_rows)))

    @property
    def shard_count(self) -> int:
        return max(1, math.ceil(self.sizes.sum() / self.shard_rows))

    def place(self, df: DataFrame) -> DataFrame:
        """Add the ``shard`` column. A row's random ``key`` picks its offset within its cluster."""
        ranges = {
            "home": np.arange(len(self.sizes)),
            "start": lengths_to_offsets(self.sizes)[:-1],
            "size": self.sizes,
        }
        joined = df.join(
            F.broadcast(df.sparkSession.createDataFrame(pa.table(ranges))), "home"
        )
        shard = (F.col("start") + F.pmod("key", "size")) / self.shard_rows
        return joined.withColumn("shard", shard.cast("int")).drop(*ranges)

    def route(
        self, distances: np.ndarray, depth: int, min_rows: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(shard, query indices, depths)`` per probed shard from query-to-pivot distances.

        A shard's depth is the number of clusters closer to the query than any cluster in the shard.
        Each query probes up to ``depth``, and deeper if needed to cover ``min_rows`` vectors.
        """
        probe_order = np.where(self.sizes > 0, distances, np.inf).argsort(axis=1)
        limits = np.maximum(
            depth, (self.sizes[probe_order].cumsum(axis=1) < min_rows).sum(axis=1)
        )
        ranks = probe_order.argsort(axis=1).astype(np.int32)
        ends = self.sizes.cumsum()
        starts = np.arange(self.shard_count) * self.shard_rows
        first_clusters = np.searchsorted(ends, starts, side="right")
        last_clusters = np.searchsorted(ends, starts + self.shard_rows)
        for shard, (first, last) in enumerate(zip(first_clusters, last_clusters)):
            depths = ranks[:, first : last + 1].min(axis=1)
            if len(query_indices := np.flatnonzero(depths <= limits)):
                yield shard, query_indices, depths[query_indices]
