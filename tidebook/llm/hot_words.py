"""Aggregate cross-shard neighbour counts for hot (high-frequency) words.

While a shard reassigns its words, the classes of neighbours in other shards stay fixed, so
per-class counts can replace the full neighbour lists. Each shard computes a partial aggregate, and
the totals are sent to the shard that owns the hot word. These totals are the word's *profile*: two
counts per class, regardless of vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm.bigrams import NeighbourCounts

PROFILE_SCHEMA = "word long, side long, kind long, count long"
PROFILE_BYTES_PER_CLASS = 64


def partial_profiles(
    hot_sides: Sequence[NeighbourCounts], classes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one shard's partial profile counts, given the ``classes`` assigned to its words."""
    num_classes = int(classes.max()) + 1
    for side, (rows, words, counts) in enumerate(hot_sides):
        if len(rows):
            group_keys = pa.array(
                words * num_classes + classes[rows]
            ).dictionary_encode()
            word_ids, class_ids = np.divmod(
                group_keys.dictionary.to_numpy(), num_classes
            )
            sums = np.bincount(group_keys.indices.to_numpy(), counts)
            yield profile_rows(word_ids, np.full_like(word_ids, side), class_ids, sums)


def profile_rows(*columns: np.ndarray) -> pa.RecordBatch:
    names = ["word", "side", "kind", "count"]
    return pa.record_batch([column.astype(np.int64) for column in columns], names)


def sum_profiles(partials: DataFrame) -> DataFrame:
    return partials.groupBy("word", "side", "kind").agg(F.sum("count").alias("count"))


def merge_profiles(profiles: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    """Add count deltas to the profiles, sorting by word and dropping zero counts.

    Both arrays hold the four columns of ``PROFILE_SCHEMA``.
    """
    entries = np.concatenate([profiles, deltas], axis=1)
    entries = entries[:, np.lexsort(entries[2::-1])]
    group_starts = np.flatnonzero(np.diff(entries[:3], prepend=-1).any(axis=0))
    merged = np.vstack(
        [entries[:3, group_starts], np.add.reduceat(entries[3], group_starts)]
    )
    return merged[:, merged[3] != 0]


def with_proxy_neighbours(
    sides: list[NeighbourCounts],
    classes: np.ndarray,
    profile: np.ndarray,
    num_shards: int,
) -> tuple[list[NeighbourCounts], np.ndarray]:
    """Extend a shard's neighbour counts and classes with one proxy neighbour per profile entry.

    ``profile`` holds the four columns of ``PROFILE_SCHEMA``, sorted by word.
    """
    if not profile.size:
        return sides, classes
    word_ids, side_ids, class_ids, counts = profile
    proxies = NeighbourCounts(
        word_ids // num_shards, len(classes) + np.arange(len(word_ids)), counts
    )
    sides = [
        local_counts.including(proxies.where(side_ids == side))
        for side, local_counts in enumerate(sides)
    ]
    return sides, np.concatenate([classes, class_ids.astype(classes.dtype)])
