"""Exact word bigram counts, stored as a sharded table.

The word with id ``n`` is row ``n // num_shards`` of shard ``n % num_shards``. For each of its
words, a shard stores the counts of the words that follow and precede it.

A *hot* word may be adjacent to most of the vocabulary, so its counts are split to avoid skew. Its
shard keeps only the neighbours assigned to that same shard. Every other shard stores the counts
for its own words in its ``HOT_SIDES``: the hot words that they follow, and those that they precede.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm.batches import lengths_to_offsets, pack_numbers, unpack_numbers

SEQUENCE_SCHEMA = "numbers binary, hot array<long>"
SIDES = ("following", "preceding")
HOT_SIDES = ("after_hot", "before_hot")
BIGRAM_SCHEMA = "shard long, " + ", ".join(
    f"{side} binary, {side}_counts binary" for side in SIDES + HOT_SIDES
)
MERGE_ENTRIES = 1 << 20
# Maximum number of chunks that counts are split into per shuffle, so that chunks stay large.
FAN_OUT = 256

_NEIGHBOUR_BITS = 32
_NEIGHBOUR_MASK = (1 << _NEIGHBOUR_BITS) - 1

# Sorted keys (word id in the high bits, neighbour id in the low bits) and their counts.
_Counts = tuple[np.ndarray, np.ndarray]


class NeighbourCounts(NamedTuple):
    """Counts of the neighbouring ``words`` on one side of a shard's ``rows``, sorted by row."""

    rows: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    def between(self, start: int, end: int) -> NeighbourCounts:
        entry_slice = slice(*np.searchsorted(self.rows, [start, end]))
        return NeighbourCounts(
            self.rows[entry_slice] - start,
            self.words[entry_slice],
            self.counts[entry_slice],
        )

    def where(self, mask: np.ndarray) -> NeighbourCounts:
        indices = np.flatnonzero(mask)
        return NeighbourCounts(*(column[indices] for column in self))

    def including(self, other: NeighbourCounts) -> NeighbourCounts:
        indices = np.searchsorted(self.rows, other.rows)
        return NeighbourCounts(
            *(np.insert(column, indices, values) for column, values in zip(self, other))
        )


def count_bigrams(
    sequences: DataFrame, num_shards: int, fan_out: int = FAN_OUT
) -> DataFrame:
    """Count bigrams into one ``BIGRAM_SCHEMA`` row per shard. A side without counts is null.

    Each row of ``sequences`` has packed word ids in ``numbers``, treated as a cyclic sequence, and
    lists its hot words in ``hot``. The numbers of sequences and shards both grow with the corpus,
    so one chunk per (sequence, shard) pair would scale quadratically. Instead, counts start in an
    arbitrary shard and each shuffle resolves one base-``fan_out`` digit of their target shard id.
    """

    def count_and_route(
        batches: Iterator[pa.RecordBatch], width: int
    ) -> Iterator[pa.RecordBatch]:
        for packed, hot_ids in _rows(batches):
            sides = _count_cyclic_bigrams(
                unpack_numbers(packed), np.sort(hot_ids.values.to_numpy()), num_shards
            )
            initial_shard = zlib.crc32(packed.as_buffer()) % width
            yield from _route_counts(initial_shard, sides, width, num_shards, fan_out)

    def merge_and_route(
        batches: Iterator[pa.RecordBatch], width: int
    ) -> Iterator[pa.RecordBatch]:
        for shard, sides in _merge_shard_counts(batches):
            yield from _route_counts(shard, sides, width, num_shards, fan_out)

    def finalize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, sides in _merge_shard_counts(batches):
            for keys, _ in sides:
                keys[:] = _bigram_keys(
                    (keys >> _NEIGHBOUR_BITS) // num_shards, keys & _NEIGHBOUR_MASK
                )
            yield _shard_row(shard, sides)

    widths = [1]
    while widths[0] * fan_out < num_shards:
        widths.insert(0, widths[0] * fan_out)
    df = sequences.select("numbers", "hot")
    df = df.mapInArrow(partial(count_and_route, width=widths[0]), BIGRAM_SCHEMA)
    for step in [
        *(partial(merge_and_route, width=width) for width in widths[1:]),
        finalize_shards,
    ]:
        partitioned_df = df.repartitionById(num_shards, F.col("shard").cast("int"))
        df = partitioned_df.sortWithinPartitions("shard").mapInArrow(
            step, BIGRAM_SCHEMA
        )
    return df


def has_split_words(bigrams: DataFrame) -> bool:
    return not bigrams.where(F.coalesce(*HOT_SIDES).isNotNull()).isEmpty()


def select_sides(bigrams: DataFrame, sides: Iterable[str]) -> DataFrame:
    return bigrams.select(
        "shard", *(side + suffix for side in sides for suffix in ("", "_counts"))
    )


def unpack_shards(
    batches: Iterable[pa.RecordBatch], sides: Iterable[str]
) -> Iterator[tuple[int, list[NeighbourCounts], dict[str, pa.Scalar]]]:
    """Yield each shard's id, its unpacked counts for the given ``sides``, and its full row."""
    for batch in batches:
        for values in zip(*batch.columns):
            row = dict(zip(batch.column_names, values))
            neighbour_counts = [
                _unpack_neighbours(row[side], row[f"{side}_counts"]) for side in sides
            ]
            yield row["shard"].as_py(), neighbour_counts, row


def tally(
    rows: np.ndarray, columns: np.ndarray, counts: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    flat_indices = rows.astype(np.int64, copy=False) * shape[1] + columns
    return (
        np.bincount(flat_indices, counts, shape[0] * shape[1])
        .astype(float, copy=False)
        .reshape(shape)
    )


def _count_cyclic_bigrams(
    word_ids: np.ndarray, hot_ids: np.ndarray, num_shards: int
) -> list[_Counts]:
    """Return the counts for ``SIDES`` and ``HOT_SIDES``, keyed by global word ids."""
    side_counts, hot_side_counts = [], []
    for shift in (-1, 1):
        keys, counts = np.unique(
            _bigram_keys(word_ids, np.roll(word_ids, shift)), return_counts=True
        )
        indices = np.flatnonzero(np.isin(keys >> _NEIGHBOUR_BITS, hot_ids))
        words = keys[indices] >> _NEIGHBOUR_BITS
        neighbours = keys[indices] & _NEIGHBOUR_MASK
        cross_shard = words % num_shards != neighbours % num_shards
        hot_side_counts.append(
            _sum_by_key(
                [
                    (
                        _bigram_keys(neighbours, words)[cross_shard],
                        counts[indices[cross_shard]],
                    )
                ]
            )
        )
        keys = np.delete(keys, indices[cross_shard])
        counts = np.delete(counts, indices[cross_shard])
        # A zero count preserves the row of a hot word whose neighbours are all in other shards.
        indices = np.searchsorted(keys, _bigram_keys(hot_ids, hot_ids))
        side_counts.append(
            (
                np.insert(keys, indices, _bigram_keys(hot_ids, hot_ids)),
                np.insert(counts, indices, 0),
            )
        )
    return side_counts + hot_side_counts


def _route_counts(
    shard: int, sides: list[_Counts], width: int, num_shards: int, fan_out: int
) -> Iterator[pa.RecordBatch]:
    """Route counts from ``shard`` one hop towards their target shards.

    The digit of ``shard`` with place value ``width`` is replaced by that digit of the target shard.
    """
    digit_by_shard = (np.arange(num_shards) // width % fan_out).astype(
        np.min_scalar_type(fan_out - 1)
    )
    buckets_by_side = []
    for keys, _ in sides:
        digits = digit_by_shard.take(
            (keys >> _NEIGHBOUR_BITS).astype(np.uint32) % num_shards
        )
        order = np.argsort(digits, kind="stable")
        buckets_by_side.append(
            np.split(
                order, lengths_to_offsets(np.bincount(digits, minlength=fan_out))[1:-1]
            )
        )
    for digit, buckets in enumerate(zip(*buckets_by_side)):
        if any(map(len, buckets)):
            partials = [
                (keys[indices], counts[indices])
                for (keys, counts), indices in zip(sides, buckets)
            ]
            yield _shard_row(
                shard + (digit - shard // width % fan_out) * width, partials
            )


def _merge_shard_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, list[_Counts]]]:
    """Merge the partial counts of each shard. Rows of the same shard must be contiguous."""
    for shard, shard_rows in itertools.groupby(
        _rows(batches), lambda row: row[0].as_py()
    ):
        sides = [[] for _ in SIDES + HOT_SIDES]
        for _, *packed in shard_rows:
            for partials, key_deltas, counts in zip(sides, packed[::2], packed[1::2]):
                partials.append(_unpack_counts(key_deltas, counts))
                merged_size, *pending_sizes = (len(keys) for keys, _ in partials)
                if sum(pending_sizes) > max(merged_size, MERGE_ENTRIES):
                    partials[:] = [_sum_by_key(partials)]
        yield shard, [_sum_by_key(partials) for partials in sides]


def _bigram_keys(words: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    return words << _NEIGHBOUR_BITS | neighbours


def _sum_by_key(partials: list[_Counts]) -> _Counts:
    keys, counts = map(np.concatenate, zip(*partials))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(counts[order], starts)


def _shard_row(shard: int, sides: list[_Counts]) -> pa.RecordBatch:
    row = {"shard": [shard]}
    for side, (keys, counts) in zip(SIDES + HOT_SIDES, sides):
        for name, values in (
            (side, np.diff(keys, prepend=0)),
            (f"{side}_counts", counts),
        ):
            row[name] = pa.array(
                [pack_numbers(values) if len(keys) else None], pa.binary()
            )
    return pa.record_batch(row)


def _unpack_counts(
    key_deltas: pa.BinaryScalar, packed_counts: pa.BinaryScalar
) -> _Counts:
    if not key_deltas.is_valid:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    keys = unpack_numbers(key_deltas)
    return keys.cumsum(out=keys), unpack_numbers(packed_counts)


def _unpack_neighbours(
    key_deltas: pa.BinaryScalar, packed_counts: pa.BinaryScalar
) -> NeighbourCounts:
    keys, counts = _unpack_counts(key_deltas, packed_counts)
    rows = keys >> _NEIGHBOUR_BITS
    keys &= _NEIGHBOUR_MASK
    return NeighbourCounts(rows, keys, counts)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, ...]]:
    for batch in batches:
        yield from zip(*batch.columns)
