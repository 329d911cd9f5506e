"""Word-to-class assignments for exchange clustering, backed by a broadcast variable or a table.

The vocabulary grows with the corpus. As long as one byte per word fits in a broadcast, every task
receives the full mapping. Larger mappings are stored in a table, and each shard receives only the
classes of its own words and their neighbours. Both implementations produce the same moves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm import frames, hot_words
from tidebook.llm.batches import to_list_array, pack_numbers, unpack_numbers
from tidebook.llm.bigrams import (
    HOT_SIDES,
    SIDES,
    NeighbourCounts,
    has_split_words,
    select_sides,
    tally,
    unpack_shards,
)
from tidebook.workers import settle_worker
from tidebook.workspace import materialize

CLASS_SCHEMA = "shard long, classes array<smallint>"

# Batch shards per task: there are many passes, and task startup costs about as much as one shard.
MAX_SHARDS_PER_TASK = 32

_NO_WORD = -1


class Shard(NamedTuple):
    """Task-local shard data. ``own`` words and their neighbours are indices into ``classes``."""

    number: int
    own: np.ndarray
    sides: list[NeighbourCounts]
    classes: np.ndarray


class _ClassStatistics(NamedTuple):
    """Class bigram counts and hot-word profiles, with one column per entry, sorted by word."""

    pairs: np.ndarray
    profiles: np.ndarray


ShardMapper = Callable[[Iterator[Shard]], Iterator[pa.RecordBatch]]


@dataclass
class BroadcastClasses:
    """Broadcast class map indexed by word id. ``counted`` holds any precomputed statistics."""

    bigrams: DataFrame
    shards: int
    count: int
    classes: np.ndarray
    counted: _ClassStatistics | None = None

    def class_bigrams(self) -> np.ndarray:
        """Return the ``count`` by ``count`` matrix of class bigram counts."""
        return self._census.pairs

    def visit(
        self,
        shard_filter: Column,
        sides: Sequence[str],
        mapper: ShardMapper,
        schema: str,
    ) -> DataFrame:
        """Apply ``mapper`` to the shards that match ``shard_filter``."""
        broadcast_classes = self._shared
        num_shards = self.shards
        profiles = self._census.profiles

        def load_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
            settle_worker()
            for shard_id, neighbours, _ in unpack_shards(batches, sides):
                word_ids = np.arange(shard_id, len(broadcast_classes.value), num_shards)
                profile = profiles[:, profiles[0] % num_shards == shard_id]
                sides_and_classes = hot_words.with_proxy_neighbours(
                    neighbours, broadcast_classes.value, profile, num_shards
                )
                yield Shard(shard_id, word_ids, *sides_and_classes)

        selected_shards = self._in_tasks(shard_filter, sides)
        return selected_shards.mapInArrow(
            lambda batches: mapper(load_shards(batches)), schema
        )

    def trials(
        self, proposals: DataFrame, position: Column
    ) -> Iterator[BroadcastClasses]:
        """Yield class maps applying all proposals, then the first half by ``position``, etc."""
        rows = proposals.withColumn("place", position).toArrow()
        positions = rows["place"].to_numpy()
        for cutoff in _bisection_endpoints(
            min(positions, default=None), max(positions, default=None)
        ):
            updates = rows.filter(positions <= cutoff)
            candidate = self.with_rows(updates)
            candidate.counted = self._recount(
                candidate, position.between(int(positions.min()), int(cutoff))
            )
            yield candidate

    def with_rows(self, rows: pa.Table) -> BroadcastClasses:
        classes = self.classes.copy()
        for shard_id, shard_classes in zip(rows["shard"].to_pylist(), rows["classes"]):
            classes[shard_id :: self.shards][
                : len(shard_classes)
            ] = shard_classes.values.to_numpy()
        return replace(self, classes=classes, counted=None)

    def classify(self, words: DataFrame) -> DataFrame:
        """Add a ``kind`` column with the class of the word id in ``number``."""
        broadcast_classes = self._shared

        @F.arrow_udf("int")
        def lookup_class(word_ids: pa.Array) -> pa.Array:
            return pa.array(broadcast_classes.value[word_ids.to_numpy()], pa.int32())

        return words.withColumn("kind", lookup_class("number"))

    def classify_packed(self, word_ids: Column) -> Column:
        """Map packed ``word_ids`` to packed class ids."""
        broadcast_classes = self._shared

        @F.arrow_udf("binary")
        def lookup_packed_classes(id_lists: pa.Array) -> pa.Array:
            packed_classes = [
                pack_numbers(broadcast_classes.value[unpack_numbers(ids)])
                for ids in id_lists
            ]
            return pa.array(packed_classes, pa.binary())

        return lookup_packed_classes(word_ids)

    def release(self) -> None:
        self._shared.destroy()

    @cached_property
    def _shared(self) -> Broadcast[np.ndarray]:
        return self.bigrams.sparkSession.sparkContext.broadcast(self.classes)

    @cached_property
    def _census(self) -> _ClassStatistics:
        return self.counted or self._count_all()

    def _count_all(self) -> _ClassStatistics:
        broadcast_classes = self._shared
        num_shards = self.shards
        shape = (self.count, self.count)
        sides = (SIDES[0], *HOT_SIDES)

        def compute_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bigram_counts = np.zeros(shape)
            for shard_id, [(rows, words, counts), *hot_sides], _ in unpack_shards(
                batches, sides
            ):
                shard_classes = broadcast_classes.value[shard_id::num_shards].copy()
                bigram_counts += tally(
                    shard_classes[rows], broadcast_classes.value[words], counts, shape
                )
                yield from hot_words.partial_profiles(hot_sides, shard_classes)
            yield _class_bigram_rows(bigram_counts)

        partials = self._in_tasks(F.lit(True), sides).mapInArrow(
            compute_partial_counts, hot_words.PROFILE_SCHEMA
        )
        sums = _collect_sums(partials)
        profiles = sums[:, sums[0] != _NO_WORD]
        words, _, neighbour_classes, counts = profiles[:, profiles[1] == 0]
        hot_bigram_counts = tally(self.classes[words], neighbour_classes, counts, shape)
        return _ClassStatistics(
            hot_bigram_counts + tally(*sums[1:, sums[0] == _NO_WORD], shape), profiles
        )

    def _recount(
        self, candidate: BroadcastClasses, has_moves: Column
    ) -> _ClassStatistics:
        """Compute the statistics of ``candidate`` incrementally from the bigrams of moved words.

        The second word of each bigram is reassigned before the first. The result is exact even if
        both words move, and only shards with moves are read.
        """
        old_broadcast = self._shared
        new_broadcast = candidate._shared
        num_shards = self.shards
        num_classes = self.count
        sides = SIDES + HOT_SIDES

        def compute_partial_deltas(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            delta = np.zeros((num_classes, num_classes))
            for shard_id, neighbours, _ in unpack_shards(batches, sides):
                old, new = (
                    old_broadcast.value[shard_id::num_shards].copy(),
                    new_broadcast.value[shard_id::num_shards].copy(),
                )
                following, preceding, *hot_sides = (
                    side.where((old != new)[side.rows]) for side in neighbours
                )
                prev_classes = old_broadcast.value[preceding.words]
                next_classes = new_broadcast.value[following.words]
                delta += _count_deltas(
                    old,
                    new,
                    preceding.rows,
                    prev_classes,
                    preceding.counts,
                    num_classes,
                ).T
                delta += _count_deltas(
                    old,
                    new,
                    following.rows,
                    next_classes,
                    following.counts,
                    num_classes,
                )
                negated_sides = [
                    side._replace(counts=-side.counts) for side in hot_sides
                ]
                yield from hot_words.partial_profiles(negated_sides, old)
                yield from hot_words.partial_profiles(hot_sides, new)
            yield _class_bigram_rows(delta)

        partials = self._in_tasks(has_moves, sides).mapInArrow(
            compute_partial_deltas, hot_words.PROFILE_SCHEMA
        )
        sums, (bigram_counts, old_profiles) = _collect_sums(partials), self._census
        profiles = hot_words.merge_profiles(old_profiles, sums[:, sums[0] != _NO_WORD])

        def count_hot_deltas(entries: np.ndarray, side: int) -> np.ndarray:
            words, _, neighbour_classes, counts = entries[:, entries[1] == side]
            return _count_deltas(
                self.classes,
                candidate.classes,
                words,
                neighbour_classes,
                counts,
                num_classes,
            )

        delta = tally(*sums[1:, sums[0] == _NO_WORD], bigram_counts.shape)
        return _ClassStatistics(
            bigram_counts
            + delta
            + count_hot_deltas(old_profiles, 1).T
            + count_hot_deltas(profiles, 0),
            profiles,
        )

    def _in_tasks(self, shard_filter: Column, sides: Sequence[str]) -> DataFrame:
        parallelism = self.bigrams.sparkSession.sparkContext.defaultParallelism
        selected_shards = select_sides(self.bigrams.where(shard_filter), sides)
        return selected_shards.coalesce(
            max(parallelism, self.shards // MAX_SHARDS_PER_TASK)
        )


@dataclass(frozen=True)
class StoredClasses:
    """Table-backed class map. See :class:`BroadcastClasses` for the method documentation.

    ``classes`` follows ``CLASS_SCHEMA``. ``requests`` lists the word ids (``numbers``) that each
    requesting shard (``asker``) looks up in a given shard.
    """

    bigrams: DataFrame
    shards: int
    count: int
    has_split_words: bool
    classes: DataFrame
    requests: DataFrame

    def class_bigrams(self) -> np.ndarray:
        shape = (self.count, self.count)

        def compute_partial_counts(shards: Iterator[Shard]) -> Iterator[pa.RecordBatch]:
            for _, word_indices, [(rows, words, counts)], classes in shards:
                yield _class_bigram_rows(
                    tally(classes[word_indices][rows], classes[words], counts, shape)
                )

        partials = self.visit(
            F.lit(True), SIDES[:1], compute_partial_counts, hot_words.PROFILE_SCHEMA
        )
        return tally(*_collect_sums(partials)[1:], shape)

    def visit(
        self,
        shard_filter: Column,
        sides: Sequence[str],
        mapper: ShardMapper,
        schema: str,
    ) -> DataFrame:
        num_shards = self.shards

        def process_shard(rows: pa.Table, responses: pa.Table) -> pa.Table:
            [(shard_id, neighbours, row)] = unpack_shards(rows.to_batches(), sides)
            word_ids, classes = (
                _flatten_lists(responses[name]) for name in ("numbers", "classes")
            )
            order = np.argsort(word_ids)
            word_ids = word_ids[order]
            local_sides = [
                side._replace(words=np.searchsorted(word_ids, side.words))
                for side in neighbours
            ]
            word_indices = np.flatnonzero(word_ids % num_shards == shard_id)
            entries = row["profile"].as_py() if "profile" in row else None
            profile = np.array(entries or [], np.int64).T
            sides_and_classes = hot_words.with_proxy_neighbours(
                local_sides, classes[order], profile, num_shards
            )
            return pa.Table.from_batches(
                mapper(iter([Shard(shard_id, word_indices, *sides_and_classes)]))
            )

        selected_shards = select_sides(self.bigrams.where(shard_filter), sides)
        if self.has_split_words:
            selected_shards = selected_shards.join(self._profiles, "shard", "left")
        responses_by_shard = self._answers.where(shard_filter).groupBy("shard")
        return (
            selected_shards.groupBy("shard")
            .cogroup(responses_by_shard)
            .applyInArrow(process_shard, schema)
        )

    def trials(self, proposals: DataFrame, position: Column) -> Iterator[StoredClasses]:
        proposals = materialize(proposals, "proposals")
        for cutoff in _bisection_endpoints(
            *proposals.agg(F.min(position), F.max(position)).first()
        ):
            updates = proposals.where(position <= cutoff)
            classes = self.classes.join(updates, "shard", "left_anti").unionByName(
                updates
            )
            yield replace(self, classes=materialize(classes, "classes"))

    def classify(self, words: DataFrame) -> DataFrame:
        word_id = F.col("pos").cast("long") * self.shards + F.col("shard")
        exploded = self.classes.select("shard", F.posexplode("classes"))
        assignments = exploded.select(
            word_id.alias("number"), F.col("col").cast("int").alias("kind")
        )
        return words.join(assignments, "number")

    def release(self) -> None:
        """No-op: the tables are deleted when the scratch space is cleaned up."""

    @cached_property
    def _answers(self) -> DataFrame:
        """The ``classes`` for each lookup request, keyed by the requesting ``shard``."""
        num_shards = self.shards

        def resolve_requests(requests: pa.Table, class_row: pa.Table) -> pa.Table:
            word_ids = pa.concat_arrays(requests["numbers"].chunks)
            flat_classes = _flatten_lists(class_row["classes"])[
                word_ids.values.to_numpy() // num_shards
            ]
            classes = pa.ListArray.from_arrays(word_ids.offsets, flat_classes)
            return pa.table(
                {"shard": requests["asker"], "numbers": word_ids, "classes": classes}
            )

        cogrouped = self.requests.groupBy("shard").cogroup(
            self.classes.groupBy("shard")
        )
        responses = cogrouped.applyInArrow(
            resolve_requests, f"{CLASS_SCHEMA}, numbers array<long>"
        )
        return materialize(responses, "answers")

    @cached_property
    def _profiles(self) -> DataFrame:
        """The ``profile`` of each ``shard`` that has a split word."""

        def compute_partial_profiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, hot_sides, row in unpack_shards(batches, HOT_SIDES):
                yield from hot_words.partial_profiles(
                    hot_sides, row["classes"].values.to_numpy()
                )

        hot_bigrams = select_sides(self.bigrams, HOT_SIDES).join(self.classes, "shard")
        sums = hot_words.sum_profiles(
            hot_bigrams.mapInArrow(compute_partial_profiles, hot_words.PROFILE_SCHEMA)
        )
        profiles = sums.groupBy((F.col("word") % self.shards).alias("shard")).agg(
            F.sort_array(F.collect_list(F.array(*sums.columns))).alias("profile")
        )
        return frames.materialize_lookup(profiles, "profiles")


ClassMap = BroadcastClasses | StoredClasses


def build_class_map(
    assignments: DataFrame, bigrams: DataFrame, num_shards: int, num_classes: int
) -> ClassMap:
    """Build a broadcast class map if it fits the size limit, otherwise a table-backed one.

    ``assignments`` maps each word id (``number``) to a class id (``kind``) below ``num_classes``.
    """
    ordered_classes = F.sort_array(F.collect_list(F.struct("number", "kind")))["kind"]
    classes_by_shard = assignments.groupBy(
        (F.col("number") % num_shards).alias("shard")
    ).agg(ordered_classes.cast("array<smallint>").alias("classes"))
    vocab_size = 1 + (assignments.agg(F.max("number")).first()[0] or 0)
    dtype = np.min_scalar_type(num_classes - 1)
    # A hot word has more than one shard's share of tokens, so there are fewer hot words than shards.
    profile_bytes = num_shards * num_classes * hot_words.PROFILE_BYTES_PER_CLASS
    if max(vocab_size * dtype.itemsize, profile_bytes) <= frames.BROADCAST_BYTES:
        empty_map = BroadcastClasses(
            bigrams, num_shards, num_classes, np.zeros(vocab_size, dtype)
        )
        return empty_map.with_rows(classes_by_shard.toArrow())
    requests = materialize(_build_lookup_requests(bigrams, num_shards), "requests")
    class_table = materialize(classes_by_shard, "classes")
    return StoredClasses(
        bigrams,
        num_shards,
        num_classes,
        has_split_words(bigrams),
        class_table,
        requests,
    )


def _class_bigram_rows(bigram_counts: np.ndarray) -> pa.RecordBatch:
    """Encode class bigram counts as ``_NO_WORD`` profile rows, with the first class as the side."""
    cell_indices = np.divmod(np.arange(bigram_counts.size), len(bigram_counts))
    return hot_words.profile_rows(
        np.full(bigram_counts.size, _NO_WORD), *cell_indices, bigram_counts.ravel()
    )


def _count_deltas(
    old_classes: np.ndarray,
    new_classes: np.ndarray,
    words: np.ndarray,
    neighbour_classes: np.ndarray,
    counts: np.ndarray,
    num_classes: int,
) -> np.ndarray:
    """Return the count deltas per (word class, neighbour class) from reassigning ``words``."""
    shape = (num_classes, num_classes)
    return tally(new_classes[words], neighbour_classes, counts, shape) - tally(
        old_classes[words], neighbour_classes, counts, shape
    )


def _collect_sums(partials: DataFrame) -> np.ndarray:
    sums = hot_words.sum_profiles(partials).toArrow().sort_by("word")
    return np.array([column.to_numpy() for column in sums.columns])


def _build_lookup_requests(bigrams: DataFrame, num_shards: int) -> DataFrame:
    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, (following, preceding), _ in unpack_shards(batches, SIDES):
            shard_word_ids = following.rows * num_shards + shard_id
            word_ids = np.unique(
                np.concatenate([shard_word_ids, following.words, preceding.words])
            )
            word_ids = word_ids[np.argsort(word_ids % num_shards, kind="stable")]
            owner_shards, start_offsets = np.unique(
                word_ids % num_shards, return_index=True
            )
            id_lists = to_list_array(word_ids, np.append(start_offsets, len(word_ids)))
            requesters = np.full_like(owner_shards, shard_id)
            yield pa.record_batch(
                {"shard": owner_shards, "asker": requesters, "numbers": id_lists}
            )

    return select_sides(bigrams, SIDES).mapInArrow(
        build_requests, "shard long, asker long, numbers array<long>"
    )


def _bisection_endpoints(first: int | None, last: int | None) -> Iterator[int]:
    """Yield the inclusive end of the range, then of its first half, and so on."""
    size = 0 if first is None else last - first + 1
    while size:
        yield first + size - 1
        size //= 2


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()
