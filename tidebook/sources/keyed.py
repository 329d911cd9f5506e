"""A Parquet table with one row per key that supports upserts without a full rewrite."""

from __future__ import annotations

import itertools
import operator
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
)

from tidebook.functions.times import epoch_seconds
from tidebook.functions.values import double
from tidebook.guards import InputError
from tidebook.operators.ordering import first_per_key
from tidebook.sources import storage
from tidebook.workspace import materialize

# A merge scans at most this many ranges of the first key column, built from _KEY_BINS bins.
MAX_KEY_RANGES = 64
_KEY_BINS = 4_096


class MicroBatch(NamedTuple):
    """Identifies a micro-batch by its stream and batch number."""

    stream: str
    number: int


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: a full snapshot plus updates, resolved to the latest row per key.

    Each write goes to a new folder and is committed by a small version file that references it,
    so an interrupted write leaves the table unchanged. Beyond ``max_updates``, the updates are
    compacted into one folder. The snapshot is rewritten only once they reach ``rewrite_share``
    of its size. Key comparisons are null-safe. Concurrent readers are supported, but only one
    writer at a time.
    """

    spark: SparkSession
    location: str
    keys: Sequence[str]
    max_updates: int = 16
    rewrite_share: float = 0.25

    def exists(self) -> bool:
        return self._version().number > 0

    def read(self) -> DataFrame:
        version = self._version()
        if version.number == 0:
            raise InputError(f"no table has been written at {self.location}")
        if len(version.folders) == 1:
            return self._snapshot(version)
        return self._patched(
            self._snapshot(version), self._newest(self._updates(version))
        )

    def has_applied(self, batch: MicroBatch) -> bool:
        """Return whether a micro-batch is already committed, as it may be after a restart."""
        return batch.number <= self._version().batches.get(batch.stream, -1)

    def upsert(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Replace the stored rows that share a key with ``df``, and insert rows with new keys."""
        self._apply(df.withColumn("_deleted", F.lit(False)), batch)

    def combined_with(
        self, incoming: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Merge each ``incoming`` row with the stored row for its key, ready to upsert.

        Files are sorted by the first key column, and only the ranges that ``incoming`` touches
        are read. Parquet statistics skip the rest, including gaps between old and new keys.
        """
        if not self.exists():
            return incoming
        incoming = materialize(incoming, "incoming")
        candidates = self.read().where(_build_key_range_filter(incoming, self.keys[0]))
        stored = self._join(candidates.select(*incoming.columns), incoming, "left_semi")
        return merge_fn(stored.unionByName(incoming))

    def sharing_first_key(self, incoming: DataFrame) -> DataFrame:
        """Return rows whose first key occurs in ``incoming``, which is evaluated several times."""
        first_key = self.keys[0]
        candidates = self.read().where(_build_key_range_filter(incoming, first_key))
        incoming_keys = incoming.select(F.col(first_key).alias("_wanted")).distinct()
        return candidates.join(
            incoming_keys, F.equal_null(first_key, "_wanted"), "left_semi"
        )

    def sync(self, df: DataFrame, in_place_of: DataFrame | None = None) -> None:
        """Replace ``in_place_of`` (by default all rows) with ``df``, writing only the changes.

        Only the key and a 64-bit hash of each stored row are shuffled. They are partitioned by the
        first key column, so ``df`` needs no shuffle if it comes from a window over that column.
        """
        if not self.exists():
            self.upsert(df)
            return
        target = self.read() if in_place_of is None else in_place_of
        row_hash = _hash_row(target.select(*df.columns).schema)
        stored = target.select(*self.keys, row_hash.alias("_old")).repartition(
            self.keys[0]
        )
        combined = df.withColumn("_new", row_hash).unionByName(
            stored, allowMissingColumns=True
        )
        key_window = Window.partitionBy(*self.keys)
        is_stored = F.isnull("_new")
        is_change = F.when(is_stored, F.count("_new").over(key_window) == 0).otherwise(
            ~F.equal_null("_new", F.max("_old").over(key_window))
        )
        changes = combined.withColumn("_is_change", is_change).where("_is_change")
        self._apply(changes.select(*df.columns, is_stored.alias("_deleted")), None)

    def unused_folders(self) -> list[str]:
        """List data folders the current version doesn't reference. The table never deletes them."""
        referenced = set(self._version().folders)
        folders = storage.glob(self.spark, self.location, "data/*")
        return [
            folder for folder in folders if folder.rpartition("/")[2] not in referenced
        ]

    def _apply(self, changes: DataFrame, batch: MicroBatch | None) -> None:
        current = self._version()
        next_version = current.number + 1
        schema = current.schema or changes.drop("_deleted").schema.jsonValue()
        retained, df = self._arrange(
            current, changes.withColumn("_version", F.lit(next_version))
        )

        folder_name = f"{next_version:010d}-{uuid.uuid4().hex[:8]}"
        df.sortWithinPartitions(self.keys[0]).write.parquet(self._folder(folder_name))
        batches = current.batches | ({batch.stream: batch.number} if batch else {})
        storage.write_json(
            self.spark,
            storage.join(self.location, "versions", f"{next_version:010d}.json"),
            asdict(_Version(next_version, schema, [*retained, folder_name], batches)),
        )

    def _arrange(
        self, current: _Version, changes: DataFrame
    ) -> tuple[list[str], DataFrame]:
        """Return the folders to retain and the rows to write for the next version."""
        if not current.folders:
            return [], changes.drop("_deleted", "_version")
        snapshot, *updates = current.folders
        if len(updates) < self.max_updates:
            return current.folders, changes
        compacted = self._newest(self._updates(current).unionByName(changes))
        sizes = [
            storage.get_size_bytes(self.spark, self._folder(name))
            for name in current.folders
        ]
        if sum(sizes[1:]) < sizes[0] * self.rewrite_share:
            return [snapshot], compacted
        new_snapshot = self._patched(
            self._snapshot(current), materialize(compacted, "changes")
        )
        return [], new_snapshot.repartitionByRange(*self.keys)

    def _version(self) -> _Version:
        latest_path = storage.find_last_match(
            self.spark, self.location, "versions/*.json"
        )
        return (
            _Version(**storage.read_json(self.spark, latest_path))
            if latest_path
            else _Version()
        )

    def _folder(self, name: str) -> str:
        return storage.join(self.location, "data", name)

    def _snapshot(self, version: _Version) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        return self.spark.read.schema(schema).parquet(self._folder(version.folders[0]))

    def _updates(self, version: _Version) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        schema.add("_deleted", "boolean").add("_version", "integer")
        return self.spark.read.schema(schema).parquet(
            *map(self._folder, version.folders[1:])
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        return first_per_key(changes, self.keys, [F.desc("_version")])

    def _patched(self, df: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = self._join(df, changes, "left_anti")
        return unchanged.unionByName(
            changes.where(~F.col("_deleted")).select(*df.columns)
        )

    def _join(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        conditions = [F.equal_null(f"l.{key}", f"r.{key}") for key in self.keys]
        return left.alias("l").join(
            right.alias("r"), reduce(operator.and_, conditions), how
        )


def _hash_row(schema: StructType) -> Column:
    """Hash a row cast to ``schema``. A changed row has a 1 in 2^64 chance of a collision."""

    def hash_inputs(value: Column, dtype: DataType) -> list[Column]:
        # Hashing ignores nulls and array boundaries, so add explicit null flags and array sizes.
        parts = [value]
        if isinstance(dtype, StructType):
            parts = [
                part for f in dtype for part in hash_inputs(value[f.name], f.dataType)
            ]
        elif isinstance(dtype, ArrayType):
            items = F.transform(
                value, lambda item: F.struct(*hash_inputs(item, dtype.elementType))
            )
            parts = [F.array_size(value), items]
        return [value.isNull(), *parts]

    columns = [hash_inputs(F.col(f.name).cast(f.dataType), f.dataType) for f in schema]
    return F.xxhash64(*itertools.chain(*columns))


def _build_key_range_filter(df: DataFrame, key_column: str) -> Column:
    """Build a range filter that covers all values of a column and excludes the widest gaps."""
    key = F.col(key_column)
    dtype = df.schema[key_column].dataType
    if isinstance(dtype, DateType | TimestampNTZType):
        numeric_key = epoch_seconds(key.cast("timestamp_ntz")).cast("double")
    else:
        numeric_key = (
            key.cast("double") if isinstance(dtype, NumericType) else double(0)
        )
    lower, upper = map(double, df.agg(F.min(numeric_key), F.max(numeric_key)).first())
    bins = (
        df.where(key.isNotNull())
        .groupBy(
            F.zeroifnull(F.width_bucket(numeric_key, lower, upper, _KEY_BINS)).alias(
                "bin"
            )
        )
        .agg(
            F.min(key).cast("string").alias("low"),
            F.max(key).cast("string").alias("high"),
        )
    )
    bins = sorted(bins.collect())
    widest_gaps = sorted(
        range(1, len(bins)), key=lambda i: bins[i - 1].bin - bins[i].bin
    )
    boundaries = sorted({0, *widest_gaps[: MAX_KEY_RANGES - 1], len(bins)})
    ranges = (
        key.between(
            F.lit(bins[start].low).cast(dtype), F.lit(bins[stop - 1].high).cast(dtype)
        )
        for start, stop in itertools.pairwise(boundaries)
    )
    return reduce(operator.or_, ranges, key.isNull())
