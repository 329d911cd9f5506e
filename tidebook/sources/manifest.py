"""Distributed listing, reading and writing of a file tree.

Spark's built-in file sources keep their listing on the driver, and skip empty files and names that
start with ``_`` or ``.``. Here the listing is a DataFrame, the *manifest*, with the ``file_path``,
``landed_at`` and ``size`` of every file. It can be filtered and joined like any other, and only the
remaining files are opened.

Tasks access files through ``pyarrow.fs``, which reads credentials from the executors' environment.
"""

from __future__ import annotations

import codecs
import logging
import math
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.paths import hour_of_file, parse_hour_folder
from tidebook.functions.times import epoch_seconds
from tidebook.guards import InputError
from tidebook.sources import storage
from tidebook.workers import ARROW_BATCH_BYTES, prepare_workers
from tidebook.workspace import materialize, spread

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = "file_path string, landed_at timestamp_ntz, size bigint"

# Minimum and maximum input size per task, and the estimated cost in bytes of opening a file.
MIN_TASK_BYTES = 1 << 20
MAX_TASK_BYTES = 128 << 20
BYTES_PER_FILE = 32 << 10

# The first pass finds day folders, the second finds hour folders, and the last lists their files.
_LEVELS_PER_PASS = (3, 1, math.inf)

_ENTRIES = pa.schema(
    {"file_path": "string", "landed_at": "timestamp[us]", "size": "int64"}
)
_PARTS = pa.schema(
    {"file_path": "string", "landed_at": "timestamp[us]", "content": "binary"}
)
_READ_BYTES = 1 << 20
_CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}

# Marker, metadata and temporary files that Spark and Hadoop write alongside data.
_MARKER = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\.spark-staging-.*|\..*\.crc|.*\._COPYING_"
)

# Characters that Spark escapes in file URIs.
_ESCAPED = re.compile(r'[\s\x00-\x1f\x7f-\x9f"#%<>?\[\\\]^`{|}]')


@dataclass(frozen=True)
class FileTree:
    """A folder tree with a logical ``uri`` used in file paths and a physical ``target``."""

    uri: str
    target: str

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> FileTree:
        target = re.sub(r"\As3[an]:", "s3:", storage.resolve_mounts(spark, location))
        return cls(
            _escape_name(storage.qualify_path(spark, location)),
            quote(target, safe=":/@"),
        )

    def entries(self, folder: str) -> Iterator[tuple[str, datetime | None, int | None]]:
        """Yield a manifest row for each entry in a folder. Subfolders have a null size."""
        selector = fs.FileSelector(self._path(folder), allow_not_found=True)
        for entry in self._mounted[0].get_file_info(selector):
            if entry.type != fs.FileType.NotFound and not _MARKER.fullmatch(
                entry.base_name
            ):
                path = storage.join(folder, _escape_name(entry.base_name))
                yield path, entry.mtime, entry.size if entry.is_file else None

    def parts(self, file_path: str, ending: bytes) -> Iterator[bytes]:
        """Split a file after each ``ending`` delimiter. An empty file yields one empty part."""
        try:
            stream = self._open(file_path)
        except FileNotFoundError:
            log.warning("%s has vanished since it was listed", file_path)
            return
        with stream:
            buffer, was_split = (
                bytearray(stream.read(3).removeprefix(codecs.BOM_UTF8)),
                False,
            )
            while chunk := stream.read(_READ_BYTES):
                search_start = max(0, len(buffer) - len(ending))
                buffer += chunk
                if (last_match := buffer.rfind(ending, search_start)) >= 0:
                    yield from (
                        part + ending
                        for part in bytes(buffer[:last_match]).split(ending)
                    )
                    buffer, was_split = buffer[last_match + len(ending) :], True
        if buffer or not was_split:
            yield bytes(buffer)

    def write(self, name: str, content: bytes) -> None:
        """Write to a temporary file, which listings ignore, and rename it into place."""
        filesystem = self._mounted[0]
        path = storage.join(self._mounted[1], name)
        folder = path.rpartition("/")[0]
        temp_path = storage.join(folder, f"{uuid.uuid4().hex}._COPYING_")
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        filesystem.move(temp_path, path)

    def _open(self, file_path: str) -> pa.NativeFile:
        """Open a file, decompressing by extension and falling back to raw bytes if that fails."""
        stream = self._mounted[0].open_input_stream(
            self._path(file_path), compression=None
        )
        if not (codec := _CODECS.get(file_path.rpartition(".")[2])):
            return stream
        with stream:
            compressed = stream.read_buffer()
        try:
            return pa.BufferReader(pa.input_stream(compressed, codec).read())
        except OSError:
            return pa.BufferReader(compressed)

    def _path(self, uri: str) -> str:
        return self._mounted[1].rstrip("/") + unquote(
            uri.removeprefix(self.uri.rstrip("/"))
        )

    @cached_property
    def _mounted(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.target)


def list_files(
    spark: SparkSession, location: str, since: datetime | None = None
) -> DataFrame:
    """Materialize and return a tree's manifest, which is empty if the tree does not exist.

    Folders are repartitioned between passes, so each hour folder is listed by exactly one task.
    Hour folders before ``since`` are pruned. Spark and Hadoop marker files are excluded.
    """
    prepare_workers(spark)
    tree = FileTree.at(spark, location)
    num_tasks = spark.sparkContext.defaultParallelism
    nulls = [F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("bigint")]
    root = (
        spark.range(1, numPartitions=1)
        .select(F.lit(tree.uri), *nulls)
        .toDF(*_ENTRIES.names)
    )
    entries = root
    for depth in _LEVELS_PER_PASS:
        # Unlike round-robin, hash partitioning assigns a folder to the same task on a retry.
        shuffled = (
            entries if entries is root else entries.repartition(num_tasks, "file_path")
        )
        entries = shuffled.mapInArrow(
            partial(_list_folders, tree, since, depth), MANIFEST_SCHEMA
        )
    return materialize(entries, "manifest")


def read_files(manifest: DataFrame, location: str, ending: str) -> DataFrame:
    """Return ``file_path``, ``landed_at`` and ``content`` for each part of the manifest's files.

    A single task reads all parts of a file, in bounded batches. A file deleted since it was
    listed produces no rows, as if the listing had run after the deletion.
    """
    prepare_workers(manifest.sparkSession)
    tree = FileTree.at(manifest.sparkSession, location)
    read_partition = partial(_read_parts, tree, ending.encode())
    schema = "file_path string, landed_at timestamp_ntz, content binary"
    return _repartition_by_size(manifest).mapInArrow(read_partition, schema)


def write_files(rows: DataFrame, name: Column, location: str) -> int:
    """Write each row's ``body`` to the file ``name`` under ``location`` and return the file count.

    Writes are idempotent: a retried task overwrites the same files.
    """
    files = rows.select(name.alias("name"), F.col("body").cast("binary"))
    if (
        invalid_file := files.select("name")
        .where(F.col("name").rlike(r"(\A|/)\.\.(/|\z)"))
        .first()
    ):
        raise InputError(f"the file {invalid_file.name} would not lie below {location}")
    prepare_workers(rows.sparkSession)
    storage.make_folder(rows.sparkSession, location)
    tree = FileTree.at(rows.sparkSession, location)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _batches_to_rows([batch]):
                tree.write(*row)
            yield batch.select(["name"])

    return spread(files).mapInArrow(write_partition, "name string").count()


def _repartition_by_size(manifest: DataFrame) -> DataFrame:
    """Repartition the manifest by cumulative size in hour order, before any content is read.

    A small hour stays in one or two tasks, and a large one is spread over as many as it needs.
    """
    spark = manifest.sparkSession
    path = F.col("file_path")
    hour = F.zeroifnull(epoch_seconds(hour_of_file(path)))
    files = manifest.select(*_ENTRIES.names, hour.alias("hour"))
    sizes = files.groupBy("hour").agg(
        F.sum(F.col("size") + BYTES_PER_FILE).alias("bytes")
    )
    # There is only one row per hour, so this is small enough to collect and broadcast.
    hourly_sizes = sizes.toArrow().sort_by("hour")
    offsets = np.cumsum([0, *hourly_sizes["bytes"].to_pylist()])
    total = int(offsets[-1])
    cores = spark.sparkContext.defaultParallelism
    num_tasks = max(
        1, min(total // MIN_TASK_BYTES, cores), math.ceil(total / MAX_TASK_BYTES)
    )
    hour_offsets = spark.createDataFrame(
        hourly_sizes.append_column("start", [offsets[:-1]])
    )
    file_offset = F.col("start") + F.pmod(F.xxhash64(path), F.col("bytes"))
    task_id = (file_offset / (total // num_tasks + 1)).cast("int")
    shuffled = files.join(F.broadcast(hour_offsets), "hour").repartitionById(
        num_tasks, task_id
    )
    return shuffled.select("file_path", "landed_at")


def _list_folders(
    tree: FileTree,
    since: datetime | None,
    max_depth: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def walk(entries: Iterable[tuple], remaining_depth: float) -> Iterator[tuple]:
        for path, landed_at, size in entries:
            if size is not None or not remaining_depth:
                yield path, landed_at, size
            elif since is None or (parse_hour_folder(path) or since) >= since:
                yield from walk(tree.entries(path), remaining_depth - 1)

    return _rows_to_batches(walk(_batches_to_rows(batches), max_depth), _ENTRIES)


def _read_parts(
    tree: FileTree, ending: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    files = _batches_to_rows(batches)
    parts = (
        (path, mtime, part)
        for path, mtime in files
        for part in tree.parts(path, ending)
    )
    return _rows_to_batches(parts, _PARTS)


def _escape_name(name: str) -> str:
    return _ESCAPED.sub(lambda match: quote(match[0]), name)


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def _rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) for value in row if isinstance(value, str | bytes)
        )
        if buffer_size >= ARROW_BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
