"""The raw zone: JSON documents partitioned by capture hour.

A zone is either a file tree or a Parquet archive of such a tree, with one row per file. Both
produce the same *documents*, with these columns:

``file_path``, ``landed_at``, ``body``
    Where and when the document was stored, and its text.
``capture_hour``
    The hour parsed from the partition path; null if the path is malformed.
``bundled``
    True for a line of a *bundle*, a file in which many documents were landed as JSON Lines. Each
    such line ends with a sentinel field that no other writer produces. Any other file is a single
    document, regardless of its name.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions import paths
from tidebook.functions.bodies import remove_line_breaks, wrap_with_metadata
from tidebook.functions.times import start_of_hour, timestamp
from tidebook.guards import InputError
from tidebook.schemas import HOUR_PARTITION_COLUMNS, Dataset
from tidebook.sources import storage
from tidebook.sources.hourly import rebalance_by_hour, list_hour_partitions
from tidebook.sources.manifest import (
    MANIFEST_SCHEMA,
    list_files,
    read_files,
    write_files,
)
from tidebook.sources.tables import (
    read_parquet,
    stream_parquet,
    create_stream_reader,
    table_path,
)

_SEAL_NAME = "tidebook_bundle"
_SEAL_VALUE = "end of tidebook line"
_LINE_END = f',"{_SEAL_NAME}":"{_SEAL_VALUE}"}}\n'


@dataclass(frozen=True)
class RawZone(ABC):
    """The raw documents of one dataset."""

    spark: SparkSession
    location: str
    dataset: Dataset

    @abstractmethod
    def files(self, since: datetime | None = None) -> DataFrame:
        """Return each file's ``file_path``, ``landed_at``, ``size`` in bytes and ``capture_hour``.

        Hours before ``since`` are excluded. The zone is listed once, so files that land later
        do not appear in any DataFrame derived from the result.
        """

    @abstractmethod
    def arrivals(
        self, manifest_path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream :meth:`files`. A zone may track discovered files at ``manifest_path``."""

    @abstractmethod
    def read(self, files: DataFrame) -> DataFrame:
        """Read the documents for rows of :meth:`files` or :meth:`arrivals`, all columns intact."""

    @abstractmethod
    def by_hour(self, documents: DataFrame) -> DataFrame:
        """Cluster the output of :meth:`read` so each hour is in few tasks and each file in one."""

    def documents(self, since: datetime | None = None) -> DataFrame:
        """List the zone once and read its documents, excluding hours before ``since``."""
        return self.read(self.files(since))


class RawArchive(RawZone):
    """A raw tree archived as a Parquet table of ``file_path``, ``landed_at`` and ``body``."""

    def files(self, since: datetime | None = None) -> DataFrame:
        files = self._as_files(read_parquet(self.spark, self.location))
        if since is None:
            return files
        # Hour folders sort chronologically, so Parquet statistics can prune this range of paths.
        prefix = self.dataset.raw_prefix
        first_folder = storage.join(prefix, paths.format_hour_folder(since))
        is_earlier = F.col("file_path").between(
            storage.join(prefix, "year="), first_folder
        )
        hour = F.col("capture_hour")
        return files.where(~is_earlier & (hour.isNull() | (hour >= timestamp(since))))

    def arrivals(
        self, manifest_path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        return self._as_files(
            stream_parquet(self.spark, self.location, files_per_batch)
        )

    def read(self, files: DataFrame) -> DataFrame:
        bundled = F.lit(False).alias("bundled")
        return files.select("file_path", "landed_at", "body", bundled, "capture_hour")

    def by_hour(self, documents: DataFrame) -> DataFrame:
        # Shuffling documents is cheaper than shuffling their records, and parallelizes parsing.
        return rebalance_by_hour(documents, "capture_hour")

    def path_in_tree(self) -> Column:
        """Return the path of each of the :meth:`files` relative to the dataset's root."""
        return F.regexp_replace("file_path", rf"\A\Q{self.dataset.raw_prefix}/\E", "")

    def unpack(self, location: str) -> int:
        """Extract all files, valid or not, to a new tree, keeping their names. Return the count."""
        if storage.exists(self.spark, location):
            raise InputError(f"{location} already exists")
        return write_files(self.files(), self.path_in_tree(), location)

    @staticmethod
    def _as_files(archive: DataFrame) -> DataFrame:
        """Select the file metadata plus ``body``, which column pruning skips if it is unused."""
        size = F.octet_length("body").cast("bigint").alias("size")
        return archive.select(
            "file_path", "landed_at", size, _parse_capture_hour(), "body"
        )


class RawTree(RawZone):
    """A folder tree of JSON files. Empty files are included; only marker files are skipped."""

    def files(self, since: datetime | None = None) -> DataFrame:
        return list_files(self.spark, self.location, since).select(
            "*", _parse_capture_hour()
        )

    def arrivals(
        self, manifest_path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Append newly discovered files to the stored manifest, and read it as a stream.

        The file source log, which Spark keeps on the driver, then tracks only manifest part files.
        """
        storage.make_folder(self.spark, manifest_path)
        seen_files = self.spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path)
        new_files = list_files(self.spark, self.location).join(
            seen_files, "file_path", "left_anti"
        )
        if not new_files.isEmpty():
            writer = (
                new_files.hint("rebalance")
                .sortWithinPartitions("file_path")
                .write.mode("append")
            )
            writer.option("maxRecordsPerFile", files_per_batch or 0).parquet(
                manifest_path
            )
        reader = create_stream_reader(self.spark, 1 if files_per_batch else None)
        return (
            reader.schema(MANIFEST_SCHEMA)
            .parquet(manifest_path)
            .select("*", _parse_capture_hour())
        )

    def read(self, files: DataFrame) -> DataFrame:
        body = F.col("content").cast("string")
        bundled = body.endswith(_LINE_END).alias("bundled")
        parts = read_files(files, self.location, _LINE_END)
        return parts.select(
            "file_path", "landed_at", body.alias("body"), bundled, _parse_capture_hour()
        )

    def by_hour(self, documents: DataFrame) -> DataFrame:
        # The files were partitioned by hour before they were read, so no shuffle is needed.
        return documents

    def append(self, documents: DataFrame, labels: Sequence[str] = ()) -> None:
        """Append valid JSON bodies, as bundles, to their ``capture_hour`` partitions.

        The columns named in ``labels`` are stored as metadata with each body.
        """
        line = wrap_with_metadata(
            F.col("body"), [*labels, F.lit(_SEAL_VALUE).alias(_SEAL_NAME)]
        )
        (
            rebalance_by_hour(
                documents.select("capture_hour", "body", *labels), "capture_hour"
            )
            .withColumns(paths.hour_partition(F.col("capture_hour")))
            .select(remove_line_breaks(line), *HOUR_PARTITION_COLUMNS)
            .write.mode("append")
            .partitionBy(*HOUR_PARTITION_COLUMNS)
            .text(self.location)
        )

    def land(
        self, responses: DataFrame, keys: Sequence[str], since: datetime | None = None
    ) -> None:
        """Idempotently append valid feed responses (``captured_at``, ``body`` and ``keys``).

        Each response becomes one line with its keys and capture timestamp. Responses whose keys
        already exist in that hour are skipped, so a retry completes the write, even after a
        partial commit. If no response is older than ``since``, pass it to avoid scanning the
        earlier partitions.
        """
        responses = responses.withColumn(
            "capture_hour", start_of_hour(F.col("captured_at"))
        )
        if storage.exists(self.spark, self.location):
            existing_keys = self.landed(responses.select(*keys).schema.toDDL(), since)
            responses = responses.join(
                existing_keys, [*keys, "capture_hour"], "left_anti"
            )
        documents = responses.withColumn(
            "stamp", paths.format_capture_timestamp(F.col("captured_at"))
        )
        self.append(documents, [*keys, "stamp"])

    def landed(self, schema: str, since: datetime | None = None) -> DataFrame:
        """Read the fields in ``schema``, plus ``capture_hour``, for each landed response."""
        partitions = list_hour_partitions(self.spark, self.location)
        folders = [
            folder
            for hour, folder in partitions.items()
            if since is None or hour >= since
        ]
        lines = self.spark.read.load(folders, "json", f"{schema}, {_SEAL_NAME} string")
        lines_with_hour = lines.select("*", _parse_capture_hour("_metadata.file_path"))
        return lines_with_hour.where(F.col(_SEAL_NAME) == _SEAL_VALUE).drop(_SEAL_NAME)


def open_raw_zone(spark: SparkSession, location: str, dataset: Dataset) -> RawZone:
    """Open the location as an archive if it ends in ``.parquet``, otherwise as a file tree."""
    zone_class = RawArchive if location.rstrip("/").endswith(".parquet") else RawTree
    return zone_class(spark, location, dataset)


def open_raw_archive(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> RawArchive:
    """Open a dataset's raw archive in ``data_dir``."""
    return RawArchive(spark, table_path(data_dir, dataset.archive), dataset)


def _parse_capture_hour(path_column: str = "file_path") -> Column:
    return paths.hour_of_file(F.col(path_column)).alias("capture_hour")
