"""Processed Parquet tables partitioned by snapshot hour, and their high-water mark checkpoints."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.paths import HOUR_FOLDER_GLOB, hour_partition, parse_hour_folder
from tidebook.guards import InputError
from tidebook.schemas import HOUR_PARTITION_COLUMNS, Dataset
from tidebook.sources import storage

log = logging.getLogger(__name__)

MIN_HOUR_PARTITIONS = 256


def list_hour_partitions(spark: SparkSession, root: str) -> dict[datetime, str]:
    """Return the valid partition paths under ``root`` by hour, without listing their files."""
    paths = storage.glob(spark, root, HOUR_FOLDER_GLOB)
    return {hour: path for path in paths if (hour := parse_hour_folder(path))}


def rebalance_by_hour(df: DataFrame, time_column: str) -> DataFrame:
    """Rebalance rows by hour before a write to reduce the number of files per partition.

    Adaptive query execution coalesces small hours and splits skewed ones. A high initial partition
    count keeps hours in separate shuffle partitions, which avoids most of the writer's sorting.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint(
        "rebalance", max(shuffle_partitions, MIN_HOUR_PARTITIONS), time_column
    )


@dataclass(frozen=True)
class HourCheckpoint:
    """A JSON checkpoint ``{"year", "month", "day", "hour"}`` that records the last loaded hour."""

    spark: SparkSession
    location: str

    def read(self) -> datetime | None:
        """Return the saved hour, or ``None`` if the file is missing or unreadable."""
        if not storage.exists(self.spark, self.location):
            return None
        try:
            checkpoint = storage.read_json(self.spark, self.location)
            return datetime(*(int(checkpoint[name]) for name in HOUR_PARTITION_COLUMNS))
        except (Py4JJavaError, ValueError, KeyError, TypeError, OverflowError) as error:
            log.warning(
                "Ignoring the unreadable checkpoint %s: %s", self.location, error
            )
            return None

    def save(self, hour: datetime) -> None:
        checkpoint = {name: getattr(hour, name) for name in HOUR_PARTITION_COLUMNS}
        storage.write_json(self.spark, self.location, checkpoint, replace=True)


@dataclass(frozen=True)
class HourlyTable:
    """A dataset stored as Parquet in ``year=YYYY/month=MM/day=DD/hour=HH`` partitions."""

    spark: SparkSession
    location: str
    dataset: Dataset

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read all rows, or those at or after ``since``. A missing table is read as empty."""
        if since is None:
            return self._reader().parquet(
                *storage.get_paths_if_present(self.spark, self.location)
            )
        return self.read_hours(lambda hour: hour >= since)

    def read_hours(self, predicate: Callable[[datetime], bool]) -> DataFrame:
        """Read the partitions matching ``predicate``, pruning the rest before file listing."""
        partitions = list_hour_partitions(self.spark, self.location)
        reader = self._reader()
        paths = [path for hour, path in partitions.items() if predicate(hour)]
        return (reader.option("basePath", self.location) if paths else reader).parquet(
            *paths
        )

    def latest_hour(self) -> datetime | None:
        return max(list_hour_partitions(self.spark, self.location), default=None)

    def replace_hours(self, df: DataFrame) -> int:
        """Overwrite only the partitions present in ``df`` and return the number of rows written."""
        return self._write(df, "overwrite")

    def append(self, df: DataFrame) -> int:
        """Append ``df`` to the table and return the number of rows written."""
        return self._write(df, "append")

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema, filling missing columns with nulls."""
        input_columns = set(df.columns)
        columns = [
            name if name in input_columns else F.lit(None).cast(sql_type).alias(name)
            for name, sql_type in self.dataset.columns.items()
        ]
        return df.select(*columns).withColumns(
            hour_partition(F.col(self.dataset.time_column))
        )

    def _reader(self) -> DataFrameReader:
        columns = {
            **self.dataset.columns,
            **dict.fromkeys(HOUR_PARTITION_COLUMNS, "int"),
        }
        schema = ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
        return self.spark.read.schema(schema)

    def _write(self, df: DataFrame, mode: str) -> int:
        if storage.exists(self.spark, storage.join(self.location, "_spark_metadata")):
            raise InputError(
                f"{self.location} has a file sink's log, which would hide new rows"
            )
        observation = Observation()
        (
            self.conform(df)
            .observe(observation, F.count("*").alias("rows"))
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*HOUR_PARTITION_COLUMNS)
            .parquet(self.location)
        )
        return observation.get["rows"]
