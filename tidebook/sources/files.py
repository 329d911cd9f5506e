"""File I/O for CSV, JSON and Parquet exports, and directories of mixed-schema Parquet files."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidebook.guards import InputError
from tidebook.sources import storage
from tidebook.sources.tables import read_parquet, write_parquet
from tidebook.workspace import run_concurrently

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV_DIALECT = {"header": True, "escape": '"'}

_WRITE_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        **_TIMESTAMP_OPTIONS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": _TIMESTAMP_OPTIONS,
    "parquet": {},
}

_READ_OPTIONS = {
    # An empty field is always read as null. A custom nullValue preserves "" as an empty string.
    "csv": {**_CSV_DIALECT, "multiLine": True, "inferSchema": True, "nullValue": "\0"},
    "json": {},
    "parquet": {},
}


def infer_file_format(path: str) -> str:
    """Infer the file format from the path's extension."""
    extension = path.rstrip("/").rpartition(".")[2]
    if extension not in _READ_OPTIONS:
        raise InputError(
            f"unsupported file format: {path} is not .csv, .json or .parquet"
        )
    return extension


def write_export(df: DataFrame, path: str, file_format: str | None = None) -> None:
    """Write a new export that preserves nulls, precision and strings on a round trip."""
    file_format = file_format or infer_file_format(path)
    df.write.save(path, file_format, **_WRITE_OPTIONS[file_format])


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    file_format: str | None = None,
) -> DataFrame:
    """Read an export, inferring the schema and the format (by extension) unless provided."""
    file_format = file_format or infer_file_format(path)
    return spark.read.load(path, file_format, schema, **_READ_OPTIONS[file_format])


def read_parquet_folder(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read all ``*.parquet`` files, merging their schemas by column name.

    Columns missing from a file are null in its rows. Partition discovery is disabled.
    """
    return read_parquet(
        spark,
        root,
        recursiveFileLookup=True,
        pathGlobFilter="*.parquet",
        mergeSchema=True,
    )


def publish_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write each table as Parquet under a new or empty directory and return the written tables."""
    spark = next(iter(tables.values())).sparkSession
    if storage.glob(spark, output_dir, "*"):
        raise InputError(f"the output folder {output_dir} is not empty")
    writes = [
        partial(write_parquet, tables[name], storage.join(output_dir, name))
        for name in tables
    ]
    return dict(zip(tables, run_concurrently(spark, writes)))
