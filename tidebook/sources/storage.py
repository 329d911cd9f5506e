"""Helpers for listings and small control files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def join(root: str, *parts: str) -> str:
    """Append path segments to a folder name or URI."""
    return "/".join([root.rstrip("/"), *parts])


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = _get_hadoop_class(spark, "Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, which refers to the same location in any session."""
    filesystem, path = resolve(spark, location)
    return filesystem.makeQualified(path).toString()


def resolve_mounts(spark: SparkSession, location: str) -> str:
    """Like :func:`qualify_path`, but resolve mount points to their underlying storage."""
    filesystem, path = resolve(spark, location)
    resolver = (
        filesystem.resolvePath if filesystem.exists(path) else filesystem.makeQualified
    )
    return resolver(path).toString()


def make_folder(spark: SparkSession, location: str) -> None:
    filesystem, path = resolve(spark, location)
    filesystem.mkdirs(path)


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = resolve(spark, location)
    return filesystem.exists(path)


def get_paths_if_present(spark: SparkSession, location: str) -> list[str]:
    """Return ``[location]`` if it exists, else ``[]``, so a missing location reads as empty."""
    return [location] if exists(spark, location) else []


def glob(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``root`` that match a glob pattern."""
    filesystem, path = resolve(spark, join(root, pattern))
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or []
    )


def find_last_match(spark: SparkSession, root: str, pattern: str) -> str | None:
    """Return the last :func:`glob` match without fetching the others from the JVM."""
    filesystem, path = resolve(spark, join(root, pattern))
    matches = filesystem.globStatus(path)
    return matches[-1].getPath().toString() if matches else None


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of a file or folder tree."""
    filesystem, path = resolve(spark, location)
    return filesystem.getContentSummary(path).getLength()


def read_json(spark: SparkSession, location: str) -> Any:
    filesystem, path = resolve(spark, location)
    stream = filesystem.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(
    spark: SparkSession, location: str, value: Any, replace: bool = False
) -> None:
    write_text(spark, location, json.dumps(value) + "\n", replace)


def write_text(
    spark: SparkSession, location: str, text: str, replace: bool = False
) -> None:
    """Write a small file atomically by renaming a temporary file into place.

    Fails if the file already exists, unless ``replace`` is set.
    """
    filesystem, path = resolve(spark, location)
    temp_path = _get_hadoop_class(spark, "Path")(
        path.getParent(), f".{uuid.uuid4().hex}.draft"
    )
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()

    rename_enum = _get_hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
    _get_hadoop_class(spark, "FileUtil").rename(filesystem, temp_path, path, options)


def _get_hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")
