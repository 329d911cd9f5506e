"""Utilities for materializing intermediate results and increasing parallelism.

Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tidebook.sources import storage
from tidebook.sources.tables import write_parquet

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

_scope = ContextVar("scratch_scope", default=f"tidebook-{uuid.uuid4().hex}")
_setup_lock = threading.Lock()


def ensure_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting it as the checkpoint directory if needed.

    Only a local session may omit ``spark.checkpoint.dir``; it falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tidebook-"))
        return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the current scratch directory."""
    return storage.join(
        ensure_shared_root(spark), _scope.get(), f"{prefix}-{uuid.uuid4().hex[:12]}"
    )


def release_scratch(spark: SparkSession) -> None:
    """Delete the current scratch directory. DataFrames backed by it become unreadable."""
    filesystem, scratch_dir = storage.resolve(
        spark, storage.join(ensure_shared_root(spark), _scope.get())
    )
    filesystem.delete(scratch_dir, True)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a thread-local scratch directory within a ``with`` block and delete it on success."""
    token = _scope.set(storage.join(_scope.get(), f"block-{uuid.uuid4().hex[:12]}"))
    try:
        yield
        release_scratch(spark)
    finally:
        _scope.reset(token)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to the scratch directory as Parquet and return a DataFrame that reads it back.

    This truncates the lineage. Unlike caching, it preserves column pruning for downstream reads and
    gives the planner the table's actual size.
    """
    return write_parquet(df, new_scratch_path(df.sparkSession, prefix))


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions than that.

    File scans are split by compressed size, which greatly underestimates the cost of JSON payloads.
    Streaming DataFrames and those with enough partitions are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
