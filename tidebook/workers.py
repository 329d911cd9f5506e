"""Set up a session's Python workers to run this library's code."""

from __future__ import annotations

import gc
import io
import threading
import uuid
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from tidebook.sources import storage
from tidebook.workspace import ensure_shared_root

ARROW_BATCH_BYTES = 2 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = Path(__file__).resolve().parent
_ARCHIVE = f"{_PACKAGE.name}-code.zip"
_archive_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable in the session's Python workers and limit the Arrow batch size.

    Several copies of each batch are held outside the JVM heap. The limit defaults to
    ``ARROW_BATCH_BYTES`` unless the session already configures one; it does not affect results.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, ARROW_BATCH_BYTES)
    sc = spark.sparkContext
    with _archive_lock:
        if _PACKAGE.is_dir() and not any(
            file_uri.endswith(_ARCHIVE) for file_uri in sc.listFiles
        ):
            sc.addPyFile(_write_archive(spark))


@cache
def settle_worker() -> None:
    """Freeze this worker's existing objects so the garbage collection after each task skips them.

    Scanning the imported modules takes longer than running a short task.
    """
    gc.collect()
    gc.freeze()


def _write_archive(spark: SparkSession) -> str:
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(_PACKAGE.parent).as_posix(),
                module_path.read_bytes(),
            )
    # Executors added later also fetch the archive, so store it where scratch cleanup won't delete it.
    archive_path = storage.join(
        ensure_shared_root(spark), f"code-{uuid.uuid4().hex}", _ARCHIVE
    )
    filesystem, hadoop_path = storage.resolve(spark, archive_path)
    output_stream = filesystem.create(hadoop_path, False)
    try:
        output_stream.write(zip_buffer.getvalue())
    finally:
        output_stream.close()
    return storage.qualify_path(spark, archive_path)
