"""Incrementally load raw files into the processed table as they land."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.plans.loading import load_files
from tidebook.sources import storage
from tidebook.sources.hourly import HourlyTable
from tidebook.sources.raw_zone import RawZone
from tidebook.workspace import materialize, short_lived_scratch


def load_new_files(
    zone: RawZone,
    table: HourlyTable,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Append the records of all new files, including late-arriving ones, and then stop.

    Rejected files go to ``quarantine``. Both targets are plain Parquet in which every row records
    its source file, and files already present are skipped. Each file is therefore loaded exactly
    once across restarts, and batch loads can alternate with this job on the same table. A run with
    no new files only lists the zone, without opening any raw file or either target.
    """

    def process_batch(files: DataFrame, _: int) -> None:
        _load_batch(zone, files, replace(table, spark=files.sparkSession), quarantine)

    (
        zone.arrivals(storage.join(checkpoint, "ledger"), files_per_batch)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def _load_batch(
    zone: RawZone, files: DataFrame, table: HourlyTable, quarantine: str
) -> None:
    """Load a micro-batch. One task writes all rows of a raw file, so each file loads atomically."""
    write_fn, loaded_files = table.append, None
    if table.latest_hour() is not None:
        hours = {
            row.capture_hour
            for row in files.select("capture_hour").distinct().collect()
        }
        stored = table.read_hours(lambda hour: hour in hours)
        loaded_files = stored.select("file_path").distinct()
        if not (imported_rows := stored.where(F.isnull("file_path"))).isEmpty():
            write_fn = partial(_append_missing_rows, table, imported_rows)
    load_files(zone, files, write_fn, quarantine, loaded_files)


def _append_missing_rows(
    table: HourlyTable, imported_rows: DataFrame, rows: DataFrame
) -> int:
    """Append rows not already imported, matching by value as imported rows have no source file."""
    match_key = F.struct(table.dataset.time_column, *table.dataset.core_fields)
    existing = imported_rows.select(match_key.alias("_known"))
    with short_lived_scratch(table.spark):
        # Materialize first: on an empty join, Spark would drop the input plan and its observations.
        new = materialize(rows, "offered").join(
            existing, match_key == F.col("_known"), "left_anti"
        )
        return table.append(new.repartition("file_path"))
