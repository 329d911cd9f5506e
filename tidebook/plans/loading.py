"""Load the raw zone into the processed tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidebook.functions.times import timestamp
from tidebook.functions.values import replace_nan_with_null
from tidebook.guards import InputError
from tidebook.operators import documents as docs
from tidebook.operators.cleaning import PRICE_VALUES, clean_prices
from tidebook.operators.features import add_features, filter_complete_rows
from tidebook.operators.order_tracking import latest_states
from tidebook.operators.ordering import first_per_key, nulls_last
from tidebook.operators.suspects import SuspectFiles
from tidebook.schemas import (
    HOUR_PARTITION_COLUMNS,
    ORDER_CORE_FIELDS,
    PRICE_KEY,
    Dataset,
)
from tidebook.sources import storage
from tidebook.sources.hourly import HourlyTable, HourCheckpoint, rebalance_by_hour
from tidebook.sources.keyed import KeyedTable
from tidebook.sources.lake import Lake
from tidebook.sources.raw_zone import RawArchive, RawZone, open_raw_zone
from tidebook.workspace import (
    materialize,
    run_concurrently,
    short_lived_scratch,
    spread,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Loader:
    """Loads one dataset from its raw zone into its processed table, in whole hourly partitions.

    Loading an hour overwrites its partition, and the checkpoint advances only after the write, so
    an interrupted load can safely be rerun. Each load lists the raw zone once, so its output and
    quarantine cover the same files even while new ones arrive.
    """

    zone: RawZone
    table: HourlyTable
    checkpoint: HourCheckpoint
    quarantine: str

    @classmethod
    def between(
        cls,
        spark: SparkSession,
        dataset: Dataset,
        raw: str,
        output: str,
        checkpoint: str,
        quarantine: str,
    ) -> Loader:
        """Create a loader from explicit paths."""
        zone = open_raw_zone(spark, raw, dataset)
        table = HourlyTable(spark, output, dataset)
        return cls(zone, table, HourCheckpoint(spark, checkpoint), quarantine)

    @classmethod
    def in_lake(
        cls, spark: SparkSession, dataset: Dataset, lake: Lake, raw: str | None = None
    ) -> Loader:
        """Create a loader for the standard lake layout, optionally overriding the raw zone path."""
        targets = (
            lake.processed(dataset),
            lake.checkpoint(dataset),
            lake.quarantine(dataset),
        )
        return cls.between(spark, dataset, raw or lake.raw(dataset), *targets)

    def refresh(self) -> int:
        """Load every hour in the raw zone and return the row count.

        Existing partitions whose raw data has expired are retained.
        """
        zone, files = self.zone, self.zone.files()
        row_count = self._load(files)
        if (
            not row_count
            and docs.get_valid_documents(zone.read(files), zone.dataset).isEmpty()
        ):
            raise InputError(f"the raw zone {zone.location} has no usable file")
        self.move_checkpoint()
        return row_count

    def resume(self, reload_from: datetime | None = None) -> int:
        """Reload the checkpoint hour, which may have been incomplete, and load all later hours.

        ``reload_from`` moves the start back to an earlier hour that is known to have new files.
        """
        since = self.checkpoint.read()
        row_count = self.load_hours(
            min(since, reload_from) if since and reload_from else since
        )
        self.move_checkpoint()
        return row_count

    def adopt(self, history: DataFrame) -> None:
        """Import externally processed rows and set the checkpoint to the table's latest hour."""
        df = rebalance_by_hour(
            replace_nan_with_null(history), self.table.dataset.time_column
        )
        self.table.replace_hours(df)
        self.move_checkpoint()

    def load_hours(self, since: datetime | None = None) -> int:
        """Overwrite the hours with records from ``since`` onward. Does not update the checkpoint."""
        return self._load(self.zone.files(since))

    def move_checkpoint(self) -> None:
        if latest := self.table.latest_hour():
            self.checkpoint.save(latest)

    def _load(self, files: DataFrame) -> int:
        zone, table = self.zone, self.table
        row_count = load_files(zone, files, table.replace_hours, self.quarantine)
        log.info(
            "Loaded %d rows of %s into %s", row_count, zone.dataset.name, table.location
        )
        return row_count


def load_files(
    zone: RawZone,
    files: DataFrame,
    write: Callable[[DataFrame], int],
    quarantine: str,
    loaded_files: DataFrame | None = None,
) -> int:
    """Pass the records in the given raw files to ``write`` and quarantine invalid documents.

    Returns the result of ``write``. Files in a directory tree are read and parsed once, and only
    those flagged by :class:`SuspectFiles` are re-read. An archive always requires a full scan, so
    its write and quarantine jobs run concurrently instead.

    Files whose ``file_path`` is in ``loaded_files`` produce no rows. They are still validated,
    because the run that loaded them may have been interrupted before its quarantine step.
    """
    pending_files = (
        files
        if loaded_files is None
        else files.join(loaded_files, "file_path", "left_anti")
    )

    def write_rows(suspects: SuspectFiles | None = None) -> int:
        return write(
            docs.records(
                zone.by_hour(zone.read(pending_files)), zone.dataset, suspects=suspects
            )
        )

    if isinstance(zone, RawArchive):
        jobs = [
            write_rows,
            lambda: set_aside(spread(zone.read(files)), zone.dataset, quarantine),
        ]
        return run_concurrently(files.sparkSession, jobs)[0]

    suspects = SuspectFiles()
    row_count = write_rows(suspects)
    files_to_validate = suspects.among(pending_files)
    if loaded_files is not None:
        files_to_validate = files_to_validate.unionByName(
            files.join(loaded_files, "file_path", "left_semi")
        )
    set_aside(zone.read(files_to_validate), zone.dataset, quarantine)
    return row_count


def set_aside(documents: DataFrame, dataset: Dataset, quarantine: str) -> DataFrame:
    """Append invalid documents that are not yet quarantined, and return the quarantine table."""
    spark = documents.sparkSession
    rejects = docs.get_rejected_documents(documents, dataset)
    reader = spark.read.schema(rejects.schema)
    if storage.exists(spark, quarantine):
        rejects = rejects.join(reader.parquet(quarantine), "file_path", "left_anti")
    rejects.hint("rebalance").write.mode("append").parquet(quarantine)
    return reader.parquet(quarantine)


def pending_hours(table: HourlyTable, checkpoint: HourCheckpoint) -> DataFrame:
    """Count rows per hour from a consumer's checkpoint, flagging the last as its next checkpoint."""
    next_hour = F.lead("hour").over(Window.orderBy(*HOUR_PARTITION_COLUMNS))
    return (
        table.read(checkpoint.read())
        .groupBy(*HOUR_PARTITION_COLUMNS)
        .agg(F.count("*").alias("row_count"))
        .withColumn("is_next_checkpoint", next_hour.isNull())
    )


def backfill_prices(loader: Loader, since: datetime | None = None) -> int:
    """Backfill late-arriving prices for hours before the checkpoint, which incremental loads skip.

    Inserts one row for each item missing from an hour. ``since`` limits the lookback. Returns the
    number of inserted rows.
    """
    checkpoint = loader.checkpoint.read()
    dataset = loader.zone.dataset
    if checkpoint is None:
        return 0
    past_documents = loader.zone.documents(since).where(
        F.col("capture_hour") < timestamp(checkpoint)
    )
    records = docs.records(past_documents, dataset).where(F.isnotnull("type_id"))
    precedence = nulls_last(["file_path", *PRICE_VALUES])
    candidates = materialize(
        first_per_key(records, PRICE_KEY, precedence), "late-prices"
    )
    first_hour = candidates.agg(F.min(dataset.time_column)).first()[0]
    if first_hour is None:
        return 0
    missing = candidates.join(
        loader.table.read(first_hour), list(PRICE_KEY), "left_anti"
    )
    return loader.table.append(rebalance_by_hour(missing, dataset.time_column))


def refresh_features(loader: Loader, features: KeyedTable) -> None:
    """Load new price hours and update the feature table before advancing the checkpoint."""
    loader.load_hours(loader.checkpoint.read())
    store_features(loader.table.read(), features)
    loader.move_checkpoint()


def store_features(prices: DataFrame, features: KeyedTable) -> None:
    """Sync the feature table with ``prices``, writing only changed rows.

    The price cap is computed over all prices, so new hours can change any existing row.
    """
    features.sync(filter_complete_rows(add_features(clean_prices(prices).rows)))


def merge_sightings(sightings: DataFrame, latest_orders: KeyedTable) -> None:
    """Upsert order observations into the latest-state table. Idempotent and order-independent."""
    with short_lived_scratch(latest_orders.spark):
        latest_orders.upsert(
            latest_orders.combined_with(latest_states(sightings), latest_states)
        )


def upsert_order_files(
    zone: RawZone, latest_orders: KeyedTable, since: datetime | None = None
) -> None:
    """Apply :func:`merge_sightings` to the raw order files for hours from ``since`` onward."""
    merge_sightings(read_raw_observations(zone, since), latest_orders)


def read_raw_observations(zone: RawZone, since: datetime | None = None) -> DataFrame:
    """Read the core fields of every order in the raw files for hours from ``since`` onward."""
    return docs.records(spread(zone.documents(since)), zone.dataset, ORDER_CORE_FIELDS)
