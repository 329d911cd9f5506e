"""Load raw files into tables: full and incremental loads, backfill, upserts and quarantine."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.times import timestamp
from tidebook.operators.joins import union_labelled
from tidebook.plans import loading, order_tables
from tidebook.plans.loading import Loader
from tidebook.schemas import (
    DATASETS,
    HOUR_PARTITION_COLUMNS,
    ORDER_SNAPSHOT_COLUMNS,
    ORDERS,
    PRICE_KEY,
    PRICES,
    Dataset,
)
from tidebook.sources.keyed import KeyedTable
from tidebook.sources.lake import Lake
from tidebook.sources.raw_zone import open_raw_archive
from tidebook.sources.tables import read_orders, read_prices
from tidebook.workspace import run_concurrently, new_scratch_path, spread

_PRICE_COLUMNS = (*PRICES.fields, "processed_timestamp")
_ORDER_DETAIL_COLUMNS = (
    "location_id",
    "volume_total",
    "duration",
    "issued",
    "min_volume",
)


def etl_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw price files into a new table partitioned by hour, and return it."""
    loader = _create_loader(spark, data_dir, PRICES)
    loader.refresh()
    return loader.table.read().select(
        *_PRICE_COLUMNS, "source_path", *HOUR_PARTITION_COLUMNS
    )


def etl_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw order files into a new table partitioned by hour and return its main columns."""
    loader = _create_loader(spark, data_dir, ORDERS)
    loader.refresh()
    return loader.table.read().select(*ORDER_SNAPSHOT_COLUMNS, *_ORDER_DETAIL_COLUMNS)


def etl_prices_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load raw price files, starting from the latest stored hour."""
    loader = _create_loader(spark, data_dir, PRICES)
    loader.adopt(read_prices(spark, data_dir).drop("seq"))
    return _run_incremental_load(loader, *_PRICE_COLUMNS, "source_path")


def etl_orders_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load raw order files, starting from the latest stored hour."""
    loader = _create_loader(spark, data_dir, ORDERS)
    loader.adopt(read_orders(spark, data_dir))
    return _run_incremental_load(loader, *ORDER_SNAPSHOT_COLUMNS)


def backfill_late_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each hour's missing items from late-arriving files and return the price table."""
    loader = _create_loader(spark, data_dir, PRICES)
    loader.adopt(read_prices(spark, data_dir))
    loading.backfill_prices(loader)
    return loader.table.read().select(
        *_PRICE_COLUMNS, F.isnotnull("file_path").alias("inserted")
    )


def refresh_features_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new raw price files and return the refreshed feature table."""
    prices = read_prices(spark, data_dir)
    loader = _create_loader(spark, data_dir, PRICES)
    features = KeyedTable(spark, new_scratch_path(spark, "features"), PRICE_KEY)
    run_concurrently(
        spark,
        [
            lambda: loader.adopt(prices),
            lambda: loading.store_features(prices, features),
        ],
    )
    loading.refresh_features(loader, features)
    return features.read()


def upsert_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored orders, then the raw files, and return each order's latest state."""
    latest_orders = KeyedTable(
        spark, new_scratch_path(spark, "latest-orders"), ["order_id"]
    )
    loading.merge_sightings(read_orders(spark, data_dir), latest_orders)
    loading.upsert_order_files(open_raw_archive(spark, data_dir, ORDERS), latest_orders)
    return latest_orders.read()


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 order history by merging the stored orders, then the raw files."""
    history = order_tables.open_version_history(
        spark, new_scratch_path(spark, "order-versions")
    )
    order_tables.merge_versions(read_orders(spark, data_dir), history)
    order_tables.merge_versions(
        loading.read_raw_observations(open_raw_archive(spark, data_dir, ORDERS)),
        history,
    )
    return history.read().drop("captures")


def quarantine_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw files and return each one with its rejection reason."""
    lake = Lake(new_scratch_path(spark, "lake"))

    def quarantine(dataset: Dataset) -> DataFrame:
        documents = spread(open_raw_archive(spark, data_dir, dataset).documents())
        return loading.set_aside(documents, dataset, lake.quarantine(dataset))

    tables = run_concurrently(
        spark, [partial(quarantine, dataset) for dataset in DATASETS.values()]
    )
    return union_labelled("dataset", dict(zip(DATASETS, tables))).drop("body")


def _create_loader(spark: SparkSession, data_dir: str, dataset: Dataset) -> Loader:
    raw_path = open_raw_archive(spark, data_dir, dataset).location
    return Loader.in_lake(
        spark, dataset, Lake(new_scratch_path(spark, "lake")), raw_path
    )


def _run_incremental_load(loader: Loader, *columns: str) -> DataFrame:
    loader.resume()
    checkpoint_ts = timestamp(loader.checkpoint.read())
    return loader.table.read().select(*columns, checkpoint_ts.alias("next_checkpoint"))
