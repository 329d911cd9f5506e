"""Streaming jobs that each process all data currently available in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.model.boosting import COMPACT
from tidebook.queries.models import train_in_scratch
from tidebook.schemas import ORDER_SNAPSHOT_COLUMNS, ORDERS, PRICES, Dataset
from tidebook.sources.hourly import HourlyTable
from tidebook.sources.raw_zone import open_raw_archive
from tidebook.sources.tables import read_hubs, stream_parquet, table_path
from tidebook.streaming import files, orders, prices
from tidebook.workspace import new_scratch_path


def stream_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load raw files into the hourly price table and return its rows."""
    df = _load_files(spark, data_dir, PRICES)
    return df.select(*PRICES.fields, "processed_timestamp", "file_path")


def stream_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load raw files into the hourly order table and return its rows."""
    return _load_files(spark, data_dir, ORDERS).select(
        *ORDER_SNAPSHOT_COLUMNS, "file_path"
    )


def stream_price_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the price stream by item and snapshot."""
    return prices.track_first_prices(
        _rows(spark, data_dir, PRICES), **_create_sink_paths(spark)
    )


def stream_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the price stream into a mean price and missing-price count per snapshot."""
    return prices.track_mean_price(
        _rows(spark, data_dir, PRICES), **_create_sink_paths(spark)
    )


def stream_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's latest lags and rolling statistics from the price stream."""
    return prices.track_features(
        _rows(spark, data_dir, PRICES), **_create_sink_paths(spark)
    )


def stream_price_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then compute each item's latest score from the price stream."""
    model = train_in_scratch(spark, data_dir, COMPACT).model
    return prices.track_scores(
        _rows(spark, data_dir, PRICES), model, **_create_sink_paths(spark)
    )


def stream_order_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each order's occurrence count and first and last seen times in the order stream."""
    return orders.track_sightings(
        _rows(spark, data_dir, ORDERS), **_create_sink_paths(spark)
    )


def stream_hub_daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the order stream into daily price ranges per item, hub and side."""
    hubs = read_hubs(spark, data_dir)
    return orders.track_daily_ranges(
        _rows(spark, data_dir, ORDERS), hubs, **_create_sink_paths(spark)
    )


def _rows(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, dataset.table))


def _create_sink_paths(spark: SparkSession) -> dict[str, str]:
    return {name: new_scratch_path(spark, name) for name in ("output", "checkpoint")}


def _load_files(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    table = HourlyTable(spark, new_scratch_path(spark, dataset.table), dataset)
    quarantine_path, checkpoint_path = (
        new_scratch_path(spark, name) for name in ("quarantine", "checkpoint")
    )
    files.load_new_files(
        open_raw_archive(spark, data_dir, dataset),
        table,
        quarantine_path,
        checkpoint_path,
    )
    return table.read()
