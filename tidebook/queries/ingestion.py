"""Ingestion queries: recorded API responses, pagination, and landing data in the raw zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.bodies import ANY_OBJECT, INTEGER, string_struct_type
from tidebook.functions.paths import hour_folder
from tidebook.operators import paging
from tidebook.operators.documents import cast_fields
from tidebook.plans.cycle import run_cycle
from tidebook.plans.ingestion import collect_orders, collect_prices, hub_regions
from tidebook.schemas import (
    LISTING_KEY,
    ORDER_BOOK_KEY,
    ORDER_CORE_FIELDS,
    ORDERS,
    PRICES,
    Dataset,
)
from tidebook.sources import storage
from tidebook.sources.feeds import RecordedFeed
from tidebook.sources.lake import Lake
from tidebook.sources.raw_zone import RawTree
from tidebook.sources.tables import read_hubs, read_parquet
from tidebook.workspace import new_scratch_path


def ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the successful price responses and read their records back from the raw zone."""
    lake = _land_prices(spark, data_dir)
    return _read_landed_records(
        spark, lake, PRICES, ["response_id"], list(PRICES.fields)
    )


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the paginated orders for each run's regions and items, and read them back."""
    return _read_landed_records(
        spark, _land_orders(spark, data_dir), ORDERS, LISTING_KEY, ORDER_CORE_FIELDS
    )


def failed_price_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price requests that landed no data, with their status and failure reason."""
    reports_dir = _land_prices(spark, data_dir).reports(PRICES)
    return read_parquet(spark, storage.join(reports_dir, "failed_calls"))


def order_capture_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requested items, incomplete order books and ingested orders per run and region."""
    reports_dir = _land_orders(spark, data_dir).reports(ORDERS)
    return read_parquet(spark, storage.join(reports_dir, "captures"))


def region_type_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items from the valid pages of each region's listing."""
    pages = RecordedFeed(spark, data_dir).recording("type_pages")
    return paging.listed_items(
        pages, paging.follow_pagination(pages, LISTING_KEY, INTEGER)
    )


def order_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pagination outcome of each order book, to identify incomplete fetches."""
    pages = RecordedFeed(spark, data_dir).recording("order_pages")
    outcomes = paging.pagination_outcomes(
        paging.follow_pagination(pages, ORDER_BOOK_KEY, ANY_OBJECT), ORDER_BOOK_KEY
    )
    return outcomes.withColumnRenamed("record_count", "order_count")


def capture_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full ingestion cycle into an empty lake and reconcile landed and loaded rows."""
    regions = hub_regions(read_hubs(spark, data_dir))
    lake = Lake(new_scratch_path(spark, "lake"))
    return run_cycle(spark, RecordedFeed(spark, data_dir), regions, lake)


def _land_prices(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake(new_scratch_path(spark, "lake"))
    collect_prices(
        spark, RecordedFeed(spark, data_dir), lake.raw(PRICES), lake.reports(PRICES)
    )
    return lake


def _land_orders(spark: SparkSession, data_dir: str) -> Lake:
    regions = hub_regions(read_hubs(spark, data_dir))
    lake = Lake(new_scratch_path(spark, "lake"))
    feed = RecordedFeed(spark, data_dir)
    collect_orders(spark, feed, regions, lake.raw(ORDERS), lake.reports(ORDERS))
    return lake


def _read_landed_records(
    spark: SparkSession,
    lake: Lake,
    dataset: Dataset,
    id_cols: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    id_schema = ", ".join(f"{name} bigint" for name in id_cols)
    schema = f"{id_schema}, stamp string, items array<{string_struct_type(fields)}>"
    return (
        RawTree(spark, lake.raw(dataset), dataset)
        .landed(schema)
        .withColumn("folder", hour_folder(dataset.raw_prefix, F.col("capture_hour")))
        .withColumn("record", F.explode("items"))
        .select(
            *id_cols, "folder", "stamp", *cast_fields(F.col("record"), dataset, fields)
        )
    )
