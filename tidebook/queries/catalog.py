"""Queries that profile the raw zones and run SQL against the catalog."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.operators import documents
from tidebook.operators.joins import union_labelled
from tidebook.plans import catalog
from tidebook.plans.raw_catalog import RawCatalog
from tidebook.schemas import DATASETS, HOUR_PARTITION_COLUMNS, Dataset
from tidebook.sources.raw_zone import open_raw_archive
from tidebook.workspace import run_concurrently, new_scratch_path

DAILY_MARKET_SIZE = """
SELECT snapshot_date, region_id, region_name, row_count, order_count, item_count, max_price
FROM (
    SELECT CAST(snapshot_ts AS DATE) AS snapshot_date, region_id, count(*) AS row_count,
           count(DISTINCT order_id) AS order_count, count(DISTINCT type_id) AS item_count,
           max(price) AS max_price
    FROM market_orders
    GROUP BY ALL
)
LEFT JOIN market_regions USING (region_id)
"""


def catalog_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register both raw zones as catalog tables and count the records per hourly partition."""

    def count_records(raw_catalog: RawCatalog) -> DataFrame:
        raw_catalog.refresh()
        return (
            spark.table(raw_catalog.table)
            .groupBy(*HOUR_PARTITION_COLUMNS)
            .agg(F.count("*").alias("record_count"))
        )

    return _run_on_new_catalogs(spark, data_dir, count_records)


def catalog_refresh_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all scheduled refreshes of both catalogs and return the changes per refresh."""

    def backfill_and_read_log(raw_catalog: RawCatalog) -> DataFrame:
        raw_catalog.catch_up()
        return raw_catalog.log().select(
            "refresh_at",
            "new_files",
            "rejected_files",
            "added_partitions",
            "updated_partitions",
            F.array_join("added_fields.field", ",").alias("added_fields"),
            "field_count",
            "record_count",
        )

    return _run_on_new_catalogs(spark, data_dir, backfill_and_read_log)


def catalog_schema_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in each raw zone, including their JSON type and capture hour range."""
    profiles = {
        name: documents.field_profile(
            open_raw_archive(spark, data_dir, dataset).documents(), dataset
        )
        for name, dataset in DATASETS.items()
    }
    return union_labelled("dataset", profiles)


def list_raw_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hourly partitions of both raw zones with their file counts and sizes."""
    listings = {
        name: documents.folder_listing(
            open_raw_archive(spark, data_dir, dataset).files()
        )
        for name, dataset in DATASETS.items()
    }
    return union_labelled("dataset", listings)


def adhoc_sql_export(
    spark: SparkSession, data_dir: str, statement: str = DAILY_MARKET_SIZE
) -> DataFrame:
    """Run a SQL statement on the market tables, export the result as CSV, and return the export."""
    catalog.register_market_tables(spark, data_dir)
    return catalog.export_sql(spark, statement, new_scratch_path(spark, "export"))


def _run_on_new_catalogs(
    spark: SparkSession, data_dir: str, job: Callable[[RawCatalog], DataFrame]
) -> DataFrame:
    def run_for_dataset(dataset: Dataset) -> DataFrame:
        table = f"raw_{dataset.name}_{uuid.uuid4().hex[:8]}"
        location = new_scratch_path(spark, "log")
        return job(
            RawCatalog(open_raw_archive(spark, data_dir, dataset), table, location)
        )

    results = run_concurrently(
        spark, [partial(run_for_dataset, dataset) for dataset in DATASETS.values()]
    )
    return union_labelled("dataset", dict(zip(DATASETS, results)))
