"""Data profiling queries for the price and order tables, and multi-table reports."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidebook.operators import profile
from tidebook.operators.filters import PriceBand
from tidebook.operators.joins import union_labelled
from tidebook.plans import reports
from tidebook.queries.orders import DEFAULT_ITEM
from tidebook.queries.prices import DASHBOARD_ITEMS
from tidebook.schemas import DATASETS, Dataset
from tidebook.sources.files import publish_tables
from tidebook.sources.tables import (
    read_hubs,
    read_orders,
    read_prices,
    read_processed,
    table_path,
)
from tidebook.workspace import run_concurrently, new_scratch_path

DASHBOARD_SELECTIONS = {"default": (32995,), "offered": DASHBOARD_ITEMS, "none": ()}

DESCRIBED_COLUMNS = {
    "prices": ("type_id", "average_price", "adjusted_price", "processed_timestamp"),
    "orders": ("price", "volume_remain", "volume_total", "snapshot_ts"),
}


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of both tables."""
    return _analyse_datasets(spark, data_dir, lambda df, _: profile.null_profile(df))


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct and duplicate rows in each table."""
    return _analyse_datasets(
        spark, data_dir, lambda df, _: profile.duplicate_summary(df)
    )


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the numeric and timestamp columns of both tables."""

    def describe(df: DataFrame, dataset: Dataset) -> DataFrame:
        return profile.describe(df, DESCRIBED_COLUMNS[dataset.name])

    return _analyse_datasets(spark, data_dir, describe)


def snapshot_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the snapshots of both tables with their sizes and the intervals between them."""

    def summarise_snapshots(df: DataFrame, dataset: Dataset) -> DataFrame:
        return profile.capture_times(df, dataset.time_column)

    return _analyse_datasets(spark, data_dir, summarise_snapshots)


def price_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the price exploration report and return its one-row summary."""
    return _publish_report(spark, reports.explore_prices(read_prices(spark, data_dir)))


def item_order_report(
    spark: SparkSession,
    data_dir: str,
    type_id: int = DEFAULT_ITEM,
    band: PriceBand = PriceBand(),
) -> DataFrame:
    """Publish one item's order book report and return its summary per hub and side."""
    orders = read_orders(spark, data_dir)
    hubs = read_hubs(spark, data_dir)
    return _publish_report(
        spark, reports.explore_item_orders(orders, hubs, type_id, band)
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard for each preset selection and return the combined summaries."""
    prices = read_prices(spark, data_dir)
    orders = read_orders(spark, data_dir)

    def refresh(selection: str) -> DataFrame:
        return _publish_report(
            spark, reports.dashboard(prices, orders, DASHBOARD_SELECTIONS[selection])
        )

    summaries = run_concurrently(
        spark, [partial(refresh, name) for name in DASHBOARD_SELECTIONS]
    )
    return union_labelled("selection", dict(zip(DASHBOARD_SELECTIONS, summaries)))


def _analyse_datasets(
    spark: SparkSession,
    data_dir: str,
    analyse: Callable[[DataFrame, Dataset], DataFrame],
) -> DataFrame:
    def analyse_dataset(dataset: Dataset) -> DataFrame:
        return analyse(
            read_processed(spark, table_path(data_dir, dataset.table), dataset), dataset
        )

    results = run_concurrently(
        spark, [partial(analyse_dataset, dataset) for dataset in DATASETS.values()]
    )
    return union_labelled("dataset", dict(zip(DATASETS, results)))


def _publish_report(spark: SparkSession, report: reports.Report) -> DataFrame:
    return publish_tables(report, new_scratch_path(spark, "report"))["summary"]
