"""Queries for chart data: histograms, density curves, box plots and confidence intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.operators import distributions, filters
from tidebook.operators.bootstrap import bootstrap_means
from tidebook.operators.cleaning import exact_fences
from tidebook.operators.order_books import MARKET_KEY, PRICE_POINT_KEY
from tidebook.plans.reports import HUB_BINS, PRICE_BINS, SIDE_BINS, SIDES
from tidebook.sources.tables import read_hubs, read_orders, read_prices


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of all average prices."""
    bins = distributions.histogram(
        read_prices(spark, data_dir), "average_price", PRICE_BINS
    )
    return bins.drop("density").withColumnRenamed("row_count", "price_count")


def price_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density estimate (KDE), scaled to overlay the price histogram."""
    prices = read_prices(spark, data_dir)
    curve = distributions.density_curves(
        prices, "average_price", histogram_bins=PRICE_BINS
    )
    return curve.withColumnRenamed("density", "curve_height")


def hub_price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 100-bin density histogram of in-band order prices per item and hub, by side."""
    orders = _read_in_band_hub_orders(spark, data_dir)
    return distributions.histogram(orders, "price", HUB_BINS, MARKET_KEY, SIDES)


def hub_price_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KDE of in-band order prices per item, hub and side."""
    orders = _read_in_band_hub_orders(spark, data_dir)
    return distributions.density_curves(orders, "price", MARKET_KEY, SIDES)


def side_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of order prices per item, split by side."""
    orders = read_orders(spark, data_dir)
    return distributions.histogram(orders, "price", SIDE_BINS, ["type_id"], SIDES).drop(
        "density"
    )


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for all average prices."""
    prices = read_prices(spark, data_dir)
    return distributions.box_stats(
        prices, "average_price", exact_fences(prices, "average_price")
    )


def weekday_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for average prices per day of the week."""
    prices = read_prices(spark, data_dir)
    return distributions.weekday_box_stats(
        prices, "average_price", "processed_timestamp"
    )


def mean_price_bootstrap_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval (CI) for the mean price of each capture."""
    bands = bootstrap_means(
        read_prices(spark, data_dir), ["processed_timestamp"], "average_price"
    )
    return bands.withColumnsRenamed(
        {"value_count": "price_count", "mean": "mean_price"}
    )


def volume_bootstrap_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap CI for mean remaining volume per item, side and in-band price."""
    orders = filters.filter_by_price_band(read_orders(spark, data_dir))
    bands = bootstrap_means(orders, PRICE_POINT_KEY, "volume_remain")
    return bands.withColumnsRenamed({"value_count": "row_count", "mean": "mean_volume"})


def _read_in_band_hub_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = filters.filter_by_price_band(read_orders(spark, data_dir))
    return filters.filter_by_hubs(orders, read_hubs(spark, data_dir))
