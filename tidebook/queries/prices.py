"""Cleaning, feature engineering and analysis queries for the price table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tidebook.operators import cleaning, features, filters, price_analysis
from tidebook.schemas import PRICE_KEY
from tidebook.sources.tables import read_prices

# Items selectable in the dashboard, and the default item for the feature chart.
DASHBOARD_ITEMS = (1333, 2994, 32995, 34126, 34132, 34133)
CHARTED_ITEM = 81901


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate prices by item and snapshot, and cap them at the upper outlier fence."""
    return cleaning.clean_prices(read_prices(spark, data_dir)).rows


def model_ready_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete, unscaled feature rows used to train the price model."""
    return features.filter_complete_rows(
        features.add_features(clean_prices(spark, data_dir))
    )


def price_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned prices with lag, rolling, imputed price change and calendar features."""
    return features.feature_table(_clean_average_prices(spark, data_dir))


def item_features(
    spark: SparkSession, data_dir: str, type_id: int = CHARTED_ITEM
) -> DataFrame:
    """Return the time series of cleaned prices and main features for one item."""
    return features.feature_table(
        _clean_average_prices(spark, data_dir), type_id
    ).select(
        "processed_timestamp",
        "average_price",
        "price_change",
        "price_lag_2",
        "rolling_std_5",
        "is_weekend",
    )


def fill_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forward and backward fills of null price changes, globally and per item."""
    return features.compare_fill_strategies(_clean_average_prices(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uncleaned prices that fall outside the global IQR fences."""
    prices = read_prices(spark, data_dir).select("seq", *PRICE_KEY, "average_price")
    fences = cleaning.exact_fences(prices, "average_price")
    return cleaning.find_outliers(prices, "average_price", fences)


def approx_price_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price quartiles and IQR fences, with the exact count outside them."""
    prices = read_prices(spark, data_dir)
    fences = cleaning.approximate_fences(prices, "average_price")
    return cleaning.outlier_summary(prices, "average_price", fences)


def price_series(
    spark: SparkSession, data_dir: str, type_ids: Collection[int] = DASHBOARD_ITEMS
) -> DataFrame:
    """Return the stored prices of the selected items, numbered in timestamp order."""
    selected = filters.filter_by_items(read_prices(spark, data_dir), type_ids)
    series = price_analysis.price_series(selected, numbered=True)
    return series.select("seq", "position", *PRICE_KEY, "average_price")


def mean_price_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price per item."""
    return price_analysis.mean_price_by_item(read_prices(spark, data_dir))


def top_types_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by mean price."""
    return price_analysis.dearest_items(read_prices(spark, data_dir))


def mean_price_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price across all items for each snapshot."""
    return price_analysis.mean_price_by_capture(read_prices(spark, data_dir)).drop(
        "missing_count"
    )


def top_price_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by absolute price change for each snapshot."""
    return price_analysis.top_movers(read_prices(spark, data_dir))


def price_capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of consecutive snapshots from which each item is missing."""
    return price_analysis.capture_gaps(read_prices(spark, data_dir))


def _clean_average_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_prices(
        read_prices(spark, data_dir).drop("adjusted_price")
    ).rows
