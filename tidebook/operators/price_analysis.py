"""Price table analysis: mean prices, time series, top movers and capture gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.functions.times import hours_between
from tidebook.functions.values import nan_to_null, replace_nan_with_null
from tidebook.operators.cleaning import first_prices
from tidebook.operators.features import add_price_change
from tidebook.operators.ordering import nulls_last, top_per_key, top_rows, with_position
from tidebook.operators.profile import with_capture_number
from tidebook.schemas import PRICE_KEY

SERIES_ORDER = ("processed_timestamp", "type_id", "seq", "average_price")


def mean_price_by_item(prices: DataFrame) -> DataFrame:
    """Compute each item's mean price across all its rows."""
    price = nan_to_null("average_price")
    return (
        prices.where(F.isnotnull("type_id"))
        .groupBy("type_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count(price).alias("price_count"),
            F.avg(price).alias("mean_price"),
        )
    )


def dearest_items(prices: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` items with the highest mean price."""
    mean_prices = mean_price_by_item(prices).select("type_id", "mean_price")
    return top_rows(
        mean_prices, [F.desc_nulls_last("mean_price"), F.asc("type_id")], limit
    )


def mean_price_by_capture(prices: DataFrame) -> DataFrame:
    """Compute the market-wide mean price per capture. Also supports streaming DataFrames."""
    price = nan_to_null("average_price")
    return prices.groupBy("processed_timestamp").agg(
        F.count(price).alias("price_count"),
        F.count_if(price.isNull()).alias("missing_count"),
        F.avg(price).alias("mean_price"),
    )


def price_series(prices: DataFrame, numbered: bool = False) -> DataFrame:
    """Return the unaggregated prices in time order, optionally with a ``position`` row number."""
    columns = [name for name in SERIES_ORDER if name in prices.columns]
    series = replace_nan_with_null(prices.select(*columns))
    if numbered:
        return with_position(series, nulls_last(columns)).orderBy("position")
    return series.orderBy(*nulls_last(columns))


def top_movers(prices: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top items per capture by absolute price change from their previous row."""
    item_prices = prices.where(F.isnotnull("type_id")).drop("adjusted_price")
    price_changes = add_price_change(first_prices(item_prices)).where(
        F.col("price_change") != 0
    )
    order_by = [F.abs("price_change").desc(), F.asc("type_id")]
    return top_per_key(price_changes, ["processed_timestamp"], order_by, limit).select(
        "processed_timestamp",
        "position",
        "type_id",
        "average_price",
        F.col("price_lag_1").alias("previous_price"),
        "price_change",
    )


def capture_gaps(prices: DataFrame) -> DataFrame:
    """Find gaps of missed captures between consecutive observations of each item.

    A one-row lag across such a gap spans more time than usual.
    """
    item_window = Window.partitionBy("type_id").orderBy("capture_no")
    missed_captures = F.lead("capture_no").over(item_window) - F.col("capture_no") - 1
    return (
        with_capture_number(prices.select(*PRICE_KEY), "processed_timestamp")
        .where(F.isnotnull("type_id"))
        .distinct()
        .select(
            "type_id",
            F.col("processed_timestamp").alias("last_seen"),
            F.lead("processed_timestamp").over(item_window).alias("next_seen"),
            missed_captures.cast("bigint").alias("missed_captures"),
        )
        .where(F.col("missed_captures") > 0)
        .withColumn("gap_hours", hours_between(F.col("last_seen"), F.col("next_seen")))
    )
