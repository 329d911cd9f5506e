"""Reports: sets of named tables for an exploratory analysis or a dashboard page.

Each function validates its input and returns the tables; ``publish_tables`` writes them.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.values import double, has_value
from tidebook.guards import require_columns, validate_input
from tidebook.operators import (
    distributions,
    filters,
    order_books,
    order_tracking,
    price_analysis,
    profile,
)
from tidebook.operators.cleaning import CleanPrices, Fences, clean_prices
from tidebook.operators.filters import PriceBand
from tidebook.operators.joins import union_labelled
from tidebook.operators.order_books import MARKET_KEY
from tidebook.schemas import ORDER_CORE_FIELDS, PRICE_KEY
from tidebook.workspace import materialize, run_concurrently

# Bin counts for the price histogram, the hub densities and the dashboard's order histogram.
PRICE_BINS = 30
HUB_BINS = 100
SIDE_BINS = 20

SIDES = ("is_buy_order",)

Report = dict[str, DataFrame]


def explore_prices(prices: DataFrame) -> Report:
    """Build the exploratory report for the price table, starting with a one-row ``summary``."""
    price_col = "average_price"
    time_col = "processed_timestamp"
    validate_input(prices, [*PRICE_KEY, price_col], "the price table")
    cleaned, statistics, histogram, density_curve, weekday_stats = run_concurrently(
        prices.sparkSession,
        [
            lambda: clean_prices(prices),
            lambda: profile.describe(prices).toArrow(),
            lambda: distributions.histogram(prices, price_col, PRICE_BINS),
            lambda: distributions.density_curves(
                prices, price_col, histogram_bins=PRICE_BINS
            ),
            lambda: distributions.weekday_box_stats(prices, price_col, time_col),
        ],
    )
    # The statistics have one row per column; reuse the price quartiles for the outlier fences.
    (stats,) = (
        row for row in statistics.to_pylist() if row["column_name"] == price_col
    )
    fences = Fences.around(
        [stats["q1"], stats["median"], stats["q3"]] if stats["value_count"] else None
    )
    return {
        "summary": _price_summary(prices, fences, cleaned),
        "first_rows": profile.first_rows(prices, time_col, 5),
        "missing_values": profile.null_profile(prices),
        "statistics": prices.sparkSession.createDataFrame(statistics),
        "histogram": histogram,
        "histogram_curve": density_curve,
        "time_line": price_analysis.mean_price_by_capture(prices),
        "box": distributions.box_stats(prices, price_col, fences),
        "weekday_boxes": weekday_stats,
        "dearest_items": price_analysis.dearest_items(prices),
    }


def explore_item_orders(
    orders: DataFrame, hubs: DataFrame, type_id: int, band: PriceBand = PriceBand()
) -> Report:
    """Build one item's order book report across the hubs, scanning the order table only once."""
    columns = [*ORDER_CORE_FIELDS, "snapshot_ts"]
    require_columns(orders, columns, "the order table")
    item_orders = materialize(
        filters.filter_by_item(orders, type_id).select(*columns), "item-orders"
    )
    in_band_orders = filters.filter_by_price_band(item_orders, band)
    hub_orders = filters.filter_by_hubs(in_band_orders, hubs)
    density, curves = run_concurrently(
        orders.sparkSession,
        [
            lambda: distributions.histogram(
                hub_orders, "price", HUB_BINS, MARKET_KEY, SIDES
            ),
            lambda: distributions.density_curves(
                hub_orders, "price", MARKET_KEY, SIDES
            ),
        ],
    )
    return {
        "summary": order_books.hub_summary(in_band_orders, hubs),
        "sightings": order_tracking.sightings(
            filters.filter_by_hubs(item_orders, hubs)
        ),
        "volume_by_price": order_books.volume_by_price(in_band_orders),
        "price_density": density,
        "price_curves": curves,
    }


def dashboard(
    prices: DataFrame, orders: DataFrame, type_ids: Collection[int] = ()
) -> Report:
    """Build the market dashboard tables for ``type_ids``, or for all items if it is empty."""
    require_columns(prices, ["processed_timestamp", "average_price"], "the price table")
    require_columns(orders, ["snapshot_ts", "price", "is_buy_order"], "the order table")
    prices = filters.filter_by_items(prices, type_ids)
    orders = filters.filter_by_items(orders, type_ids)
    return {
        "summary": union_labelled(
            "dataset",
            {
                "prices": profile.shape(prices, "processed_timestamp"),
                "orders": profile.shape(orders, "snapshot_ts"),
            },
        ),
        "first_prices": profile.first_rows(prices, "processed_timestamp", 10),
        "first_orders": profile.first_rows(orders, "snapshot_ts", 10),
        "price_series": price_analysis.price_series(prices),
        "order_histogram": distributions.histogram(
            orders, "price", SIDE_BINS, hue=SIDES
        ),
    }


def _price_summary(
    prices: DataFrame, fences: Fences, cleaned: CleanPrices
) -> DataFrame:
    duplicates = profile.duplicate_summary(prices).select("duplicate_rows")
    return prices.agg(
        F.count("*").alias("row_count"),
        F.count_if(~has_value("average_price")).alias("null_prices"),
        F.count_if(fences.excludes("average_price")).alias("outlier_rows"),
    ).select(
        "row_count",
        F.lit(len(profile.content_columns(prices))).alias("column_count"),
        "null_prices",
        duplicates.scalar().alias("duplicate_rows"),
        *fences.columns("q1", "q3", "lower_fence", "upper_fence"),
        "outlier_rows",
        cleaned.rows.agg(F.count("*")).scalar().alias("kept_rows"),
        double(cleaned.cap).alias("price_cap"),
        cleaned.rows.agg(F.count_if("was_capped")).scalar().alias("capped_rows"),
    )
