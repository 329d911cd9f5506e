"""Lookups and analyses of the order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.functions.values import replace_nan_with_null
from tidebook.operators import (
    cleaning,
    filters,
    order_books,
    order_tracking,
    ordering,
    profile,
)
from tidebook.operators.filters import PriceBand
from tidebook.operators.price_bands import price_bands
from tidebook.plans.order_tables import store_daily_trades
from tidebook.schemas import ORDER_KEY, ORDER_SNAPSHOT_COLUMNS
from tidebook.sources.tables import read_hubs, read_orders, read_prices, read_table
from tidebook.workspace import new_scratch_path

# Default item type ID and hub system ID for lookups.
DEFAULT_ITEM = 36
DEFAULT_HUB = 30000142


def preview_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest order rows, sorted deterministically."""
    return profile.first_rows(_read_order_snapshots(spark, data_dir), "snapshot_ts", 10)


def sample_orders(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Return a random sample of five order rows."""
    return ordering.sample_rows(
        replace_nan_with_null(_read_order_snapshots(spark, data_dir)), 5, seed
    )


def filter_item_hub(
    spark: SparkSession,
    data_dir: str,
    type_id: int = DEFAULT_ITEM,
    system_id: int = DEFAULT_HUB,
) -> DataFrame:
    """Return all order snapshots for one item in one hub."""
    return replace_nan_with_null(
        filters.filter_by_item_and_system(
            _read_order_snapshots(spark, data_dir), type_id, system_id
        )
    )


def filter_price_band(
    spark: SparkSession,
    data_dir: str,
    type_id: int = DEFAULT_ITEM,
    band: PriceBand = PriceBand(),
) -> DataFrame:
    """Return one item's order snapshots within a price band."""
    return filters.filter_by_price_band(
        filters.filter_by_item(_read_order_snapshots(spark, data_dir), type_id), band
    )


def order_history(
    spark: SparkSession, data_dir: str, order_id: int | None = None
) -> DataFrame:
    """Return all snapshot rows for one order, defaulting to the order with the most rows."""
    orders = _read_order_snapshots(spark, data_dir)
    if order_id is None:
        order_id = order_tracking.most_captured_order(orders)
    return order_tracking.order_history(orders, order_id)


def dedup_order_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per order and snapshot, with total and duplicate row counts."""
    non_key_columns = [name for name in ORDER_SNAPSHOT_COLUMNS if name not in ORDER_KEY]
    deduplicated = cleaning.count_order_duplicates(
        read_orders(spark, data_dir), non_key_columns
    )
    return deduplicated.select(*ORDER_SNAPSHOT_COLUMNS, "row_count", "duplicate_rows")


def parse_issued_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the orders' ``issued`` strings as timestamps and flag parse failures."""
    return order_tracking.issued_times(read_orders(spark, data_dir))


def order_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each order's rows and snapshots, per item and hub."""
    return order_tracking.sightings(_read_hub_orders(spark, data_dir))


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each order's history in one row."""
    return order_tracking.lifecycles(read_orders(spark, data_dir))


def order_book_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's order book with its previous snapshot."""
    return order_tracking.book_changes(read_orders(spark, data_dir))


def region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingestion coverage statistics for every known region."""
    regions = read_table(spark, data_dir, "market_regions")
    hubs = read_hubs(spark, data_dir)
    return order_tracking.region_coverage(regions, hubs, read_orders(spark, data_dir))


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct order and item counts per region, by day and overall."""
    return order_tracking.approximate_activity(read_orders(spark, data_dir))


def approx_item_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate order price quartiles per item and side."""
    return order_books.approximate_quartiles(read_orders(spark, data_dir))


def hub_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum order price per item, hub and side."""
    return order_books.price_ranges(_read_hub_orders(spark, data_dir))


def hub_best_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best bid, best ask and spread per item, hub and snapshot."""
    return order_books.best_quotes(_read_hub_orders(spark, data_dir))


def cross_hub_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find arbitrage opportunities where an item's bid in one hub exceeds its ask in another."""
    return order_books.find_cross_hub_arbitrage(
        read_orders(spark, data_dir), read_hubs(spark, data_dir)
    )


def order_book_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hub's volume per price level and cumulative volume from the best price."""
    return order_books.depth(read_orders(spark, data_dir), read_hubs(spark, data_dir))


def volume_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean remaining volume per item, side and price within the default price band."""
    return order_books.volume_by_price(
        filters.filter_by_price_band(read_orders(spark, data_dir))
    )


def orders_against_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare best order prices with the latest published average price as of each snapshot."""
    orders = read_orders(spark, data_dir)
    prices = read_prices(spark, data_dir)
    return order_books.compare_to_average_price(orders, prices)


def item_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's price band by iteratively removing outliers until none remain."""
    return price_bands(read_orders(spark, data_dir))


def daily_trade_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily traded volume per item and region, inferred from drops in remaining volume."""
    return store_daily_trades(
        read_orders(spark, data_dir), new_scratch_path(spark, "daily-trades")
    )


def _read_hub_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_by_hubs(
        read_orders(spark, data_dir), read_hubs(spark, data_dir)
    )


def _read_order_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_orders(spark, data_dir).select(*ORDER_SNAPSHOT_COLUMNS)
