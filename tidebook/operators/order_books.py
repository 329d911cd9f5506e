"""Order book analytics: quotes, price ranges, market depth and price comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.stats import QUARTILES
from tidebook.guards import collect_at_most
from tidebook.operators.cleaning import first_orders, first_prices
from tidebook.operators.filters import (
    PriceBand,
    filter_by_hubs,
    filter_priced_orders,
    filter_quotes,
)
from tidebook.operators.joins import as_of_join
from tidebook.operators.ordering import ROWS_PER_TASK, running_totals

MAX_HUBS = 1_000

MARKET_KEY = ("type_id", "system_id")
BOOK_KEY = (*MARKET_KEY, "snapshot_ts")
BOOK_SIDE_KEY = (*BOOK_KEY, "is_buy_order")
PRICE_POINT_KEY = ("type_id", "is_buy_order", "price")


def price_ranges(orders_df: DataFrame, band: PriceBand = PriceBand()) -> DataFrame:
    """Return the min and max price per item, system and side, overall and within ``band``."""
    in_band_price = F.when(band.contains(), F.col("price"))
    return (
        filter_priced_orders(orders_df)
        .groupBy(*MARKET_KEY, "is_buy_order")
        .agg(
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.min(in_band_price).alias("band_min_price"),
            F.max(in_band_price).alias("band_max_price"),
        )
    )


def daily_hub_ranges(orders_df: DataFrame, hubs_df: DataFrame) -> DataFrame:
    """Return the daily price range per item, hub and side."""
    return (
        filter_quotes(orders_df)
        .join(hubs_df.select("system_id", "hub_name"), "system_id")
        .withColumn("snapshot_date", F.col("snapshot_ts").cast("date"))
        .groupBy("snapshot_date", *MARKET_KEY, "is_buy_order", "hub_name")
        .agg(
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.count("*").alias("row_count"),
        )
    )


def hub_summary(orders_df: DataFrame, hubs_df: DataFrame) -> DataFrame:
    """Return the row count, distinct order count and price range per hub and side."""
    return (
        orders_df.join(hubs_df.select("system_id", "hub_name"), "system_id")
        .groupBy("system_id", "is_buy_order", "hub_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def volume_by_price(orders_df: DataFrame) -> DataFrame:
    """Return the mean remaining volume per item, side and exact price."""
    return (
        filter_quotes(orders_df)
        .where(F.isnotnull("volume_remain"))
        .groupBy(*PRICE_POINT_KEY)
        .agg(
            F.count("*").alias("row_count"), F.avg("volume_remain").alias("mean_volume")
        )
    )


def approximate_quartiles(orders_df: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Return price quartiles per item and side, with relative rank error up to ``1 / accuracy``."""
    quartile_names = ("q1", "median", "q3")
    quartiles = F.percentile_approx("price", list(QUARTILES), accuracy)
    return (
        filter_quotes(orders_df)
        .groupBy("type_id", "is_buy_order")
        .agg(
            F.count("*").alias("price_count"),
            F.min("price").alias("min_price"),
            *(
                quartiles[index].alias(name)
                for index, name in enumerate(quartile_names)
            ),
            F.max("price").alias("max_price"),
        )
    )


def best_quotes(orders_df: DataFrame) -> DataFrame:
    """Return the best bid, best ask, spread and order counts per item, system and capture."""
    return (
        _best_bid_and_ask(orders_df, *BOOK_KEY, "order_id")
        .groupBy(*BOOK_KEY)
        .agg(
            F.max("bid").alias("best_bid"),
            F.min("ask").alias("best_ask"),
            (F.min("ask") - F.max("bid")).alias("spread"),
            F.count("bid").alias("buy_orders"),
            F.count("ask").alias("sell_orders"),
        )
    )


def find_cross_hub_arbitrage(orders_df: DataFrame, hubs_df: DataFrame) -> DataFrame:
    """Find hub pairs where an item's ask in one is below its bid in the other at the same capture.

    A single aggregation produces one row per item and capture with every hub's best bid and ask.
    Only the few rows whose highest bid exceeds their lowest ask are then exploded into hub pairs.
    """
    hub_ids = [
        row[0] for row in collect_at_most(hubs_df.select("system_id"), MAX_HUBS, "hubs")
    ]
    bid, ask = _bid_ask_columns()

    def aggregate_best_quote(hub_id: int | None) -> Column:
        system_id = F.lit(hub_id).cast("bigint")
        is_in_hub = F.col("system_id") == system_id
        return F.struct(
            system_id.alias("system_id"),
            F.max(F.when(is_in_hub, bid)).alias("bid"),
            F.min(F.when(is_in_hub, ask)).alias("ask"),
        )

    crossed_markets_df = (
        filter_quotes(orders_df.where(F.col("system_id").isin(hub_ids)))
        .groupBy("type_id", "snapshot_ts")
        .agg(F.array(*map(aggregate_best_quote, hub_ids or [None])).alias("hubs"))
        .where(F.array_max("hubs.bid") > F.array_min("hubs.ask"))
    )
    offer = F.col("offer")
    higher_bids = F.filter(
        "hubs",
        lambda hub: (hub["bid"] > offer["ask"])
        & (hub["system_id"] != offer["system_id"]),
    )
    return (
        crossed_markets_df.withColumn("offer", F.explode("hubs"))
        .withColumn("demand", F.explode(higher_bids))
        .select(
            "type_id",
            "snapshot_ts",
            F.col("offer.system_id").alias("from_system_id"),
            F.col("demand.system_id").alias("to_system_id"),
            F.col("offer.ask").alias("ask_price"),
            F.col("demand.bid").alias("bid_price"),
        )
        .withColumn("price_gap", F.col("bid_price") - F.col("ask_price"))
    )


def depth(
    orders_df: DataFrame, hubs_df: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return each hub's order book depth: volume per price level and cumulative from the best."""
    deduped_df = first_orders(
        orders_df, [*MARKET_KEY, "is_buy_order", "price", "volume_remain"]
    )
    levels_df = (
        filter_by_hubs(
            filter_quotes(deduped_df).where(F.isnotnull("volume_remain")), hubs_df
        )
        .groupBy(*BOOK_SIDE_KEY, "price")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("volume_remain").alias("level_volume"),
        )
    )
    price_priority = F.when(F.col("is_buy_order"), -F.col("price")).otherwise(
        F.col("price")
    )
    totals = {"price_level": F.lit(1), "cumulative_volume": F.col("level_volume")}
    return running_totals(
        levels_df, BOOK_SIDE_KEY, price_priority, totals, rows_per_task
    ).select(
        *BOOK_SIDE_KEY,
        F.col("price_level").cast("int"),
        "price",
        "order_count",
        "level_volume",
        "cumulative_volume",
    )


def compare_to_average_price(orders_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Compare the best price per item, capture and side to the average price as of that capture."""
    average_prices_df = (
        first_prices(prices_df.where(F.isnotnull("type_id")).drop("adjusted_price"))
        .where(F.isnotnull("average_price"))
        .select(
            "type_id", "average_price", F.col("processed_timestamp").alias("price_time")
        )
    )
    best_quotes_df = _best_bid_and_ask(orders_df, "type_id", "snapshot_ts")
    unpivoted_sides = F.stack(F.lit(2), F.lit(True), "bid", F.lit(False), "ask")
    return (
        as_of_join(
            best_quotes_df, average_prices_df, "type_id", "snapshot_ts", "price_time"
        )
        .select(
            "type_id",
            "snapshot_ts",
            unpivoted_sides.alias("is_buy_order", "best_price"),
            "average_price",
            "price_time",
        )
        .where(F.isnotnull("best_price"))
        .withColumn("price_ratio", F.try_divide("best_price", "average_price"))
    )


def _bid_ask_columns() -> tuple[Column, Column]:
    """Split an order's price into bid and ask columns. The opposite side's column is null."""
    is_buy_order = F.col("is_buy_order")
    price = F.col("price")
    return F.when(is_buy_order, price), F.when(~is_buy_order, price)


def _best_bid_and_ask(orders_df: DataFrame, *keys: str) -> DataFrame:
    bid, ask = _bid_ask_columns()
    return (
        filter_quotes(orders_df)
        .groupBy(*keys)
        .agg(F.max(bid).alias("bid"), F.min(ask).alias("ask"))
    )
