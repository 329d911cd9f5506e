"""Infer trades from decreases in an order's remaining volume between consecutive observations.

The feed lists only open orders. An order that disappears may have been filled, cancelled or missed,
so it is not counted as a trade and the resulting volumes are a lower bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.operators.cleaning import first_orders

TRADING_DAY_KEY = ("snapshot_date", "region_id", "type_id")

_REQUIRED_COLUMNS = ["volume_remain", "price", "region_id", "type_id"]


def infer_traded_units(orders: DataFrame) -> DataFrame:
    """Return one row per order and capture, with the ``units`` traded since its previous row.

    ``units`` is null for an order's first observation and when the volume did not decrease.
    Observations missing an item, region, price or volume are dropped, and the rest are compared
    regardless of the time between them.
    """
    order_window = Window.partitionBy("order_id").orderBy("snapshot_ts")
    decrease = F.lag("volume_remain").over(order_window) - F.col("volume_remain")
    valid_orders = first_orders(orders, _REQUIRED_COLUMNS).dropna(
        subset=_REQUIRED_COLUMNS
    )
    return valid_orders.withColumn("units", F.when(decrease > 0, decrease))


def daily_trades(orders: DataFrame) -> DataFrame:
    """Aggregate order counts and trade counts, volumes and prices by day, region and item.

    A trade takes its day, item, region and price from the observation that shows the decrease.
    Groups without trades have zero sums and null prices.
    """
    units = F.col("units")
    trade_price = F.when(units.isNotNull(), F.col("price"))
    # Rows are already partitioned by order_id, so counting distinct orders needs no extra shuffle.
    per_order = (
        infer_traded_units(orders)
        .withColumn("snapshot_date", F.col("snapshot_ts").cast("date"))
        .groupBy("order_id", *TRADING_DAY_KEY)
        .agg(
            F.count(units).alias("trades"),
            F.sum(units).alias("units"),
            F.sum(units * F.col("price")).alias("turnover"),
            F.min(trade_price).alias("low"),
            F.max(trade_price).alias("high"),
        )
    )
    return per_order.groupBy(*TRADING_DAY_KEY).agg(
        F.count("*").alias("order_count"),
        F.sum("trades").alias("trade_count"),
        F.zeroifnull(F.sum(units)).alias("traded_volume"),
        F.zeroifnull(F.sum("turnover")).alias("turnover"),
        (F.sum("turnover") / F.sum(units)).alias("mean_trade_price"),
        F.min("low").alias("low_price"),
        F.max("high").alias("high_price"),
    )
