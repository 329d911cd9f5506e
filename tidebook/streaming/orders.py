"""Maintain tables from a stream of orders that may contain duplicate and out-of-order rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.values import replace_nan_with_null
from tidebook.operators.order_books import MARKET_KEY, daily_hub_ranges
from tidebook.sources.keyed import KeyedTable
from tidebook.streaming.sinks import upsert_stream

_DAY_KEY = ("snapshot_date", *MARKET_KEY, "is_buy_order")


def track_daily_ranges(
    orders: DataFrame, hubs: DataFrame, output: str, checkpoint: str
) -> DataFrame:
    """Maintain daily price ranges per item, hub and side. A batch reads only the days it covers."""

    def build_updates(batch: DataFrame, table: KeyedTable) -> DataFrame:
        return table.combined_with(daily_hub_ranges(batch, hubs), _merge_daily_ranges)

    table = KeyedTable(orders.sparkSession, output, _DAY_KEY)
    projected_orders = orders.select(
        "snapshot_ts", *MARKET_KEY, "is_buy_order", "price"
    )
    upsert_stream(projected_orders, table, checkpoint, build_updates)
    return table.read()


def track_sightings(orders: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Maintain each order's row and capture counts, first and last seen times, and price range.

    The table stores each order's capture hours, at most one entry per hour of its lifetime, so
    that a duplicate in a later batch is not counted as a new capture.
    """

    def build_updates(batch: DataFrame, table: KeyedTable) -> DataFrame:
        return table.combined_with(
            _summarize_orders(batch), _merge_order_summaries
        ).withColumns(
            {
                "capture_count": F.size("captures").cast("bigint"),
                "first_seen": F.array_min("captures"),
                "last_seen": F.array_max("captures"),
            }
        )

    table = KeyedTable(orders.sparkSession, output, ["order_id"])
    upsert_stream(
        orders.select("order_id", "snapshot_ts", "price"),
        table,
        checkpoint,
        build_updates,
    )
    summary_columns = ("row_count", "capture_count", "first_seen", "last_seen")
    return table.read().select("order_id", *summary_columns, "min_price", "max_price")


def _merge_daily_ranges(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy(*_DAY_KEY).agg(
        F.max("hub_name").alias("hub_name"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.sum("row_count").alias("row_count"),
    )


def _summarize_orders(orders: DataFrame) -> DataFrame:
    return (
        replace_nan_with_null(orders)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("row_count"),
            F.collect_set("snapshot_ts").alias("captures"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def _merge_order_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("order_id").agg(
        F.sum("row_count").alias("row_count"),
        F.array_distinct(F.flatten(F.collect_list("captures"))).alias("captures"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )
