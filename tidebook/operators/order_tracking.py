"""Track orders across captures and measure market coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.functions.times import parse_timestamp
from tidebook.functions.values import replace_nan_with_null
from tidebook.operators.cleaning import first_orders
from tidebook.operators.ordering import first_per_key, nulls_last
from tidebook.operators.profile import with_capture_number
from tidebook.schemas import ORDER_CORE_FIELDS

# Tie-breakers for an order with multiple rows in its latest capture; the lowest values are kept.
LATEST_STATE_PRECEDENCE = (
    "volume_remain",
    "price",
    "type_id",
    "system_id",
    "is_buy_order",
)


def most_captured_order(orders: DataFrame) -> int | None:
    """Return the ID of the order with the most rows, breaking ties by lowest ID."""
    top_row = (
        orders.groupBy("order_id").count().orderBy(F.desc("count"), "order_id").first()
    )
    return top_row["order_id"] if top_row else None


def order_history(orders: DataFrame, order_id: int | None) -> DataFrame:
    """Return all rows for one order, with its captures numbered from 1."""
    order_rows = replace_nan_with_null(
        orders.where(F.col("order_id") == F.lit(order_id))
    )
    return with_capture_number(order_rows, "snapshot_ts")


def sightings(orders: DataFrame) -> DataFrame:
    """Count rows and distinct captures per item, system and order."""
    return (
        orders.where(F.isnotnull("type_id"))
        .groupBy("type_id", "system_id", "order_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("snapshot_ts").alias("capture_count"),
        )
    )


def latest_states(orders: DataFrame) -> DataFrame:
    """Return the latest state of each order. This operation is idempotent."""
    states = replace_nan_with_null(orders.select(*ORDER_CORE_FIELDS, "snapshot_ts"))
    order_by = [F.desc("snapshot_ts"), *nulls_last(LATEST_STATE_PRECEDENCE)]
    return first_per_key(states.where(F.isnotnull("order_id")), ["order_id"], order_by)


def lifecycles(orders: DataFrame) -> DataFrame:
    """Summarize each order's observed lifetime, price changes and total volume decrease."""
    snapshot_ts = F.col("snapshot_ts")
    price = F.col("price")
    volume = F.col("volume_remain")
    preceding_window = (
        Window.partitionBy("order_id")
        .orderBy(snapshot_ts)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    priced_ts = F.when(price.isNotNull(), snapshot_ts)
    return (
        first_orders(orders, ["volume_remain", "price"])
        .withColumns(
            {
                "repriced": price
                != F.last(price, ignorenulls=True).over(preceding_window),
                "decrease": F.last(volume, ignorenulls=True).over(preceding_window)
                - volume,
            }
        )
        .groupBy("order_id")
        .agg(
            F.min(snapshot_ts).alias("first_seen"),
            F.max(snapshot_ts).alias("last_seen"),
            F.count("*").alias("capture_count"),
            F.min_by(price, priced_ts).alias("first_price"),
            F.max_by(price, priced_ts).alias("last_price"),
            F.count_if("repriced").alias("price_changes"),
            F.sum(F.greatest("decrease", F.lit(0))).alias("volume_drop"),
        )
        .withColumn(
            "still_open", F.col("last_seen") == orders.agg(F.max(snapshot_ts)).scalar()
        )
    )


def book_changes(orders: DataFrame) -> DataFrame:
    """Count orders added, removed, retained or repriced since each region's previous capture.

    To avoid a self-join, each row records when its order was last seen in the region. Retained
    orders are those last seen in the region's previous capture. The added and removed counts are
    then derived from the sizes of the two order books.
    """
    deduplicated = first_orders(
        orders.where(F.isnotnull("region_id")), ["region_id", "price"]
    )
    order_window = Window.partitionBy("order_id", "region_id").orderBy("snapshot_ts")
    captures = (
        deduplicated.withColumns(
            {
                "seen_before": F.lag("snapshot_ts").over(order_window),
                "repriced": F.col("price") != F.lag("price").over(order_window),
            }
        )
        .groupBy("region_id", "snapshot_ts", "seen_before")
        .agg(F.count("*").alias("orders"), F.count_if("repriced").alias("repriced"))
        .groupBy("region_id", "snapshot_ts")
        .agg(
            F.sum("orders").alias("size"),
            F.max(F.struct("seen_before", "orders", "repriced")).alias("freshest"),
        )
    )
    region_window = Window.partitionBy("region_id").orderBy("snapshot_ts")
    has_retained_orders = F.col("freshest.seen_before") == F.col("previous_ts")
    retained_count = F.when(has_retained_orders, F.col("freshest.orders")).otherwise(0)
    return (
        captures.withColumns(
            {
                "previous_ts": F.lag("snapshot_ts").over(region_window),
                "previous_size": F.lag("size").over(region_window),
            }
        )
        .where(F.isnotnull("previous_ts"))
        .select(
            "region_id",
            "snapshot_ts",
            "previous_ts",
            (F.col("size") - retained_count).alias("new_orders"),
            (F.col("previous_size") - retained_count).alias("gone_orders"),
            retained_count.alias("kept_orders"),
            F.when(has_retained_orders, F.col("freshest.repriced"))
            .otherwise(0)
            .alias("repriced_orders"),
        )
    )


def issued_times(orders: DataFrame) -> DataFrame:
    """Parse each order's distinct ``issued`` strings as timestamps and add a ``parse_state``."""
    raw_issued = F.col("issued")
    parse_state = (
        F.when(parse_timestamp(raw_issued).isNotNull(), "strict")
        .when(F.isnotnull("issued_at"), "lenient")
        .when(F.trim(raw_issued) != "", "invalid")
        .otherwise("missing")
    )
    return (
        orders.select("order_id", "issued")
        .distinct()
        .withColumn("issued_at", parse_timestamp(raw_issued, strict=False))
        .withColumn("parse_state", parse_state)
    )


def region_coverage(
    regions: DataFrame, hubs: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the collector's coverage statistics for every region, including missed captures."""
    region_stats = orders.groupBy("region_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("type_id").alias("item_count"),
        F.count_distinct("snapshot_ts").alias("capture_count"),
        F.max("snapshot_ts").alias("last_capture"),
    )
    hub_regions = hubs.select("region_id", F.lit(True).alias("has_hub")).distinct()
    total_captures = orders.agg(F.count_distinct("snapshot_ts")).scalar()
    count_columns = ("row_count", "item_count", "capture_count")
    return (
        regions.join(hub_regions, "region_id", "left")
        .join(region_stats, "region_id", "left")
        .fillna({"has_hub": False, **dict.fromkeys(count_columns, 0)})
        .select(
            "region_id",
            "region_name",
            "has_hub",
            *count_columns,
            (total_captures - F.col("capture_count")).alias("missed_captures"),
            "last_capture",
        )
    )


def approximate_activity(orders: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Estimate distinct orders and items per region, both daily and overall (null date).

    Only the HyperLogLog sketches are shuffled, since they are fixed-size and merge in any order.
    """
    return (
        orders.where(F.isnotnull("region_id"))
        .withColumn("snapshot_date", F.col("snapshot_ts").cast("date"))
        .groupingSets(
            [["region_id", "snapshot_date"], ["region_id"]],
            "region_id",
            "snapshot_date",
        )
        .agg(
            F.count("*").alias("row_count"),
            F.approx_count_distinct("order_id", relative_error).alias("order_estimate"),
            F.approx_count_distinct("type_id", relative_error).alias("item_estimate"),
        )
    )
