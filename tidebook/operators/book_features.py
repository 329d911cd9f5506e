"""Point-in-time order book features for each item, without look-ahead bias.

Regions are snapshotted independently and may have gaps. The book as of a given time combines each
region's latest snapshot strictly before that time, regardless of age. An item missing from that
snapshot has no orders in the region. Orders are pre-aggregated to one row per item and regional
snapshot before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.operators.cleaning import first_orders
from tidebook.operators.joins import attach_group_stats, union_by_name
from tidebook.workspace import materialize

BOOK_FEATURES = (
    "order_count",
    "oldest_snapshot",
    "best_bid",
    "best_ask",
    "buy_volume",
    "sell_volume",
    "volume_imbalance",
)

_REQUIRED_COLUMNS = ["region_id", "type_id", "is_buy_order", "price", "volume_remain"]
_CAPTURE_KEY = ["region_id", "snapshot_ts"]


def add_book_features(df: DataFrame, time_column: str, orders: DataFrame) -> DataFrame:
    """Add the ``BOOK_FEATURES`` to ``df``, which must have at most one row per ``type_id`` and hour.

    For an empty order book, counts and volumes are 0 and the other features are null.
    """
    books = materialize(_aggregate_regional_books(orders), "regional-books")
    snapshots = books.groupBy(*_CAPTURE_KEY).agg(F.count("*").alias("items"))
    times = df.select(F.col(time_column).alias("time")).distinct()
    matched_snapshots = materialize(
        _match_captures_to_times(snapshots, times), "served-times"
    )
    buy_volume = F.col("buy_volume")
    sell_volume = F.col("sell_volume")
    features = (
        attach_group_stats(books, matched_snapshots, _CAPTURE_KEY, "items")
        .withColumn(time_column, F.explode("times"))
        .groupBy("type_id", time_column)
        .agg(
            F.min("snapshot_ts").alias("oldest_snapshot"),
            F.max("best_bid").alias("best_bid"),
            F.min("best_ask").alias("best_ask"),
            *(
                F.sum(name).alias(name)
                for name in ("order_count", "buy_volume", "sell_volume")
            ),
        )
    )
    return (
        df.join(features, ["type_id", time_column], "left")
        .fillna(0, ["order_count", "buy_volume", "sell_volume"])
        .withColumn(
            "volume_imbalance",
            F.try_divide(buy_volume - sell_volume, buy_volume + sell_volume),
        )
        .select(*df.columns, *BOOK_FEATURES)
    )


def _aggregate_regional_books(orders: DataFrame) -> DataFrame:
    is_buy = F.col("is_buy_order")
    price = F.col("price")
    volume = F.col("volume_remain")
    return (
        first_orders(orders, _REQUIRED_COLUMNS)
        .dropna(subset=_REQUIRED_COLUMNS)
        .groupBy(*_CAPTURE_KEY, "type_id")
        .agg(
            F.count("*").alias("order_count"),
            F.max(F.when(is_buy, price)).alias("best_bid"),
            F.min(F.when(~is_buy, price)).alias("best_ask"),
            F.sum(F.when(is_buy, volume)).alias("buy_volume"),
            F.sum(F.when(~is_buy, volume)).alias("sell_volume"),
        )
    )


def _match_captures_to_times(snapshots: DataFrame, times: DataFrame) -> DataFrame:
    """Add the ``times`` after each snapshot, up to and including its region's next snapshot.

    Both inputs have hourly granularity, so the date range bounds the size of the combined timeline.
    """
    timeline = union_by_name(
        times.select(F.col("time").alias("snapshot_ts"), "time"),
        snapshots.select("snapshot_ts").distinct(),
    )
    running_count = F.count("time").over(Window.orderBy("snapshot_ts"))
    offsets = (
        timeline.withColumn("passed", running_count)
        .where(F.isnull("time"))
        .drop("time")
    )
    sorted_times = times.agg(F.sort_array(F.collect_list("time"))).scalar()
    next_offset = F.lead("passed").over(
        Window.partitionBy("region_id").orderBy("snapshot_ts")
    )
    slice_length = F.coalesce("following", F.size("times")) - F.col("passed")
    return (
        snapshots.join(offsets, "snapshot_ts")
        .withColumn("following", next_offset)
        .withColumn("times", sorted_times)
        .select(
            *snapshots.columns,
            F.slice("times", F.col("passed") + 1, slice_length).alias("times"),
        )
    )
