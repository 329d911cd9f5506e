"""Row filters. Predicates use stored columns, so they are pushed down to the Parquet scan."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.values import has_value


class PriceBand(NamedTuple):
    """A price range with exclusive bounds. Prices outside it are treated as outliers."""

    low: float = 10.0
    high: float = 200.0

    def contains(self, column: str = "price") -> Column:
        return (F.col(column) > self.low) & (F.col(column) < self.high)


def filter_by_item(df: DataFrame, type_id: int) -> DataFrame:
    return df.where(F.col("type_id") == type_id)


def filter_by_items(df: DataFrame, type_ids: Collection[int]) -> DataFrame:
    """Filter to the given items. No-op if ``type_ids`` is empty or ``df`` lacks ``type_id``."""
    if not type_ids or "type_id" not in df.columns:
        return df
    return df.where(F.col("type_id").isin(sorted(set(type_ids))))


def filter_by_item_and_system(
    orders_df: DataFrame, type_id: int, system_id: int
) -> DataFrame:
    return filter_by_item(orders_df, type_id).where(F.col("system_id") == system_id)


def filter_by_price_band(
    orders_df: DataFrame, band: PriceBand = PriceBand()
) -> DataFrame:
    return orders_df.where(band.contains())


def filter_by_hubs(orders_df: DataFrame, hubs_df: DataFrame) -> DataFrame:
    """Return orders located in a hub. The planner broadcasts ``hubs_df`` if it is small enough."""
    return orders_df.join(hubs_df.select("system_id"), "system_id", "left_semi")


def filter_priced_orders(orders_df: DataFrame) -> DataFrame:
    """Return orders that have an item ID and a price."""
    return orders_df.where(F.isnotnull("type_id") & has_value("price"))


def filter_quotes(orders_df: DataFrame) -> DataFrame:
    """Return orders that have an item ID, a price and a side (buy or sell)."""
    return filter_priced_orders(orders_df).where(F.isnotnull("is_buy_order"))
