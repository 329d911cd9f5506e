"""Snapshot deduplication, and detection and capping of price outliers."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.stats import IQR_MULTIPLIER, QUARTILES, tukey_fences
from tidebook.functions.values import (
    double,
    has_value,
    nan_to_null,
    replace_nan_with_null,
)
from tidebook.operators.ordering import first_per_key, nulls_last
from tidebook.operators.quantiles import as_series, series_quantiles
from tidebook.schemas import ORDER_KEY, PRICE_KEY
from tidebook.workspace import materialize

PRICE_VALUES = ("average_price", "adjusted_price")

# Deduplication keeps the first row in ascending order of these columns.
PRICE_PRECEDENCE = ("seq", "file_path", *PRICE_VALUES)
ORDER_PRECEDENCE = (
    "volume_remain",
    "price",
    "region_id",
    "system_id",
    "location_id",
    "type_id",
    "is_buy_order",
    "volume_total",
    "issued",
    "duration",
)


class Fences(NamedTuple):
    """A column's quartiles and outlier fences; all ``None`` if it has no values."""

    q1: float | None = None
    median: float | None = None
    q3: float | None = None
    lower_fence: float | None = None
    upper_fence: float | None = None

    @classmethod
    def around(
        cls, quartiles: Sequence[float] | None, factor: float = IQR_MULTIPLIER
    ) -> Fences:
        return (
            cls(*quartiles, *tukey_fences(quartiles[0], quartiles[2], factor))
            if quartiles
            else cls()
        )

    def columns(self, *names: str) -> list[Column]:
        """Return the named fields (all five by default) as literal columns."""
        return [
            double(getattr(self, name)).alias(name) for name in names or self._fields
        ]

    def excludes(self, column: str) -> Column:
        """Return a predicate that is true for values strictly outside the fences."""
        in_range = F.col(column).between(
            double(self.lower_fence), double(self.upper_fence)
        )
        return has_value(column) & ~in_range


class CleanPrices(NamedTuple):
    """One price row per item and snapshot, and the cap applied to ``average_price``."""

    rows: DataFrame
    cap: float | None


def exact_fences(df: DataFrame, column: str, factor: float = IQR_MULTIPLIER) -> Fences:
    quartiles = series_quantiles(as_series(df, F.col(column)), QUARTILES)
    return Fences.around(quartiles.get(0), factor)


def approximate_fences(df: DataFrame, column: str, accuracy: int = 10_000) -> Fences:
    """Estimate fences in one pass; quartiles have a relative rank error of at most ``1 / accuracy``."""
    approx_quartiles = F.percentile_approx(
        nan_to_null(column), list(QUARTILES), accuracy
    )
    return Fences.around(df.agg(approx_quartiles).first()[0])


def find_outliers(df: DataFrame, column: str, fences: Fences) -> DataFrame:
    """Return the rows outside the fences, with their ``direction`` and the fence values."""
    direction = F.when(F.col(column) < double(fences.lower_fence), "low").otherwise(
        "high"
    )
    return df.where(fences.excludes(column)).select(
        "*", direction.alias("direction"), *fences.columns("lower_fence", "upper_fence")
    )


def outlier_summary(df: DataFrame, column: str, fences: Fences) -> DataFrame:
    """Return a single row with the value count, quartiles, fences and outlier count."""
    return df.agg(
        F.count(nan_to_null(column)).alias("price_count"),
        *fences.columns(),
        F.count_if(fences.excludes(column)).alias("outlier_rows"),
    )


def capped(price: Column, cap: float | None) -> Column:
    """Limit ``price`` to ``cap``. Unlike ``least``, this preserves null prices."""
    return F.when(price > double(cap), double(cap)).otherwise(price)


def first_prices(prices: DataFrame) -> DataFrame:
    """Deduplicate by item and snapshot, keeping the first row loaded even if its price is null.

    This leaves at most one row per item and hour, so downstream windows over an item's history
    are bounded by the date range rather than by the size of the table.
    """
    precedence = [name for name in PRICE_PRECEDENCE if name in prices.columns]
    df = replace_nan_with_null(prices.select(*PRICE_KEY, *precedence))
    if "seq" in precedence and "file_path" not in precedence:
        # The load sequence number is unique, so a hash aggregate can deduplicate without sorting.
        return df.groupBy(*PRICE_KEY).agg(
            F.min("seq").alias("seq"),
            *(F.min_by(name, "seq").alias(name) for name in precedence[1:]),
        )
    return first_per_key(df, PRICE_KEY, nulls_last(precedence))


def clean_prices(prices: DataFrame, cap: float | None = None) -> CleanPrices:
    """Deduplicate prices, then cap ``average_price`` and flag affected rows in ``was_capped``.

    A single cap applies to all items. It defaults to the upper fence of the deduplicated prices.
    """
    deduped = first_prices(prices)
    if cap is None:
        deduped = materialize(deduped.drop("file_path"), "first-prices")
        cap = exact_fences(deduped, "average_price").upper_fence
    price = F.col("average_price")
    was_capped = F.coalesce(price > double(cap), F.lit(False))
    return CleanPrices(
        deduped.withColumns(
            {"average_price": capped(price, cap), "was_capped": was_capped}
        ),
        cap,
    )


def first_orders(
    orders: DataFrame, columns: Sequence[str] = ORDER_PRECEDENCE
) -> DataFrame:
    """Deduplicate to one row per order and hourly snapshot, returning the key and ``columns``."""
    precedence = _required_precedence_columns(columns)
    df = replace_nan_with_null(orders.select(*ORDER_KEY, *precedence))
    return first_per_key(df, ORDER_KEY, nulls_last(precedence)).select(
        *ORDER_KEY, *columns
    )


def count_order_duplicates(orders: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like :func:`first_orders`, but add ``row_count`` and ``duplicate_rows`` (exact duplicates)."""
    sort_keys = [
        sort_key
        for name in _required_precedence_columns(columns)
        for sort_key in (F.isnull(name).alias(f"_no_{name}"), F.col(name))
    ]
    return (
        replace_nan_with_null(orders)
        .groupBy(*orders.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*ORDER_KEY)
        .agg(
            F.min(F.struct(*sort_keys)).alias("_kept"),
            F.sum("_copies").alias("row_count"),
            F.sum(F.col("_copies") - 1).alias("duplicate_rows"),
        )
        .select(
            *ORDER_KEY,
            *(f"_kept.{name}" for name in columns),
            "row_count",
            "duplicate_rows",
        )
    )


def _required_precedence_columns(columns: Sequence[str]) -> tuple[str, ...]:
    """Return the shortest prefix of ``ORDER_PRECEDENCE`` that contains all of ``columns``.

    Later tie-breakers cannot affect the requested columns, so they can be pruned.
    """
    return ORDER_PRECEDENCE[: max(map(ORDER_PRECEDENCE.index, columns)) + 1]
