"""Lag, rolling, change and calendar features of cleaned prices.

Lags are row-based, not time-based, and rows with a null price are not skipped. Rolling statistics
are computed from the lag columns, so all features together cost one shuffle and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.functions.stats import mean_across, std_across
from tidebook.functions.times import is_weekend
from tidebook.operators import fills
from tidebook.operators.ordering import top_per_key
from tidebook.schemas import PRICE_KEY

CAPTURE_INTERVAL = timedelta(hours=12)
WINDOW_ROWS = 5

LAGS = tuple(f"price_lag_{offset}" for offset in range(1, WINDOW_ROWS))
TREND_FEATURES = ("price_change", "rolling_mean_5", "rolling_std_5")
HISTORY_FEATURES = (*LAGS, *TREND_FEATURES)
CALENDAR_FEATURES = ("day_of_week", "is_weekend", "month", "hour")


def add_lags(prices_df: DataFrame, num_lags: int = len(LAGS)) -> DataFrame:
    """Add price lags 1 to ``num_lags`` per item. Rows with a null ``type_id`` get null lags."""
    window = Window.partitionBy("type_id").orderBy("processed_timestamp")
    lags = {
        f"price_lag_{offset}": F.lag("_price", offset).over(window)
        for offset in range(1, num_lags + 1)
    }
    return (
        prices_df.withColumn("_price", _item_price()).withColumns(lags).drop("_price")
    )


def add_price_change(prices_df: DataFrame) -> DataFrame:
    """Add ``price_lag_1`` and ``price_change``, the difference from the previous price."""
    change = F.col("average_price") - F.col("price_lag_1")
    return add_lags(prices_df, 1).withColumn("price_change", change)


def add_trend(df: DataFrame, recent_prices: Sequence[Column]) -> DataFrame:
    """Add the latest change, rolling mean and standard deviation of five prices, newest first."""
    return df.withColumns(
        {
            "price_change": recent_prices[0] - recent_prices[1],
            "rolling_mean_5": mean_across(recent_prices),
        }
    ).withColumn("rolling_std_5", std_across(recent_prices, F.col("rolling_mean_5")))


def add_calendar(df: DataFrame) -> DataFrame:
    """Add the weekday (Monday is 0), weekend flag, month and hour of the capture."""
    timestamp = F.col("processed_timestamp")
    values = (
        F.weekday(timestamp),
        is_weekend(timestamp),
        F.month(timestamp),
        F.hour(timestamp),
    )
    return df.withColumns(dict(zip(CALENDAR_FEATURES, values)))


def add_features(clean_df: DataFrame) -> DataFrame:
    """Add all features without filling nulls. Trend features include the current row's price."""
    return add_calendar(
        add_trend(add_lags(clean_df), [_item_price(), *map(F.col, LAGS)])
    )


def add_causal_features(clean_df: DataFrame) -> DataFrame:
    """Add all features from earlier prices only, lagging the trend features by one row."""
    oldest_lag = f"price_lag_{WINDOW_ROWS}"
    lagged_prices = [F.col(name) for name in (*LAGS, oldest_lag)]
    return add_calendar(add_trend(add_lags(clean_df, WINDOW_ROWS), lagged_prices)).drop(
        oldest_lag
    )


def filter_complete_rows(features_df: DataFrame) -> DataFrame:
    """Return the rows usable for training: those with a ``type_id``, both prices and every lag."""
    price_columns = ("average_price", "adjusted_price")
    return features_df.dropna(subset=["type_id", *price_columns, *LAGS]).select(
        *PRICE_KEY, *price_columns, *HISTORY_FEATURES, *CALENDAR_FEATURES
    )


def feature_table(clean_df: DataFrame, type_id: int | None = None) -> DataFrame:
    """Build the feature table for analysis, optionally filtered to one item.

    A null ``price_change`` is forward-filled, then backward-filled, across the whole table, so the
    value may come from another item.
    """
    features_df = add_features(clean_df).select(
        *PRICE_KEY, "average_price", *HISTORY_FEATURES
    )
    return add_calendar(
        fills.with_table_neighbours(features_df, "price_change", type_id)
        .withColumn("price_change", fills.fill_from_neighbours("price_change", "table"))
        .select(*features_df.columns)
    )


def compare_fill_strategies(clean_df: DataFrame) -> DataFrame:
    """Return price changes with four fill variants: by table or item, backward or forward first."""
    changes_df = add_price_change(clean_df).select(*PRICE_KEY, "price_change")
    neighbours_df = fills.with_item_neighbours(changes_df, "price_change")
    return fills.with_table_neighbours(neighbours_df, "price_change").select(
        *changes_df.columns,
        *(
            fills.fill_from_neighbours("price_change", scope, side == "next").alias(
                f"{scope}_{side}_first"
            )
            for scope in ("table", "item")
            for side in ("next", "previous")
        ),
    )


def recent_history(prices_df: DataFrame) -> DataFrame:
    """Collect each item's latest five rows into the array ``recent``, newest first.

    This is all the state needed for an item's current features. Input rows must be unique per item
    and capture.
    """
    value_columns = [name for name in prices_df.columns if name not in PRICE_KEY]
    item_prices_df = prices_df.where(F.isnotnull("type_id"))
    latest_df = top_per_key(
        item_prices_df, ["type_id"], [F.desc("processed_timestamp")], WINDOW_ROWS
    )
    recent_rows = F.collect_list(F.struct("processed_timestamp", *value_columns))
    return latest_df.groupBy("type_id").agg(
        F.sort_array(recent_rows, asc=False).alias("recent")
    )


def latest_features(history_df: DataFrame) -> DataFrame:
    """Add the latest timestamp, price and features to the output of :func:`recent_history`."""
    prices = _recent_prices()
    latest_df = history_df.withColumns(
        {
            "processed_timestamp": F.col("recent")[0]["processed_timestamp"],
            **dict(zip(("average_price", *LAGS), prices)),
        }
    )
    return add_calendar(add_trend(latest_df, prices))


def next_capture_features(history_df: DataFrame) -> DataFrame:
    """Build causal features for each item's next capture, if its last four rows have a price."""
    prices = _recent_prices()
    last_seen = F.col("recent")[0]["processed_timestamp"]
    next_capture_df = history_df.withColumns(
        {
            "last_seen": last_seen,
            "processed_timestamp": last_seen + F.lit(CAPTURE_INTERVAL),
            **dict(zip(LAGS, prices)),
        }
    )
    return add_calendar(add_trend(next_capture_df.dropna(subset=list(LAGS)), prices))


def _item_price() -> Column:
    return F.when(F.isnotnull("type_id"), F.col("average_price"))


def _recent_prices() -> list[Column]:
    return [F.get("recent", index)["average_price"] for index in range(WINDOW_ROWS)]
