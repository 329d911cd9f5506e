"""Test point-in-time order book features against hand-calculated values."""

import math

from tests.support import capture_time, create_df_from_columns, create_table_df, rows_of
from tidebook.operators.book_features import add_book_features


def order(order_id, capture_index, region_id, type_id, is_buy, price, volume) -> tuple:
    return (
        order_id,
        capture_time(capture_index),
        region_id,
        1,
        1,
        type_id,
        is_buy,
        price,
        volume,
    )


def test_uses_latest_prior_snapshot_per_region(spark):
    orders = [
        order(1, 0, 1, 36, True, 9.0, 30),
        order(1, 0, 1, 36, True, 9.0, 30),
        order(2, 0, 2, 36, False, 11.0, 10),
        # Region 1's next snapshot omits item 36. Region 2's has no valid rows, so it counts as missing.
        order(3, 1, 1, 37, True, 5.0, 0),
        order(4, 1, 2, 36, False, math.nan, 1),
        order(5, 3, 2, 36, True, 100.0, 1),
    ]
    lookup_keys = [(36, 0), (36, 1), (36, 2), (36, 3), (36, 9), (37, 1), (37, 9)]
    lookup_df = create_df_from_columns(
        spark,
        type_id=[type_id for type_id, _ in lookup_keys],
        at=[capture_time(n) for _, n in lookup_keys],
    )
    features_df = add_book_features(
        lookup_df, "at", create_table_df(spark, "market_orders", orders)
    )
    empty_book = (0, None, None, None, 0, 0, None)
    ask_only_book = (1, capture_time(0), None, 11.0, 0, 10, -1.0)
    assert [row[2:] for row in rows_of(features_df)] == [
        empty_book,
        (2, capture_time(0), 9.0, 11.0, 30, 10, 0.5),
        ask_only_book,
        ask_only_book,
        (1, capture_time(3), 100.0, None, 1, 0, 1.0),
        empty_book,
        (1, capture_time(1), 5.0, None, 0, 0, None),
    ]
    no_orders_df = add_book_features(
        lookup_df, "at", create_table_df(spark, "market_orders", [])
    )
    assert [row[2:] for row in rows_of(no_orders_df)] == [empty_book] * len(lookup_keys)
