"""Tests for the order queries on small inputs with hand-calculated expected results."""

import math

import pytest

from tests.support import capture_time, price_rows, rows_of, write_tables
from tidebook.queries import charts, orders

HUB = 30


def order(
    order_id: int,
    snapshot_index: int,
    price: float | None,
    volume: int | None = 1,
    **overrides
) -> dict:
    """Build an order row at the given snapshot, by default a sell order for item 1 in the hub."""
    defaults = {"region_id": 7, "system_id": HUB, "type_id": 1, "is_buy_order": False}
    key_fields = {"order_id": order_id, "snapshot_ts": capture_time(snapshot_index)}
    return defaults | key_fields | {"price": price, "volume_remain": volume} | overrides


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, rows: list[dict], **tables) -> list[tuple]:
        data_dir = write_tables(
            tmp_path, market_orders=rows, trade_hubs=[(HUB, "Hub", 7)], **tables
        )
        return rows_of(query(spark, data_dir))

    return run_query


def test_reappearing_order_counts_as_new_and_missing_price_as_unchanged(run):
    rows = [order(1, 0, 5.0), order(2, 0, 5.0), order(3, 0, 5.0)]
    rows += [order(1, 1, 6.0), order(1, 1, 5.0, volume=9), order(3, 1, math.nan)]
    rows += [
        order(1, 4, 6.0),
        order(2, 4, 5.0),
        order(4, 4, 5.0),
        order(5, 2, 5.0, region_id=None),
    ]
    assert run(orders.order_book_changes, rows) == [
        (7, capture_time(1), capture_time(0), 0, 1, 2, 1),
        (7, capture_time(4), capture_time(1), 2, 1, 1, 0),
    ]


def test_order_lifecycle_skips_missing_values_and_ignores_volume_increases(run):
    history = [(None, 10), (5.0, 7), (math.nan, None), (5.0, 9), (4.0, 4)]
    rows = [
        order(1, snapshot_index, *state) for snapshot_index, state in enumerate(history)
    ]
    rows += [order(1, 4, 3.0, volume=5), order(2, 6, None, None)]
    assert run(orders.order_lifecycle, rows) == [
        (1, capture_time(0), capture_time(4), 5, 5.0, 4.0, 1, 3 + 5, False),
        (2, capture_time(6), capture_time(6), 1, None, None, 0, 0, True),
    ]


def test_depth_accumulates_from_best_price_on_each_side(run):
    rows = [
        order(1, 0, 5.0, 10),
        order(1, 0, 5.0, 10),
        order(2, 0, 5.0, 1),
        order(3, 0, 6.0, 4),
    ]
    rows += [
        order(4, 0, 3.0, 2, is_buy_order=True),
        order(5, 0, 4.0, 7, is_buy_order=True),
    ]
    rows += [order(6, 0, 1.0, system_id=99), order(7, 0, 1.0, None)]
    assert [row[3:] for row in run(orders.order_book_depth, rows)] == [
        (False, 1, 5.0, 2, 11, 11),
        (False, 2, 6.0, 1, 4, 15),
        (True, 1, 4.0, 1, 7, 7),
        (True, 2, 3.0, 1, 2, 9),
    ]


def test_asof_join_matches_orders_to_latest_known_price(run):
    rows = [order(1, snapshot_index, 6.0) for snapshot_index in range(4)] + [
        order(2, 1, 8.0)
    ]
    rows += [order(3, 2, 1.0, is_buy_order=True), order(4, 2, 2.0, is_buy_order=True)]
    prices = price_rows({1: [None, 4.0, math.nan, 0.0, 9.0]})
    assert run(orders.orders_against_average_price, rows, market_prices=prices) == [
        (1, capture_time(0), False, 6.0, None, None, None),
        (1, capture_time(1), False, 6.0, 4.0, capture_time(1), 1.5),
        (1, capture_time(2), False, 6.0, 4.0, capture_time(1), 1.5),
        (1, capture_time(2), True, 2.0, 4.0, capture_time(1), 0.5),
        (1, capture_time(3), False, 6.0, 0.0, capture_time(3), None),
    ]


def test_iqr_outlier_removal_iterates_until_convergence(run):
    # The upper fence falls from 8 + 1.5 * 5.25 to 5.5 + 1.5 * 3 and then to 4.75 + 1.5 * 2.5.
    prices = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 14.0, 1000.0]
    rows = [order(order_id, 0, price) for order_id, price in enumerate(prices)]
    assert run(orders.item_price_bands, rows * 2) == [(1, 8, 6, 1.0, 6.0, 2)]


def test_kde_is_weighted_by_fraction_of_orders_on_each_side(run):
    rows = [order(1, 0, 20.0), order(2, 0, 22.0), order(3, 0, 199.1, is_buy_order=True)]
    curve = run(charts.hub_price_kde, [*rows, order(4, 0, 200.0), order(5, 0, 10.0)])
    bandwidth = math.sqrt(2) * 2**-0.2
    density_at_20 = (1 + math.exp(-((2 / bandwidth) ** 2) / 2)) / (
        3 * bandwidth * math.sqrt(2 * math.pi)
    )
    assert [row[:4] for row in curve] == [
        (1, HUB, False, index) for index in range(200)
    ]
    assert curve[0][4:] == pytest.approx((20.0, bandwidth, density_at_20))
    assert curve[100][4:] == pytest.approx((110.0, bandwidth, 0.0))
