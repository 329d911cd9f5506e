"""Tests for daily trades and version history, using synthetic orders and hand-computed results."""

import math
from datetime import date

import pytest

from tests.support import capture_time, create_table_df, rows_of
from tidebook.plans.order_tables import (
    merge_versions,
    open_version_history,
    store_daily_trades,
)
from tidebook.sources import storage

SATURDAY, SUNDAY, MONDAY = (date(2025, 4, day) for day in (19, 20, 21))


def orders(spark, *snapshots: tuple):
    """Build orders for one item and region from ``(order_id, capture_index, price, volume)``."""
    rows = [
        {
            "order_id": order_id,
            "snapshot_ts": capture_time(capture_index),
            "price": price,
            "volume_remain": volume,
        }
        for order_id, capture_index, price, volume in snapshots
    ]
    return create_table_df(
        spark, "market_orders", [row | {"region_id": 1, "type_id": 36} for row in rows]
    )


def spans(history) -> list[tuple]:
    columns = ("valid_from", "valid_to", "last_seen", "capture_count", "volume_remain")
    return rows_of(history.read(), "order_id", "version_no", *columns)


@pytest.fixture
def history(spark, tmp_path):
    return open_version_history(spark, str(tmp_path / "versions"))


def test_only_volume_decreases_count_as_trades_at_later_price(spark, tmp_path):
    order_1 = [(1, 0, 5.0, 100), (1, 1, math.nan, 1), (1, 2, 6.0, 90), (1, 2, 4.0, 95)]
    order_2 = [(2, 0, 9.0, 10), (2, 1, 9.0, 50), (2, 2, 8.0, 20), (2, 2, 8.0, 20)]
    assert rows_of(
        store_daily_trades(orders(spark, *order_1, *order_2), str(tmp_path / "days"))
    ) == [
        (SATURDAY, 1, 36, 2, 0, 0, 0.0, None, None, None),
        (SUNDAY, 1, 36, 2, 2, 40, 300.0, 7.5, 6.0, 8.0),
    ]


def test_incremental_runs_overwrite_only_affected_dates(spark, tmp_path):
    def store_and_get_volumes(rows, since=None):
        trades_df = store_daily_trades(
            orders(spark, *rows), str(tmp_path / "days"), since
        )
        return rows_of(trades_df, "snapshot_date", "traded_volume")

    assert store_and_get_volumes([]) == []
    rows = [(1, 0, 2.0, 9), (1, 1, 2.0, 7)]
    assert (
        store_and_get_volumes(rows)
        == store_and_get_volumes(rows)
        == [(SATURDAY, 0), (SUNDAY, 2)]
    )
    without_saturday = [(1, 1, 2.0, 7), (1, 4, 2.0, 3)]
    assert store_and_get_volumes(without_saturday, MONDAY) == [
        (SATURDAY, 0),
        (SUNDAY, 2),
        (MONDAY, 4),
    ]


def test_late_arriving_snapshots_split_merge_and_shift_versions(spark, history):
    unchanged_version = (2, 1, capture_time(0), None, capture_time(0), 1, None)
    merge_versions(
        orders(spark, (1, 1, None, 5), (1, 3, math.nan, 5), (2, 0, 1.0, None)), history
    )
    assert spans(history) == [
        (1, 1, capture_time(1), None, capture_time(3), 2, 5),
        unchanged_version,
    ]

    merge_versions(orders(spark, (1, 2, None, 6)), history)
    assert spans(history) == [
        (1, 1, capture_time(1), capture_time(2), capture_time(1), 1, 5),
        (1, 2, capture_time(2), capture_time(3), capture_time(2), 1, 6),
        (1, 3, capture_time(3), None, capture_time(3), 1, 5),
        unchanged_version,
    ]

    merge_versions(
        orders(spark, (1, 2, None, 5), (1, 0, None, 5), (None, 0, 1.0, 1)), history
    )
    assert spans(history) == [
        (1, 1, capture_time(0), None, capture_time(3), 4, 5),
        unchanged_version,
    ]


def test_merge_is_order_independent_and_idempotent(spark, tmp_path, history):
    batches = [
        [(1, 0, 1.0, 9), (1, 2, 1.0, 9)],
        [],
        [(1, 1, 2.0, 9), (1, 2, 2.0, 8), (2, 1, 1.0, 1)],
    ]
    for batch in [*reversed(batches), batches[-1]]:
        merge_versions(orders(spark, *batch), history)
    single_batch_history = open_version_history(spark, str(tmp_path / "at once"))
    merge_versions(orders(spark, *batches[0], *batches[2]), single_batch_history)
    assert rows_of(history.read()) == rows_of(single_batch_history.read())


def test_failed_merge_can_be_retried(spark, history, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError

    merge_versions(orders(spark, (1, 0, 1.0, 9)), history)
    versions_before = spans(history)
    updates_df = orders(spark, (1, 1, 1.0, 9))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(storage, "write_json", raise_connection_error)
        merge_versions(updates_df, history)
    assert spans(history) == versions_before
    merge_versions(updates_df, history)
    assert spans(history) == [(1, 1, capture_time(0), None, capture_time(1), 2, 9)]
