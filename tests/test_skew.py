"""Tests for the skew-handling code paths, triggered here by lowering the size thresholds."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    capture_time,
    create_df_from_columns,
    data_folder,
    rows_of,
)
from tidebook.operators import fills, order_books
from tidebook.operators.joins import attach_group_stats
from tidebook.operators.ordering import sliced_running_totals, with_position
from tidebook.operators.price_bands import price_bands
from tidebook.queries import orders_sql
from tidebook.sources.tables import read_hubs, read_orders


@pytest.fixture(autouse=True)
def keep_small_partitions_apart(spark):
    """Disable AQE partition coalescing, which would merge the small test partitions into one."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_row_numbers_are_consecutive_across_partitions(spark):
    shuffled_df = create_df_from_columns(
        spark, x=np.random.default_rng(0).permutation(1_000)
    )
    numbered_df = with_position(shuffled_df, [F.desc("x")])
    assert rows_of(numbered_df) == [(x, 1_000 - x) for x in range(1_000)]


def test_running_totals_accumulate_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("tidebook.operators.ordering.SLICE_BITS", 4)
    pdf = pd.DataFrame(
        {"key": [0] * 700 + list(range(1, 101)) * 3, "step": range(1_000)}
    )
    totals_df = sliced_running_totals(
        create_df_from_columns(spark, **pdf),
        ["key"],
        F.col("step"),
        {"total": F.col("step")},
    )
    expected = pdf.assign(total=pdf.groupby("key")["step"].cumsum())
    assert rows_of(totals_df) == sorted(expected.itertuples(index=False, name=None))


def test_depth_matches_sql_for_skewed_order_books(spark):
    data_dir = data_folder("sf0.01")
    depth_df = order_books.depth(
        read_orders(spark, data_dir), read_hubs(spark, data_dir), rows_per_task=3
    )
    assert_matches_sql(depth_df, orders_sql.ORDER_BOOK_DEPTH, data_dir)


def test_price_bands_match_sql_for_skewed_items(spark):
    data_dir = data_folder("sf0.01")
    bands_df = price_bands(read_orders(spark, data_dir), rows_per_task=20)
    assert_matches_sql(bands_df, orders_sql.ITEM_PRICE_BANDS, data_dir)
    assert bands_df.where("price_count > 20 AND rounds > 1").count() > 0


def test_attach_group_stats_matches_inner_join_above_broadcast_limit(spark):
    df = create_df_from_columns(spark, key=[0] * 100 + list(range(200)))
    stats_df = df.where("key <> 7").groupBy("key").count()
    joined_df = attach_group_stats(df, stats_df, ["key"], "count", broadcast_rows=5)
    assert_same_rows(joined_df.toArrow(), df.join(stats_df, "key").toArrow())


@pytest.mark.parametrize("share_known", [0.0, 0.03, 0.6])
def test_forward_and_backward_fill_span_blocks_and_snapshots(spark, share_known):
    type_ids = [-9, -1, *range(0, 40, 3), 2**62, None]
    rng = np.random.default_rng(3)
    num_rows = len(type_ids) * 12
    sparse_values = pd.Series(rng.random(num_rows)).where(
        rng.random(num_rows) < share_known
    )
    df = create_df_from_columns(
        spark,
        processed_timestamp=[
            capture_time(step) for step in range(12) for _ in type_ids
        ],
        type_id=type_ids * 12,
        x=pa.array(sparse_values),
    )
    fill_exprs = [
        fills.fill_from_neighbours("x", "table", bfill_first)
        for bfill_first in (False, True)
    ]
    expected = np.column_stack(
        [sparse_values.ffill().bfill(), sparse_values.bfill().ffill()]
    )

    def collect_filled_values(type_id=None):
        neighbours_df = fills.with_table_neighbours(df, "x", type_id, items_per_block=3)
        rows = rows_of(neighbours_df, "processed_timestamp", "type_id", *fill_exprs)
        return np.array([row[2:] for row in rows], dtype=float)

    np.testing.assert_array_equal(collect_filled_values(), expected)
    np.testing.assert_array_equal(
        collect_filled_values(9), expected[type_ids.index(9) :: len(type_ids)]
    )
