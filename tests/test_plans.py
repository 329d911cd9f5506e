"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tests.support import data_folder, physical_plan
from tidebook.queries import orders, prices


@pytest.fixture
def plan_of(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield lambda query: physical_plan(query(spark, data_folder("sf0.001")))
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    ("query", "conditions"),
    [
        (
            orders.filter_item_hub,
            ["EqualTo(type_id,36)", "EqualTo(system_id,30000142)"],
        ),
        (orders.filter_price_band, ["EqualTo(type_id,36)", "LessThan(price,200.0)"]),
        (orders.volume_by_price, ["GreaterThan(price,10.0)"]),
        (orders.order_history, ["EqualTo(order_id,"]),
        (prices.price_outliers, ["GreaterThan(average_price,"]),
    ],
)
def test_predicates_are_pushed_down_to_scan(plan_of, query, conditions):
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[(.*?)\]", plan_of(query)))
    assert all(condition in pushed_filters for condition in conditions), pushed_filters


def test_unused_columns_are_pruned(plan_of):
    assert "struct<type_id:bigint,average_price:double>" in plan_of(
        prices.mean_price_by_type
    )
    assert "issued" not in plan_of(orders.order_lifecycle)


def test_all_features_share_one_shuffle_and_one_window(plan_of):
    plan = plan_of(prices.model_ready_features)
    assert (plan.count("Exchange"), plan.count("Window ")) == (1, 1)


@pytest.mark.parametrize(
    "query",
    [orders.order_lifecycle, orders.order_book_changes, prices.top_price_movers],
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(query))


def test_sampling_shuffles_only_sampled_rows(plan_of):
    _, pre_shuffle_plan = plan_of(orders.sample_orders).split("Exchange")
    assert re.search(r"Filter .*xxhash64.* IN \(", pre_shuffle_plan)
    assert re.search(r"WindowGroupLimit .*Partial", pre_shuffle_plan)


@pytest.mark.parametrize("query", [orders.preview_orders, prices.top_types_by_price])
def test_top_n_queries_avoid_global_sort(plan_of, query):
    plan = plan_of(query)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
