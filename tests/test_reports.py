"""Tests for report outputs and for query behavior on empty or constant input."""

import pytest

from tests.support import data_folder, price_rows, rows_of, write_tables
from tidebook.guards import InputError
from tidebook.operators import filters
from tidebook.plans import reports
from tidebook.queries import charts, orders, prices
from tidebook.queries import reports as report_queries
from tidebook.sources.files import publish_tables
from tidebook.sources.tables import read_hubs, read_orders, read_prices


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.001")


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


def test_price_exploration_report_is_internally_consistent(spark, folder, tmp_path):
    report = publish_tables(
        reports.explore_prices(read_prices(spark, folder)), str(tmp_path)
    )
    summary = report["summary"].first()
    box_stats = report["box"].first()
    price_count = summary.row_count - summary.null_prices
    assert sum(row.row_count for row in report["histogram"].collect()) == price_count
    assert sum(row.price_count for row in report["time_line"].collect()) == price_count
    assert box_stats.low_outliers + box_stats.high_outliers == summary.outlier_rows
    expected_counts = {
        "first_rows": 5,
        "statistics": 4,
        "histogram_curve": 200,
        "dearest_items": 10,
    }
    assert {name: report[name].count() for name in expected_counts} == expected_counts


def test_item_price_density_integrates_to_one_per_hub(spark, folder):
    report = reports.explore_item_orders(
        read_orders(spark, folder), read_hubs(spark, folder), 36
    )
    bins_pdf = report["price_density"].toPandas()
    areas = bins_pdf["density"] * (bins_pdf["bin_high"] - bins_pdf["bin_low"])
    assert list(areas.groupby(bins_pdf["system_id"]).sum()) == pytest.approx([1.0] * 4)
    known_side_pdf = report["summary"].where("is_buy_order IS NOT NULL").toPandas()
    assert bins_pdf["row_count"].sum() == known_side_pdf["row_count"].sum()


def test_dashboard_filters_to_selected_items(spark, folder):
    dashboard = reports.dashboard(
        read_prices(spark, folder), read_orders(spark, folder), [36, 36]
    )
    series_pdf = dashboard["price_series"].toPandas()
    assert (
        set(series_pdf["type_id"]) == {36}
        and series_pdf["processed_timestamp"].is_monotonic_increasing
    )
    assert [row.type_id for row in dashboard["first_orders"].collect()] == [36] * 10
    histogram_total = dashboard["order_histogram"].toPandas()["row_count"].sum()
    assert (
        histogram_total
        == filters.filter_quotes(read_orders(spark, folder))
        .where("type_id = 36")
        .count()
    )


def test_dashboard_does_not_filter_table_without_type_id(spark, folder):
    no_type_id_df = read_prices(spark, folder).drop("type_id")
    dashboard = reports.dashboard(no_type_id_df, read_orders(spark, folder), [36])
    assert dashboard["price_series"].count() == no_type_id_df.count()


def test_reports_raise_descriptive_errors_on_invalid_input(
    spark, folder, empty, tmp_path
):
    with pytest.raises(InputError, match="no Parquet file found at .*market_prices"):
        report_queries.dashboard_refresh(spark, str(tmp_path))
    with pytest.raises(InputError, match="order table lacks the column.* price"):
        reports.dashboard(
            read_prices(spark, folder), read_orders(spark, folder).drop("price")
        )
    with pytest.raises(InputError, match="price table is empty"):
        report_queries.price_exploration_report(spark, empty)


@pytest.mark.parametrize(
    "query",
    [
        charts.price_histogram,
        charts.price_kde,
        charts.hub_price_kde,
        charts.weekday_box_stats,
        charts.volume_bootstrap_band,
        prices.price_feature_table,
        prices.price_outliers,
        prices.price_series,
        orders.order_history,
        orders.item_price_bands,
        orders.sample_orders,
    ],
)
def test_queries_return_no_rows_for_empty_tables(spark, empty, query):
    assert query(spark, empty).collect() == []


def test_summaries_of_empty_tables_have_zero_counts(spark, empty):
    assert rows_of(charts.price_box_stats(spark, empty)) == [(0, *[None] * 5, 0, 0)]
    assert rows_of(prices.approx_price_fences(spark, empty)) == [(0, *[None] * 5, 0)]
    column_stats_df = report_queries.describe_columns(spark, empty).drop(
        "dataset", "column_name"
    )
    assert rows_of(column_stats_df) == [(0, *[None] * 7)] * 8
    assert set(rows_of(report_queries.null_profile(spark, empty), "missing_pct")) == {
        (None,)
    }


def test_constant_price_fills_one_bin_and_has_empty_kde(spark, tmp_path):
    constant_price_dir = write_tables(
        tmp_path, market_prices=price_rows({1: [7.0] * 3})
    )
    bins = rows_of(charts.price_histogram(spark, constant_price_dir))
    assert (bins[0][1], bins[-1][2]) == (6.5, 7.5)
    assert [(index, count) for index, _, _, count in bins if count] == [(15, 3)]
    assert charts.price_kde(spark, constant_price_dir).isEmpty()
