"""Test ingestion from live and recorded feeds. The API is stubbed with synthetic responses."""

import json
from dataclasses import replace
from datetime import datetime

import pytest

from tests.odd_market import write_edge_case_market
from tests.support import (
    assert_matches_sql,
    data_files,
    create_table_df,
    rows_of,
    write_tables,
)
from tidebook.functions.bodies import INTEGER
from tidebook.operators import paging
from tidebook.plans import ingestion
from tidebook.plans.cycle import run_cycle
from tidebook.plans.ingestion import Region
from tidebook.queries.ingestion import failed_price_calls
from tidebook.queries.ingestion_sql import CAPTURE_TO_TABLES, FAILED_PRICE_CALLS
from tidebook.schemas import LISTING_KEY, ORDERS, PRICES
from tidebook.sources.feeds import LiveFeed, RecordedFeed, http_get
from tidebook.sources.hourly import HourlyTable, HourCheckpoint
from tidebook.sources.lake import Lake

CAPTURED_AT = datetime(2026, 3, 8, 2, 59, 58)

RESPONSES = {
    "/prices": (200, '[{"type_id": 5, "average_price": 2.50}]'),
    "/1/types/1": (200, "[2369, 12345]"),
    "/1/types/2": (200, "[7]"),
    "/1/2369/1": (200, '[{"order_id": 1}, {"order_id": 2}]'),
    "/1/2369/2": (200, "[]"),
    "/1/12345/1": (200, '[{"order_id": 3, "escrow": 1}]'),
    "/1/7/1": (200, '[{"order_id": 4}]'),
    "/1/7/2": (500, None),
    "/1/7/3": (200, '[{"order_id": 5}]'),
    "/2/types/1": (None, None),
    "/3/types/1": (200, "[7]"),
    "/3/7/1": (200, '[{"order_id": 6}]'),
}


@pytest.fixture
def lake(tmp_path):
    return Lake(str(tmp_path / "lake"))


@pytest.fixture
def calls(tmp_path):
    return tmp_path / "calls.txt"


@pytest.fixture
def service(spark, calls):
    def fetch(url):
        with calls.open("a") as log:
            log.write(url + "\n")
        return RESPONSES.get(url, (404, None))

    return LiveFeed(
        spark,
        "",
        fetch,
        connections=2,
        captured_at=CAPTURED_AT,
        prices_path="/prices",
        types_path="/{region_id}/types/{page}",
        orders_path="/{region_id}/{type_id}/{page}",
    )


def test_live_cycle_requests_each_page_once(spark, service, lake, calls):
    hour = datetime(2026, 3, 8, 2)
    assert rows_of(run_cycle(spark, service, [1, 2], lake)) == [
        ("orders", hour, 4, 4, 0, None),
        ("prices", hour, 1, 1, 1, 2.5),
    ]
    requested_urls = calls.read_text().split()
    assert (
        len(requested_urls) == len(set(requested_urls))
        and "/1/7/3" not in requested_urls
    )

    orders_df = HourlyTable(spark, lake.processed(ORDERS), ORDERS).read()
    assert rows_of(orders_df, "order_id", "region_id") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
    ]
    assert orders_df.where("order_id = 3").first().extra_fields == {"escrow": "1"}
    assert HourCheckpoint(spark, lake.checkpoint(ORDERS)).read() == hour

    failed_pages_df = spark.read.parquet(f"{lake.reports(ORDERS)}/failed_pages")
    assert rows_of(
        failed_pages_df, "feed", "region_id", "type_id", "http_status", "page_no"
    ) == [
        ("orders", 1, 7, 500, 2),
        ("types", 2, None, None, 1),
    ]
    captures_df = spark.read.parquet(f"{lake.reports(ORDERS)}/captures")
    assert rows_of(captures_df, "region_id", "order_count", "failed") == [
        (1, 4, False),
        (2, 0, True),
    ]


def test_raw_json_lines_preserve_response_body(spark, service, lake):
    ingestion.collect_prices(spark, service, lake.raw(PRICES), lake.reports(PRICES))
    (file,) = data_files(f"{lake.raw(PRICES)}/year=2026/month=03/day=08/hour=02")
    assert RESPONSES["/prices"][1] in file.read_text()
    assert json.loads(file.read_text())["stamp"] == "20260308_025958"


@pytest.mark.parametrize(
    ("region", "covered"), [(Region("Far", 3), 3), (Region(None, 3), 1)]
)
def test_region_override_requires_name_and_id(spark, service, lake, region, covered):
    ingestion.collect_orders(
        spark, service, [1], lake.raw(ORDERS), lake.reports(ORDERS), region
    )
    assert rows_of(
        spark.read.json(lake.raw(ORDERS)).select("region_id").distinct()
    ) == [(covered,)]


def test_restarted_cycle_completes_partial_raw_write(spark, lake, tmp_path):
    folder = write_edge_case_market(tmp_path / "market")
    feed = RecordedFeed(spark, folder)
    ingestion.collect_orders(
        spark, feed, [1, 2], lake.raw(ORDERS), lake.reports(ORDERS)
    )
    min(data_files(lake.raw(ORDERS))).unlink()

    assert_matches_sql(run_cycle(spark, feed, [1, 2], lake), CAPTURE_TO_TABLES, folder)
    raw_files = data_files(f"{lake.root}/raw")
    assert_matches_sql(run_cycle(spark, feed, [1, 2], lake), CAPTURE_TO_TABLES, folder)
    assert data_files(f"{lake.root}/raw") == raw_files
    failed_calls_df = spark.read.parquet(f"{lake.reports(PRICES)}/failed_calls")
    assert_matches_sql(failed_calls_df, FAILED_PRICE_CALLS, folder)


def test_live_cycle_retried_later_does_not_ingest_duplicates(
    spark, service, lake, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(HourCheckpoint, "save", raise_connection_error)
        run_cycle(spark, service, [3], lake)
    later_feed = replace(service, captured_at=CAPTURED_AT.replace(second=59))
    counts_df = run_cycle(spark, later_feed, [3], lake)
    assert rows_of(counts_df, "landed_rows", "loaded_rows") == [(1, 1)] * 2


def test_reports_every_call_that_yields_no_records(spark, tmp_path):
    responses = [
        (200, '[{"type_id": 1}]'),
        (200, "[]"),
        (200, "[{"),
        (500, "[]"),
        (None, None),
    ]
    response_rows = [
        (response_id, CAPTURED_AT, *response)
        for response_id, response in enumerate(responses)
    ]
    failed_calls_df = failed_price_calls(
        spark, write_tables(tmp_path, price_responses=response_rows)
    )
    expected = [(1, "empty"), (2, "unreadable"), (3, "failed"), (4, "failed")]
    assert rows_of(failed_calls_df, "response_id", "outcome") == expected


def test_cycle_loads_hour_earlier_than_checkpoint(spark, service, lake):
    run_cycle(spark, service, [3], lake)
    earlier_feed = replace(service, captured_at=CAPTURED_AT.replace(day=1))
    counts_df = run_cycle(spark, earlier_feed, [3], lake)
    assert rows_of(counts_df, "landed_rows", "loaded_rows") == [(1, 1)] * 4


def test_long_listing_stops_at_first_missing_page(spark):
    pages = [
        (1, 1, page, 200, f"[{page}]") for page in range(1, 5_000) if page != 4_001
    ]
    pages = create_table_df(spark, "type_pages", pages + pages[:1] * 2_000)
    pagination_df = paging.follow_pagination(pages, LISTING_KEY, INTEGER)
    assert rows_of(paging.pagination_outcomes(pagination_df, LISTING_KEY)) == [
        (1, 1, "missing", 404, 4_000, 4_000)
    ]
    assert paging.listed_items(pages, pagination_df).count() == 4_000
    assert rows_of(paging.listed_items(pages, pagination_df, max_pages=1)) == [
        (1, 1, 1, 1)
    ]


def test_http_get_without_response_does_not_raise(tmp_path):
    assert http_get((tmp_path / "absent.json").as_uri()) == (None, None)
