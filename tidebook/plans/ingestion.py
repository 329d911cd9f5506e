"""Ingest feed responses into the raw zone.

Both jobs are idempotent: a rerun does not duplicate raw data or report rows. Each returns the
earliest hour it covered, or ``None`` if the feed was empty.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.bodies import ANY_OBJECT, INTEGER, parse_items
from tidebook.functions.times import start_of_hour
from tidebook.functions.values import with_columns_computed_once
from tidebook.guards import collect_at_most
from tidebook.operators import paging
from tidebook.operators.joins import union_labelled
from tidebook.schemas import HTTP_OK, LISTING_KEY, ORDER_BOOK_KEY, ORDERS, PRICES
from tidebook.sources import storage
from tidebook.sources.feeds import Feed
from tidebook.sources.raw_zone import RawTree
from tidebook.workspace import run_concurrently

MAX_DEFAULT_REGIONS = 10_000


class Region(NamedTuple):
    name: str | None
    id: int | None


def hub_regions(hubs: DataFrame) -> list[int]:
    """Return the IDs of regions with a trade hub, the default regions for order ingestion."""
    regions = hubs.select("region_id").distinct()
    return sorted(
        row[0] for row in collect_at_most(regions, MAX_DEFAULT_REGIONS, "hub regions")
    )


def covered_regions(runs: DataFrame, default_regions: Sequence[int]) -> DataFrame:
    """Return one row per run and region. Runs missing a region name or ID use the defaults."""
    has_region = F.isnotnull("region_id") & (F.col("region_name") != "")
    defaults = F.lit(sorted(set(default_regions))).cast("array<bigint>")
    regions = F.when(has_region, F.array("region_id")).otherwise(defaults)
    return runs.select(
        "run_id",
        F.explode(regions).alias("region_id"),
        F.col("started_at").alias("captured_at"),
    )


def collect_prices(
    spark: SparkSession, feed: Feed, raw_dir: str, reports_dir: str
) -> datetime | None:
    """Write successful price responses to ``raw_dir``, partitioned by capture hour.

    A response is successful if it has status 200 and a fully parseable body with at least one
    record. All others are reported in ``<reports_dir>/failed_calls`` with their HTTP status and an
    outcome of ``failed``, ``unreadable`` or ``empty``.
    """
    responses = feed.price_answers()
    first_hour = _first_hour(responses)
    is_http_ok = F.col("http_status") == HTTP_OK
    items = parse_items(F.col("body"), ANY_OBJECT, PRICES.allows_wrapper)
    sized_responses = with_columns_computed_once(
        responses, size=F.when(is_http_ok, F.array_size(items))
    )
    successes = sized_responses.where(F.col("size") > 0)
    outcome = (
        F.when(F.col("size") == 0, "empty")
        .when(is_http_ok, "unreadable")
        .otherwise("failed")
    )
    failures = sized_responses.where(F.zeroifnull("size") == 0).select(
        "response_id", "captured_at", "http_status", outcome.alias("outcome")
    )
    run_concurrently(
        spark,
        [
            lambda: RawTree(spark, raw_dir, PRICES).land(
                successes, ["response_id"], first_hour
            ),
            lambda: _append_report(failures, reports_dir, "failed_calls"),
        ],
    )
    return first_hour


def collect_orders(
    spark: SparkSession,
    feed: Feed,
    default_regions: Sequence[int],
    raw_dir: str,
    reports_dir: str,
    region: Region | None = None,
) -> datetime | None:
    """List the items for each run and region, and write their order pages to the raw zone.

    ``region`` overrides each run's region. If pagination fails for a listing or order book, its
    earlier pages are kept and it is reported in ``<reports_dir>/failed_pages``.
    ``<reports_dir>/captures`` lists every run and region, marked as failed if it has no orders.
    """
    runs = feed.runs()
    if region:
        runs = runs.withColumns(
            {
                "region_name": F.lit(region.name).cast("string"),
                "region_id": F.lit(region.id).cast("bigint"),
            }
        )
    captures = covered_regions(runs, default_regions)
    first_hour = _first_hour(captures)

    type_pages = feed.type_pages(captures)
    listings = paging.follow_pagination(type_pages, LISTING_KEY, INTEGER, captures)
    items = paging.listed_items(type_pages, listings)

    order_pages = feed.order_pages(items)
    order_books = paging.follow_pagination(
        order_pages, ORDER_BOOK_KEY, ANY_OBJECT, items
    )
    pages = paging.pages_read(order_pages, order_books, ORDER_BOOK_KEY).join(
        captures, list(LISTING_KEY)
    )

    pagination_results = union_labelled(
        "feed", {"types": listings, "orders": order_books}
    )
    run_concurrently(
        spark,
        [
            lambda: RawTree(spark, raw_dir, ORDERS).land(
                pages, [*ORDER_BOOK_KEY, "page_no"], first_hour
            ),
            lambda: _append_report(
                pagination_results.where(paging.is_pagination_failure()),
                reports_dir,
                "failed_pages",
            ),
            lambda: _append_report(
                _capture_outcomes(captures, order_books), reports_dir, "captures"
            ),
        ],
    )
    return first_hour


def _first_hour(captures: DataFrame) -> datetime | None:
    return captures.agg(start_of_hour(F.min("captured_at"))).first()[0]


def _capture_outcomes(captures: DataFrame, order_books: DataFrame) -> DataFrame:
    totals = order_books.groupBy(*LISTING_KEY).agg(
        F.count("outcome").alias("item_count"),
        F.count_if(paging.is_pagination_failure()).alias("incomplete_items"),
        F.sum("record_count").alias("order_count"),
    )
    return (
        captures.join(totals, list(LISTING_KEY), "left")
        .fillna(0, ["item_count", "incomplete_items", "order_count"])
        .withColumn("failed", F.col("order_count") == 0)
    )


def _append_report(df: DataFrame, reports_dir: str, name: str) -> None:
    spark = df.sparkSession
    location = storage.join(reports_dir, name)
    if storage.exists(spark, location):
        df = df.subtract(spark.read.schema(df.schema).parquet(location))
    df.hint("rebalance").write.mode("append").parquet(location)
