"""Run one ingestion cycle, from the feed through the raw zone to both processed tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.operators.documents import records_per_hour
from tidebook.operators.joins import union_labelled
from tidebook.plans.ingestion import collect_orders, collect_prices
from tidebook.plans.loading import Loader
from tidebook.schemas import ORDERS, PRICES
from tidebook.sources import storage
from tidebook.sources.feeds import Feed, LiveFeed
from tidebook.sources.lake import Lake
from tidebook.workspace import run_concurrently


def run_cycle(
    spark: SparkSession, feed: Feed, default_regions: Sequence[int], lake: Lake
) -> DataFrame:
    """Ingest prices and orders, load both tables, and return the cycle's hourly reconciliation.

    Every stage is idempotent, so an interrupted cycle can be rerun. A live feed's capture time is
    persisted in the lake until the cycle completes, so a rerun continues the same capture.
    """
    is_live = isinstance(feed, LiveFeed)
    if is_live:
        feed = replace(
            feed, captured_at=_read_pending_capture(spark, lake) or feed.captured_at
        )
        _write_cycle_state(spark, lake, feed.captured_at)

    def ingest_prices() -> DataFrame:
        start = collect_prices(spark, feed, lake.raw(PRICES), lake.reports(PRICES))
        return _load(Loader.in_lake(spark, PRICES, lake), start, "average_price")

    def ingest_orders() -> DataFrame:
        start = collect_orders(
            spark, feed, default_regions, lake.raw(ORDERS), lake.reports(ORDERS)
        )
        return _load(Loader.in_lake(spark, ORDERS, lake), start, "price")

    results = run_concurrently(spark, [ingest_prices, ingest_orders])
    if is_live:
        _write_cycle_state(spark, lake, None)
    return union_labelled("dataset", dict(zip((PRICES.name, ORDERS.name), results)))


def reconcile(
    loader: Loader, price_column: str, since: datetime | None = None
) -> DataFrame:
    """Compare hourly record counts between the raw zone and the processed table."""
    dataset = loader.zone.dataset
    raw_counts = records_per_hour(loader.zone.documents(since), dataset)
    processed_stats = (
        loader.table.read(since)
        .groupBy(F.col(dataset.time_column).alias("capture_hour"))
        .agg(
            F.count("*").alias("loaded_rows"),
            F.count_distinct("type_id").alias("item_count"),
            F.avg(price_column).alias("mean_price"),
        )
    )
    return (
        raw_counts.withColumnRenamed("record_count", "landed_rows")
        .join(processed_stats, "capture_hour", "full")
        .fillna(0, ["landed_rows", "loaded_rows", "item_count"])
    )


def _read_pending_capture(spark: SparkSession, lake: Lake) -> datetime | None:
    if not storage.exists(spark, lake.cycle_state):
        return None
    captured_at = storage.read_json(spark, lake.cycle_state)["unfinished_capture"]
    return captured_at and datetime.fromisoformat(captured_at)


def _write_cycle_state(
    spark: SparkSession, lake: Lake, pending_capture: datetime | None
) -> None:
    state = {"unfinished_capture": pending_capture and pending_capture.isoformat()}
    storage.write_json(spark, lake.cycle_state, state, replace=True)


def _load(loader: Loader, first_hour: datetime | None, price_column: str) -> DataFrame:
    loader.resume(first_hour)
    return reconcile(loader, price_column, first_hour)
