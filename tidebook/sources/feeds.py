"""Live and recorded sources of market API responses."""

from __future__ import annotations

import http.client
import itertools
import json
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.times import epoch_seconds, timestamp, utc_now
from tidebook.schemas import HTTP_OK, LISTING_KEY, ORDER_BOOK_KEY
from tidebook.sources.tables import read_table
from tidebook.workspace import materialize, spread

Response = tuple[int | None, str | None]
Fetch = Callable[[str], Response]

_RESPONSE_FIELDS = [
    ("page_no", pa.int32()),
    ("http_status", pa.int32()),
    ("body", pa.string()),
]


class Feed(Protocol):
    """A source of API responses. ``http_status`` and ``body`` are null if a request timed out.

    A feed may return duplicate or unrequested pages; the collector filters them out.
    """

    def price_answers(self) -> DataFrame:
        """Return ``response_id``, ``captured_at``, ``http_status`` and ``body`` per price call."""

    def runs(self) -> DataFrame:
        """Return ``run_id``, ``started_at``, ``region_name`` and ``region_id`` per order run."""

    def type_pages(self, listings: DataFrame) -> DataFrame:
        """Return ``page_no``, ``http_status`` and ``body`` per requested run and region."""

    def order_pages(self, order_books: DataFrame) -> DataFrame:
        """Return ``page_no``, ``http_status`` and ``body`` per requested run, region and item."""


@dataclass(frozen=True)
class RecordedFeed:
    """Replays responses, runs and pages recorded as tables in a data directory."""

    spark: SparkSession
    data_dir: str

    def price_answers(self) -> DataFrame:
        return self.recording("price_responses")

    def runs(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "order_runs")

    def type_pages(self, listings: DataFrame) -> DataFrame:
        return self.recording("type_pages")

    def order_pages(self, order_books: DataFrame) -> DataFrame:
        return self.recording("order_pages")

    def recording(self, table: str) -> DataFrame:
        """Read all recorded responses from ``table``."""
        return spread(read_table(self.spark, self.data_dir, table))


def http_get(url: str, timeout: float = 30.0) -> Response:
    """Send a GET request and return ``(status, body)``, or ``(None, None)`` with no response."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class LiveFeed:
    """Fetches one snapshot from a paginated HTTP API on the executors.

    Requests are partitioned into ``connections`` tasks to limit the load on the API. Responses
    are materialized as they arrive, so downstream stages and their retries never call it again.
    """

    spark: SparkSession
    base_url: str
    fetch: Fetch = http_get
    connections: int = 16
    captured_at: datetime = field(default_factory=utc_now)
    prices_path: str = "/markets/prices/"
    types_path: str = "/markets/{region_id}/types/?page={page}"
    orders_path: str = (
        "/markets/{region_id}/orders/?order_type=all&type_id={type_id}&page={page}"
    )

    def runs(self) -> DataFrame:
        """Return this snapshot as a single scheduled run of the order collector."""
        return self._capture("run_id", "started_at").withColumns(
            {
                "region_name": F.lit(None).cast("string"),
                "region_id": F.lit(None).cast("bigint"),
            }
        )

    def price_answers(self) -> DataFrame:
        return self._ask(self._capture("response_id", "captured_at"), self.prices_path)

    def type_pages(self, listings: DataFrame) -> DataFrame:
        return self._ask(listings.select(*LISTING_KEY), self.types_path)

    def order_pages(self, order_books: DataFrame) -> DataFrame:
        return self._ask(order_books.select(*ORDER_BOOK_KEY), self.orders_path)

    def _capture(self, id_column: str, time_column: str) -> DataFrame:
        snapshot_ts = timestamp(self.captured_at)
        return self.spark.range(1).select(
            epoch_seconds(snapshot_ts).alias(id_column), snapshot_ts.alias(time_column)
        )

    def _ask(self, requests: DataFrame, path: str) -> DataFrame:
        schema = f"{requests.schema.toDDL()}, page_no int, http_status int, body string"
        fetch_partition = partial(
            _fetch_pages, self.fetch, self.base_url.rstrip("/") + path
        )
        repartitioned = requests.repartition(self.connections, *requests.columns)
        return materialize(repartitioned.mapInArrow(fetch_partition, schema), "answers")


def _fetch_pages(
    fetch: Fetch, url: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Paginate through each request, yielding one record batch per page."""
    for batch in batches:
        schema = pa.schema([*batch.schema, *_RESPONSE_FIELDS])
        for request in batch.to_pylist():
            for page in itertools.count(1):
                status, body = fetch(url.format(page=page, **request))
                response = {
                    **request,
                    "page_no": page,
                    "http_status": status,
                    "body": body,
                }
                yield pa.RecordBatch.from_pylist([response], schema)
                if "{page}" not in url or not _has_records(status, body):
                    break


def _has_records(status: int | None, body: str | None) -> bool:
    if status != HTTP_OK or body is None:
        return False
    try:
        payload = json.loads(body)
    except ValueError:
        return False
    return isinstance(payload, list) and len(payload) > 0
