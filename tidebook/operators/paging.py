"""Determine which pages of a paginated feed to read.

The pages of a request are read from page 1 up to the first page that returns no records. Later
pages are ignored, even if valid. The terminal page determines the outcome:

``empty``, ``not_found``
    Pagination completed normally: an empty array, or status 404.
``missing``, ``failed``, ``unreadable``
    Pagination failed: no recorded response, another non-200 status, or a malformed body.

Pagination is resolved by aggregation rather than iteration, and bodies are only shuffled by page.
Neither a request with many pages nor a heavily duplicated page has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.bodies import INTEGER, parse_items
from tidebook.functions.values import with_columns_computed_once
from tidebook.schemas import HTTP_NOT_FOUND, HTTP_OK, LISTING_KEY
from tidebook.workspace import materialize

EMPTY_PAGE = "[]"


def follow_pagination(
    pages: DataFrame,
    request_key: Sequence[str],
    element_type: str,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Build the page log for each request: one row per page read, plus the terminal page.

    Rows have ``page_no``, ``http_status``, ``record_count`` and, on the terminal page, an
    ``outcome``. A valid body is an array of ``element_type``. If ``requests`` is given, the log
    covers exactly those requests, including any with no recorded pages.
    """
    page_no = F.col("page_no")
    candidates = _candidate_pages(pages, request_key, element_type, requests)
    terminal_pages = (
        candidates.groupBy(*request_key)
        .agg(
            F.min(F.when(F.isnotnull("outcome"), page_no)).alias("last_page"),
            F.max("requested").alias("wanted"),
        )
        .where("wanted")
    )
    # Both sides of this join use every candidate column, so they share one scan and shuffle.
    page_log = candidates.join(terminal_pages, list(request_key)).where(
        page_no <= F.col("last_page")
    )
    return materialize(page_log.select(*candidates.columns), "trail").drop("requested")


def is_pagination_failure() -> Column:
    """Return a predicate matching the page log rows where pagination ended in failure."""
    return F.col("outcome").isin("missing", "failed", "unreadable")


def pagination_outcomes(page_log: DataFrame, request_key: Sequence[str]) -> DataFrame:
    """Return ``outcome``, ``last_status``, ``pages_read`` and ``record_count`` per request."""
    return page_log.groupBy(*request_key).agg(
        F.max("outcome").alias("outcome"),
        F.max_by("http_status", "page_no").alias("last_status"),
        (F.max("page_no") - 1).alias("pages_read"),
        F.sum("record_count").alias("record_count"),
    )


def pages_read(
    pages: DataFrame, page_log: DataFrame, request_key: Sequence[str]
) -> DataFrame:
    """Return ``page_no`` and ``body`` for the deduplicated pages before each terminal page."""
    page_key = [*request_key, "page_no"]
    return (
        pages.where((F.col("http_status") == HTTP_OK) & (F.col("body") != EMPTY_PAGE))
        .select(*page_key, "body")
        .join(page_log.where(F.isnull("outcome")), page_key, "left_semi")
        .dropDuplicates(page_key)
    )


def listed_items(
    type_pages: DataFrame, page_log: DataFrame, max_pages: int | None = None
) -> DataFrame:
    """Return the distinct items listed per run and region, with the first page each appears on."""
    if max_pages is not None:
        page_log = page_log.where(F.col("page_no") <= max_pages)
    return (
        pages_read(type_pages, page_log, LISTING_KEY)
        .withColumn("type_id", F.explode(parse_items(F.col("body"), INTEGER)))
        .groupBy(*LISTING_KEY, "type_id")
        .agg(F.min("page_no").alias("first_page"))
    )


def _candidate_pages(
    pages: DataFrame,
    request_key: Sequence[str],
    element_type: str,
    requests: DataFrame | None,
) -> DataFrame:
    """Return one row for each first page, recorded page, and page following one with records."""
    page_no, status, body, record_count = map(
        F.col, ("page_no", "http_status", "body", "size")
    )
    # Most requests end with an empty page, so skip the parser overhead for those pages.
    parsed_count = F.when(body == EMPTY_PAGE, 0).otherwise(
        F.array_size(parse_items(body, element_type))
    )
    page_stats = with_columns_computed_once(
        pages, size=F.when(status == HTTP_OK, parsed_count)
    )
    page_stats = page_stats.select(
        *request_key,
        page_no,
        status,
        record_count,
        F.lit(requests is None).alias("requested"),
    )
    if requests is not None:
        requested_keys = requests.select(*request_key, F.lit(True).alias("requested"))
        page_stats = page_stats.unionByName(requested_keys, allowMissingColumns=True)

    is_recorded_page = F.col("slot").eqNullSafe(page_no)
    outcome = (
        F.when(~F.col("answered"), "missing")
        .when(status == HTTP_NOT_FOUND, "not_found")
        .when(~status.eqNullSafe(HTTP_OK), "failed")
        .when(record_count.isNull(), "unreadable")
        .when(record_count == 0, "empty")
    )
    next_page = F.when(record_count > 0, F.try_add(page_no, F.lit(1)))
    return (
        page_stats.withColumn("slot", F.explode(F.array(F.lit(1), page_no, next_page)))
        .where(F.col("slot") >= 1)
        .groupBy(*request_key, "slot")
        .agg(
            F.max("requested").alias("requested"),
            F.max(is_recorded_page).alias("answered"),
            F.max(F.when(is_recorded_page, status)).alias("http_status"),
            F.max(F.when(is_recorded_page, record_count)).alias("size"),
        )
        .select(
            *request_key,
            F.col("slot").alias("page_no"),
            F.when(F.col("answered"), status)
            .otherwise(HTTP_NOT_FOUND)
            .alias("http_status"),
            F.zeroifnull(record_count).alias("record_count"),
            outcome.alias("outcome"),
            "requested",
        )
    )
