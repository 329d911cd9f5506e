"""DuckDB SQL defining the expected results of the ingestion queries."""

from tidebook.queries.shared_sql import (
    JSON_INTEGER_TYPES,
    JSON_OBJECT_TYPES,
    build_json_array_sql,
    build_typed_columns_sql,
)
from tidebook.schemas import ORDER_CORE_FIELDS, ORDERS, PRICES


def _pagination_ctes(table: str, partition_keys: str, json_types: str) -> str:
    """Build the ``<table>_parsed`` and ``<table>_read`` CTEs.

    The first holds all distinct pages; the second holds only the pages before the first missing,
    failed, malformed or empty one.
    """
    return f"""
{table}_parsed AS (SELECT *, {build_json_array_sql(json_types)} AS items FROM (SELECT DISTINCT * FROM {table})),
{table}_read AS (
    SELECT * FROM {table}_parsed WHERE http_status = 200 AND len(items) > 0 AND page_no > 0
    QUALIFY page_no = row_number() OVER (PARTITION BY {partition_keys} ORDER BY page_no)
)"""


def _place(dataset: str, timestamp_col: str) -> str:
    return f"""strftime({timestamp_col}, 'raw/api-data/{dataset}/year=%Y/month=%m/day=%d/hour=%H') AS folder,
               strftime({timestamp_col}, '%Y%m%d_%H%M%S') AS stamp"""


_FEED_CTES = f"""
WITH {_pagination_ctes("type_pages", "run_id, region_id", JSON_INTEGER_TYPES)},
{_pagination_ctes("order_pages", "run_id, region_id, type_id", JSON_OBJECT_TYPES)},
calls AS (SELECT *, {build_json_array_sql(JSON_OBJECT_TYPES, "true")} AS items FROM price_responses),
listed AS (
    SELECT run_id, region_id, item::BIGINT AS type_id, min(page_no) AS first_page
    FROM (SELECT *, unnest(items) AS item FROM type_pages_read) GROUP BY ALL
),
covered AS (
    SELECT run_id, started_at,
           unnest(if(region_id IS NOT NULL AND region_name <> '', [region_id],
                     (SELECT list(DISTINCT region_id) FROM trade_hubs))) AS region_id
    FROM order_runs
),
progress AS (
    SELECT run_id, region_id, type_id, count(page_no)::INT AS pages_read,
           coalesce(sum(len(items)), 0)::BIGINT AS order_count, pages_read + 1 AS page_no
    FROM (SELECT DISTINCT run_id, region_id, type_id FROM order_pages)
    LEFT JOIN order_pages_read USING (run_id, region_id, type_id)
    GROUP BY run_id, region_id, type_id
),
endings AS (
    SELECT run_id, region_id, type_id,
           CASE WHEN stop.page_no IS NULL THEN 'missing' WHEN http_status = 404 THEN 'not_found'
                WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
                WHEN items IS NULL THEN 'unreadable' ELSE 'empty' END AS outcome,
           if(stop.page_no IS NULL, 404, http_status) AS last_status, pages_read, order_count
    FROM progress LEFT JOIN order_pages_parsed stop USING (run_id, region_id, type_id, page_no)
)"""

INGEST_PRICES = f"""{_FEED_CTES}
SELECT response_id, {_place("prices", "captured_at")}, {build_typed_columns_sql(PRICES, PRICES.fields)}
FROM (SELECT *, unnest(items) AS record FROM calls WHERE http_status = 200)
"""

INGEST_ORDERS = f"""{_FEED_CTES}
SELECT run_id, region_id, {_place("orders", "started_at")}, {build_typed_columns_sql(ORDERS, ORDER_CORE_FIELDS)}
FROM (SELECT run_id, region_id, started_at, unnest(items) AS record
      FROM covered JOIN listed USING (run_id, region_id)
      JOIN order_pages_read USING (run_id, region_id, type_id))
"""

FAILED_PRICE_CALLS = f"""{_FEED_CTES}
SELECT response_id, captured_at, http_status,
       if(http_status = 200, if(items IS NULL, 'unreadable', 'empty'), 'failed') AS outcome
FROM calls WHERE http_status IS DISTINCT FROM 200 OR coalesce(len(items), 0) = 0
"""

ORDER_CAPTURE_OUTCOMES = f"""{_FEED_CTES}
SELECT run_id, region_id, started_at AS captured_at, count(type_id) AS item_count,
       count(type_id) - count(*) FILTER (outcome IN ('empty', 'not_found')) AS incomplete_items,
       coalesce(sum(order_count), 0)::BIGINT AS order_count,
       coalesce(sum(order_count), 0) = 0 AS failed
FROM covered LEFT JOIN listed USING (run_id, region_id)
LEFT JOIN endings USING (run_id, region_id, type_id)
GROUP BY ALL
"""

REGION_TYPE_LISTING = f"{_FEED_CTES} SELECT * FROM listed"

ORDER_FETCH_STATUS = f"{_FEED_CTES} SELECT * FROM endings"

CAPTURE_TO_TABLES = f"""
SELECT dataset, strptime(stamp[:11], '%Y%m%d_%H') AS capture_hour, count(*) AS landed_rows,
       count(*) AS loaded_rows, count(DISTINCT type_id) AS item_count, avg(price) AS mean_price
FROM (SELECT 'orders' AS dataset, stamp, type_id, price FROM ({INGEST_ORDERS})
      UNION ALL SELECT 'prices', stamp, type_id, average_price FROM ({INGEST_PRICES}))
GROUP BY ALL
"""
