"""DuckDB reference SQL for the profiling and report queries."""

from tidebook.queries.shared_sql import (
    IN_BAND,
    ORDER_ROWS,
    PRICE_ROWS,
    build_cleaning_ctes,
    build_fences_sql,
)

_CAPTURED_ITEMS = """
    SELECT 'prices' AS dataset, 5 AS column_count, processed_timestamp AS capture_time, type_id
    FROM market_prices
    UNION ALL SELECT 'orders', 12, snapshot_ts, type_id FROM market_orders
"""

NULL_PROFILE = f"""
WITH {PRICE_ROWS}, {ORDER_ROWS},
flags AS (
    SELECT 'prices' AS dataset, * FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM prices) ON *)
    UNION ALL SELECT 'orders', * FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM order_rows) ON *)
)
SELECT dataset, name AS column_name, count(*) AS row_count,
       count(*) FILTER (value) AS missing_count, 100 * missing_count / row_count AS missing_pct
FROM flags GROUP BY dataset, name
"""

DUPLICATE_PROFILE = f"""
WITH {PRICE_ROWS}, {ORDER_ROWS}
SELECT 'prices' AS dataset, count(DISTINCT content) AS distinct_rows,
       count(*) - distinct_rows AS duplicate_rows
FROM (SELECT * EXCLUDE seq FROM prices) content
UNION ALL
SELECT 'orders', count(DISTINCT content), count(*) - count(DISTINCT content) FROM order_rows content
"""

DESCRIBE_COLUMNS = f"""
WITH {PRICE_ROWS}, {ORDER_ROWS},
cells AS (
    SELECT 'prices' AS dataset,
           unnest(['type_id', 'average_price', 'adjusted_price', 'processed_timestamp'])
               AS column_name,
           unnest([type_id, average_price, adjusted_price, epoch(processed_timestamp)]) AS x
    FROM prices
    UNION ALL
    SELECT 'orders', unnest(['price', 'volume_remain', 'volume_total', 'snapshot_ts']),
           unnest([price, volume_remain, volume_total, epoch(snapshot_ts)])
    FROM order_rows
)
SELECT dataset, column_name, count(x) AS value_count, avg(x) AS mean,
       if(column_name IN ('processed_timestamp', 'snapshot_ts'), NULL, stddev_samp(x)) AS std,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM cells GROUP BY dataset, column_name
"""

SNAPSHOT_TIMES = f"""
SELECT dataset, capture_time, count(*) AS row_count, count(DISTINCT type_id) AS item_count,
       date_diff('hour', lag(capture_time) OVER (PARTITION BY dataset ORDER BY capture_time),
                 capture_time) AS hours_since_previous,
       capture_time = max(capture_time) OVER (PARTITION BY dataset) AS is_latest
FROM ({_CAPTURED_ITEMS}) GROUP BY dataset, capture_time
"""

PRICE_EXPLORATION_REPORT = f"""
WITH {PRICE_ROWS}, {build_cleaning_ctes()}
SELECT (SELECT count(*) FROM prices) AS row_count, 5 AS column_count,
       (SELECT count(*) FROM prices WHERE average_price IS NULL) AS null_prices,
       (SELECT count(*) - count(DISTINCT content) FROM (SELECT * EXCLUDE seq FROM prices) content)
           AS duplicate_rows,
       q1, q3, lower_fence, upper_fence,
       (SELECT count(*) FROM prices WHERE average_price NOT BETWEEN lower_fence AND upper_fence)
           AS outlier_rows,
       (SELECT count(*) FROM clean) AS kept_rows, (SELECT min(cap) FROM clean) AS price_cap,
       (SELECT count(*) FROM clean WHERE was_capped) AS capped_rows
FROM ({build_fences_sql("prices")})
"""

ITEM_ORDER_REPORT = f"""
SELECT system_id, is_buy_order, hub_name, count(*) AS row_count,
       count(DISTINCT order_id) AS order_count, min(price) AS min_price, max(price) AS max_price
FROM market_orders JOIN trade_hubs USING (system_id)
WHERE type_id = 36 AND {IN_BAND} GROUP BY ALL
"""

DASHBOARD_REFRESH = f"""
SELECT selection, dataset, count(*) FILTER (chosen) AS row_count, column_count,
       min(capture_time) FILTER (chosen) AS first_capture,
       max(capture_time) FILTER (chosen) AS last_capture
FROM (SELECT *, unnest(['default', 'offered', 'none']) AS selection,
             unnest([type_id = 32995, type_id IN (1333, 2994, 32995, 34126, 34132, 34133), true])
                 AS chosen
      FROM ({_CAPTURED_ITEMS}))
GROUP BY ALL
"""
