"""DuckDB reference SQL for the streaming jobs' output once all input has been processed."""

from tidebook.queries.loading_sql import RAW_RECORDS
from tidebook.queries.shared_sql import (
    IS_QUOTE,
    ORDER_ROWS,
    PRICE_ROWS,
    ORDER_SNAPSHOT_COLUMNS_SQL,
    build_cleaning_ctes,
    build_features_sql,
)

STREAM_PRICE_FILES = f"""{RAW_RECORDS}
SELECT type_id, average_price, adjusted_price, processed_timestamp, file_path FROM raw_prices
"""

STREAM_ORDER_FILES = (
    f"{RAW_RECORDS} SELECT {ORDER_SNAPSHOT_COLUMNS_SQL}, file_path FROM raw_orders"
)

STREAM_PRICE_DEDUP = f"""
WITH {PRICE_ROWS}, {build_cleaning_ctes()}
SELECT type_id, processed_timestamp, seq, average_price, adjusted_price FROM kept
"""

STREAM_MEAN_PRICE = f"""
WITH {PRICE_ROWS}
SELECT processed_timestamp, count(average_price) AS price_count,
       count(*) - price_count AS missing_count, avg(average_price) AS mean_price
FROM prices GROUP BY processed_timestamp
"""

STREAM_PRICE_FEATURES = f"""
WITH {PRICE_ROWS}, {build_cleaning_ctes()}
SELECT type_id, processed_timestamp, average_price, price_lag_1, price_lag_2, price_lag_3,
       price_lag_4, price_change, rolling_mean_5, rolling_std_5
FROM ({build_features_sql("kept")}) WHERE type_id IS NOT NULL
QUALIFY processed_timestamp = max(processed_timestamp) OVER (PARTITION BY type_id)
"""

STREAM_ORDER_SIGHTINGS = f"""
WITH {ORDER_ROWS}
SELECT order_id, count(*) AS row_count, count(DISTINCT snapshot_ts) AS capture_count,
       min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen, min(price) AS min_price,
       max(price) AS max_price
FROM order_rows GROUP BY order_id
"""

STREAM_HUB_DAILY_RANGE = f"""
WITH {ORDER_ROWS}
SELECT snapshot_ts::DATE AS snapshot_date, type_id, system_id, is_buy_order, hub_name,
       min(price) AS min_price, max(price) AS max_price, count(*) AS row_count
FROM order_rows JOIN trade_hubs USING (system_id) WHERE {IS_QUOTE} GROUP BY ALL
"""
