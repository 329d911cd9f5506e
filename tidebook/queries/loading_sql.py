"""DuckDB SQL defining the expected results of the load queries."""

from tidebook.queries.shared_sql import (
    HOUR_PARTITION_COLUMNS_SQL,
    ORDER_ROWS,
    PRICE_ROWS,
    RAW_FILES,
    ORDER_SNAPSHOT_COLUMNS_SQL,
    build_cleaning_ctes,
    build_typed_columns_sql,
)
from tidebook.schemas import ORDERS, PRICES

RAW_RECORDS = rf"""
WITH {RAW_FILES}, {PRICE_ROWS}, {ORDER_ROWS},
raw_prices AS (
    SELECT {build_typed_columns_sql(PRICES, PRICES.fields)}, capture_hour AS processed_timestamp,
           folder AS source_path, file_path, capture_hour
    FROM records WHERE dataset = 'prices'
),
raw_orders AS (
    SELECT {build_typed_columns_sql(ORDERS, ORDERS.fields)}, capture_hour AS snapshot_ts, file_path,
           try_cast(regexp_extract(file_path, '/order_data_\d+_\d+_(\d+)\.\d+\.json$', 1) AS BIGINT)
               AS region_id
    FROM records WHERE dataset = 'orders'
)"""

_PRICE_COLUMNS = "type_id, average_price, adjusted_price, processed_timestamp"
_ORDER_STATE_COLUMNS = "type_id, system_id, is_buy_order, price, volume_remain"


def _build_incremental_cte(target: str, source: str, timestamp_col: str) -> str:
    """Build the ``resumed`` CTE, the result of an incremental load into ``target``.

    From the latest stored hour onward, each hour present in ``source`` is overwritten or added.
    """
    return f"""
fresh AS (SELECT * FROM {source} WHERE {timestamp_col} >= (SELECT max({timestamp_col}) FROM {target})),
resumed AS (
    SELECT *, max({timestamp_col}) OVER () AS next_checkpoint
    FROM (SELECT * FROM {target} ANTI JOIN fresh USING ({timestamp_col}) UNION ALL BY NAME FROM fresh)
)"""


INCREMENTAL_PRICES = f"""{RAW_RECORDS}, {_build_incremental_cte("prices", "raw_prices", "processed_timestamp")}"""

ETL_PRICES = f"{RAW_RECORDS} SELECT {_PRICE_COLUMNS}, source_path, {HOUR_PARTITION_COLUMNS_SQL} FROM raw_prices"

ETL_ORDERS = f"""{RAW_RECORDS}
SELECT {ORDER_SNAPSHOT_COLUMNS_SQL}, location_id, volume_total, duration, issued, min_volume FROM raw_orders
"""

ETL_PRICES_INCREMENTAL = f"""{INCREMENTAL_PRICES}
SELECT {_PRICE_COLUMNS}, source_path, next_checkpoint FROM resumed
"""

ETL_ORDERS_INCREMENTAL = f"""{RAW_RECORDS}, {_build_incremental_cte("order_rows", "raw_orders", "snapshot_ts")}
SELECT {ORDER_SNAPSHOT_COLUMNS_SQL}, next_checkpoint FROM resumed
"""

BACKFILL_LATE_PRICES = f"""{RAW_RECORDS}
SELECT {_PRICE_COLUMNS}, false AS inserted FROM prices
UNION ALL
SELECT {_PRICE_COLUMNS}, true FROM raw_prices ANTI JOIN prices USING (type_id, processed_timestamp)
WHERE type_id IS NOT NULL AND processed_timestamp < (SELECT max(processed_timestamp) FROM prices)
QUALIFY row_number() OVER (PARTITION BY type_id, processed_timestamp
                           ORDER BY file_path, average_price, adjusted_price) = 1
"""

REFRESH_FEATURES_FROM_RAW = f"""{INCREMENTAL_PRICES},
{build_cleaning_ctes("resumed", "seq, file_path, average_price, adjusted_price")}
SELECT * FROM complete
"""

UPSERT_LATEST_ORDERS = f"""{RAW_RECORDS}
SELECT * EXCLUDE region_id
FROM (SELECT {ORDER_SNAPSHOT_COLUMNS_SQL} FROM order_rows UNION ALL SELECT {ORDER_SNAPSHOT_COLUMNS_SQL} FROM raw_orders)
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY snapshot_ts DESC, volume_remain, price, type_id, system_id, is_buy_order) = 1
"""

ORDER_VERSION_HISTORY = f"""{RAW_RECORDS},
kept AS (
    SELECT * FROM (SELECT {ORDER_SNAPSHOT_COLUMNS_SQL} FROM order_rows UNION ALL SELECT {ORDER_SNAPSHOT_COLUMNS_SQL} FROM raw_orders)
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, snapshot_ts
                               ORDER BY volume_remain, price, type_id, system_id, is_buy_order) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY snapshot_ts)
              - row_number() OVER (PARTITION BY order_id, {_ORDER_STATE_COLUMNS} ORDER BY snapshot_ts) AS run
    FROM kept
)
SELECT order_id, row_number() OVER life::INT AS version_no, min(snapshot_ts) AS valid_from,
       lead(min(snapshot_ts)) OVER life AS valid_to, max(snapshot_ts) AS last_seen,
       count(*) AS capture_count, {_ORDER_STATE_COLUMNS}
FROM runs GROUP BY order_id, run, {_ORDER_STATE_COLUMNS}
WINDOW life AS (PARTITION BY order_id ORDER BY min(snapshot_ts))
"""

QUARANTINE_RAW_FILES = f"""
WITH {RAW_FILES}
SELECT dataset, file_path,
       CASE WHEN capture_hour IS NULL THEN 'bad_folder' WHEN body = '' THEN 'empty'
            WHEN NOT json_valid(body) THEN 'bad_json' WHEN items IS NULL THEN 'bad_shape'
       END AS reason,
       strlen(body) AS body_bytes
FROM files WHERE reason IS NOT NULL
"""
