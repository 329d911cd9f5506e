"""DuckDB reference SQL for the price queries."""

from tidebook.queries.shared_sql import (
    CALENDAR_FEATURES_SQL,
    PRICE_ROWS,
    build_cleaning_ctes,
    build_fences_sql,
)

_CLEANING_CTES = f"WITH {PRICE_ROWS}, {build_cleaning_ctes()}"

_NEIGHBOUR_CTES = f"""{_CLEANING_CTES},
neighbours AS (
    SELECT *, lag(price_change IGNORE NULLS) OVER whole AS table_previous,
           lead(price_change IGNORE NULLS) OVER whole AS table_next,
           lag(price_change IGNORE NULLS) OVER item AS item_previous,
           lead(price_change IGNORE NULLS) OVER item AS item_next
    FROM features
    WINDOW whole AS (ORDER BY processed_timestamp, type_id),
           item AS (PARTITION BY type_id ORDER BY processed_timestamp)
)"""

CLEAN_PRICES = f"""{_CLEANING_CTES}
SELECT type_id, processed_timestamp, seq, average_price, adjusted_price, was_capped FROM clean
"""

MODEL_READY_FEATURES = f"{_CLEANING_CTES} SELECT * FROM complete"

PRICE_FEATURE_TABLE = f"""{_NEIGHBOUR_CTES}
SELECT type_id, processed_timestamp, average_price, price_lag_1, price_lag_2, price_lag_3,
       price_lag_4, coalesce(price_change, table_previous, table_next) AS price_change,
       rolling_mean_5, rolling_std_5, {CALENDAR_FEATURES_SQL}
FROM neighbours
"""

ITEM_FEATURES = f"""
SELECT processed_timestamp, average_price, price_change, price_lag_2, rolling_std_5, is_weekend
FROM ({PRICE_FEATURE_TABLE}) WHERE type_id = 81901
"""

FILL_PRICE_CHANGES = f"""{_NEIGHBOUR_CTES}
SELECT type_id, processed_timestamp, price_change,
       coalesce(price_change, table_next, table_previous) AS table_next_first,
       coalesce(price_change, table_previous, table_next) AS table_previous_first,
       coalesce(price_change, item_next, item_previous) AS item_next_first,
       coalesce(price_change, item_previous, item_next) AS item_previous_first
FROM neighbours
"""

PRICE_OUTLIERS = f"""
WITH {PRICE_ROWS}
SELECT seq, type_id, processed_timestamp, average_price,
       if(average_price < lower_fence, 'low', 'high') AS direction, lower_fence, upper_fence
FROM prices JOIN ({build_fences_sql("prices")}) ON average_price NOT BETWEEN lower_fence AND upper_fence
"""

PRICE_SERIES = f"""
WITH {PRICE_ROWS}
SELECT seq, row_number() OVER (ORDER BY processed_timestamp, type_id, seq) AS position,
       type_id, processed_timestamp, average_price
FROM prices WHERE type_id IN (1333, 2994, 32995, 34126, 34132, 34133)
"""

MEAN_PRICE_BY_TYPE = f"""
WITH {PRICE_ROWS}
SELECT type_id, count(*) AS row_count, count(average_price) AS price_count,
       avg(average_price) AS mean_price
FROM prices WHERE type_id IS NOT NULL GROUP BY type_id
"""

TOP_TYPES_BY_PRICE = f"""
SELECT row_number() OVER (ORDER BY mean_price DESC, type_id)::INT AS position, type_id, mean_price
FROM ({MEAN_PRICE_BY_TYPE}) QUALIFY position <= 10
"""

MEAN_PRICE_OVER_TIME = f"""
WITH {PRICE_ROWS}
SELECT processed_timestamp, count(average_price) AS price_count, avg(average_price) AS mean_price
FROM prices GROUP BY processed_timestamp
"""

TOP_PRICE_MOVERS = f"""{_CLEANING_CTES},
moves AS (
    SELECT *, lag(average_price) OVER (PARTITION BY type_id ORDER BY processed_timestamp)
              AS previous_price,
           average_price - previous_price AS price_change
    FROM kept WHERE type_id IS NOT NULL
)
SELECT processed_timestamp,
       row_number() OVER (PARTITION BY processed_timestamp
                          ORDER BY abs(price_change) DESC, type_id)::INT AS position,
       type_id, average_price, previous_price, price_change
FROM moves WHERE price_change <> 0 QUALIFY position <= 10
"""

PRICE_CAPTURE_GAPS = """
WITH steps AS (
    SELECT type_id, ts AS last_seen, lead(ts) OVER (PARTITION BY type_id ORDER BY ts) AS next_seen
    FROM (SELECT DISTINCT type_id, processed_timestamp AS ts FROM market_prices)
    WHERE type_id IS NOT NULL
)
SELECT type_id, last_seen, next_seen, count(*) AS missed_captures,
       date_diff('hour', last_seen, next_seen) AS gap_hours
FROM steps JOIN (SELECT DISTINCT processed_timestamp AS ts FROM market_prices)
     ON ts > last_seen AND ts < next_seen
GROUP BY type_id, last_seen, next_seen
"""
