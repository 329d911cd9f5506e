"""DuckDB SQL defining the expected results of the order queries."""

from tidebook.queries.shared_sql import (
    IN_BAND,
    IS_QUOTE,
    ORDER_ROWS,
    PRICE_ROWS,
    ORDER_SNAPSHOT_COLUMNS_SQL,
)

_DEDUP_QUALIFY_CLAUSE = """
QUALIFY row_number() OVER (
    PARTITION BY order_id, snapshot_ts
    ORDER BY volume_remain, price, region_id, system_id, location_id, type_id, is_buy_order,
             volume_total, issued, duration) = 1"""

PREVIEW_ORDERS = f"""
WITH {ORDER_ROWS}
SELECT row_number() OVER (ORDER BY snapshot_ts, {ORDER_SNAPSHOT_COLUMNS_SQL})::INT AS position, {ORDER_SNAPSHOT_COLUMNS_SQL}
FROM order_rows QUALIFY position <= 10
"""

FILTER_ITEM_HUB = f"""
WITH {ORDER_ROWS} SELECT {ORDER_SNAPSHOT_COLUMNS_SQL} FROM order_rows WHERE type_id = 36 AND system_id = 30000142
"""

FILTER_PRICE_BAND = f"""
WITH {ORDER_ROWS} SELECT {ORDER_SNAPSHOT_COLUMNS_SQL} FROM order_rows WHERE type_id = 36 AND {IN_BAND}
"""

ORDER_HISTORY = f"""
WITH {ORDER_ROWS}
SELECT {ORDER_SNAPSHOT_COLUMNS_SQL}, dense_rank() OVER (ORDER BY snapshot_ts)::INT AS capture_no
FROM order_rows
WHERE order_id = (SELECT order_id FROM order_rows GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
"""

DEDUP_ORDER_SNAPSHOTS = f"""
WITH {ORDER_ROWS}
SELECT {ORDER_SNAPSHOT_COLUMNS_SQL}, sum(copies) OVER pair::BIGINT AS row_count,
       sum(copies - 1) OVER pair::BIGINT AS duplicate_rows
FROM (SELECT *, count(*) AS copies FROM order_rows GROUP BY ALL)
WINDOW pair AS (PARTITION BY order_id, snapshot_ts)
{_DEDUP_QUALIFY_CLAUSE}
"""

PARSE_ISSUED_TIMES = """
WITH parsed AS (
    SELECT DISTINCT order_id, issued,
           try_strptime(trim(issued), ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%d %H:%M:%S']) AS guess
    FROM market_orders
)
SELECT order_id, issued,
       CASE WHEN trim(issued) IN (strftime(guess, '%Y-%m-%dT%H:%M:%SZ'),
                                  strftime(guess, '%Y-%m-%d %H:%M:%S')) THEN guess END AS issued_at,
       CASE WHEN issued = strftime(guess, '%Y-%m-%dT%H:%M:%SZ') THEN 'strict'
            WHEN issued_at IS NOT NULL THEN 'lenient'
            WHEN coalesce(trim(issued), '') = '' THEN 'missing'
            ELSE 'invalid' END AS parse_state
FROM parsed
"""

ORDER_SIGHTINGS = f"""
WITH {ORDER_ROWS}
SELECT type_id, system_id, order_id, count(*) AS row_count,
       count(DISTINCT snapshot_ts) AS capture_count
FROM hub_rows WHERE type_id IS NOT NULL GROUP BY ALL
"""

ORDER_LIFECYCLE = f"""
WITH {ORDER_ROWS},
histories AS (
    SELECT order_id, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
           count(*) AS capture_count,
           list(price ORDER BY snapshot_ts) FILTER (price IS NOT NULL) AS p,
           list(volume_remain ORDER BY snapshot_ts) FILTER (volume_remain IS NOT NULL) AS v
    FROM (SELECT * FROM order_rows {_DEDUP_QUALIFY_CLAUSE}) GROUP BY order_id
)
SELECT order_id, first_seen, last_seen, capture_count, p[1] AS first_price, p[-1] AS last_price,
       coalesce(len([i FOR i IN range(1, len(p)) IF p[i] <> p[i + 1]]), 0) AS price_changes,
       coalesce(list_sum([greatest(v[i] - v[i + 1], 0) FOR i IN range(1, len(v))]), 0)::BIGINT
           AS volume_drop,
       last_seen = max(last_seen) OVER () AS still_open
FROM histories
"""

ORDER_BOOK_CHANGES = f"""
WITH {ORDER_ROWS},
books AS (SELECT * FROM order_rows WHERE region_id IS NOT NULL {_DEDUP_QUALIFY_CLAUSE}),
steps AS (
    SELECT *, lag(snapshot_ts) OVER (PARTITION BY region_id ORDER BY snapshot_ts) AS previous_ts
    FROM (SELECT DISTINCT region_id, snapshot_ts FROM books)
),
later AS (
    SELECT steps.*, order_id, price AS new_price, true AS is_now
    FROM steps JOIN books USING (region_id, snapshot_ts) WHERE previous_ts IS NOT NULL
),
earlier AS (
    SELECT steps.*, order_id, price AS old_price, true AS was_then
    FROM steps JOIN books ON books.region_id = steps.region_id AND books.snapshot_ts = previous_ts
)
SELECT region_id, snapshot_ts, previous_ts, count(*) FILTER (was_then IS NULL) AS new_orders,
       count(*) FILTER (is_now IS NULL) AS gone_orders,
       count(*) FILTER (is_now AND was_then) AS kept_orders,
       count(*) FILTER (new_price <> old_price) AS repriced_orders
FROM later FULL JOIN earlier USING (region_id, snapshot_ts, previous_ts, order_id)
GROUP BY ALL
"""

REGION_COVERAGE = """
SELECT region_id, region_name, region_id IN (SELECT region_id FROM trade_hubs) AS has_hub,
       count(order_id) AS row_count, count(DISTINCT type_id) AS item_count,
       count(DISTINCT snapshot_ts) AS capture_count,
       (SELECT count(DISTINCT snapshot_ts) FROM market_orders) - capture_count AS missed_captures,
       max(snapshot_ts) AS last_capture
FROM market_regions LEFT JOIN market_orders USING (region_id)
GROUP BY region_id, region_name
"""

HUB_PRICE_RANGE = f"""
WITH {ORDER_ROWS}
SELECT type_id, system_id, is_buy_order, min(price) AS min_price, max(price) AS max_price,
       min(price) FILTER ({IN_BAND}) AS band_min_price,
       max(price) FILTER ({IN_BAND}) AS band_max_price
FROM hub_rows WHERE type_id IS NOT NULL AND price IS NOT NULL GROUP BY ALL
"""

HUB_BEST_QUOTES = f"""
WITH {ORDER_ROWS}
SELECT type_id, system_id, snapshot_ts, max(price) FILTER (is_buy_order) AS best_bid,
       min(price) FILTER (NOT is_buy_order) AS best_ask, best_ask - best_bid AS spread,
       count(DISTINCT order_id) FILTER (is_buy_order) AS buy_orders,
       count(DISTINCT order_id) FILTER (NOT is_buy_order) AS sell_orders
FROM hub_rows WHERE {IS_QUOTE} GROUP BY type_id, system_id, snapshot_ts
"""

CROSS_HUB_PRICE_GAPS = f"""
WITH quotes AS ({HUB_BEST_QUOTES})
SELECT type_id, snapshot_ts, a.system_id AS from_system_id, b.system_id AS to_system_id,
       a.best_ask AS ask_price, b.best_bid AS bid_price, b.best_bid - a.best_ask AS price_gap
FROM quotes a JOIN quotes b USING (type_id, snapshot_ts)
WHERE a.system_id <> b.system_id AND b.best_bid > a.best_ask
"""

ORDER_BOOK_DEPTH = f"""
WITH {ORDER_ROWS},
levels AS (
    SELECT type_id, system_id, snapshot_ts, is_buy_order, price, count(*) AS order_count,
           sum(volume_remain)::BIGINT AS level_volume
    FROM (SELECT * FROM order_rows {_DEDUP_QUALIFY_CLAUSE}) SEMI JOIN trade_hubs USING (system_id)
    WHERE {IS_QUOTE} AND volume_remain IS NOT NULL GROUP BY ALL
)
SELECT type_id, system_id, snapshot_ts, is_buy_order, row_number() OVER side::INT AS price_level,
       price, order_count, level_volume, sum(level_volume) OVER side::BIGINT AS cumulative_volume
FROM levels
WINDOW side AS (PARTITION BY type_id, system_id, snapshot_ts, is_buy_order
                ORDER BY if(is_buy_order, -price, price))
"""

VOLUME_BY_PRICE = f"""
WITH {ORDER_ROWS}
SELECT type_id, is_buy_order, price, count(*) AS row_count, avg(volume_remain) AS mean_volume
FROM order_rows WHERE {IS_QUOTE} AND {IN_BAND} AND volume_remain IS NOT NULL GROUP BY ALL
"""

ORDERS_AGAINST_AVERAGE_PRICE = f"""
WITH {ORDER_ROWS}, {PRICE_ROWS},
best AS (
    SELECT type_id, snapshot_ts, is_buy_order,
           if(is_buy_order, max(price), min(price)) AS best_price
    FROM order_rows WHERE {IS_QUOTE} GROUP BY type_id, snapshot_ts, is_buy_order
),
published AS (
    SELECT type_id, average_price, processed_timestamp AS price_time FROM prices
    QUALIFY seq = min(seq) OVER (PARTITION BY type_id, processed_timestamp)
        AND average_price IS NOT NULL
)
SELECT best.*, average_price, price_time, best_price / nullif(average_price, 0) AS price_ratio
FROM best ASOF LEFT JOIN published ON best.type_id = published.type_id AND snapshot_ts >= price_time
"""

ITEM_PRICE_BANDS = f"""
WITH RECURSIVE {ORDER_ROWS},
trims AS (
    SELECT type_id, list(price) AS kept, 0 AS rounds
    FROM (SELECT DISTINCT type_id, order_id, price FROM order_rows)
    WHERE type_id IS NOT NULL AND price IS NOT NULL GROUP BY type_id
    UNION ALL
    SELECT type_id,
           [p FOR p IN kept IF greatest(q1 - 1.5 * (q3 - q1) - p, p - (q3 + 1.5 * (q3 - q1)))
                               <= 1e-9 * abs(p)] AS inside,
           rounds + 1
    FROM (SELECT *, list_aggregate(kept, 'quantile_cont', 0.25) AS q1,
                 list_aggregate(kept, 'quantile_cont', 0.75) AS q3 FROM trims)
    WHERE len(inside) < len(kept)
)
SELECT type_id, max(len(kept)) AS price_count, min(len(kept)) AS kept_count,
       max(list_min(kept)) AS band_low, min(list_max(kept)) AS band_high, max(rounds) AS rounds
FROM trims GROUP BY type_id
"""

DAILY_TRADE_VOLUMES = f"""
WITH {ORDER_ROWS},
steps AS (
    SELECT *, lag(volume_remain) OVER (PARTITION BY order_id ORDER BY snapshot_ts) - volume_remain
              AS units
    FROM (SELECT * FROM order_rows {_DEDUP_QUALIFY_CLAUSE})
    WHERE type_id IS NOT NULL AND region_id IS NOT NULL AND price + volume_remain IS NOT NULL
)
SELECT snapshot_ts::DATE AS snapshot_date, region_id, type_id,
       count(DISTINCT order_id) AS order_count, count(*) FILTER (units > 0) AS trade_count,
       coalesce(sum(units) FILTER (units > 0), 0)::BIGINT AS traded_volume,
       coalesce(sum(units * price) FILTER (units > 0), 0) AS turnover,
       turnover / nullif(traded_volume, 0) AS mean_trade_price,
       min(price) FILTER (units > 0) AS low_price, max(price) FILTER (units > 0) AS high_price
FROM steps GROUP BY snapshot_date, region_id, type_id
"""
