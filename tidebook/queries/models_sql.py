"""DuckDB SQL defining the expected results of the deterministic model queries."""

from tidebook.operators.features import HISTORY_FEATURES
from tidebook.queries.orders_sql import DEDUP_ORDER_SNAPSHOTS
from tidebook.queries.shared_sql import PRICE_ROWS, build_cleaning_ctes

_CLEANING_CTES = f"WITH {PRICE_ROWS}, {build_cleaning_ctes()}"


def _build_scale_sql(feature: str) -> str:
    return f"if(min({feature}) = max({feature}), 1, stddev_pop({feature}))"


def _build_encoding_sql(training_table: str) -> str:
    """Build SQL to impute and standardize numeric features using ``training_table`` statistics."""
    return ", ".join(
        f"""(coalesce({name}, (SELECT median({name}) FROM {training_table}))
             - (SELECT avg({name}) FROM {training_table}))
            / (SELECT {_build_scale_sql(name)} FROM {training_table}) AS {name}"""
        for name in HISTORY_FEATURES
    )


_NUMERIC_ENCODINGS = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, {position} AS position, median({name}) AS fill_value,
               avg({name}) AS mean, {_build_scale_sql(name)} AS scale, NULL AS categories FROM complete"""
    for position, name in enumerate(HISTORY_FEATURES, start=1)
)

FIT_ENCODER = f"""{_CLEANING_CTES}
{_NUMERIC_ENCODINGS}
UNION ALL
SELECT 'is_weekend', 8, 0, NULL, NULL, array_to_string(list_sort(list(DISTINCT is_weekend)), ',')
FROM complete
"""

REUSE_ENCODER = f"""{_CLEANING_CTES}
SELECT type_id, processed_timestamp, average_price AS label, {_build_encoding_sql("complete")},
       (is_weekend - (SELECT min(is_weekend) FROM complete))::DOUBLE AS is_weekend,
       (7 - list_count([{", ".join(f"features.{name}" for name in HISTORY_FEATURES)}]))::INT
           AS imputed_count
FROM features WHERE type_id IS NOT NULL
"""

NAIVE_FORECAST_REPORT = f"""{_CLEANING_CTES}
SELECT type_id, count(*) AS row_count, avg(price_change * price_change) AS mse,
       avg(abs(price_change)) AS mae,
       if(min(average_price) = max(average_price), (mse = 0)::DOUBLE,
          1 - mse / var_pop(average_price)) AS r2,
       r2 >= 0.9 AS passed
FROM complete GROUP BY ROLLUP (type_id)
"""

CAUSAL_TRAINING_DATA = f"""{_CLEANING_CTES},
shifted AS (
    SELECT * REPLACE (lag(price_change) OVER item AS price_change,
                      lag(rolling_mean_5) OVER item AS rolling_mean_5,
                      lag(rolling_std_5) OVER item AS rolling_std_5)
    FROM features WINDOW item AS (PARTITION BY type_id ORDER BY processed_timestamp)
),
divided AS (
    SELECT *, dense_rank() OVER (ORDER BY processed_timestamp) AS capture_no,
           count(DISTINCT processed_timestamp) OVER ()::DOUBLE AS captures,
           CASE WHEN capture_no <= floor(0.7 * captures) THEN 'train'
                WHEN capture_no <= floor(0.85 * captures) THEN 'validation' ELSE 'test' END AS split
    FROM shifted SEMI JOIN complete USING (type_id, processed_timestamp)
),
train AS (SELECT * FROM divided WHERE split = 'train')
SELECT type_id, processed_timestamp, split, average_price AS label, {_build_encoding_sql("train")},
       is_weekend::DOUBLE AS is_weekend
FROM divided
"""

ORDER_BOOK_TRAINING_DATA = f"""
WITH labelled AS ({CAUSAL_TRAINING_DATA}),
usable AS (
    SELECT * FROM ({DEDUP_ORDER_SNAPSHOTS})
    WHERE COLUMNS('^(region_id|type_id|is_buy_order|price|volume_remain)$') IS NOT NULL
),
taken AS (
    SELECT processed_timestamp, region_id, max(snapshot_ts) AS snapshot_ts
    FROM (SELECT DISTINCT processed_timestamp FROM labelled)
    JOIN (SELECT DISTINCT region_id, snapshot_ts FROM usable) ON snapshot_ts < processed_timestamp
    GROUP BY ALL
)
SELECT type_id, processed_timestamp, split, label, count(order_id) AS order_count,
       min(snapshot_ts) AS oldest_snapshot, max(price) FILTER (is_buy_order) AS best_bid,
       min(price) FILTER (NOT is_buy_order) AS best_ask,
       coalesce(sum(volume_remain) FILTER (is_buy_order), 0)::BIGINT AS buy_volume,
       coalesce(sum(volume_remain) FILTER (NOT is_buy_order), 0)::BIGINT AS sell_volume,
       (buy_volume - sell_volume) / nullif(buy_volume + sell_volume, 0) AS volume_imbalance
FROM labelled
LEFT JOIN (FROM usable JOIN taken USING (region_id, snapshot_ts))
USING (type_id, processed_timestamp)
GROUP BY type_id, processed_timestamp, split, label
"""
