"""DuckDB SQL defining the expected results of the monitoring queries."""

from tidebook.model.encoder import FEATURES
from tidebook.queries.loading_sql import RAW_RECORDS, INCREMENTAL_PRICES
from tidebook.queries.shared_sql import (
    build_cleaning_ctes,
    build_features_sql,
    build_fences_sql,
)


def _build_audit_sql(dataset: str, table: str, timestamp_col: str, columns: str) -> str:
    raw_sql, stored_sql = (
        f"SELECT {timestamp_col}, {columns} FROM {relation}"
        for relation in (f"raw_{dataset}", table)
    )
    subqueries = {
        "raw_rows": raw_sql,
        "table_rows": stored_sql,
        "missing_rows": f"{raw_sql} EXCEPT ALL {stored_sql}",
        "extra_rows": f"{stored_sql} EXCEPT ALL {raw_sql}",
    }
    counts_sql = ", ".join(
        f"count(*) FILTER (bag = '{name}') AS {name}" for name in subqueries
    )
    labelled_queries = (
        f"SELECT {timestamp_col}, '{name}' AS bag FROM ({query})"
        for name, query in subqueries.items()
    )
    return f"""
SELECT '{dataset}' AS dataset, {timestamp_col} AS capture_hour, {counts_sql},
       CASE WHEN raw_rows = 0 THEN 'no_raw' WHEN missing_rows = 0 THEN 'loaded'
            WHEN {timestamp_col} < (SELECT max({timestamp_col}) FROM {table}) THEN 'skipped' ELSE 'pending'
       END AS status
FROM ({" UNION ALL ".join(labelled_queries)}) GROUP BY {timestamp_col}"""


_ORDER_COLUMNS = (
    "order_id, region_id, type_id, system_id, is_buy_order, price, volume_remain"
)

AUDIT_PROCESSED_TABLES = f"""{RAW_RECORDS}
{_build_audit_sql("prices", "prices", "processed_timestamp", "type_id, average_price, adjusted_price")}
UNION ALL
{_build_audit_sql("orders", "order_rows", "snapshot_ts", _ORDER_COLUMNS)}
"""

_FEATURE_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS feature, {is_new} AS is_new, {name}::DOUBLE AS x FROM {table}"
    for name in FEATURES
    for table, is_new in (("complete", "false"), ("arrived", "true"))
)

# The drift report approximates the exact ks_distance computed here; all other columns match.
EXACT_FEATURE_DRIFT = f"""{INCREMENTAL_PRICES}, {build_cleaning_ctes()},
landed AS (
    SELECT * REPLACE (if(average_price > cap, cap, average_price) AS average_price)
    FROM (SELECT *, (SELECT upper_fence FROM ({build_fences_sql("kept")})) AS cap FROM resumed
          QUALIFY row_number() OVER (PARTITION BY type_id, processed_timestamp
                                     ORDER BY seq, file_path, average_price, adjusted_price) = 1)
),
arrived AS (
    SELECT * FROM ({build_features_sql("landed")})
    WHERE price + adjusted_price + price_lag_1 + price_lag_2 + price_lag_3 + price_lag_4 IS NOT NULL
      AND coalesce(processed_timestamp > (SELECT max(processed_timestamp) FROM prices), true)
),
feature_values AS ({_FEATURE_VALUES}),
moments AS (
    SELECT feature, count(x) FILTER (NOT is_new) AS fitted_rows,
           count(x) FILTER (is_new) AS new_rows,
           avg(x) FILTER (NOT is_new) AS fitted_mean, avg(x) FILTER (is_new) AS new_mean,
           (new_mean - fitted_mean) / if(count(DISTINCT x) FILTER (NOT is_new) = 1, 1,
                                         stddev_pop(x) FILTER (NOT is_new)) AS mean_shift
    FROM feature_values GROUP BY feature
),
at_most AS (
    SELECT feature, sum((NOT is_new)::INT) OVER up AS fitted, sum(is_new::INT) OVER up AS fresh
    FROM feature_values WINDOW up AS (PARTITION BY feature ORDER BY x)
)
SELECT moments.*,
       max(abs(fitted / nullif(fitted_rows, 0) - fresh / nullif(new_rows, 0))) AS ks_distance
FROM moments JOIN at_most USING (feature) GROUP BY ALL
"""
