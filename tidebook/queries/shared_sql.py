"""Building blocks of the DuckDB statements that the queries are tested against."""

from __future__ import annotations

from collections.abc import Iterable

from tidebook.schemas import Dataset

PRICE_ROWS = """
prices AS (
    SELECT * REPLACE (if(isnan(average_price), NULL, average_price) AS average_price,
                      if(isnan(adjusted_price), NULL, adjusted_price) AS adjusted_price)
    FROM market_prices
)"""

ORDER_ROWS = """
order_rows AS (SELECT * REPLACE (if(isnan(price), NULL, price) AS price) FROM market_orders),
hub_rows AS (SELECT * FROM order_rows WHERE system_id IN (SELECT system_id FROM trade_hubs))"""

IS_QUOTE = "type_id IS NOT NULL AND is_buy_order IS NOT NULL AND price IS NOT NULL"
IN_BAND = "price > 10 AND price < 200"

ORDER_SNAPSHOT_COLUMNS_SQL = "order_id, type_id, system_id, is_buy_order, price, volume_remain, region_id, snapshot_ts"

CALENDAR_FEATURES_SQL = """
    (isodow(processed_timestamp) - 1)::INT AS day_of_week,
    (isodow(processed_timestamp) >= 6)::INT AS is_weekend,
    month(processed_timestamp)::INT AS "month", hour(processed_timestamp)::INT AS "hour"
"""


def build_fences_sql(table: str, by: str = "") -> str:
    """Quartiles and fences of ``average_price``, optionally per column ``by``."""
    return f"""
    SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (SELECT {by and by + ","} quantile_cont(average_price, 0.25) AS q1,
                 quantile_cont(average_price, 0.5) AS median,
                 quantile_cont(average_price, 0.75) AS q3
          FROM {table} GROUP BY ALL)"""


def build_features_sql(table: str) -> str:
    """``table`` with the history and calendar features, gaps left open."""
    return f"""
    SELECT *, lag(price, 1) OVER item AS price_lag_1, lag(price, 2) OVER item AS price_lag_2,
           lag(price, 3) OVER item AS price_lag_3, lag(price, 4) OVER item AS price_lag_4,
           price - lag(price) OVER item AS price_change, avg(price) OVER five AS rolling_mean_5,
           stddev_samp(price) OVER five AS rolling_std_5, {CALENDAR_FEATURES_SQL}
    FROM (SELECT *, CASE WHEN type_id IS NOT NULL THEN average_price END AS price FROM {table})
    WINDOW item AS (PARTITION BY type_id ORDER BY processed_timestamp),
           five AS (item ROWS 4 PRECEDING)"""


def build_cleaning_ctes(table: str = "prices", first_by: str = "seq") -> str:
    """The steps ``kept``, ``clean``, ``features`` and ``complete`` on top of a price table."""
    return f"""
kept AS (
    SELECT * FROM {table}
    QUALIFY row_number() OVER (PARTITION BY type_id, processed_timestamp ORDER BY {first_by}) = 1
),
clean AS (
    SELECT * REPLACE (if(average_price > cap, cap, average_price) AS average_price),
           coalesce(marked.average_price > cap, false) AS was_capped
    FROM (SELECT *, (SELECT upper_fence FROM ({build_fences_sql("kept")})) AS cap FROM kept) marked
),
features AS ({build_features_sql("clean")}),
complete AS (
    SELECT type_id, processed_timestamp, average_price, adjusted_price, price_lag_1, price_lag_2,
           price_lag_3, price_lag_4, price_change, rolling_mean_5, rolling_std_5, {CALENDAR_FEATURES_SQL}
    FROM features
    WHERE price + adjusted_price + price_lag_1 + price_lag_2 + price_lag_3 + price_lag_4 IS NOT NULL
)"""


def build_json_array_sql(kinds: str, wrapper: str = "false") -> str:
    """``body`` as a list of JSON values if it is wholly an array of ``kinds``, else null."""
    array = (
        f"if({wrapper} AND json_type(body) = 'OBJECT', body -> '$.items', body::JSON)"
    )
    return f"""
    CASE WHEN json_valid(body) THEN CASE WHEN json_type({array}) = 'ARRAY' THEN
         CASE WHEN list_has_all([{kinds}], json_type({array}, '$[*]'))
              THEN json_extract({array}, '$[*]') END END END"""


def build_typed_columns_sql(dataset: Dataset, fields: Iterable[str]) -> str:
    """The named fields of the JSON object ``record`` as typed columns."""

    def column(name: str) -> str:
        text = f"(record ->> '$.{name}')"
        number = f"nullif(try_cast(trim({text}) AS DOUBLE), 'NaN')"
        forms = {
            "string": text,
            "double": number,
            "boolean": f"CASE trim({text}) WHEN 'true' THEN true WHEN 'false' THEN false END",
        }
        kind = dataset.fields[name]
        return forms.get(kind, f"try_cast(trunc({number}) AS {kind})") + f' AS "{name}"'

    return ", ".join(map(column, fields))


JSON_OBJECT_TYPES = "'OBJECT'"
JSON_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"

RAW_FILES = rf"""
files AS (
    SELECT *, regexp_replace(file_path, '/[^/]*$', '') AS folder,
           try_strptime(regexp_extract(folder, 'year=\d{{4}}/month=\d\d/day=\d\d/hour=\d\d$'),
                        'year=%Y/month=%m/day=%d/hour=%H') AS capture_hour,
           {build_json_array_sql(JSON_OBJECT_TYPES, "dataset = 'prices'")} AS items
    FROM (SELECT 'prices' AS dataset, * FROM raw_price_files
          UNION ALL SELECT 'orders', * FROM raw_order_files)
),
records AS (
    SELECT dataset, file_path, folder, capture_hour, unnest(items) AS record
    FROM files WHERE capture_hour IS NOT NULL
)"""

HOUR_PARTITION_COLUMNS_SQL = """
    year(capture_hour)::INT AS "year", month(capture_hour)::INT AS "month",
    day(capture_hour)::INT AS "day", hour(capture_hour)::INT AS "hour"
"""
