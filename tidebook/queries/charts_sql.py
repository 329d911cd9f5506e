"""DuckDB reference SQL for the chart queries."""

from tidebook.queries.shared_sql import (
    IN_BAND,
    IS_QUOTE,
    ORDER_ROWS,
    PRICE_ROWS,
    build_fences_sql,
)


def _binning_sql(source_sql: str, partition_by: str, num_bins: int) -> str:
    """Build SQL that assigns each ``price`` to an equal-width bin, with bin edges per partition."""
    return f"""
    SELECT *, least(floor((price - lo) / width), {num_bins - 1})::INT AS bin
    FROM (SELECT *, if(min(price) OVER axis = max(price) OVER axis, 0.5, 0) AS pad,
                 min(price) OVER axis - pad AS lo,
                 (max(price) OVER axis + pad - lo) / {num_bins} AS width, count(*) OVER axis AS total
          FROM ({source_sql}) WINDOW axis AS (PARTITION BY {partition_by}))"""


_BIN_EDGES = "lo + bin * width AS bin_low, lo + (bin + 1) * width AS bin_high"
_AVERAGE_PRICES = "SELECT average_price AS price FROM prices WHERE price IS NOT NULL"
_IN_BAND_HUB_QUOTES = f"SELECT * FROM hub_rows WHERE {IS_QUOTE} AND {IN_BAND}"
_KERNEL_SUM = (
    "list_sum([exp(-pow((grid_price - p) / bandwidth, 2) / 2) FOR p IN points])"
)

_BOX_AGGREGATES = """
    count(average_price) AS price_count, min(q1) AS q1, min(median) AS median, min(q3) AS q3,
    least(min(average_price) FILTER (average_price >= lower_fence), min(q1)) AS whisker_low,
    greatest(max(average_price) FILTER (average_price <= upper_fence), min(q3)) AS whisker_high,
    count(*) FILTER (average_price < lower_fence) AS low_outliers,
    count(*) FILTER (average_price > upper_fence) AS high_outliers
"""

PRICE_HISTOGRAM = f"""
WITH {PRICE_ROWS}, binned AS ({_binning_sql(_AVERAGE_PRICES, "1", 30)})
SELECT bin, {_BIN_EDGES}, (SELECT count(*) FROM binned WHERE binned.bin = bins.bin) AS price_count
FROM (SELECT *, unnest(range(30))::INT AS bin FROM (SELECT DISTINCT lo, width FROM binned)) bins
"""

HUB_PRICE_DENSITY = f"""
WITH {ORDER_ROWS}
SELECT type_id, system_id, is_buy_order, bin, {_BIN_EDGES}, count(*) AS row_count,
       count(*) / min(width * total) AS density
FROM ({_binning_sql(_IN_BAND_HUB_QUOTES, "type_id, system_id", 100)}) GROUP BY ALL
"""

SIDE_PRICE_HISTOGRAM = f"""
WITH {ORDER_ROWS}
SELECT type_id, is_buy_order, bin, {_BIN_EDGES}, count(*) AS row_count
FROM ({_binning_sql(f"SELECT * FROM order_rows WHERE {IS_QUOTE}", "type_id", 20)}) GROUP BY ALL
"""

PRICE_KDE = f"""
WITH {PRICE_ROWS},
curve AS (
    SELECT list(price) AS points, min(price) AS lo, max(price) AS hi,
           stddev_samp(price) * pow(count(*), -0.2) AS bandwidth
    FROM ({_AVERAGE_PRICES}) HAVING lo < hi
),
grid AS (
    SELECT grid_index, lo + grid_index * (hi - lo) / 199 AS grid_price, bandwidth,
           {_KERNEL_SUM} / (bandwidth * sqrt(2 * pi())) * (hi - lo) / 30 AS height
    FROM (SELECT *, unnest(range(200))::INT AS grid_index FROM curve)
)
SELECT * EXCLUDE height, if(height < 1e-12, 0, height) AS curve_height FROM grid
"""

HUB_PRICE_KDE = f"""
WITH {ORDER_ROWS},
curves AS (
    SELECT type_id, system_id, is_buy_order, list(price) AS points,
           stddev_samp(price) * pow(count(*), -0.2) AS bandwidth, min(min(price)) OVER hub AS lo,
           max(max(price)) OVER hub AS hi, sum(count(*)) OVER hub AS total
    FROM ({_IN_BAND_HUB_QUOTES}) GROUP BY type_id, system_id, is_buy_order
    WINDOW hub AS (PARTITION BY type_id, system_id)
),
grid AS (
    SELECT type_id, system_id, is_buy_order, grid_index,
           lo + grid_index * (hi - lo) / 199 AS grid_price, bandwidth,
           {_KERNEL_SUM} / (total * bandwidth * sqrt(2 * pi())) AS height
    FROM (SELECT *, unnest(range(200))::INT AS grid_index FROM curves WHERE list_unique(points) > 1)
)
SELECT * EXCLUDE height, if(height < 1e-12, 0, height) AS density FROM grid
"""

PRICE_BOX_STATS = f"""
WITH {PRICE_ROWS}
SELECT {_BOX_AGGREGATES} FROM prices JOIN ({build_fences_sql("prices")}) ON average_price IS NOT NULL
"""

WEEKDAY_BOX_STATS = f"""
WITH {PRICE_ROWS},
days AS (
    SELECT (isodow(processed_timestamp) - 1)::INT AS day_of_week,
           dayname(processed_timestamp) AS day_name, average_price
    FROM prices WHERE average_price IS NOT NULL
)
SELECT day_of_week, day_name, {_BOX_AGGREGATES}
FROM days JOIN ({build_fences_sql("days", "day_of_week")}) USING (day_of_week)
GROUP BY day_of_week, day_name
"""
