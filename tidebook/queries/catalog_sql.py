"""DuckDB reference SQL for the catalog queries."""

from tidebook.queries.shared_sql import (
    HOUR_PARTITION_COLUMNS_SQL,
    ORDER_ROWS,
    RAW_FILES,
)

CATALOG_RAW_ZONE = f"""
WITH {RAW_FILES} SELECT dataset, {HOUR_PARTITION_COLUMNS_SQL}, count(*) AS record_count FROM records GROUP BY ALL
"""

CATALOG_REFRESH_LOG = f"""
WITH {RAW_FILES},
taken AS (
    SELECT *, if(capture_hour IS NULL, NULL, len(items)) AS size,
           list_filter([landed_at::DATE + 1, landed_at::DATE + 2],
                       lambda date: day(date) % 2 = 1)[1]::TIMESTAMP AS refresh_at
    FROM files
),
grown AS (
    SELECT dataset, refresh_at,
           refresh_at = min(refresh_at) OVER (PARTITION BY dataset, capture_hour) AS is_added
    FROM (SELECT DISTINCT dataset, refresh_at, capture_hour FROM taken WHERE size > 0)
),
fields AS (
    SELECT dataset, field_name, min(refresh_at) AS refresh_at
    FROM (SELECT *, unnest(json_keys(record)) AS field_name FROM records)
    JOIN taken USING (dataset, file_path)
    WHERE json_type(record -> field_name) <> 'NULL' GROUP BY ALL
)
SELECT dataset, refresh_at, new_files, rejected_files, coalesce(added, 0) AS added_partitions,
       coalesce(updated, 0) AS updated_partitions, coalesce(listed, '') AS added_fields,
       sum(coalesce(new_fields, 0)) OVER so_far::BIGINT AS field_count,
       sum(coalesce(new_records, 0)) OVER so_far::BIGINT AS record_count
FROM (SELECT dataset, refresh_at, count(*) AS new_files, count(*) - count(size) AS rejected_files,
             sum(size) AS new_records
      FROM taken GROUP BY ALL)
LEFT JOIN (SELECT dataset, refresh_at, count(*) FILTER (is_added) AS added,
                  count(*) FILTER (NOT is_added) AS updated
           FROM grown GROUP BY ALL) USING (dataset, refresh_at)
LEFT JOIN (SELECT dataset, refresh_at, count(*) AS new_fields,
                  string_agg(field_name, ',' ORDER BY field_name) AS listed
           FROM fields GROUP BY ALL) USING (dataset, refresh_at)
WINDOW so_far AS (PARTITION BY dataset ORDER BY refresh_at)
"""

CATALOG_SCHEMA_MERGE = f"""
WITH {RAW_FILES},
fields AS (
    SELECT dataset, capture_hour, field_name,
           CASE json_type(record -> field_name)
                WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind
    FROM (SELECT *, unnest(json_keys(record)) AS field_name FROM records)
)
SELECT dataset, field_name, if(count(DISTINCT kind) = 1, min(kind), 'mixed') AS value_kind,
       count(*) AS record_count, count(*) FILTER (kind = 'string') AS string_count,
       min(capture_hour) AS first_hour, max(capture_hour) AS last_hour
FROM fields WHERE kind IS NOT NULL GROUP BY dataset, field_name
"""

LIST_RAW_PARTITIONS = f"""
WITH {RAW_FILES}
SELECT dataset, folder, capture_hour, count(*) AS file_count,
       sum(strlen(body))::BIGINT AS total_bytes, max(landed_at) AS last_landed_at
FROM files WHERE contains(folder, 'hour=') GROUP BY ALL
"""

ADHOC_SQL_EXPORT = f"""
WITH {ORDER_ROWS}
SELECT snapshot_ts::DATE AS snapshot_date, region_id, region_name, count(*) AS row_count,
       count(DISTINCT order_id) AS order_count, count(DISTINCT type_id) AS item_count,
       max(price) AS max_price
FROM order_rows LEFT JOIN market_regions USING (region_id) GROUP BY ALL
"""
