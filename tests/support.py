"""Shared test helpers for building small inputs and comparing results."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

TIME = pa.timestamp("us")
ID = pa.int64()
TEXT = pa.string()
NUMBER = pa.float64()

_RESPONSE_SCHEMA = {"http_status": pa.int32(), "body": TEXT}
_RAW_FILE_SCHEMA = {"file_path": TEXT, "landed_at": TIME, "body": TEXT}

TABLE_SCHEMAS = {
    "market_prices": {
        "seq": ID,
        "type_id": ID,
        "average_price": NUMBER,
        "adjusted_price": NUMBER,
        "processed_timestamp": TIME,
        "source_path": TEXT,
    },
    "market_orders": {
        "order_id": ID,
        "snapshot_ts": TIME,
        "region_id": ID,
        "system_id": ID,
        "location_id": ID,
        "type_id": ID,
        "is_buy_order": pa.bool_(),
        "price": NUMBER,
        "volume_remain": ID,
        "volume_total": ID,
        "issued": TEXT,
        "duration": pa.int32(),
    },
    "raw_price_files": _RAW_FILE_SCHEMA,
    "raw_order_files": _RAW_FILE_SCHEMA,
    "price_responses": {"response_id": ID, "captured_at": TIME, **_RESPONSE_SCHEMA},
    "order_runs": {
        "run_id": ID,
        "started_at": TIME,
        "region_name": TEXT,
        "region_id": ID,
    },
    "type_pages": {
        "run_id": ID,
        "region_id": ID,
        "page_no": pa.int32(),
        **_RESPONSE_SCHEMA,
    },
    "order_pages": {
        "run_id": ID,
        "region_id": ID,
        "type_id": ID,
        "page_no": pa.int32(),
        **_RESPONSE_SCHEMA,
    },
    "market_regions": {"region_id": ID, "region_name": TEXT},
    "trade_hubs": {"system_id": ID, "hub_name": TEXT, "region_id": ID},
}

SATURDAY_NOON = datetime(2025, 4, 19, 12)


def data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def capture_time(capture_index: int) -> datetime:
    """Return the timestamp of the given capture on a 12-hour schedule."""
    return SATURDAY_NOON + timedelta(hours=12 * capture_index)


def table(name: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table with the named schema from tuples in column order or partial mappings."""
    columns = TABLE_SCHEMAS[name]
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(columns))


def write_tables(folder: Path, **rows: Iterable[tuple | Mapping]) -> str:
    """Write all standard tables to a folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(table(name, rows.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def price_rows(histories: Mapping[int | None, Iterable[float | None]]) -> list[tuple]:
    """Build one row per item and capture from each item's chronological price history."""
    observations = [
        (type_id, *entry)
        for type_id, prices in histories.items()
        for entry in enumerate(prices)
    ]
    return [
        (seq, type_id, price, 1.0, capture_time(capture_index), "folder")
        for seq, (type_id, capture_index, price) in enumerate(observations)
    ]


def create_table_df(
    spark: SparkSession, name: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    return _from_arrow(spark, table(name, rows))


def create_df_from_columns(spark: SparkSession, **columns: Iterable) -> DataFrame:
    return _from_arrow(spark, pa.table(columns))


def _from_arrow(spark: SparkSession, rows: pa.Table) -> DataFrame:
    return spark.createDataFrame(
        rows, from_arrow_schema(rows.schema, prefer_timestamp_ntz=True)
    )


def write_file(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def data_files(folder: Path | str) -> set[Path]:
    """Recursively list the part files under a folder."""
    return set(Path(folder).rglob("part-*"))


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as tuples, sorted with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in a data folder."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def assert_matches_sql(
    actual_df: DataFrame, statement: str, data_dir: str, allow_empty: bool = False
) -> int:
    expected = run_sql(statement, data_dir)
    assert (
        allow_empty or expected.num_rows
    ), "comparing empty results would prove nothing"
    assert_same_rows(actual_df.toArrow(), expected)
    return expected.num_rows


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    doubles_last = sorted(actual.schema, key=lambda field: field.type == NUMBER)
    sort_keys = [(field.name, "ascending") for field in doubles_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if actual_col.type == NUMBER:
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            mismatches = [pair for pair in pairs if pair[0] != pair[1]]
            assert (
                not mismatches
            ), f"{len(mismatches)} rows differ in {name}: {mismatches[:3]}"
