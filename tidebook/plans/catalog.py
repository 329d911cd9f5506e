"""Register the market tables as SQL views and export query results."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidebook.functions.values import replace_nan_with_null
from tidebook.sources import storage
from tidebook.sources.files import read_export, write_export
from tidebook.sources.tables import read_table, table_path
from tidebook.workspace import run_concurrently

MARKET_TABLES = ("market_prices", "market_orders", "market_regions", "trade_hubs")


def register_market_tables(spark: SparkSession, data_dir: str) -> None:
    """Register each market table found in ``data_dir`` as a temp view, replacing NaN with null."""

    def register_view(name: str) -> None:
        if storage.exists(spark, table_path(data_dir, name)):
            replace_nan_with_null(
                read_table(spark, data_dir, name)
            ).createOrReplaceTempView(name)

    run_concurrently(spark, [partial(register_view, name) for name in MARKET_TABLES])


def export_sql(spark: SparkSession, statement: str, location: str) -> DataFrame:
    """Run a SQL statement, write the result as CSV with a header, and return the exported data."""
    result = spark.sql(statement)
    write_export(result, location, "csv")
    return read_export(spark, location, result.schema, "csv")
