"""Maintain the tables derived from captured orders: daily trades and version histories."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.operators.order_versions import (
    VERSION_KEY,
    deduplicate_observations,
    expand_to_observations,
    build_order_versions,
)
from tidebook.operators.trades import daily_trades
from tidebook.sources import storage
from tidebook.sources.keyed import KeyedTable
from tidebook.workspace import materialize, short_lived_scratch


def store_daily_trades(
    orders: DataFrame, output: str, since: date | None = None
) -> DataFrame:
    """Write estimated trades to a date-partitioned table and return the full table.

    Computed days overwrite their partitions, so reruns do not double-count. All other partitions,
    including those before ``since``, are unchanged. Earlier orders are still read, because a trade
    is inferred from an order's previous observation, regardless of its age.
    """
    spark = orders.sparkSession
    trades = daily_trades(orders)
    if since:
        trades = trades.where(
            F.col("snapshot_date") >= F.lit(since.isoformat()).cast("date")
        )
    (
        trades.hint("rebalance", "snapshot_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(output)
    )
    stored = spark.read.schema(trades.schema).parquet(
        *storage.get_paths_if_present(spark, output)
    )
    return stored.select(*trades.columns)


def open_version_history(spark: SparkSession, location: str) -> KeyedTable:
    return KeyedTable(spark, location, VERSION_KEY)


def merge_versions(observations: DataFrame, history: KeyedTable) -> None:
    """Merge order observations from any hour into a version history, creating it if needed.

    Only orders present in ``observations`` are recomputed, and only changed versions are written.
    Merge order and duplicate rows do not affect the result. Each merge is atomic, so an
    interrupted one can safely be rerun.
    """
    if not history.exists():
        history.upsert(build_order_versions(observations))
        return
    with short_lived_scratch(history.spark):
        incoming = materialize(deduplicate_observations(observations), "sightings")
        stored = materialize(history.sharing_first_key(incoming), "versions")
        history.sync(
            build_order_versions(expand_to_observations(stored).unionByName(incoming)),
            in_place_of=stored,
        )
