"""Order version history (SCD Type 2): one row per period in which an order's state is unchanged.

Each version stores its capture hours, so the observations can be reconstructed losslessly. This
lets a late-arriving observation split a version, or replace one and merge the adjacent versions.
The array has at most one entry per hour of the order's lifetime, regardless of duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.functions.values import replace_nan_with_null
from tidebook.operators.order_tracking import LATEST_STATE_PRECEDENCE
from tidebook.operators.ordering import first_per_key, nulls_last
from tidebook.schemas import ORDER_KEY

VERSION_KEY = ("order_id", "version_no")
ORDER_STATE_COLUMNS = ("type_id", "system_id", "is_buy_order", "price", "volume_remain")


def deduplicate_observations(orders: DataFrame) -> DataFrame:
    """Keep one row per order and capture, preferring the lowest volume, then price, nulls last."""
    observations = replace_nan_with_null(
        orders.select(*ORDER_KEY, *ORDER_STATE_COLUMNS)
    ).dropna(subset=list(ORDER_KEY))
    return first_per_key(observations, ORDER_KEY, nulls_last(LATEST_STATE_PRECEDENCE))


def build_order_versions(orders: DataFrame) -> DataFrame:
    """Collapse an order's consecutive deduplicated observations with the same state into versions.

    Versions are numbered from 1, and state comparison is null-safe. A missed capture does not end
    a version, and reverting to an earlier state starts a new one. ``valid_to`` is the next
    version's ``valid_from``, or null for the latest version.
    """
    order_window = Window.partitionBy("order_id").orderBy("snapshot_ts")
    cumulative_window = order_window.rowsBetween(Window.unboundedPreceding, 0)
    version_window = Window.partitionBy("order_id").orderBy("version_no")
    state = F.struct(*ORDER_STATE_COLUMNS)
    first_seen = F.array_min("captures")
    return (
        deduplicate_observations(orders)
        .withColumn("changed", ~state.eqNullSafe(F.lag(state).over(order_window)))
        .withColumn(
            "version_no", F.count_if("changed").over(cumulative_window).cast("int")
        )
        .groupBy(*VERSION_KEY, *ORDER_STATE_COLUMNS)
        .agg(F.sort_array(F.collect_list("snapshot_ts")).alias("captures"))
        .select(
            *VERSION_KEY,
            first_seen.alias("valid_from"),
            F.lead(first_seen).over(version_window).alias("valid_to"),
            F.array_max("captures").alias("last_seen"),
            F.size("captures").cast("bigint").alias("capture_count"),
            *ORDER_STATE_COLUMNS,
            "captures",
        )
    )


def expand_to_observations(versions: DataFrame) -> DataFrame:
    """Reconstruct the deduplicated observations from :func:`build_order_versions` output."""
    return versions.select(
        "order_id", F.explode("captures").alias("snapshot_ts"), *ORDER_STATE_COLUMNS
    )
