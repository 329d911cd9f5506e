"""Join and union helpers that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def attach_group_stats(
    df: DataFrame,
    stats_df: DataFrame,
    join_keys: Sequence[str],
    size_column: str,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Inner-join ``df`` with a materialized statistics table that has one narrow row per group.

    ``stats_df`` is broadcast if it has at most ``broadcast_rows`` rows. Otherwise, only the hot
    keys (by ``size_column``) are broadcast and the small groups are shuffled, which avoids skew.
    """
    join_keys = list(join_keys)
    if stats_df.count() <= broadcast_rows:
        return df.join(F.broadcast(stats_df), join_keys)
    total_rows = stats_df.agg(F.sum(size_column)).first()[0]
    # Fewer than ``broadcast_rows`` groups can exceed this threshold, which bounds the broadcast.
    hot_stats_df = stats_df.where(F.col(size_column) > total_rows / broadcast_rows)
    remaining_df = df.join(
        F.broadcast(hot_stats_df.select(*join_keys)), join_keys, "left_anti"
    )
    return df.join(F.broadcast(hot_stats_df), join_keys).unionByName(
        remaining_df.join(stats_df, join_keys)
    )


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str,
    left_time: str,
    right_time: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    Both sides are unioned and ordered by time per key, so the cost is one sort and each left row
    has at most one match. Pre-aggregate both sides to a few rows per key and timestamp.
    """
    right_columns = [name for name in right_df.columns if name != join_key]
    combined_df = union_by_name(
        left_df.withColumn("_time", F.col(left_time)),
        right_df.select(
            join_key,
            F.col(right_time).alias("_time"),
            F.struct(*right_columns).alias("_right"),
        ),
    )
    window = (
        Window.partitionBy(join_key)
        .orderBy("_time", F.isnull("_right"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        combined_df.withColumn(
            "_match", F.last("_right", ignorenulls=True).over(window)
        )
        .where(F.isnull("_right"))
        .select(*left_df.columns, "_match.*")
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(
    label_column: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames by column name, prepending a column that labels each row's source."""
    return union_by_name(
        *(
            df.select(F.lit(label).alias(label_column), "*")
            for label, df in dfs_by_label.items()
        )
    )
