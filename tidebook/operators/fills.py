"""Forward and backward fill of null values in a column.

The input has one row per item and capture. The functions add ``<scope>_previous`` and
``<scope>_next``, the nearest non-null values before and after each row, which
:func:`fill_from_neighbours` then uses to fill nulls.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from tidebook.workspace import materialize

ITEMS_PER_BLOCK = 100_000
MAX_BLOCKS = 1_024

_TIME = "processed_timestamp"


def fill_from_neighbours(column: str, scope: str, prefer_next: bool = False) -> Column:
    """Fill nulls with the previous non-null value, else the next; ``prefer_next`` reverses this."""
    neighbour_columns = [f"{scope}_previous", f"{scope}_next"]
    return F.coalesce(
        column, *(reversed(neighbour_columns) if prefer_next else neighbour_columns)
    )


def with_item_neighbours(df: DataFrame, column: str) -> DataFrame:
    """Add ``item_previous`` and ``item_next``, taken from the same item in time order."""
    window = Window.partitionBy("type_id").orderBy(_TIME)
    prev_value = _previous_non_null(column, window)
    next_value = _next_non_null(column, window)
    return df.withColumns({"item_previous": prev_value, "item_next": next_value})


def with_table_neighbours(
    df: DataFrame,
    column: str,
    type_id: int | None = None,
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Add ``table_previous`` and ``table_next``, over all rows ordered by time and item.

    A global window would move the table into a single partition. Instead, the lookup runs at three
    levels: across rows in a block (a range of about ``items_per_block`` items), across blocks in a
    capture, and across captures. Each level uses only the first and last non-null value of the
    level below. ``df`` is computed once.

    If ``type_id`` is given, only that item's rows are returned, with the same values as unfiltered.
    """
    observation = Observation()
    observed_df = df.observe(
        observation, F.approx_count_distinct("type_id").alias("items")
    )
    materialized_df = materialize(observed_df, "gappy-rows")
    boundaries = _block_boundaries(
        materialized_df, math.ceil(observation.get["items"] / items_per_block)
    )
    rows_df = materialized_df.withColumns(
        {
            "_block": _block_index(F.col("type_id"), boundaries),
            "_item": F.zeroifnull("type_id"),
            "_first": F.col(column),
            "_last": F.col(column),
        }
    )
    blocks_df = materialize(
        _group_boundary_values(rows_df, [_TIME, "_block"], "_item"), "block-edges"
    )
    captures_df = _with_nearest_non_null(
        _group_boundary_values(blocks_df, [_TIME], "_block"), [], _TIME, None
    )
    blocks_df = _with_nearest_non_null(blocks_df, [_TIME], "_block", captures_df)
    if type_id is not None:
        rows_df = rows_df.where(
            F.col("_block") == _block_index(F.lit(type_id), boundaries)
        )
    rows_df = _with_nearest_non_null(rows_df, [_TIME, "_block"], "_item", blocks_df)
    if type_id is not None:
        rows_df = rows_df.where(F.col("type_id") == type_id)
    return rows_df.select(*df.columns, "table_previous", "table_next")


def _block_boundaries(df: DataFrame, num_blocks: int) -> list[int]:
    """Return the ``type_id`` split points that divide the rows into roughly equal-sized blocks."""
    num_blocks = min(num_blocks, MAX_BLOCKS)
    probabilities = [index / num_blocks for index in range(1, num_blocks)]
    return (
        df.agg(F.percentile_approx("type_id", probabilities)).first()[0]
        if probabilities
        else []
    )


def _block_index(type_id: Column, boundaries: Sequence[int]) -> Column:
    """Find the block index by binary search. Null IDs go in a separate, final block."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        return F.when(type_id < boundaries[mid], search(low, mid)).otherwise(
            search(mid + 1, high)
        )

    return F.when(type_id.isNull(), len(boundaries) + 1).otherwise(
        search(0, len(boundaries))
    )


def _group_boundary_values(
    df: DataFrame, keys: Sequence[str], order_column: str
) -> DataFrame:
    """Return the first and last non-null value of each group."""
    sort_key = F.when(F.isnotnull("_first"), F.col(order_column))
    return df.groupBy(*keys).agg(
        F.min_by("_first", sort_key).alias("_first"),
        F.max_by("_last", sort_key).alias("_last"),
    )


def _with_nearest_non_null(
    df: DataFrame, keys: Sequence[str], order_column: str, groups_df: DataFrame | None
) -> DataFrame:
    """Add each row's nearest non-null values in its group, falling back to ``groups_df``."""
    window = Window.partitionBy(*keys).orderBy(order_column)
    prev_value = _previous_non_null("_last", window)
    next_value = _next_non_null("_first", window)
    if groups_df is not None:
        fallback_df = groups_df.select(
            *keys,
            F.col("table_previous").alias("_before"),
            F.col("table_next").alias("_after"),
        )
        df = df.join(fallback_df, list(keys))
        prev_value = F.coalesce(prev_value, "_before")
        next_value = F.coalesce(next_value, "_after")
    return df.withColumns({"table_previous": prev_value, "table_next": next_value})


def _previous_non_null(column: str, window: WindowSpec) -> Column:
    return F.last(column, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _next_non_null(column: str, window: WindowSpec) -> Column:
    # Unlike ``first`` over the following rows, which is quadratic, this takes one pass.
    return F.expr(f"lead(`{column}`) ignore nulls").over(window)
