"""Order-dependent operators that do not require a whole table or group to fit in one task."""

from __future__ import annotations

import itertools
import random
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.operators.quantiles import as_series, order_statistics
from tidebook.workspace import materialize

ROWS_PER_TASK = 1_000_000

# A slice is at most 2 ** SLICE_BITS consecutive rows.
SLICE_BITS = 16

# monotonically_increasing_id() uses this many low bits for the row index and the remaining high
# bits for the partition ID.
_ROW_BITS = 33


def nulls_last(columns: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(name) for name in columns]


def sortable_columns(df: DataFrame) -> list[str]:
    """Return the columns that Spark can sort and hash, i.e. those that contain no maps."""
    return [name for name, dtype in df.dtypes if "map<" not in dtype]


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based ``position`` column.

    Spark applies the limit before the shuffle, so each task shuffles at most ``limit`` rows per
    key, even for skewed keys.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key in the given sort order."""
    return top_per_key(df, keys, order_by, 1).drop("position")


def top_rows(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows overall, with a 1-based ``position`` column."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(position.alias("position"), "*")


def with_position(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a global 1-based ``position``: the range partition's offset plus the local row index."""
    sorted_df = _sorted_with_ids(df, order_by)
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    preceding_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = F.lit(list(itertools.accumulate(preceding_sizes, initial=1)))
    position = offsets[partition_id] + F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn("position", position).drop("_id")


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Return the keys with more than ``rows_per_task`` rows."""
    return df.groupBy(*keys).count().where(F.col("count") > rows_per_task).select(*keys)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    sum_exprs: Mapping[str, Column],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add running sums per non-null key. ``order_by`` must have no ties within a key.

    Keys with more than ``rows_per_task`` rows are summed in slices; the rest use a regular window.
    """
    input_df = materialize(df, "running")
    skewed_keys = find_skewed_keys(input_df, keys, rows_per_task)
    if skewed_keys.isEmpty():
        return _with_running_sums(input_df, keys, order_by, sum_exprs)
    skewed_keys = materialize(skewed_keys, "crowded")
    unskewed_totals = _with_running_sums(
        input_df.join(skewed_keys, list(keys), "left_anti"), keys, order_by, sum_exprs
    )
    skewed_df = input_df.join(skewed_keys, list(keys), "left_semi")
    return unskewed_totals.unionByName(
        sliced_running_totals(skewed_df, keys, order_by, sum_exprs)
    )


def sliced_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add running sums for keys of any size: sum within slices, then add prior slices' totals."""
    slice_id = F.shiftright("_id", SLICE_BITS)
    sliced_df = _sorted_with_ids(df, [*keys, order_by]).withColumn("_slice", slice_id)
    slice_keys = [*keys, "_slice"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_columns = {name: f"_before_{name}" for name in sum_exprs}
    offsets = (
        sliced_df.groupBy(*slice_keys)
        .agg(
            *(
                F.sum(expr).alias(offset_columns[name])
                for name, expr in sum_exprs.items()
            )
        )
        .withColumns(
            {
                name: F.zeroifnull(F.sum(name).over(preceding_window))
                for name in offset_columns.values()
            }
        )
    )
    return (
        _with_running_sums(sliced_df, slice_keys, order_by, sum_exprs)
        .join(offsets, slice_keys)
        .withColumns(
            {
                name: F.col(name) + F.col(offset)
                for name, offset in offset_columns.items()
            }
        )
        .select(*df.columns, *sum_exprs)
    )


def uniform_draw(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and column values to a deterministic pseudorandom number in (0, 1]."""
    hash_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return (hash_bits + 1) / float(1 << 53)


def sample_rows(df: DataFrame, sample_size: int = 5, seed: int = 42) -> DataFrame:
    """Sample exactly ``sample_size`` rows without replacement and without a full shuffle.

    Intended for small samples. Picks random ranks and looks up the rows that would have them if
    sorted by content hash. Each duplicate row has its own rank, and the result is independent of
    the physical row order.
    """
    columns = sortable_columns(df)
    # Hashing skips nulls, so add null flags to distinguish rows that differ only in null position.
    sort_key = uniform_draw(seed, *columns, *map(F.isnull, columns))

    def sample_ranks(row_count: int) -> list[int]:
        return random.Random(seed).sample(range(row_count), min(sample_size, row_count))

    stats = order_statistics(as_series(df, sort_key), sample_ranks).get(0)
    sampled_keys = list(stats.at_rank.values()) if stats else []
    candidates = df.withColumn("_place", sort_key).where(
        F.col("_place").isin(sampled_keys)
    )
    times_sampled = F.size(
        F.filter(F.lit(sampled_keys), lambda key: key == F.col("_place"))
    )
    return (
        top_per_key(candidates, ["_place"], nulls_last(columns), sample_size)
        .where(F.col("position") <= times_sampled)
        .select(*df.columns)
    )


def _sorted_with_ids(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort and add an increasing, non-consecutive ``_id``, materialized to keep it stable."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumn("_id", F.monotonically_increasing_id()), "sorted"
    )


def _with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: F.sum(expr).over(cumulative_window) for name, expr in sum_exprs.items()}
    )
