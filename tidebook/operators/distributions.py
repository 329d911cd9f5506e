"""Aggregations for histograms, kernel density estimates (KDE) and box plots.

Each group defined by ``by`` gets its own axis, spanning its value range. Within a group, the series
defined by ``hue`` share that axis. Rows with a null grouping key or a missing value are dropped.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.functions.stats import QUARTILES
from tidebook.functions.times import DAY_NAMES, day_name
from tidebook.functions.values import has_value
from tidebook.operators.cleaning import Fences
from tidebook.operators.joins import attach_group_stats
from tidebook.operators.quantiles import as_series, series_quantiles
from tidebook.workspace import materialize

GRID_POINTS = 200
NEGLIGIBLE_DENSITY = 1e-12
ROWS_PER_CHUNK = 10_000

# Beyond this many bandwidths a kernel is below 1e-42 of its peak, so it can be safely truncated.
KERNEL_CUTOFF = 14.0


def histogram(
    df: DataFrame,
    column: str,
    bins: int,
    by: Sequence[str] = (),
    hue: Sequence[str] = (),
) -> DataFrame:
    """Count values in equal-width bins. The last bin includes its upper edge.

    Returns ``bin``, ``bin_low``, ``bin_high``, ``row_count`` and ``density``, which integrates to 1
    per group across all its series. Empty bins are included only if ``by`` and ``hue`` are empty.
    """
    values_df = _filter_plottable_rows(df, column, [*by, *hue])
    padding = F.when(F.min(column) == F.max(column), 0.5).otherwise(0.0)
    low = F.min(column) - padding
    high = F.max(column) + padding
    axis_stats_df = values_df.groupBy(*by).agg(
        low.alias("_low"),
        ((high - low) / bins).alias("_width"),
        F.count("*").alias("_total"),
    )
    low = F.col("_low")
    width = F.col("_width")
    bin_index = F.col("bin")
    assigned_bin = F.least(
        F.floor(F.try_divide(F.col(column) - low, width)), F.lit(bins - 1)
    )
    axis_columns = ["_low", "_width", "_total"]
    counts_df = (
        _with_stats(values_df, axis_stats_df, by, "_total")
        .groupBy(*by, *hue, *axis_columns, assigned_bin.cast("int").alias("bin"))
        .agg(F.count("*").alias("row_count"))
    )
    if not by and not hue:
        counts_df = _with_empty_bins(counts_df, axis_columns, bins)
    return counts_df.select(
        *by,
        *hue,
        bin_index,
        (low + bin_index * width).alias("bin_low"),
        (low + (bin_index + 1) * width).alias("bin_high"),
        "row_count",
        F.try_divide("row_count", width * F.col("_total")).alias("density"),
    )


def density_curves(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    hue: Sequence[str] = (),
    num_points: int = GRID_POINTS,
    histogram_bins: int | None = None,
) -> DataFrame:
    """Compute Gaussian KDEs with Scott's bandwidth on a uniform grid over each group's range.

    Returns ``grid_index``, ``grid_price``, ``bandwidth`` and ``density``. Each series is weighted
    by its share of the group's rows, and constant series are omitted. If ``histogram_bins`` is set,
    the curve is scaled to overlay a count histogram with that many bins.
    """
    series_keys = [*by, *hue]
    values_df = _filter_plottable_rows(df, column, series_keys)
    params_df = _kde_parameters(values_df, column, by, hue)
    if series_keys:
        # Orders repeat at every capture, so evaluate each distinct value once, weighted by count.
        weighted_df = values_df.groupBy(*series_keys, column).agg(
            F.count("*").alias("_weight")
        )
        # Salt each series into bounded chunks so tasks pre-aggregate before the next shuffle.
        salt = F.pmod(F.xxhash64(column), F.ceil(F.col("_size") / ROWS_PER_CHUNK))
        values_df = _with_stats(
            weighted_df, params_df, series_keys, "_size"
        ).repartition(*series_keys, salt)
    else:
        values_df = _with_stats(
            values_df.withColumn("_weight", F.lit(1)), params_df, series_keys, "_size"
        )

    value = F.col(column)
    bandwidth = F.col("bandwidth")
    span = F.col("_span")
    grid_price = F.col("_low") + F.col("grid_index") * span / (num_points - 1)
    distance = (grid_price - value) / bandwidth
    kernel_sums_df = (
        values_df.withColumn(
            "grid_index", F.explode(_grid_indexes_within_cutoff(value, num_points))
        )
        .groupBy(*series_keys, "grid_index", "bandwidth", "_low", "_span", "_total")
        .agg(F.sum(F.col("_weight") * F.exp(-distance * distance / 2)).alias("_mass"))
    )
    scale = span / histogram_bins if histogram_bins else 1 / F.col("_total")
    density = F.col("_mass") * scale / (bandwidth * math.sqrt(2 * math.pi))
    return kernel_sums_df.select(
        *series_keys,
        "grid_index",
        grid_price.alias("grid_price"),
        bandwidth,
        F.when(density < NEGLIGIBLE_DENSITY, 0.0).otherwise(density).alias("density"),
    )


def box_stats(df: DataFrame, column: str, fences: Fences) -> DataFrame:
    """Return one row with the quartiles, whiskers, and low and high outlier counts."""
    values_df = df.where(has_value(column)).select(F.col(column).alias("value"))
    return values_df.agg(*_box_aggregates(F.struct(*fences.columns())))


def weekday_box_stats(df: DataFrame, column: str, time_column: str) -> DataFrame:
    """Compute :func:`box_stats` for each day of the week that has values."""
    series_df = as_series(
        _filter_plottable_rows(df, column, [time_column]),
        F.col(column),
        F.weekday(time_column),
    )
    quartiles = series_quantiles(series_df, QUARTILES)
    fences_by_day = [Fences.around(quartiles.get(day)) for day in range(len(DAY_NAMES))]
    day = F.col("day_of_week")
    fences = F.array(
        *(F.struct(*day_fences.columns()) for day_fences in fences_by_day)
    )[day]
    return (
        series_df.withColumnRenamed("series", "day_of_week")
        .groupBy(day)
        .agg(day_name(day).alias("day_name"), *_box_aggregates(fences))
    )


def _filter_plottable_rows(
    df: DataFrame, column: str, keys: Sequence[str]
) -> DataFrame:
    filtered_df = df.select(*keys, column).where(has_value(column))
    for key in keys:
        filtered_df = filtered_df.where(F.isnotnull(key))
    return filtered_df


def _with_stats(
    df: DataFrame, stats_df: DataFrame, keys: Sequence[str], size_column: str
) -> DataFrame:
    """Join group statistics to each row, or add global ones as literals if ``keys`` is empty."""
    if keys:
        return attach_group_stats(df, materialize(stats_df, "axes"), keys, size_column)
    stats_row = stats_df.first()
    values = stats_row.asDict() if stats_row else {}
    literals = {
        name: F.lit(values.get(name)).cast(dtype) for name, dtype in stats_df.dtypes
    }
    return df.withColumns(literals).where(F.lit(stats_row is not None))


def _with_empty_bins(
    counts_df: DataFrame, axis_columns: Sequence[str], bins: int
) -> DataFrame:
    counts_by_bin = F.map_from_entries(F.collect_list(F.struct("bin", "row_count")))
    return (
        counts_df.groupBy(*axis_columns)
        .agg(counts_by_bin.alias("_counts"))
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .withColumn("row_count", F.zeroifnull(F.try_element_at("_counts", "bin")))
    )


def _kde_parameters(
    df: DataFrame, column: str, by: Sequence[str], hue: Sequence[str]
) -> DataFrame:
    """Return each non-constant series' size and bandwidth, with its group's size and range."""
    stats_df = df.groupBy(*by, *hue).agg(
        F.count("*").alias("_size"),
        F.min(column).alias("_least"),
        F.max(column).alias("_greatest"),
        (F.stddev_samp(column) * F.pow(F.count("*"), -1 / 5)).alias("bandwidth"),
    )
    total = F.col("_size")
    low = F.col("_least")
    high = F.col("_greatest")
    if hue:
        window = Window.partitionBy(*by)
        total = F.sum(total).over(window)
        low = F.min(low).over(window)
        high = F.max(high).over(window)
    has_variance = (F.col("_least") < F.col("_greatest")) & (F.col("bandwidth") > 0)
    return stats_df.withColumns(
        {"_total": total, "_low": low, "_span": high - low}
    ).where(has_variance)


def _grid_indexes_within_cutoff(value: Column, num_points: int) -> Column:
    """Return the grid indexes within the kernel cutoff of ``value``.

    The minimum of each series gets all indexes, so that every grid point has a row.
    """
    steps_per_unit = (num_points - 1) / F.col("_span")
    centre = (value - F.col("_low")) * steps_per_unit
    radius = F.when(value == F.col("_least"), num_points).otherwise(
        F.col("bandwidth") * KERNEL_CUTOFF * steps_per_unit
    )
    first_index = F.greatest(F.floor(centre - radius), F.lit(0))
    last_index = F.least(F.ceil(centre + radius), F.lit(num_points - 1))
    return F.sequence(first_index.cast("int"), last_index.cast("int"))


def _box_aggregates(fences: Column) -> list[Column]:
    value = F.col("value")
    is_low_outlier = value < fences["lower_fence"]
    is_high_outlier = value > fences["upper_fence"]
    return [
        F.count("*").alias("price_count"),
        *(fences[name].alias(name) for name in ("q1", "median", "q3")),
        F.least(F.min(F.when(~is_low_outlier, value)), fences["q1"]).alias(
            "whisker_low"
        ),
        F.greatest(F.max(F.when(~is_high_outlier, value)), fences["q3"]).alias(
            "whisker_high"
        ),
        F.count_if(is_low_outlier).alias("low_outliers"),
        F.count_if(is_high_outlier).alias("high_outliers"),
    ]
