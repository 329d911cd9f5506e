"""Compute exact order statistics without sorting the data or collecting it on one node.

Spark's ``percentile`` holds every distinct value in one task. Here, each pass instead builds a
histogram with a bounded number of bins and finds the bin containing each target rank. The next
pass refines only those bins. Two passes are typical, and each additional pass handles about 30,000
times more rows. Only bin counts are shuffled, so duplicate values and skewed series add no cost.

Intended for a small number of series, such as the columns of a table or the days of the week.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.values import with_columns_computed_once, has_value

CELLS_PER_LOG_UNIT = 256
CELLS_PER_RANGE = 32_768


@dataclass(frozen=True)
class OrderStatistics:
    """The size of a series and its values at selected 0-based ranks."""

    count: int
    at_rank: dict[int, float]

    def quantile(self, probability: float) -> float:
        position = (self.count - 1) * probability
        lower = self.at_rank[math.floor(position)]
        upper = self.at_rank[math.ceil(position)]
        return lower + (upper - lower) * (position - math.floor(position))


class _ValueRange(NamedTuple):
    """A range ``[low, high]`` of a series, with ``count`` values starting at ``first_rank``."""

    series: int
    low: float
    high: float
    first_rank: int
    count: int

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank`` if the range's bounds determine it, otherwise ``None``."""
        if self.low == self.high or rank == self.first_rank:
            return self.low
        return self.high if rank == self.first_rank + self.count - 1 else None


class _Histogram(NamedTuple):
    """The non-empty bins of one value range, in ascending order."""

    lows: np.ndarray
    highs: np.ndarray
    counts: np.ndarray

    def locate(self, series: int, first_rank: int, rank: int) -> _ValueRange:
        end_ranks = first_rank + np.cumsum(self.counts)
        index = np.searchsorted(end_ranks, rank, side="right")
        count = int(self.counts[index])
        low = float(self.lows[index])
        high = float(self.highs[index])
        return _ValueRange(series, low, high, int(end_ranks[index]) - count, count)


def order_statistics(
    values: DataFrame,
    select_ranks: Callable[[int], Iterable[int]],
    cells_per_span: int = CELLS_PER_RANGE,
) -> dict[int, OrderStatistics]:
    """Find exact values by rank in each series of ``values`` (``series`` int, ``value`` double).

    ``select_ranks`` maps the size of a series to its target ranks. Null and NaN values are
    ignored, and series with no other values are omitted.
    """
    series, value = F.col("series"), F.col("value")
    values = values.where(has_value("value") & series.isNotNull())
    log_bin = F.floor(F.signum(value) * F.log1p(F.abs(value)) * CELLS_PER_LOG_UNIT)

    stats_by_series: dict[int, OrderStatistics] = {}
    pending: list[tuple[int, _ValueRange]] = []
    for key, histogram in _count_cells(values, series, log_bin).items():
        stats_by_series[key] = OrderStatistics(int(histogram.counts.sum()), {})
        pending += [
            (rank, histogram.locate(key, 0, rank))
            for rank in set(select_ranks(stats_by_series[key].count))
        ]

    while True:
        for rank, value_range in pending:
            if (resolved_value := value_range.value_at(rank)) is not None:
                stats_by_series[value_range.series].at_rank[rank] = resolved_value
        pending = [
            (rank, value_range)
            for rank, value_range in pending
            if value_range.value_at(rank) is None
        ]
        if not pending:
            return stats_by_series
        histograms = _refine_ranges(
            values, sorted({value_range for _, value_range in pending}), cells_per_span
        )
        pending = [
            (
                rank,
                histograms[value_range].locate(
                    value_range.series, value_range.first_rank, rank
                ),
            )
            for rank, value_range in pending
        ]


def series_quantiles(
    values: DataFrame, probabilities: Sequence[float]
) -> dict[int, list[float]]:
    """Compute exact, linearly interpolated quantiles of ``value`` per ``series``."""

    def get_adjacent_ranks(count: int) -> list[int]:
        return [
            round_fn((count - 1) * p)
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    stats_by_series = order_statistics(values, get_adjacent_ranks)
    return {
        key: [stats.quantile(p) for p in probabilities]
        for key, stats in stats_by_series.items()
    }


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute exact quantiles of several numeric columns at once (``None`` for empty columns)."""
    row_values = F.array(*(F.col(name).cast("double") for name in columns))
    quantiles = series_quantiles(
        df.select(F.posexplode(row_values).alias("series", "value")), probabilities
    )
    return {
        name: quantiles.get(index, [None] * len(probabilities))
        for index, name in enumerate(columns)
    }


def as_series(df: DataFrame, value: Column, series: Column | int = 0) -> DataFrame:
    """Project ``df`` to the input schema of :func:`order_statistics`."""
    return with_columns_computed_once(
        df, _series=F.lit(series), _value=value.cast("double")
    ).select(F.col("_series").alias("series"), F.col("_value").alias("value"))


def _refine_ranges(
    values: DataFrame, ranges: Sequence[_ValueRange], num_bins: int
) -> dict[_ValueRange, _Histogram]:
    """Build a histogram with ``num_bins`` equal-width bins for each range.

    If no range has more than ``num_bins`` values, each distinct value gets its own bin.
    """
    series = F.col("series")
    value = F.col("value")
    range_id = F.col("part")
    cases_by_series = defaultdict(list)
    for index, value_range in enumerate(ranges):
        cases_by_series[value_range.series].append(
            F.when(value.between(value_range.low, value_range.high), index)
        )
    matching_range_id = F.coalesce(
        *(
            F.when(series == key, F.coalesce(*cases))
            for key, cases in cases_by_series.items()
        )
    )
    bin_key = value
    if any(value_range.count > num_bins for value_range in ranges):
        low = F.lit([value_range.low for value_range in ranges])[range_id]
        width = F.lit([value_range.high - value_range.low for value_range in ranges])[
            range_id
        ]
        bin_key = F.floor((value - low) / width * num_bins)
    values_in_range = values.withColumn("part", matching_range_id).where(
        range_id.isNotNull()
    )
    histograms = _count_cells(values_in_range, range_id, bin_key)
    return {value_range: histograms[index] for index, value_range in enumerate(ranges)}


def _count_cells(
    values: DataFrame, group_key: Column, bin_key: Column
) -> dict[int, _Histogram]:
    bin_stats = (
        values.groupBy(group_key.alias("part"), bin_key.alias("cell"))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("count"),
        )
        .drop("cell")
        .toArrow()
        .sort_by("low")
    )
    group_ids, *columns = (column.to_numpy() for column in bin_stats.columns)
    return {
        int(key): _Histogram(*(column[group_ids == key] for column in columns))
        for key in np.unique(group_ids)
    }
