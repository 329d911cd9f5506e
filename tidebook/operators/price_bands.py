"""Compute a plausible price band per item by iteratively trimming outliers until none remain.

The retained prices always form a contiguous range of an item's sorted prices, so they are sorted
once and each iteration only narrows the bounds. Items that fit in one task are trimmed locally.
Skewed items stay distributed and are trimmed together, with two aggregations per iteration. Both
paths produce the same result.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.stats import IQR_MULTIPLIER, tukey_fences
from tidebook.operators.filters import filter_priced_orders
from tidebook.operators.joins import attach_group_stats
from tidebook.operators.ordering import (
    ROWS_PER_TASK,
    find_skewed_keys,
    sliced_running_totals,
)
from tidebook.workspace import materialize

# Tolerance on the Tukey fences, relative to the price, so rounding errors never remove a price.
TOLERANCE = 1e-9

BANDS_PER_BATCH = 10_000
BAND_SCHEMA = (
    "type_id bigint, price_count bigint, kept_count bigint, "
    "band_low double, band_high double, rounds int"
)


def price_bands(orders: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Return each item's inlier price range and the number of iterations that removed outliers.

    Each order counts once per distinct price, regardless of how often it was captured.
    """
    order_prices = (
        filter_priced_orders(orders).select("type_id", "order_id", "price").distinct()
    )
    prices = materialize(order_prices.drop("order_id"), "offers")
    skewed_keys = find_skewed_keys(prices, ["type_id"], rows_per_task)
    if skewed_keys.isEmpty():
        return _trim_within_partitions(prices)
    skewed_keys = materialize(skewed_keys, "crowded")
    unskewed_bands = _trim_within_partitions(
        prices.join(skewed_keys, "type_id", "left_anti")
    )
    return unskewed_bands.unionByName(
        _trim_across_partitions(prices.join(skewed_keys, "type_id", "left_semi"))
    )


def _trim_within_partitions(prices: DataFrame) -> DataFrame:
    partitioned_prices = prices.repartition("type_id").sortWithinPartitions("type_id")
    return partitioned_prices.mapInArrow(_make_trim_mapper(), BAND_SCHEMA)


def _make_trim_mapper() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build a ``mapInArrow`` function that computes price bands from rows sorted by item.

    It buffers one item at a time. Its helpers are nested so that they are serialized with it and
    executors do not need this package installed.
    """
    fields = [
        ("type_id", pa.int64()),
        ("price_count", pa.int64()),
        ("kept_count", pa.int64()),
        ("band_low", pa.float64()),
        ("band_high", pa.float64()),
        ("rounds", pa.int32()),
    ]

    def quantile(sorted_prices: np.ndarray, probability: float) -> float:
        rank, fraction = divmod((len(sorted_prices) - 1) * probability, 1)
        lower = sorted_prices[int(rank)]
        upper = sorted_prices[int(rank) + (fraction > 0)]
        return lower + (upper - lower) * fraction

    def compute_band(prices: np.ndarray) -> tuple[int, int, float, float, int]:
        retained, rounds = np.sort(prices), 0
        while True:
            q1 = quantile(retained, 0.25)
            q3 = quantile(retained, 0.75)
            margin = (q3 - q1) * IQR_MULTIPLIER
            excess = np.maximum(q1 - margin - retained, retained - (q3 + margin))
            is_inlier = excess <= np.abs(retained) * TOLERANCE
            if is_inlier.all():
                return len(prices), len(retained), retained[0], retained[-1], rounds
            retained, rounds = retained[is_inlier], rounds + 1

    def split_by_item(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            type_ids, offsets = np.unique(
                batch["type_id"].to_numpy(), return_index=True
            )
            yield from zip(
                type_ids.tolist(), np.split(batch["price"].to_numpy(), offsets[1:])
            )

    def trim_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = (
            (type_id, *compute_band(np.concatenate([prices for _, prices in chunks])))
            for type_id, chunks in itertools.groupby(
                split_by_item(batches), key=lambda chunk: chunk[0]
            )
        )
        while rows := list(itertools.islice(bands, BANDS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))

    return trim_partition


def _trim_across_partitions(prices: DataFrame) -> DataFrame:
    """Trim outliers over distinct price levels, each covering ranks ``start`` to ``end - 1``."""
    price_counts = prices.groupBy("type_id", "price").agg(F.count("*").alias("copies"))
    cumulative_counts = sliced_running_totals(
        price_counts, ["type_id"], F.col("price"), {"end": F.col("copies")}
    )
    rank_ranges = cumulative_counts.withColumn(
        "start", F.col("end") - F.col("copies")
    ).drop("copies")
    price_levels = materialize(rank_ranges, "ladder")

    initial_state = {
        "price_count": F.col("kept_count"),
        "rounds": F.lit(0),
        "moved": F.lit(True),
    }
    bands = materialize(
        price_levels.groupBy("type_id")
        .agg(*_rank_range_aggregates())
        .withColumns(initial_state),
        "bands",
    )
    while not (unconverged := bands.where("moved")).isEmpty():
        bands = materialize(
            bands.where("not moved").unionByName(_trim_once(price_levels, unconverged)),
            "bands",
        )
    return bands.drop("moved", "first_rank")


def _rank_range_aggregates() -> list[Column]:
    """Return aggregates for the price count, bounds and first rank of a range of price levels."""
    return [
        (F.max("end") - F.min("start")).alias("kept_count"),
        F.min("price").alias("band_low"),
        F.max("price").alias("band_high"),
        F.min("start").alias("first_rank"),
    ]


def _trim_once(price_levels: DataFrame, bands: DataFrame) -> DataFrame:
    """Run one trimming iteration, setting ``moved`` on the bands that changed."""
    price = F.col("price")
    lower, upper = tukey_fences(F.col("q1"), F.col("q3"))
    was_trimmed = F.col("kept_count") < F.col("kept_before")
    quartiles = materialize(_with_quartiles(price_levels, bands), "quartiles")
    return (
        attach_group_stats(price_levels, quartiles, ["type_id"], "price_count")
        .where(price.between(F.col("band_low"), F.col("band_high")))
        .where(F.greatest(lower - price, price - upper) <= F.abs(price) * TOLERANCE)
        .groupBy(
            "type_id", "price_count", "rounds", F.col("kept_count").alias("kept_before")
        )
        .agg(*_rank_range_aggregates())
        .withColumns(
            {"rounds": F.col("rounds") + was_trimmed.cast("int"), "moved": was_trimmed}
        )
        .drop("kept_before")
    )


def _with_quartiles(price_levels: DataFrame, bands: DataFrame) -> DataFrame:
    """Add ``q1`` and ``q3`` to each band, interpolated from at most four price levels."""
    start, end = (F.col(bound) - F.col("first_rank") for bound in ("start", "end"))
    q1_position, q3_position = (
        (F.col("kept_count") - 1) * probability for probability in (0.25, 0.75)
    )

    def is_interpolation_point(position: Column) -> Column:
        return (start <= F.ceil(position)) & (end > F.floor(position))

    def interpolate_price(position: Column) -> Column:
        adjacent_price = F.when(is_interpolation_point(position), F.col("price"))
        lower = F.min(adjacent_price)
        upper = F.max(adjacent_price)
        return lower + (upper - lower) * (position - F.floor(position))

    return (
        attach_group_stats(price_levels, bands, ["type_id"], "price_count")
        .where(
            is_interpolation_point(q1_position) | is_interpolation_point(q3_position)
        )
        .groupBy(*bands.columns)
        .agg(
            interpolate_price(q1_position).alias("q1"),
            interpolate_price(q3_position).alias("q3"),
        )
    )
