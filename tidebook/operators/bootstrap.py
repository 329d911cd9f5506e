"""Bootstrap confidence intervals for group means.

Uses the Poisson bootstrap: in each resample, every row gets a Poisson(1) weight, so a value that
occurs ``n`` times gets a Poisson(n) weight. The weights are independent, so a group's distinct
values can be split into slices, resampled separately, and their partial totals summed per resample.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.values import has_value
from tidebook.operators.joins import attach_group_stats
from tidebook.workspace import materialize, spread

ROWS_PER_SLICE = 2_048

BatchMapper = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def bootstrap_means(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    resamples: int = 1_000,
    level: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Return ``value_count``, ``mean`` and the percentile interval for each non-null key.

    The bounds, ``ci_low`` and ``ci_high``, are null for a group with a single observation.
    Empty resamples have no mean and are ignored.
    """
    value = F.col("_value")
    mean = F.col("mean")
    min_value = F.col("_low")
    max_value = F.col("_high")
    observations = df.select(*keys, F.col(column).cast("double").alias("_value"))
    observations = observations.where(has_value("_value")).dropna(subset=list(keys))
    summary = observations.groupBy(*keys).agg(
        F.count("*").alias("value_count"),
        F.avg(value).alias("mean"),
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
    )
    groups = materialize(summary, "groups")
    slice_count = F.ceil(F.col("value_count") / ROWS_PER_SLICE)
    slices = (
        attach_group_stats(
            observations, groups.where(min_value < max_value), keys, "value_count"
        )
        .groupBy(*groups.columns, value)
        .count()
        .groupBy(
            *groups.columns, F.pmod(F.xxhash64(value), slice_count).alias("_slice")
        )
        .agg(F.sort_array(F.collect_list(F.struct(value, "count"))).alias("_values"))
    )
    slices = spread(materialize(slices, "slices"))
    quantiles = [(1 - level) / 2, (1 + level) / 2]
    schema = f"{groups.schema.toDDL()}, _result array<double>"

    def compute_interval(sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return np.quantile(sums[sizes > 0] / sizes[sizes > 0], quantiles)

    # Single-slice groups have no partial totals to merge, which avoids a shuffle.
    single_slice = slices.where(slice_count == 1).mapInArrow(
        _make_resampler(resamples, seed, compute_interval), schema
    )
    compute_totals = _make_resampler(
        resamples, seed, lambda sums, sizes: np.concatenate([sums, sizes])
    )
    result = F.col("_result")
    resample_id = F.col("_resample")
    multi_slice = (
        slices.where(slice_count > 1)
        .mapInArrow(compute_totals, schema)
        .withColumn("_resample", F.explode(F.sequence(F.lit(0), F.lit(resamples - 1))))
        .groupBy(*groups.columns, resample_id)
        .agg(
            F.try_divide(
                F.sum(result[resample_id]), F.sum(result[resamples + resample_id])
            ).alias("_mean")
        )
        .groupBy(*groups.columns)
        .agg(F.percentile("_mean", quantiles).alias("_result"))
    )
    intervals = single_slice.unionByName(multi_slice).withColumns(
        {
            "ci_low": F.least(F.greatest(result[0], min_value), mean),
            "ci_high": F.greatest(F.least(result[1], max_value), mean),
        }
    )
    bound = F.when(F.col("value_count") > 1, mean)
    constant_groups = groups.where(min_value == max_value).withColumns(
        {"ci_low": bound, "ci_high": bound}
    )
    return intervals.drop("_result").unionByName(constant_groups).drop("_low", "_high")


def _make_resampler(
    resamples: int, seed: int, result_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> BatchMapper:
    """Build a batch mapper that applies ``result_fn`` to each slice's resample sums and sizes."""

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Weights depend only on the seed, slice ID and counts, so most small groups can reuse them.
        @lru_cache(maxsize=1)
        def draw_weights(slice_id: int, *counts: int) -> tuple[np.ndarray, np.ndarray]:
            rng = np.random.default_rng([seed, slice_id, *counts])
            weights = rng.poisson(counts, (resamples, len(counts))).astype(float)
            return weights, weights.sum(axis=1)

        for batch in batches:
            value_lists = batch["_values"]
            values, counts = (
                field.to_numpy() for field in value_lists.flatten().flatten()
            )
            ends = np.cumsum(value_lists.value_lengths().to_numpy()).tolist()
            spans = [slice(start, end) for start, end in zip([0, *ends], ends)]
            slice_ids = batch["_slice"].to_pylist()
            cache_keys = [
                (slice_id, *counts[span].tolist())
                for slice_id, span in zip(slice_ids, spans)
            ]
            results = [None] * len(spans)
            for row in sorted(range(len(spans)), key=cache_keys.__getitem__):
                weights, sizes = draw_weights(*cache_keys[row])
                results[row] = result_fn(weights @ values[spans[row]], sizes)
            yield batch.drop_columns(["_slice", "_values"]).append_column(
                "_result", pa.array(results, pa.list_(pa.float64()))
            )

    return resample
