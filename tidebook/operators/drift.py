"""Measure distribution drift in numeric features between a reference and a current dataset.

Each dataset is scanned once to compute exact moments and, using a mergeable sketch, evenly spaced
quantiles of every feature. The Kolmogorov-Smirnov (KS) distance is computed from those quantiles.
Only sketches are shuffled, and the error is at most ``KS_ERROR`` at any data size, even with ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.values import double, has_value

QUANTILES = 1_000
SKETCH_ACCURACY = 2_000

# Each dataset contributes half a quantile step plus the rank error of the sketch.
KS_ERROR = 2 * (0.5 / QUANTILES + 1 / SKETCH_ACCURACY)


def feature_drift(
    reference_df: DataFrame, current_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return both datasets' counts and means, ``mean_shift`` and ``ks_distance`` per feature.

    The shift is in population standard deviations of the reference values, or in raw units if those
    are constant. Null and NaN values are ignored. If a dataset has no values, its mean, the shift
    and the distance are null.
    """
    feature_names_df = reference_df.sparkSession.range(1).select(
        F.explode(F.lit(list(features))).alias("feature")
    )
    reference, current = F.col("fitted"), F.col("new")
    return (
        feature_names_df.join(
            _profiles(reference_df, features, "fitted"), "feature", "left"
        )
        .join(_profiles(current_df, features, "new"), "feature", "left")
        .select(
            "feature",
            F.zeroifnull(reference["rows"]).alias("fitted_rows"),
            F.zeroifnull(current["rows"]).alias("new_rows"),
            reference["mean"].alias("fitted_mean"),
            current["mean"].alias("new_mean"),
            F.try_divide(current["mean"] - reference["mean"], reference["scale"]).alias(
                "mean_shift"
            ),
            _ks_distance(reference["quantiles"], current["quantiles"]).alias(
                "ks_distance"
            ),
        )
    )


def _profiles(df: DataFrame, features: Sequence[str], output_column: str) -> DataFrame:
    value = F.col("value")
    probabilities = ", ".join(
        f"{(step + 0.5) / QUANTILES}D" for step in range(QUANTILES)
    )
    profile = F.struct(
        F.count(value).alias("rows"),
        F.avg(value).alias("mean"),
        F.when(F.min(value) == F.max(value), 1.0)
        .otherwise(F.stddev_pop(value))
        .alias("scale"),
        F.percentile_approx(
            value, F.expr(f"array({probabilities})"), SKETCH_ACCURACY
        ).alias("quantiles"),
    )
    return (
        df.select(*(F.col(feature).cast("double") for feature in features))
        .unpivot([], list(features), "feature", "value")
        .where(has_value("value"))
        .groupBy("feature")
        .agg(profile.alias(output_column))
    )


def _ks_distance(left: Column, right: Column) -> Column:
    """Return the maximum CDF difference of two quantile arrays, measured after each run of ties."""

    def to_cdf_steps(quantiles: Column, step: int) -> Column:
        direction = F.lit(step).alias("step")
        return F.transform(
            quantiles, lambda value: F.struct(value.alias("at"), direction)
        )

    def make_state(value: Column, cdf_diff: Column, max_diff: Column) -> Column:
        return F.struct(
            value.alias("at"), cdf_diff.alias("lead"), max_diff.alias("widest")
        )

    def update_state(acc: Column, point: Column) -> Column:
        abs_diff = F.when(point["at"] > acc["at"], F.abs(acc["lead"]))
        return make_state(
            point["at"],
            acc["lead"] + point["step"],
            F.greatest(acc["widest"], abs_diff),
        )

    points = F.sort_array(F.concat(to_cdf_steps(left, 1), to_cdf_steps(right, -1)))
    initial_state = make_state(double(None), F.lit(0), F.lit(0))
    return F.aggregate(points, initial_state, update_state)["widest"] / QUANTILES
