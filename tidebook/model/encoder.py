"""The feature encoder: median imputation, standard scaling and ordinal encoding.

Spark ML's built-in transformers would give different results: ``Imputer`` uses an approximate
median without interpolation, ``StandardScaler`` divides by the sample standard deviation, and
``StringIndexer`` sorts numbers as strings.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.stats import count_non_null
from tidebook.guards import InputError, collect_at_most
from tidebook.operators.features import HISTORY_FEATURES
from tidebook.operators.quantiles import column_quantiles
from tidebook.sources import storage
from tidebook.workspace import run_concurrently

LABEL = "label"
CATEGORY_FEATURE = "is_weekend"
FEATURES = (*HISTORY_FEATURES, CATEGORY_FEATURE)

_SAVED_SCHEMA = (
    "feature string, position int, fill_value double, mean double, scale double, "
    "categories array<int>"
)


@dataclass(frozen=True)
class FeatureEncoding:
    """Encoding parameters for one feature: ``mean`` and ``scale``, or its ``categories``."""

    feature: str
    position: int
    fill_value: float
    mean: float | None = None
    scale: float | None = None
    categories: list[int] | None = None

    def encode(self) -> Column:
        value = F.coalesce(self.feature, F.lit(self.fill_value))
        if self.categories is None:
            return (value - self.mean) / self.scale
        unseen_error = F.raise_error(
            F.format_string(f"unseen category %s in {self.feature}", value)
        )
        codes = (
            F.when(value == category, float(code))
            for code, category in enumerate(self.categories)
        )
        return F.coalesce(*codes, unseen_error)


@dataclass(frozen=True)
class Encoder:
    """The fitted encodings of the eight model features."""

    codings: tuple[FeatureEncoding, ...]

    @classmethod
    def fit(cls, features: DataFrame, categories: list[int] | None = None) -> Encoder:
        """Fit the encoder. The weekend flag's ``categories`` default to the observed values."""
        summary, medians, weekend_values = run_concurrently(
            features.sparkSession,
            [
                lambda: _summarize(features),
                lambda: column_quantiles(features, HISTORY_FEATURES, [0.5]),
                lambda: categories or _collect_categories(features),
            ],
        )
        encodings = []
        for position, name in enumerate(HISTORY_FEATURES, start=1):
            (median,), stats = medians[name], summary[name]
            if median is None:
                raise InputError(f"there are no values of {name} to fit the encoder on")
            mean, scale = (
                (stats.mean, stats.deviation) if stats.varies else (median, 1.0)
            )
            encodings.append(FeatureEncoding(name, position, median, mean, scale))
        return cls(
            (
                *encodings,
                FeatureEncoding(
                    CATEGORY_FEATURE, len(FEATURES), 0, categories=weekend_values
                ),
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Encoder:
        return cls(
            tuple(
                FeatureEncoding(**entry) for entry in storage.read_json(spark, location)
            )
        )

    def save(self, spark: SparkSession, location: str) -> None:
        storage.write_json(
            spark, location, [asdict(encoding) for encoding in self.codings]
        )

    def transform(self, features: DataFrame) -> DataFrame:
        """Replace features with encoded values; add the unscaled ``label`` and ``imputed_count``."""
        return features.withColumns(
            {
                LABEL: F.col("average_price"),
                "imputed_count": len(FEATURES)
                - count_non_null([F.col(name) for name in FEATURES]),
                **{encoding.feature: encoding.encode() for encoding in self.codings},
            }
        )


def read_encodings(spark: SparkSession, location: str) -> DataFrame:
    """Read a saved encoder as a DataFrame with one row per feature."""
    categories_csv = F.array_join(F.col("categories").cast("array<string>"), ",")
    return spark.read.json(location, _SAVED_SCHEMA).withColumn(
        "categories", categories_csv
    )


def _collect_categories(features: DataFrame) -> list[int]:
    flags = features.select(F.zeroifnull(CATEGORY_FEATURE)).distinct()
    return sorted(row[0] for row in collect_at_most(flags, 2, "weekend flags"))


def _summarize(features: DataFrame) -> Row:
    moments = [
        F.struct(
            F.avg(name).alias("mean"),
            F.stddev_pop(name).alias("deviation"),
            (F.min(name) < F.max(name)).alias("varies"),
        ).alias(name)
        for name in HISTORY_FEATURES
    ]
    return features.agg(*moments).first()
