"""Batch inference on stored prices with a saved model. Nothing is refitted, even the price cap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.values import double
from tidebook.model.boosting import PriceModel
from tidebook.model.encoder import LABEL
from tidebook.operators import features
from tidebook.operators.cleaning import clean_prices
from tidebook.schemas import PRICE_KEY, PRICES
from tidebook.sources.tables import read_processed, write_parquet

SCORE_COLUMNS = (*PRICE_KEY, LABEL, "imputed_count", "prediction")


def score_latest(
    spark: SparkSession, prices_dir: str, model_dir: str, output: str
) -> DataFrame:
    """Score each item's latest capture, regardless of history length, and write a new table."""
    price_model = PriceModel.load(spark, model_dir)
    latest_features = features.latest_features(
        _recent_history(spark, prices_dir, price_model)
    )
    return write_parquet(
        price_model.score(latest_features).select(*SCORE_COLUMNS), output
    )


def forecast_next(
    spark: SparkSession, prices_dir: str, model_dir: str, output: str
) -> DataFrame:
    """Forecast each item's capped price at its next capture, with a causally trained model."""
    price_model = PriceModel.load(spark, model_dir)
    next_features = features.next_capture_features(
        _recent_history(spark, prices_dir, price_model)
    )
    unlabelled = next_features.withColumns(
        {"last_price": F.col("price_lag_1"), "average_price": double(None)}
    )
    forecasts = price_model.score(unlabelled).select(
        "type_id",
        "last_seen",
        "last_price",
        F.col("processed_timestamp").alias("forecast_for"),
        F.col("prediction").alias("forecast_price"),
    )
    return write_parquet(forecasts, output)


def _recent_history(
    spark: SparkSession, prices_dir: str, model: PriceModel
) -> DataFrame:
    cleaned = clean_prices(
        read_processed(spark, prices_dir, PRICES), model.preparation.cap
    )
    return features.recent_history(cleaned.rows.select(*PRICE_KEY, "average_price"))
