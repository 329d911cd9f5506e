"""Preprocessing, training, evaluation and scoring queries for the price model.

Queries that report on the production model train it at full size. Those that only need a saved
model as input train a compact one.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.values import double
from tidebook.model import boosting, metrics
from tidebook.model.boosting import COMPACT, BoostingSettings, Preparation, PriceModel
from tidebook.model.encoder import FEATURES, LABEL, read_encodings
from tidebook.operators.features import add_features
from tidebook.plans import forecasting, promotion, scoring, training
from tidebook.schemas import ORDERS, PRICE_KEY, PRICES
from tidebook.sources import storage
from tidebook.sources.tables import table_path
from tidebook.workspace import new_scratch_path


class TrainedModel(NamedTuple):
    """Training outputs: paths to the model and CSV splits, encoded rows and the fitted model."""

    model: str
    data: str
    rows: DataFrame
    fitted: PriceModel


def train_in_scratch(
    spark: SparkSession, data_dir: str, settings: BoostingSettings
) -> TrainedModel:
    """Preprocess the prices in ``data_dir`` and train a model, saving both to scratch paths."""
    data_path = new_scratch_path(spark, "data")
    model_path = new_scratch_path(spark, "model")
    prepared = training.prepare_data(
        spark, _get_prices_path(data_dir), data_path, settings.seed
    )
    model = training.train_model(spark, data_path, model_path, settings)
    return TrainedModel(model_path, data_path, prepared.encoded(), model)


def preprocess_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three CSV splits and the encoder, and return the encoded rows with their split."""
    return training.prepare_data(
        spark, _get_prices_path(data_dir), new_scratch_path(spark, "data")
    ).encoded()


def fit_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the feature encoder, and return its saved parameters."""
    output_dir = new_scratch_path(spark, "encoder")
    training.fit_preprocessing(
        training.read_clean_prices(spark, _get_prices_path(data_dir)), output_dir
    )
    return read_encodings(spark, boosting.encoder_location(output_dir))


def reuse_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved encoder to all item rows, including incomplete ones excluded from fitting."""
    clean_prices = training.read_clean_prices(spark, _get_prices_path(data_dir))
    output_dir = new_scratch_path(spark, "encoder")
    training.fit_preprocessing(clean_prices, output_dir)
    features = add_features(clean_prices.rows.where(F.isnotnull("type_id")))
    encoded = Preparation.load(spark, output_dir).encoder.transform(features)
    return encoded.select(*PRICE_KEY, LABEL, *FEATURES, "imputed_count")


def train_price_model(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Train and save the price model, and return its prediction for every preprocessed row."""
    trained = train_in_scratch(spark, data_dir, settings)
    predictions = boosting.predict(trained.fitted.trees, trained.rows)
    return predictions.select(*PRICE_KEY, "split", LABEL, "prediction")


def train_and_promote(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Run the full training pipeline and return its sizes, error metrics and approval status."""
    output_dir = new_scratch_path(spark, "models")
    return promotion.train_and_promote(
        spark, _get_prices_path(data_dir), output_dir, settings
    )


def boosting_learning_curve(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Return the price model's training and validation error after each boosting round."""
    return training.learning_curve(
        spark, train_in_scratch(spark, data_dir, settings).model
    )


def evaluate_price_model(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = COMPACT
) -> DataFrame:
    """Return test set predictions with the saved evaluation report's metrics on each row."""
    trained = train_in_scratch(spark, data_dir, settings)
    report_path = storage.join(
        new_scratch_path(spark, "evaluation"), metrics.REPORT_NAME
    )
    predictions, test_metrics = training.evaluate_model(
        spark, trained.model, trained.data, report_path
    )
    return predictions.select(
        LABEL,
        "prediction",
        F.lit(test_metrics["row_count"]).cast("bigint").alias("test_rows"),
        *(
            double(value).alias(name)
            for name, value in metrics.read_report(spark, report_path).items()
        ),
    )


def model_feature_importance(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Rank the price model's eight features by importance."""
    trained = train_in_scratch(spark, data_dir, settings)
    return training.feature_importance(spark, trained.fitted, trained.data)


def score_prices(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = COMPACT
) -> DataFrame:
    """Score each item's latest snapshot with a saved encoder and model."""
    model_path = train_in_scratch(spark, data_dir, settings).model
    return scoring.score_latest(
        spark, _get_prices_path(data_dir), model_path, new_scratch_path(spark, "scores")
    )


def naive_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the naive last-value forecast, per item and overall."""
    report_path = storage.join(new_scratch_path(spark, "baseline"), metrics.REPORT_NAME)
    return forecasting.baseline_report(spark, _get_prices_path(data_dir), report_path)


def causal_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write CSV splits whose features have no target leakage, and return their rows."""
    prepared = forecasting.prepare_causal_data(spark, _get_prices_path(data_dir))
    prepared.save(new_scratch_path(spark, "data"))
    return prepared.encoded()


def order_book_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a training table that as-of joins each label to the latest earlier order book."""
    orders_path = table_path(data_dir, ORDERS.table)
    output_dir = new_scratch_path(spark, "data")
    training_data = forecasting.prepare_book_data(
        spark, _get_prices_path(data_dir), orders_path, output_dir
    )
    return training_data.drop(*FEATURES)


def train_causal_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier snapshots and return model and baseline forecasts for the latest ones."""
    prepared = forecasting.prepare_causal_data(spark, _get_prices_path(data_dir))
    return forecasting.train_forecaster(prepared, new_scratch_path(spark, "model"))


def forecast_next_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each item's price at its next snapshot."""
    prices_path = _get_prices_path(data_dir)
    model_path = new_scratch_path(spark, "model")
    forecasting.train_forecaster(
        forecasting.prepare_causal_data(spark, prices_path), model_path
    )
    return scoring.forecast_next(
        spark, prices_path, model_path, new_scratch_path(spark, "forecasts")
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics from a walk-forward backtest that retrains every five days."""
    return forecasting.backtest(spark, _get_prices_path(data_dir))


def _get_prices_path(data_dir: str) -> str:
    return table_path(data_dir, PRICES.table)
