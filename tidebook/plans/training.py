"""Stages of the price model pipeline: prepare, train, evaluate and inspect.

Each stage reads the previous stage's output and writes to its own new location.
"""

from __future__ import annotations

import logging
import math
from typing import NamedTuple

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.guards import validate_input
from tidebook.model import boosting, metrics, splits
from tidebook.model.boosting import BoostingSettings, Preparation, PriceModel
from tidebook.model.curves import ErrorCurve, error_curves
from tidebook.model.encoder import FEATURES, LABEL, Encoder
from tidebook.operators.cleaning import PRICE_VALUES, CleanPrices, clean_prices
from tidebook.operators.features import (
    TREND_FEATURES,
    add_causal_features,
    add_features,
    filter_complete_rows,
)
from tidebook.operators.ordering import top_rows
from tidebook.schemas import PRICE_KEY, PRICES
from tidebook.sources import storage
from tidebook.sources.tables import read_processed
from tidebook.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

_TRAIN_VALIDATION_SPLITS = ("train", "validation")
_ERRORS_NAME = "errors.json"


class TrainingData(NamedTuple):
    """Unscaled feature rows with a ``split`` column, and the fitted preprocessing state."""

    rows: DataFrame
    preparation: Preparation

    def encoded(self) -> DataFrame:
        encoded = self.preparation.encoder.transform(self.rows)
        return encoded.select(*PRICE_KEY, "split", LABEL, *FEATURES)

    def save(self, folder: str) -> None:
        """Write the three splits as CSV, along with the encoder and the price cap."""
        splits.write_sets(self.encoded(), folder)
        self.preparation.save(self.rows.sparkSession, folder)


def read_clean_prices(spark: SparkSession, prices_dir: str) -> CleanPrices:
    """Read, validate and clean the processed price table at ``prices_dir``."""
    prices = read_processed(spark, prices_dir, PRICES)
    return clean_prices(
        validate_input(prices, [*PRICE_KEY, *PRICE_VALUES], "the price table")
    )


def build_training_rows(cleaned: CleanPrices, causal: bool = False) -> DataFrame:
    """Build features, drop incomplete rows and materialize the result for reuse in later passes."""
    features = (
        add_causal_features(cleaned.rows) if causal else add_features(cleaned.rows)
    )
    rows = filter_complete_rows(features).select(*PRICE_KEY, "average_price", *FEATURES)
    return materialize(rows, "features")


def fit_preprocessing(cleaned: CleanPrices, output: str) -> None:
    """Fit the encoder on all complete feature rows and save it with the price cap to ``output``."""
    Preparation(cleaned.cap, Encoder.fit(build_training_rows(cleaned))).save(
        cleaned.rows.sparkSession, output
    )


def prepare_data(
    spark: SparkSession, prices_dir: str, output: str, seed: int = 42
) -> TrainingData:
    """Clean, build features, scale over all rows, split randomly and save to ``output``.

    The trend features leak the label, so a model trained on this data does not demonstrate
    forecasting skill. ``forecasting.prepare_causal_data`` avoids the leakage.
    """
    cleaned = read_clean_prices(spark, prices_dir)
    rows = build_training_rows(cleaned)
    encoder, split = run_concurrently(
        spark,
        [
            lambda: Encoder.fit(rows),
            lambda: splits.random_split(rows, PRICE_KEY, seed=seed),
        ],
    )
    training_data = TrainingData(split.rows, Preparation(cleaned.cap, encoder))
    training_data.save(output)
    log.info("Prepared %s rows in %s", split.sizes, output)
    return training_data


def train_model(
    spark: SparkSession,
    data_dir: str,
    output: str,
    settings: BoostingSettings = BoostingSettings(),
) -> PriceModel:
    """Fit a model on the train split in ``data_dir`` and save it with its encoder to ``output``.

    Train and validation errors are recorded for every boosting round; see :func:`training_errors`.
    Errors not recorded during fitting are computed in one pass while the model is saved. The
    validation split is not used for early stopping.
    """
    split_dfs = {
        split: splits.read_set(spark, data_dir, split)
        for split in _TRAIN_VALIDATION_SPLITS
    }
    preparation = Preparation.load(spark, data_dir)
    fit = boosting.fit(split_dfs["train"], settings, measure=True)
    model = PriceModel(preparation, fit.trees)
    fit_curves = (
        {"train": ErrorCurve(fit.rows, fit.rmse_by_round)} if fit.rmse_by_round else {}
    )
    eval_dfs = {split: df for split, df in split_dfs.items() if split not in fit_curves}
    eval_curves, _ = run_concurrently(
        spark,
        [
            lambda: error_curves(model.trees, eval_dfs),
            lambda: model.save(spark, output),
        ],
    )
    curves = fit_curves | eval_curves
    errors = {
        split: {"rmse": curve.rmse, **curve._asdict()}
        for split, curve in curves.items()
    }
    storage.write_json(spark, storage.join(output, _ERRORS_NAME), errors)
    log.info(
        "Trained %s to an RMSE of %s",
        output,
        {split: curves[split].rmse for split in split_dfs},
    )
    return model


def training_errors(spark: SparkSession, model_dir: str) -> dict[str, ErrorCurve]:
    """Load the train and validation error curves saved with a model."""
    errors = storage.read_json(spark, storage.join(model_dir, _ERRORS_NAME))
    return {
        split: ErrorCurve(curve["rows"], curve["rmse_by_round"])
        for split, curve in errors.items()
    }


def evaluate_model(
    spark: SparkSession, model: PriceModel | str, data_dir: str, report_path: str
) -> tuple[DataFrame, metrics.Metrics]:
    """Score the test split, write the JSON report, and return the predictions and metrics."""
    predictions = boosting.predict(
        _get_gbt_model(spark, model), splits.read_set(spark, data_dir, "test")
    )
    test_metrics = metrics.measure(predictions)
    metrics.write_report(spark, report_path, test_metrics)
    return predictions, test_metrics


def learning_curve(spark: SparkSession, model_dir: str) -> DataFrame:
    """Return train and validation RMSE per round, to show where more trees stop helping."""
    errors = training_errors(spark, model_dir)
    train, validation = (errors[split] for split in _TRAIN_VALIDATION_SPLITS)
    rmse_pairs = list(zip(train.rmse_by_round, validation.rmse_by_round))
    best_index = min(
        range(len(rmse_pairs)), key=lambda index: rmse_pairs[index][1] or 0
    )
    return spark.createDataFrame(
        [
            (index + 1, train.rows, validation.rows, *rmse_pair, index == best_index)
            for index, rmse_pair in enumerate(rmse_pairs)
        ],
        "round_no int, train_rows bigint, validation_rows bigint, "
        "train_rmse double, validation_rmse double, is_best boolean",
    )


def feature_importance(
    spark: SparkSession, model: PriceModel | str, data_dir: str
) -> DataFrame:
    """Rank the features by their share of the trees' split gain.

    ``rmse_without`` is the validation RMSE with the feature ablated (its encoded value set to
    zero); compare it with the baseline ``rmse``. ``contains_label`` flags the features that leak
    the label, unless the data was prepared causally.
    """
    gbt_model = _get_gbt_model(spark, model)
    feature = F.col("feature")
    ablated = (
        splits.read_set(spark, data_dir, "validation")
        .withColumn("feature", F.explode(F.lit([None, *FEATURES])))
        .withColumns(
            {
                name: F.when(feature == name, 0).otherwise(F.col(name))
                for name in FEATURES
            }
        )
    )
    errors = (
        boosting.predict(gbt_model, ablated)
        .groupBy(feature)
        .agg(*metrics.metric_columns())
    )
    rmse = {row.feature: math.sqrt(row.mse) for row in errors.collect()}
    importances = spark.createDataFrame(
        [
            (name, gain, rmse.get(None), rmse.get(name), name in TREND_FEATURES)
            for name, gain in zip(
                FEATURES, gbt_model.featureImportances.toArray().tolist()
            )
        ],
        "feature string, importance double, rmse double, rmse_without double, "
        "contains_label boolean",
    )
    return top_rows(importances, [F.desc("importance"), feature], len(FEATURES))


def _get_gbt_model(spark: SparkSession, model: PriceModel | str) -> GBTRegressionModel:
    """Return the underlying GBT model, loading it only if ``model`` is a path."""
    return (PriceModel.load(spark, model) if isinstance(model, str) else model).trees
