"""Tests for splits, training, the quality gate and scoring. Evaluation uses held-out rows."""

import inspect
import json

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_folder,
    price_rows,
    rows_of,
    run_sql,
    write_tables,
)
from tidebook.guards import InputError
from tidebook.plans import forecasting, scoring, training
from tidebook.queries import models, models_sql, prices_sql, streams


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.01")


@pytest.fixture(scope="module")
def prices(folder):
    return f"{folder}/market_prices.parquet"


@pytest.fixture(scope="module")
def complete(folder):
    return run_sql(prices_sql.MODEL_READY_FEATURES, folder).to_pandas()


def mse(label: pd.Series, prediction: pd.Series) -> float:
    return ((label - prediction) ** 2).mean()


def test_data_preparation_rejects_invalid_input(spark, tmp_path):
    empty_dir = write_tables(tmp_path / "empty")
    with pytest.raises(InputError, match="is empty"):
        models.preprocess_training_data(spark, empty_dir)
    with pytest.raises(InputError, match="lacks the column.*average_price"):
        training.prepare_data(
            spark, f"{empty_dir}/market_orders.parquet", str(tmp_path / "out")
        )
    short_history_dir = write_tables(
        tmp_path / "short", market_prices=price_rows({1: [1.0] * 5})
    )
    with pytest.raises(InputError, match="no values"):
        models.causal_training_data(spark, short_history_dir)


def test_evaluation_metrics_are_computed_on_test_split(spark, folder, complete):
    scored_pdf = models.evaluate_price_model(spark, folder).toPandas()
    report = scored_pdf.iloc[0]
    error = scored_pdf["label"] - scored_pdf["prediction"]
    assert (
        report["test_rows"]
        == len(scored_pdf)
        == len(complete) - int(0.85 * len(complete))
    )
    assert (report["mse"], report["mae"]) == pytest.approx(
        ((error**2).mean(), error.abs().mean())
    )
    assert report["r2"] == pytest.approx(
        1 - report["mse"] / scored_pdf["label"].var(ddof=0)
    )
    assert report["r2"] > 0.9


def test_forecaster_mse_is_within_tolerance_of_baseline(
    spark, folder, prices, tmp_path
):
    data = forecasting.prepare_causal_data(spark, prices)
    scored_df = forecasting.train_forecaster(data, str(tmp_path))
    test_split_sql = f"""
        SELECT type_id, processed_timestamp, average_price AS label, price_lag_1 AS baseline
        FROM ({prices_sql.MODEL_READY_FEATURES})
        SEMI JOIN (FROM ({models_sql.CAUSAL_TRAINING_DATA}) WHERE split = 'test')
        USING (processed_timestamp)"""
    assert_matches_sql(scored_df.drop("prediction"), test_split_sql, folder)

    pdf = scored_df.toPandas()
    model_mse = mse(pdf["label"], pdf["prediction"])
    baseline_mse = mse(pdf["label"], pdf["baseline"])
    assert model_mse < baseline_mse + pdf["label"].var() / 10
    report = json.loads((tmp_path / "evaluation.json").read_text())
    assert report["regression_metrics"]["mse"]["value"] == pytest.approx(model_mse)
    assert report["baseline_metrics"]["mse"]["value"] == pytest.approx(baseline_mse)


def test_forecasts_items_with_four_recent_prices(spark, folder):
    forecasts_df = models.forecast_next_capture(spark, folder)
    expected_sql = f"""
        SELECT type_id, max(processed_timestamp) AS last_seen,
               arg_max(average_price, processed_timestamp) AS last_price,
               last_seen + INTERVAL 12 HOUR AS forecast_for
        FROM (FROM ({prices_sql.CLEAN_PRICES}) WHERE type_id IS NOT NULL
              QUALIFY rank() OVER (PARTITION BY type_id ORDER BY processed_timestamp DESC) <= 4)
        GROUP BY type_id HAVING count(average_price) = 4"""
    assert_matches_sql(forecasts_df.drop("forecast_price"), expected_sql, folder)
    pdf = forecasts_df.toPandas()
    assert mse(pdf["last_price"], pdf["forecast_price"]) < pdf["last_price"].var() / 5


def test_batch_and_streaming_scores_match_for_all_items(spark, folder):
    batch_scores = models.score_prices(spark, folder).toArrow()
    type_ids = run_sql(
        "SELECT DISTINCT type_id FROM market_prices WHERE type_id NOT NULL", folder
    )
    assert_same_rows(batch_scores.select(["type_id"]), type_ids)
    assert_same_rows(
        streams.stream_price_scoring(spark, folder).toArrow(), batch_scores
    )


def test_forecasting_query_mse_is_within_tolerance_of_baseline(spark):
    folder = data_folder("sf0.001")
    pdf = models.train_causal_forecaster(spark, folder).toPandas()
    model_mse = mse(pdf["label"], pdf["prediction"])
    baseline_mse = mse(pdf["label"], pdf["baseline"])
    assert model_mse < baseline_mse + pdf["label"].var() / 10
    periods = models.walk_forward_backtest(spark, folder).collect()
    assert periods and all(
        row.mse <= row.baseline_mse + row.label_variance / 10 for row in periods
    )
