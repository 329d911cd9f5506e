"""Forecast without data leakage: build features from past prices and test on later captures.

Every result is compared with a naive baseline that predicts the previous price.
"""

from __future__ import annotations

import logging
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.times import timestamp
from tidebook.guards import collect_at_most, require_columns
from tidebook.model import boosting, metrics, splits
from tidebook.model.boosting import COMPACT, BoostingSettings, Preparation, PriceModel
from tidebook.model.encoder import LABEL, Encoder
from tidebook.operators.book_features import add_book_features
from tidebook.operators.features import add_features, filter_complete_rows
from tidebook.plans.training import TrainingData, build_training_rows, read_clean_prices
from tidebook.schemas import ORDER_SNAPSHOT_COLUMNS, ORDERS, PRICE_KEY
from tidebook.sources import storage
from tidebook.sources.tables import read_processed, write_parquet
from tidebook.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

MAX_PERIODS = 10_000
WEEKEND_FLAGS = [0, 1]

_BACKTEST_SCHEMA = (
    "period_no int, train_rows bigint, test_rows bigint, "
    "label_variance double, baseline_mse double, mse double, mae double"
)


def baseline_report(
    spark: SparkSession, prices_path: str, report_path: str
) -> DataFrame:
    """Return the naive baseline's error metrics and quality gate result, per item and overall.

    The overall row has a null ``type_id``, and its metrics are also written to ``report_path``.
    """
    df = filter_complete_rows(add_features(read_clean_prices(spark, prices_path).rows))
    errors = (
        df.withColumnRenamed("average_price", LABEL)
        .rollup("type_id")
        .agg(*metrics.metric_columns("price_lag_1"))
        .drop("label_variance")
    )
    errors = materialize(
        errors.withColumn("passed", F.col("r2") >= metrics.MIN_R2), "errors"
    )
    overall = errors.where(F.isnull("type_id")).first()
    metrics.write_report(spark, report_path, overall or dict.fromkeys(metrics.REPORTED))
    return errors


def prepare_causal_data(spark: SparkSession, prices_path: str) -> TrainingData:
    """Build leakage-free features, split by time, and fit scaling on the training split only."""
    cleaned = read_clean_prices(spark, prices_path)
    df = splits.time_split(
        build_training_rows(cleaned, causal=True), "processed_timestamp"
    ).rows
    encoder = Encoder.fit(splits.rows_of(df, "train"), WEEKEND_FLAGS)
    return TrainingData(df, Preparation(cleaned.cap, encoder))


def prepare_book_data(
    spark: SparkSession, prices_path: str, orders_path: str, output: str
) -> DataFrame:
    """Write the causal training rows, each enriched with its item's prior order book features."""
    orders = read_processed(spark, orders_path, ORDERS)
    require_columns(orders, ORDER_SNAPSHOT_COLUMNS, "the order table")
    df = prepare_causal_data(spark, prices_path).encoded()
    return write_parquet(add_book_features(df, "processed_timestamp", orders), output)


def train_forecaster(
    data: TrainingData, output: str, settings: BoostingSettings = COMPACT
) -> DataFrame:
    """Train on earlier captures and return the test split with model and baseline predictions.

    Saves the model and its encoder to ``output``, along with ``evaluation.json``, which contains
    the model and baseline test metrics and whether the model passes the quality gate.
    """
    spark = data.rows.sparkSession
    trees = boosting.fit_trees(splits.rows_of(data.encoded(), "train"), settings)
    model = PriceModel(data.preparation, trees)
    test_df = splits.rows_of(data.rows, "test").withColumn(
        "baseline", F.col("price_lag_1")
    )
    predictions = model.score(test_df).select(
        *PRICE_KEY, LABEL, "baseline", "prediction"
    )
    model_metrics, baseline_metrics, _ = run_concurrently(
        spark,
        [
            lambda: metrics.measure(predictions),
            lambda: metrics.measure(predictions, "baseline"),
            lambda: model.save(spark, output),
        ],
    )
    evaluation = {
        "baseline_metrics": metrics.report_section(baseline_metrics),
        "passed": metrics.passes_gate(model_metrics),
    }
    metrics.write_report(
        spark, storage.join(output, metrics.REPORT_NAME), model_metrics, **evaluation
    )
    log.info("Forecaster %s: %s, %s", output, model_metrics, evaluation)
    return predictions


def backtest(
    spark: SparkSession,
    prices_path: str,
    period: timedelta = timedelta(days=5),
    settings: BoostingSettings = COMPACT,
) -> DataFrame:
    """Run an expanding-window backtest: test on each period after training on all earlier ones.

    The models are independent, so their Spark jobs run concurrently.
    """
    df = build_training_rows(read_clean_prices(spark, prices_path), causal=True)
    time_col = F.col("processed_timestamp")
    period_no = F.col("period_no")
    elapsed = (time_col - timestamp(df.agg(F.min(time_col)).first()[0])).cast("bigint")
    df = df.withColumns(
        {
            LABEL: F.col("average_price"),
            "period_no": F.floor(elapsed / period.total_seconds()),
        }
    )
    row_counts = dict(
        collect_at_most(df.groupBy(period_no).count(), MAX_PERIODS, "periods")
    )

    def evaluate_period(index: int) -> tuple:
        train_count = sum(
            count for other_index, count in row_counts.items() if other_index < index
        )
        trees = boosting.fit_trees(df.where(period_no < index), settings, train_count)
        predictions = boosting.predict(trees, df.where(period_no == index))
        model_metrics, baseline_metrics = metrics.measure_each(
            predictions, "prediction", "price_lag_1"
        )
        errors = (
            model_metrics["label_variance"],
            baseline_metrics["mse"],
            model_metrics["mse"],
            model_metrics["mae"],
        )
        return index, train_count, row_counts[index], *errors

    results = run_concurrently(
        spark, [partial(evaluate_period, index) for index in sorted(row_counts)[1:]]
    )
    return spark.createDataFrame(results, _BACKTEST_SCHEMA)
