"""Test cleaning, feature engineering and encoding against hand-calculated values."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    capture_time,
    create_df_from_columns,
    create_table_df,
    price_rows,
    rows_of,
)
from tidebook.guards import InputError
from tidebook.model.encoder import FEATURES, Encoder
from tidebook.operators import features
from tidebook.operators.cleaning import clean_prices
from tidebook.schemas import PRICE_KEY


def make_clean_prices_df(spark, histories):
    return clean_prices(create_table_df(spark, "market_prices", price_rows(histories)))


def make_features_df(spark, numeric_values, weekend_flags):
    numeric_columns = dict.fromkeys(
        ("average_price", *features.HISTORY_FEATURES), numeric_values
    )
    return create_df_from_columns(spark, **numeric_columns, is_weekend=weekend_flags)


def test_caps_only_high_prices_and_preserves_nulls(spark):
    cleaned = make_clean_prices_df(spark, {1: [1.0, 2.0, 3.0, 10.0, None]})
    assert cleaned.cap == 9.25
    assert rows_of(cleaned.rows, "average_price", "was_capped")[-2:] == [
        (9.25, True),
        (None, False),
    ]


def test_computes_features_for_five_row_history(spark):
    clean_df = make_clean_prices_df(
        spark, {123: [100.0, 200.0, 200.0, 300.0, 400.0]}
    ).rows
    feature_values = (
        features.feature_table(clean_df)
        .orderBy("processed_timestamp")
        .toArrow()
        .to_pydict()
    )
    assert feature_values["price_lag_2"] == [None, None, 100, 200, 200]
    assert feature_values["price_change"] == [100, 100, 0, 100, 100]
    assert feature_values["rolling_mean_5"] == pytest.approx(
        [100, 150, 166.666667, 200, 240]
    )
    expected_stddevs = [None, 70.710678, 57.735027, 81.649658, 114.017543]
    assert feature_values["rolling_std_5"] == pytest.approx(expected_stddevs)
    assert (feature_values["day_of_week"], feature_values["is_weekend"]) == (
        [5, 6, 6, 0, 0],
        [1, 1, 1, 0, 0],
    )

    complete_df = features.filter_complete_rows(features.add_features(clean_df))
    encoded_df = Encoder.fit(complete_df).transform(complete_df)
    assert rows_of(encoded_df, "label", *FEATURES) == [(400.0, *[0.0] * 8)]


def test_constant_prices_have_exactly_zero_stddev(spark):
    features_df = features.add_features(
        make_clean_prices_df(spark, {1: [0.1] * 7}).rows
    )
    assert rows_of(features_df.select("rolling_std_5").distinct()) == [(0.0,), (None,)]


def test_forecast_features_match_causal_features_of_next_row(spark):
    histories = {
        1: [5.0, 9.0, 6.0, 8.0, 7.0, 6.5, 8.5],
        2: [5.0, None, 6.0, 8.0, 7.0, 9.0, 5.5],
    }
    clean_df = make_clean_prices_df(
        spark, histories | {3: [5.0, 6.0, 7.0], 4: [5.0, 6.0, None, 7.0, 8.0]}
    ).rows
    timestamp = F.col("processed_timestamp")
    columns = [*PRICE_KEY, *FEATURES]
    last_timestamp = F.lit(str(capture_time(6))).cast("timestamp_ntz")
    forecast_df = features.next_capture_features(
        features.recent_history(clean_df.where(timestamp < last_timestamp))
    )
    expected_df = features.add_causal_features(clean_df).where(
        timestamp == last_timestamp
    )
    assert_same_rows(
        forecast_df.select(columns).toArrow(), expected_df.select(columns).toArrow()
    )


def test_reloaded_encoder_imputes_and_scales(spark, tmp_path):
    fitted = Encoder.fit(make_features_df(spark, [1.0, 2.0, 3.0, 10.0], [0, 1, 1, 0]))
    fitted.save(spark, str(tmp_path / "encoder.json"))
    encoder = Encoder.load(spark, str(tmp_path / "encoder.json"))
    assert encoder == fitted
    encoding = encoder.codings[0]
    assert (encoding.fill_value, encoding.mean, encoding.scale) == pytest.approx(
        (2.5, 4.0, 3.535534)
    )

    imputed, complete = encoder.transform(
        make_features_df(spark, [None, 4.0], [None, 1])
    ).collect()
    assert (imputed.price_lag_1, imputed.is_weekend, imputed.imputed_count) == (
        -1.5 / encoding.scale,
        0.0,
        8,
    )
    assert (complete.price_lag_1, complete.is_weekend, complete.imputed_count) == (
        0.0,
        1.0,
        0,
    )


def test_encoder_rejects_unseen_category(spark):
    encoder = Encoder.fit(make_features_df(spark, [1.0, 2.0], [0, 0]))
    with pytest.raises(SparkRuntimeException, match="unseen category 1 in is_weekend"):
        encoder.transform(make_features_df(spark, [1.0], [1])).collect()


def test_encoder_fit_rejects_empty_input(spark):
    with pytest.raises(InputError, match="no values"):
        Encoder.fit(make_features_df(spark, [1.0], [0]).limit(0))
