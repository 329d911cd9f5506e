"""Tests for the processed-table audit and the feature drift report, using synthetic raw files."""

import json
import math

import numpy as np
import pytest

from tests.odd_market import write_edge_case_market
from tests.support import (
    assert_same_rows,
    capture_time,
    create_df_from_columns,
    data_folder,
    create_table_df,
    price_rows,
    rows_of,
    run_sql,
    write_file,
    write_tables,
)
from tidebook.operators.drift import KS_ERROR, feature_drift
from tidebook.plans.monitoring import audit_tables, price_feature_drift
from tidebook.queries.monitoring import audit_processed_tables, feature_drift_report
from tidebook.queries.monitoring_sql import EXACT_FEATURE_DRIFT
from tidebook.schemas import PRICES
from tidebook.sources.raw_zone import RawTree


def write_price_tree(spark, folder, prices_by_capture: dict[int, list]) -> RawTree:
    for capture_index, prices in prices_by_capture.items():
        records = [
            {"type_id": 1, "average_price": price, "adjusted_price": 1}
            for price in prices
        ]
        partition_path = (
            f"{capture_time(capture_index):year=%Y/month=%m/day=%d/hour=%H}"
        )
        write_file(folder / partition_path / "prices.json", json.dumps(records))
    return RawTree(spark, str(folder), PRICES)


def test_audit_counts_duplicates_and_lists_missing_rows(spark, tmp_path):
    prices_df = create_table_df(
        spark, "market_prices", price_rows({1: [5.0, math.nan, 7.0, 8.0]})
    )
    raw_zone = write_price_tree(
        spark, tmp_path / "raw", {1: [None], 2: [7, 7, 7], 3: [9], 4: [9]}
    )
    summary_df = audit_tables([(raw_zone, prices_df)], str(tmp_path / "report"))
    assert rows_of(summary_df.drop("dataset")) == [
        (capture_time(0), 0, 1, 0, 1, "no_raw"),
        (capture_time(1), 1, 1, 0, 0, "loaded"),
        (capture_time(2), 3, 1, 2, 0, "skipped"),
        (capture_time(3), 1, 1, 1, 1, "pending"),
        (capture_time(4), 1, 0, 1, 0, "pending"),
    ]
    assert rows_of(spark.read.parquet(str(tmp_path / "report" / "missing_prices"))) == [
        (capture_time(2), 1, 7.0, 1.0, 2),
        (capture_time(3), 1, 9.0, 1.0, 1),
        (capture_time(4), 1, 9.0, 1.0, 1),
    ]


def test_empty_tables_report_no_missing_rows_or_drift(spark, tmp_path):
    folder = write_tables(tmp_path)
    assert audit_processed_tables(spark, folder).collect() == []
    drift_df = feature_drift_report(spark, folder).drop("feature")
    assert rows_of(drift_df) == [(0, 0, None, None, None, None)] * 8


def test_drift_report_matches_exact_sql_reference(spark, tmp_path):
    for folder in (data_folder("sf0.01"), write_edge_case_market(tmp_path)):
        actual = feature_drift_report(spark, folder).toArrow().sort_by("feature")
        expected = run_sql(EXACT_FEATURE_DRIFT, folder).sort_by("feature")
        assert min(expected["new_rows"].to_pylist()) > 0
        assert_same_rows(
            actual.drop_columns("ks_distance"), expected.drop_columns("ks_distance")
        )
        np.testing.assert_allclose(
            actual["ks_distance"], expected["ks_distance"], atol=KS_ERROR
        )


def test_new_features_use_stored_price_cap_and_reprocessed_last_hour(spark, tmp_path):
    prices_df = create_table_df(spark, "market_prices", price_rows({1: [10.0] * 5}))
    drift_df = price_feature_drift(
        prices_df, write_price_tree(spark, tmp_path, {3: [1], 4: [4], 5: [99]})
    )
    drift_by_feature = {name: tuple(values) for name, *values in drift_df.collect()}
    assert drift_by_feature["price_lag_1"] == (1, 1, 10.0, 4.0, -6.0, 1.0)
    assert drift_by_feature["price_lag_2"] == (1, 1, 10.0, 10.0, 0.0, 0.0)
    assert drift_by_feature["price_change"] == (1, 1, 0.0, 6.0, 6.0, 1.0)


def test_all_raw_hours_are_new_and_uncapped_without_stored_prices(spark, tmp_path):
    raw_zone = write_price_tree(
        spark, tmp_path, {0: [1], 1: [1], 2: [1], 3: [1], 4: [99]}
    )
    drift_df = price_feature_drift(
        create_table_df(spark, "market_prices", []), raw_zone
    )
    price_change_df = drift_df.where("feature = 'price_change'").drop("feature")
    assert rows_of(price_change_df) == [(0, 1, None, 98.0, None, None)]


@pytest.mark.parametrize("size", [3, 700, 200_000])
def test_ks_distance_is_within_error_bound(spark, size):
    rng = np.random.default_rng(size)

    def sample_features(count: int, shift: float) -> dict[str, np.ndarray]:
        values = rng.normal(shift, 1, count)
        return {
            "smooth": values,
            "tied": values.round(),
            "capped": np.minimum(values, 0.3),
        }

    reference = sample_features(size, 0)
    current = sample_features(size // 2, 0.4)
    dfs = create_df_from_columns(spark, **reference).repartition(
        7
    ), create_df_from_columns(spark, **current)
    for row in feature_drift(*dfs, list(reference)).collect():
        samples = np.sort(reference[row.feature]), np.sort(current[row.feature])
        ecdfs = [
            sample.searchsorted(np.concatenate(samples), "right") / len(sample)
            for sample in samples
        ]
        assert row.ks_distance == pytest.approx(
            np.abs(np.subtract(*ecdfs)).max(), abs=KS_ERROR
        )
