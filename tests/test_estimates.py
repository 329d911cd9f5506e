"""Test randomized and approximate results against exact or brute-force references."""

from collections import Counter
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tests.odd_market import write_edge_case_market
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df_from_columns,
    data_folder,
    rows_of,
)
from tidebook.functions.values import replace_nan_with_null
from tidebook.operators.bootstrap import bootstrap_means
from tidebook.operators.ordering import sample_rows
from tidebook.queries import charts, orders, orders_sql, prices, prices_sql
from tidebook.sources.tables import read_orders

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, tmp_path_factory):
    if request.param == "sample":
        return data_folder("sf0.01")
    return write_edge_case_market(tmp_path_factory.mktemp("odd"))


def assert_quartiles_within(row, values: pd.Series, relative_error: float) -> None:
    for name, quantile in QUARTILES.items():
        assert (values < row[name]).sum() <= (quantile + relative_error) * len(
            values
        ) + 1
        assert (values <= row[name]).sum() >= (quantile - relative_error) * len(
            values
        ) - 1


def test_approximate_iqr_fences(spark, folder):
    values = pd.read_parquet(f"{folder}/market_prices.parquet")[
        "average_price"
    ].dropna()
    row = prices.approx_price_fences(spark, folder).first()
    assert_quartiles_within(row, values, 0.001)
    assert row.price_count == len(values)
    assert row.upper_fence == pytest.approx(row.q3 + 1.5 * (row.q3 - row.q1))
    assert row.outlier_rows == (~values.between(row.lower_fence, row.upper_fence)).sum()


def test_approximate_item_quartiles(spark, folder):
    orders_pdf = pd.read_parquet(f"{folder}/market_orders.parquet").dropna(
        subset="price"
    )
    groups = orders_pdf.groupby(["type_id", "is_buy_order"])["price"]
    rows = orders.approx_item_quartiles(spark, folder).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        values = groups.get_group((row.type_id, row.is_buy_order))
        assert row.price_count == len(values)
        assert (row.min_price, row.max_price) == (min(values), max(values))
        assert_quartiles_within(row, values, 0.01)


def test_approximate_distinct_counts(spark, folder):
    orders_pdf = pd.read_parquet(f"{folder}/market_orders.parquet")
    groups = dict(
        list(orders_pdf.groupby(["region_id", orders_pdf["snapshot_ts"].dt.date]))
    )
    groups |= {
        (region_id, None): region_pdf
        for region_id, region_pdf in orders_pdf.groupby("region_id")
    }
    rows = orders.approx_distinct_orders(spark, folder).collect()
    assert len(rows) == len(groups)
    for row in rows:
        group = groups[row.region_id, row.snapshot_date]
        assert row.row_count == len(group)
        assert row.order_estimate == pytest.approx(
            group["order_id"].nunique(), rel=0.05, abs=2
        )
        assert row.item_estimate == pytest.approx(
            group["type_id"].nunique(), rel=0.05, abs=2
        )


def test_sample_is_subset_of_source_and_deterministic_per_seed(spark, folder):
    sample_df = orders.sample_orders(spark, folder)
    source_df = replace_nan_with_null(read_orders(spark, folder)).select(
        *sample_df.columns
    )
    sampled_rows = rows_of(sample_df)
    assert len(sampled_rows) == 5 and Counter(sampled_rows) <= Counter(
        rows_of(source_df)
    )
    assert rows_of(sample_rows(source_df.repartition(7))) == sampled_rows
    assert rows_of(sample_rows(source_df, seed=1)) != sampled_rows


def test_samples_duplicate_rows_independently(spark):
    half_duplicates_df = create_df_from_columns(
        spark, x=[-1] * 2_000 + list(range(2_000))
    )
    assert 160 < sample_rows(half_duplicates_df, 400).where("x = -1").count() < 240
    assert rows_of(sample_rows(create_df_from_columns(spark, x=[1, 1, None]), 5)) == [
        (1,),
        (1,),
        (None,),
    ]


def test_bootstrap_intervals_match_naive_resampling(spark):
    rng = np.random.default_rng(5)
    groups = [
        rng.normal(100, 5, 30),
        rng.lognormal(8, 3, 200),
        rng.lognormal(8, 3, 3_000),
        np.append(rng.lognormal(0, 2, 2_000), 1e12),
        np.append(1e9 + rng.lognormal(0, 2, 2_000), 0.0),
        rng.integers(1, 4, 1_500).astype(float),
    ]
    keys = np.repeat(np.arange(len(groups)), [len(group) for group in groups])
    df = create_df_from_columns(spark, key=keys, x=np.concatenate(groups))
    intervals_df = bootstrap_means(df, ["key"], "x")
    for interval in intervals_df.collect():
        group = groups[interval.key]
        means = rng.choice(group, (5_000, len(group))).mean(axis=1)
        bounds = np.percentile(means, [1, 5, 95, 99])
        assert (
            bounds[0] <= interval.ci_low <= bounds[1]
            and bounds[2] <= interval.ci_high <= bounds[3]
        )
    assert_same_rows(
        bootstrap_means(df.repartition(5), ["key"], "x").toArrow(),
        intervals_df.toArrow(),
    )


def test_bootstrap_intervals_are_accurate_across_group_sizes(spark):
    rng = np.random.default_rng(6)
    sizes = [30, 1_024, 1_025, 2_048, 2_049, 100_000]
    groups = {size: rng.normal(100, 5, size) for size in sizes}
    df = create_df_from_columns(
        spark, key=np.repeat(sizes, sizes), x=np.concatenate([*groups.values()])
    )
    intervals = bootstrap_means(df, ["key"], "x").collect()
    assert len(intervals) == len(sizes)
    for interval in intervals:
        # Bootstrap means of normal data are normally distributed, to within this test's tolerance.
        expected_dist = NormalDist(
            interval.mean, groups[interval.key].std() / interval.key**0.5
        )
        assert (
            0.01 < expected_dist.cdf(interval.ci_low) < 0.05
            and 0.95 < expected_dist.cdf(interval.ci_high) < 0.99
        )


def test_bootstrap_handles_single_value_and_constant_groups(spark):
    df = create_df_from_columns(
        spark, key=[1, 1, 2, 2, 3, 3], x=[4.0, None, 7.0, 7.0, 1.0, 3.0]
    )
    expected = [(1, 1, 4.0, None, None), (2, 2, 7.0, 7.0, 7.0), (3, 2, 2.0, 1.0, 3.0)]
    assert rows_of(bootstrap_means(df, ["key"], "x")) == expected


@pytest.mark.parametrize(
    ("query", "statement", "mean"),
    [
        (
            charts.mean_price_bootstrap_band,
            prices_sql.MEAN_PRICE_OVER_TIME,
            "mean_price",
        ),
        (charts.volume_bootstrap_band, orders_sql.VOLUME_BY_PRICE, "mean_volume"),
    ],
    ids=["prices", "volumes"],
)
def test_bootstrap_intervals_contain_exact_means(spark, folder, query, statement, mean):
    intervals_df = query(spark, folder)
    assert_matches_sql(intervals_df.drop("ci_low", "ci_high"), statement, folder)
    assert intervals_df.where(f"{mean} NOT BETWEEN ci_low AND ci_high").isEmpty()
