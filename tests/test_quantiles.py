"""Tests comparing distributed order statistics with NumPy."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import create_df_from_columns
from tidebook.operators.quantiles import as_series, column_quantiles, order_statistics

PROBABILITIES = [0.0, 0.25, 0.5, 0.9, 1.0]


def edge_case_columns(size: int = 3_000) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    return {
        "long_tail": rng.lognormal(8, 4, size),
        "signed": rng.normal(0, 1e-6, size),
        "narrow": 1.7e9 + rng.integers(0, 10**6, size) / 1e3,
        "mostly_one_value": np.where(
            rng.random(size) < 0.4, 5.0, rng.normal(5, 1e-3, size)
        ),
        "constant": np.full(size, 0.1),
        "zeros": rng.choice([-0.0, 0.0, 1e-300], size),
    }


def test_quantiles_match_numpy(spark):
    columns = edge_case_columns()
    actual = column_quantiles(
        create_df_from_columns(spark, **columns), list(columns), PROBABILITIES
    )
    for name, column in columns.items():
        assert actual[name] == pytest.approx(
            np.quantile(column, PROBABILITIES), rel=1e-14, abs=0
        ), name


def test_order_statistics_are_exact_after_many_refinement_passes(spark):
    columns = list(edge_case_columns().values())
    series_ids = np.repeat(np.arange(len(columns)), len(columns[0]))
    df = create_df_from_columns(spark, series=series_ids, value=np.concatenate(columns))
    actual = order_statistics(
        df, lambda count: [1, count // 3, count - 2], cells_per_span=8
    )
    for index, column in enumerate(columns):
        assert actual[index].at_rank == {
            rank: np.sort(column)[rank] for rank in (1, 1_000, 2_998)
        }


def test_quantiles_ignore_nulls_and_nans(spark):
    df = create_df_from_columns(
        spark, x=[1.0, 2.0, 3.0, 10.0, None, math.nan], y=[math.nan] * 6
    )
    actual = column_quantiles(df, ["x", "y"], [0.25, 0.75])
    assert actual == {"x": [1.75, 4.75], "y": [None, None]}


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(allow_nan=False), min_size=1, max_size=25))
def test_selecting_all_ranks_returns_sorted_values(spark, numbers):
    df = as_series(create_df_from_columns(spark, x=numbers), F.col("x"))
    actual = order_statistics(df, range, cells_per_span=2)
    assert actual[0].at_rank == dict(enumerate(sorted(numbers)))
