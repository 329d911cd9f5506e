"""Tests comparing each query expressible in SQL with its reference SQL, run in DuckDB."""

import importlib

import pytest

from tests.odd_market import write_edge_case_market
from tests.support import assert_matches_sql, data_folder, physical_plan
from tidebook.queries import all_queries

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def get_query_sql_pairs() -> list:
    """Pair each query with the constant of the same name in its SQL module."""
    cases = []
    for name, query in all_queries().items():
        sql_module = importlib.import_module(f"{query.__module__}_sql")
        if statement := getattr(sql_module, name.upper(), None):
            cases.append(pytest.param(query, statement, id=name))
    return cases


@pytest.fixture(scope="module")
def odd_market(tmp_path_factory):
    return write_edge_case_market(tmp_path_factory.mktemp("odd market"))


@pytest.mark.parametrize(("query", "statement"), get_query_sql_pairs())
def test_query_matches_sql_on_sample_data(spark, query, statement):
    folder = data_folder("sf0.001")
    result_df = query(spark, folder)
    assert_matches_sql(result_df, statement, folder)
    plan = physical_plan(result_df)
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]


@pytest.mark.parametrize(("query", "statement"), get_query_sql_pairs())
def test_query_matches_sql_on_edge_cases(spark, odd_market, query, statement):
    assert_matches_sql(query(spark, odd_market), statement, odd_market)
