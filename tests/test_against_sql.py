"""Test that each named query with a SQL equivalent matches DuckDB's result on the same tables."""

import re

import pytest

from tests.support import (
    assert_same_rows,
    physical_plan,
    recorded_writes,
    collect_rows,
    run_sql,
    started_ahead,
    statement_for,
)
from wattloom.plans.index import named_queries

QUERIES = named_queries()
EXPENSIVE_OPERATOR_PATTERN = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"


@pytest.fixture(scope="module", autouse=True)
def written():
    with recorded_writes() as written_dfs:
        yield written_dfs


@pytest.fixture(scope="module")
def query_results(request, spark, data_dir):
    with started_ahead(
        request, lambda name: collect_rows(QUERIES[name](spark, data_dir))
    ) as futures:
        yield futures


@pytest.fixture(scope="module")
def results_without_data(request, unaided_spark, empty_dir):
    with started_ahead(
        request, lambda name: QUERIES[name](unaided_spark, empty_dir)
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", list(filter(statement_for, QUERIES)))
def test_query_matches_reference_sql(query_results, data_dir, name):
    expected = run_sql(data_dir, statement_for(name))
    assert expected
    assert_same_rows(query_results[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_produce_empty_result(results_without_data, name):
    empty_model_row = dict(
        n_meters=0, n_residuals=0, ar1=None, ar2=None, sar1=None, sar2=None, sigma2=None
    )
    assert collect_rows(results_without_data[name].result()) == (
        [empty_model_row] if name == "fit_pooled_fleet_model" else []
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_plans_avoid_cross_joins_and_row_wise_python_udfs(
    results_without_data, name
):
    plan = physical_plan(results_without_data[name].result())
    # One cross join is intentional: every site is compared with the counted, broadcast list of expected jobs.
    expected_operators = (
        {"BroadcastNestedLoopJoin"} if name == "expected_flows_difference" else set()
    )
    assert set(re.findall(EXPENSIVE_OPERATOR_PATTERN, plan)) == expected_operators


def test_recorded_write_plans_avoid_cross_joins_and_row_wise_python_udfs(written):
    if not written:
        pytest.skip("no query that writes was selected")
    assert [
        plan
        for plan in map(physical_plan, written)
        if re.search(EXPENSIVE_OPERATOR_PATTERN, plan)
    ] == []
