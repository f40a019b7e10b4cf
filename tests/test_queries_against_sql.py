"""Tests that every named query with an exact result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from airshed.plans.catalog import named_queries
from tests.comparing import assert_same_rows, run_sql, get_reference_sql

QUERIES_WITH_REFERENCE_SQL = {
    name: query for name, query in named_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected case. Queries run concurrently because one small query leaves most cores idle."""

    def run_query(name, data_dir):
        return QUERIES_WITH_REFERENCE_SQL[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(request, results, name, tables):
    expected = run_sql(
        get_reference_sql(QUERIES_WITH_REFERENCE_SQL[name]),
        request.getfixturevalue(tables),
    )
    assert expected.num_rows > 0
    assert_same_rows(results[name, tables].result(), expected)
