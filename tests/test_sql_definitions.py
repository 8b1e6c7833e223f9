"""Tests that every named query with a SQL definition returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, run_reference_sql
from wardlake.definitions import has_sql_definition
from wardlake.registry import get_all_queries

QUERIES_WITH_SQL = {
    name: query for name, query in get_all_queries().items() if has_sql_definition(name)
}


@pytest.fixture(scope="module")
def results(request, spark, small_data, odd_data):
    """Run the selected queries concurrently, since a single query leaves most cores idle on data this small."""
    data_dirs = {"small": small_data, "odd": odd_data}
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query_and_reference(name: str, data: str):
        return QUERIES_WITH_SQL[name](
            spark, data_dirs[data]
        ).toArrow(), run_reference_sql(name, data_dirs[data])

    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["data"]): pool.submit(run_query_and_reference, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small", "odd"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(results, name, data):
    assert_same_rows(*results[name, data].result())
