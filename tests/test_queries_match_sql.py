"""Check that every query with a DuckDB reference statement returns the same rows as it."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from closebell import queries
from tests.builders import LARGE_DATA_CONF, settings
from tests.comparison import assert_same_rows, run_sql

QUERIES = queries.get_queries_by_name()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def market(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def folder(request, market) -> str:
    return request.getfixturevalue(f"{market}_dir")


@pytest.fixture(scope="module")
def results(request, spark, market, folder) -> dict[str, Future]:
    """Run the selected queries and return their result futures by name.

    Queries run concurrently because planning dominates the runtime. The ``odd`` dataset uses the
    query plans for large data.
    """
    tests = [item for item in request.session.items if item.function is test_rows_match]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def run_query(name: str):
        return QUERIES[name](spark, folder).toArrow()

    with settings(
        spark, LARGE_DATA_CONF if market == "odd" else {}
    ), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in reversed(query_names)}


@pytest.mark.parametrize("name", STATEMENTS)
def test_rows_match(name, market, folder, results):
    expected = run_sql(STATEMENTS[name], folder)
    assert expected.num_rows or market == "empty"
    assert_same_rows(results[name].result(), expected)


def test_logged_plans_have_no_cross_joins(results, event_log_dir):
    with next(event_log_dir.glob("local-*")).open() as events:
        assert not any(
            "CartesianProduct" in event or "NestedLoop" in event for event in events
        )
