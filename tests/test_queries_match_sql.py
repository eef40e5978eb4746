"""Check that every query with a reference SQL statement returns the same result as that statement."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from ledgerloom.queries.catalog import get_snapshot_queries
from tests.support import assert_same_rows, run_sql, write_snapshot

QUERIES = get_snapshot_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if find_spec(module := f"{query.__module__}_sql")
    and (statement := getattr(import_module(module), name.upper(), None))
}


@pytest.fixture(scope="module", params=["sf0.01", "awkward", "empty"])
def snapshot(request, tmp_path_factory) -> str:
    if request.param == "awkward":
        return request.getfixturevalue("awkward_snapshot")
    if request.param == "empty":
        return write_snapshot(tmp_path_factory.mktemp("empty"), {})
    return str(request.getfixturevalue("data_root") / request.param)


@pytest.fixture(scope="module")
def results(request, spark, snapshot):
    """Run the selected queries concurrently, since a single query would leave most cores idle."""

    def run_query(name: str):
        result_df = QUERIES[name](spark, snapshot)
        return result_df.columns, result_df.collect()

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(name, snapshot, results):
    expected_columns, expected_rows = run_sql(snapshot, SQL_STATEMENTS[name])
    columns, rows = results[name].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
