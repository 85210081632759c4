"""Test each built-in query against its reference SQL, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import QUERIES, assert_matches_sql, get_reference_sql


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each uses only one core."""

    def compare(name, data_dir):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, get_reference_sql(name)
        )

    tests = [item for item in request.session.items if item.parent is request.node]
    selected_cases = [test.callspec.params for test in tests]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["usual", "messy", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
