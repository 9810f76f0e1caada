"""Check that each query with a SQL definition matches its columns, types and rows exactly."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_matches_sql
from tillroll.catalog import QUERIES
from tillroll.definitions import get_definition, has_definition


@pytest.fixture(scope="module", params=["typical", "awkward", "empty"])
def comparisons(request, spark, datasets):
    """Yield futures for one dataset's selected comparisons, run concurrently as each is small."""
    data_dir = datasets[request.param]
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["comparisons"] == request.param
    ]

    def assert_matches_definition(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), get_definition(name), data_dir
        )

    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(assert_matches_definition, name) for name in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_definition(name)])
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()
