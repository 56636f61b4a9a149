"""Tests that compare each query with its reference SQL on typical, adversarial and empty input."""

import pytest

from castledger.queries import QUERIES
from castledger.sql import sql_file, get_query_sql
from tests.comparing import assert_matches_sql
from tests.running import run_queries

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if sql_file(query).is_file()
]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


def get_selected_query_names(request, test_function):
    return {
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_function
    }


@pytest.fixture(
    scope="module",
    params=["small_snapshot", "large hostile_snapshot", "empty_snapshot"],
)
def results(request):
    return run_queries(
        request,
        get_selected_query_names(request, test_query_matches_its_sql),
        lambda df: df.toArrow(),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_sql(results, empty_snapshot, name):
    row_count = assert_matches_sql(
        results[name], results.folder, get_query_sql(QUERIES[name])
    )
    assert row_count > 0 or results.folder == empty_snapshot
