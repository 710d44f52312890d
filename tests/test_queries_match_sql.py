"""Check that every query with a SQL equivalent matches its result on each set of extracts."""

from importlib import import_module

import pytest

from staffloom.plans.catalog import AREAS, get_area_queries
from tests.comparison import check_query, run_sql, started_ahead

CASES = {
    name: (query, sql)
    for area in AREAS
    for name, query in get_area_queries(area).items()
    if (
        sql := getattr(import_module(f"staffloom.plans.{area}.sql"), name.upper(), None)
    )
}


@pytest.fixture(scope="module")
def checks(request, spark, folders):
    def check(name, extracts):
        query, sql = CASES[name]
        check_query(spark, query, folders[extracts], sql)

    with started_ahead(request, check) as futures:
        yield futures


@pytest.mark.parametrize("extracts", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql(request, checks, name, extracts):
    checks[request.node.nodeid].result()


def test_every_query_returns_rows_on_edge_case_extracts(folders):
    assert [
        name for name, (_, sql) in CASES.items() if not run_sql(folders["awkward"], sql)
    ] == []
