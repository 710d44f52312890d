"""Verify that jobs return the same results when forced to use their large-table plans."""

import pytest

from staffloom.operators import joins, ranges
from tests.comparison import check_query, install_plan_checks, started_ahead
from tests.test_queries_match_sql import CASES

NAMES = (
    "migrate_hr_database",
    "load_contacts",
    "load_user_accounts",
    "load_aliases",
    "employee_location_map",
    "employee_directory",
    "find_employees_by_phone",
    "employee_typed_contacts",
    "pivot_contacts_by_type",
    "join_hr_to_directory",
    "directory_attribute_drift",
    "merge_later_phones",
    "number_employee_roster",
    "contact_history",
)


@pytest.fixture(scope="module")
def checks(request, spark, folders):
    """Start query checks with low range-size and hot-key thresholds and auto-broadcast disabled."""

    def run_check(name):
        query, sql = CASES[name]
        check_query(session, query, folders["awkward"], sql)

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ranges, "MIN_ROWS_PER_RANGE", 3)
        patch.setattr(joins, "HOT_ROWS", 3)
        install_plan_checks(patch, type(session.range(0)))
        with started_ahead(request, run_check) as futures:
            yield futures


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(request, checks, name):
    checks[request.node.nodeid].result()
