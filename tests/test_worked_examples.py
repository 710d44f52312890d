"""Test audit and report queries on the sample company dataset against hand-computed results.

The accounts, edits and recovery answers added here are synthetic test data.
"""

from datetime import datetime

import pytest

from staffloom.plans.catalog import get_all_queries
from tests.builders import account, to_multiset, employee, write_extracts
from tests.company import HELP_DESK_PHONE, build_company_tables
from tests.comparison import started_ahead

STAFF_OU_DN = "ou=staff,dc=example,dc=org"
DESK_PHONE = "5125550111"


def timestamp_at(hour):
    return datetime(2024, 2, 1, hour)


def build_example_tables():
    hired_later = {"anniversary": datetime(2021, 6, 1)}
    tables = build_company_tables(p102=hired_later)
    directory_overrides = {
        101: {"given_name": "Mary Ann ", "telephone": "+1 (512) 555-0111"},
        102: {"given_name": "Jo"},
        103: {"surname": "Ortíz"},
        105: {"telephone": None},
    }
    for hr_row, entry in zip(tables["legacy_employee"], tables["directory_export"]):
        entry |= {"given_name": hr_row["first_name"], "surname": hr_row["last_name"]}
        entry |= {"telephone": hr_row.get("business_phone")} | directory_overrides.get(
            hr_row["id"], {}
        )
    tables["directory_export"] += [
        account(111),
        account(112, payroll_id=None),
        account(
            113,
            payroll_id="p107 ",
            account_name="USER107",
            dn=rf"CN=a\,b,OU=Team,{STAFF_OU_DN}",
        ),
    ]
    tables["legacy_department"] += [(11, "100", "OPS "), (31, "300", "Tax")]
    later_tables = build_company_tables(
        p101={"title": "DIRECTOR "}, p102=hired_later | {"first_name": ""}
    )
    return tables | {
        "legacy_employee_later": [*later_tables["legacy_employee"][:-1], employee(200)],
        "questions": [(1, "Pet?"), (2, "Street?")],
        "answer_wide": [
            (1, 1, 1, 2, "a", "b"),
            (2, 1, 1, 2, "Rex", "b"),
            (3, 3, 1, 2, "rex", "c"),
        ],
        "answer_long": [
            (1, 1, 1, 1, "rex "),
            (2, 1, 2, 9, "b"),
            (3, 2, 1, 1, "REX"),
            (4, 3, 1, 1, "tom"),
            (5, 4, 3, 2, "c"),
        ],
        "contact_changes": [
            (1, timestamp_at(1), "update", 1, 1, "5125550999", 1),
            (2, timestamp_at(2), "update", 1, 1, "5125550999", 1),
            (3, timestamp_at(3), "insert", 9, 5, DESK_PHONE, 2),
            (4, timestamp_at(4), "insert", 9, 5, "5125550000", 2),
            (5, timestamp_at(2), "update", 9, 5, "5125550000", 2),
            (6, timestamp_at(1), "update", 77, 5, "5125550000", 2),
            (7, timestamp_at(1), "insert", 10, None, "5125550000", 2),
            (8, timestamp_at(1), "update", 2, 2, "51255501220", 2),
            (9, timestamp_at(1), "delete", 2, 2, None, 2),
        ],
        "lookup_requests": [
            (request_id, timestamp_at(hour), None, phone, None)
            for request_id, (hour, phone) in enumerate(
                [
                    (0, DESK_PHONE),
                    (1, DESK_PHONE),
                    (3, f"{DESK_PHONE} "),
                    (0, HELP_DESK_PHONE),
                    (0, None),
                ],
                1,
            )
        ],
    }


# Maps each query name to a SQL fragment selecting the output to check, followed by the expected rows.
EXPECTED = {
    "check_candidate_keys": (
        "* from {rows}",
        ("legacy_employee.payroll_id", None, "null", 1),
        ("legacy_department.dept_number", "100", "repeated", 2),
        ("legacy_department.dept_number", "300", "repeated", 2),
        ("directory_export.payroll_id", None, "null", 1),
        ("directory_export.payroll_id", "p107", "repeated", 2),
        ("directory_export.account_name", "user107", "repeated", 2),
        ("answer_wide.employee_id", "1", "repeated", 2),
        ("contact_changes.contact_id", "9", "repeated", 2),
    ),
    "check_required_columns": (
        "* from {rows} where not passes or null_count + blank_count > 0",
        ("legacy_location", "address2", 4, 0, 4, True),
        ("legacy_employee", "title", 10, 1, 0, False),
        ("legacy_employee", "dept_id", 10, 1, 0, False),
        ("contact_changes", "employee_id", 9, 1, 0, False),
    ),
    "check_column_widths": (
        "* from {rows} where too_wide_count > 0 or column_name in ('title', 'answer')",
        ("contact_changes", "contact", 10, 1, 11),
        ("legacy_employee", "title", 50, 0, 16),
        ("answer_changes", "answer", 1000, 0, None),
    ),
    "profile_legacy_columns": (
        "* from {rows} where column_name in ('title', 'manager_id', 'esc_alt2')",
        ("title", 10, 1, 5, 4, 5),
        ("manager_id", 10, 1, 3, 3, 7),
        ("esc_alt2", 10, 10, 0, 0, 0),
    ),
    "phone_cleaning_outcomes": (
        "* from {rows} where contact_type_id < 3",
        (101, 1, DESK_PHONE, 5125550111, "valid"),
        (101, 2, "0", 0, "zero"),
        (102, 1, "5550112", 5550112, "too_short"),
        (102, 2, "5125550122", 5125550122, "valid"),
        (103, 1, "512-555-0113", None, "malformed"),
        (104, 1, "5125550114", 5125550114, "valid"),
        (105, 1, "15125550115", 15125550115, "too_long"),
    ),
    "department_number_conflicts": (
        "* from {rows}",
        (30, "300", "Legal", 2, 1, 1),
        (31, "300", "Tax", 2, 0, 1),
    ),
    "join_hr_to_directory": (
        "old_id, username, account_matches from {rows}",
        *((id, f"user{id}", 1) for id in (101, 102, 103, 105, 106)),
        (104, None, 0),
    ),
    "directory_attribute_drift": (
        "old_id, attribute, hr_value, directory_value from {rows}",
        (102, "first_name", None, "Jo"),
        (103, "last_name", "ortiz", "Ortíz"),
        (105, "business_phone", "15125550115", None),
    ),
    "directory_unit_counts": (
        "* from {rows}",
        (f"ou=team,{STAFF_OU_DN}", 1, 1, 1, 1),
        (STAFF_OU_DN, 11, 12, 10, 11),
        ("dc=example,dc=org", 0, 12, 0, 11),
        ("dc=org", 0, 12, 0, 11),
    ),
    "stale_directory_accounts": (
        "username, hr_rows, last_old_id, reason from {rows}",
        ("user108", 1, 108, "not_active"),
        ("user111", 0, None, "unknown_payroll_id"),
        ("user112", 0, None, "no_payroll_id"),
    ),
    "orphan_reference_audit": (
        "* from {rows}",
        ("user_account.employee_id", 5, 1, 1),
        ("alias.employee_id", 2, 1, 1),
        ("entry.employee_id", 6, 2, 2),
        ("contact.employee_id", 5, 1, 1),
        ("answer_long.employee_id", 5, 1, 1),
        ("answer_wide.employee_id", 3, 0, 0),
        ("employee.manager_id", 3, 1, 1),
        ("employee.title_id", 4, 0, 0),
        ("employee.department_id", 4, 0, 0),
        ("employee.location_id", 3, 0, 0),
        ("answer_long.question_id", 5, 1, 1),
    ),
    "answer_table_disagreements": (
        "* from {rows}",
        (1, 2, "question", 2, 2),
        (2, 1, "only_long", None, 3),
        (3, 1, "answer", 3, 4),
        (3, 2, "only_wide", 3, None),
    ),
    "diff_legacy_snapshots": (
        "id, change_kind, array_join(changed_columns, ' '), cosmetic from {rows}",
        (101, "changed", "title", True),
        (102, "changed", "first_name", False),
        (110, "removed", "", False),
        (200, "added", "", False),
    ),
    "headcount_rollup": (
        "* from {rows} where loc_id is null or loc_id in (1, 9)",
        ("total", None, None, None, 9, 1, 6, 4, 3),
        ("state", "TX", None, None, 8, 1, 5, 4, 2),
        ("state", None, None, None, 1, 0, 1, 1, 1),
        ("site", "TX", 1, None, 5, 0, 3, 2, 1),
        ("site", None, 9, None, 1, 0, 1, 1, 1),
        ("department", "TX", 1, 10, 4, 0, 2, 2, 1),
        ("department", "TX", 1, None, 1, 0, 1, 1, 1),
        ("department", None, 9, 20, 1, 0, 1, 1, 1),
    ),
    "hires_by_year": (
        "* from {rows}",
        (10, 2020, 1, 1, 1, 0.5),
        (10, 2021, 1, 2, 0, 1.0),
        *((department, 2020, 1, 1, 1, 1.0) for department in (20, 30, None)),
    ),
    "shared_phone_numbers": ("* from {rows}", (HELP_DESK_PHONE, 2, 2, 2, 2, 102)),
    "escalation_coverage": (
        "* from {rows}",
        (101, "self", 101, DESK_PHONE, 1),
        (102, "self", 102, HELP_DESK_PHONE, 3),
        (103, "self", 103, HELP_DESK_PHONE, 4),
        (104, "self", 104, "5125550114", 1),
        (105, "manager", 104, "5125550114", 1),
        (106, "manager", 101, DESK_PHONE, 1),
    ),
    "question_enrolment": (
        "* from {rows}",
        (10, 2, 1, 2, 1, 0, 1.0),
        (20, 2, 1, 1, 0, 1, 0.5),
        (30, 1, 0, 1, 1, 0, 1.0),
        (None, 1, 0, 0, 0, 1, 0.0),
    ),
    "most_common_answers": (
        "* from {rows}",
        (1, "Pet?", 1, "rex", 3, 1.0),
        (1, "Pet?", 2, "a", 1, 1 / 3),
        (1, "Pet?", 3, "tom", 1, 1 / 3),
        (2, "Street?", 1, "c", 2, 2 / 3),
        (2, "Street?", 2, "b", 1, 1 / 3),
        (9, None, 1, "b", 1, 1.0),
    ),
    "direct_report_counts": (
        "* from {rows} where id < 104",
        (101, None, None, 7, 6),
        (102, 101, "McLEOD, MARY ANN", 1, 1),
        (103, 102, "lee, ", 0, 0),
    ),
    "lookup_catalog": (
        "* from {rows} where meta_id > 4",
        (5, 5, "Escalation 3", 1),
        (6, 1, "Head Office", 2),
        (7, 1, "Pet?", 3),
        (8, 2, "Street?", 3),
    ),
    "employee_answers": (
        "* from {rows}",
        (1, 1, "Pet?", 1, "rex "),
        (2, 2, None, None, "b"),
        (3, 1, "Pet?", 1, "REX"),
        (4, 1, "Pet?", 1, "tom"),
    ),
    "stage_managers": ("* from {rows}", (1, 101), (2, 102), (4, 104)),
    "preview_staged_employees": (
        "employee_id, title, primary_phone, escalation2, manager_name from {rows}",
        (1, "Director", 5125550111, None, None),
        (2, "Engineer", None, None, "Mcleod, Mary ann"),
        (3, "Engineer", None, 8005550100, "Lee, "),
        (5, "Engineer", None, None, "Park, Kim"),
    ),
    "preview_employee_rows": (
        "* from {rows}",
        (1, "Mary ann", "Mcleod", None, 1, 2, 2, None),
        (2, None, "Lee", None, 1, 3, 2, 1),
        (3, "X", "Ortiz", None, 1, 3, 3, 2),
        (5, "Sam", "Roy", None, 1, 3, 3, 4),
    ),
    "employee_location_map": (
        "* from {rows} where old_id > 102",
        (103, 3, 2, 2),
        (104, None, 2, 2),
        (105, 5, None, None),
        (106, 6, 1, 1),
    ),
    "contact_history": (
        "* from {rows} where contact_id not in (3, 4, 5)",
        (1, 1, 1, DESK_PHONE, 1, None, timestamp_at(1)),
        (1, 2, 1, "5125550999", 1, timestamp_at(1), None),
        (2, 1, 2, "5125550122", 2, None, None),
        (9, 1, 5, DESK_PHONE, 2, timestamp_at(3), None),
    ),
    "phone_owners_at_request_time": (
        "request_id, matching_contacts, contact_id, employee_id from {rows}",
        (1, 1, 1, 1),
        (2, 0, None, None),
        (3, 1, 9, 5),
        (4, 2, None, None),
    ),
    "contact_change_outcomes": (
        "change_id, outcome from {rows}",
        *((change_id, "applied") for change_id in (1, 2, 3)),
        (4, "repeated_key"),
        (5, "older_than_row"),
        (6, "unknown_key"),
        (7, "null_value"),
        (8, "too_wide"),
        (9, "unknown_kind"),
    ),
}


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    extracts_dir = write_extracts(
        tmp_path_factory.mktemp("worked"), build_example_tables()
    )

    def check_query(name):
        sql_fragment, *expected = EXPECTED[name]
        actual_df = spark.sql(
            f"select {sql_fragment}", rows=get_all_queries()[name](spark, extracts_dir)
        )
        assert to_multiset(actual_df) == to_multiset(expected)

    with started_ahead(request, check_query) as futures:
        yield futures


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(request, checks, name):
    checks[request.node.nodeid].result()
