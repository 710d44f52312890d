from pathlib import Path

import pytest

from staffloom.plans.directory.contacts import (
    get_contact_lists,
    full_join_contacts,
    get_typed_contacts,
)
from staffloom.plans.directory.export import (
    export_profiles,
    build_profile_documents,
    read_profiles,
)
from staffloom.plans.directory.profiles import employee_directory, find_by_phone
from staffloom.schemas.feeds import LOOKUP_REQUESTS
from staffloom.schemas.staff import ANSWER_LONG, ANSWER_WIDE, CONTACT, ORGANIZATIONS
from staffloom.sources.extracts import ExtractStore
from tests.builders import to_multiset, create_df, write_extracts
from tests.company import HELP_DESK_PHONE
from tests.comparison import get_physical_plan


def tables(database):
    return database, database.read(ORGANIZATIONS), database.read(ANSWER_WIDE)


def test_profile_includes_manager_only_if_loaded(migrated):
    columns = (
        "employee_id",
        "direct_report_count",
        "manager_id",
        "manager_name",
        "has_qa",
    )
    assert to_multiset(employee_directory(*tables(migrated)), *columns) == to_multiset(
        [
            (1, 1, None, None, 1),
            (2, 1, 1, "Mcleod, Mary ann", 0),
            (3, 0, 2, "Lee, ", 0),
            (5, 0, None, None, 0),
        ]
    )


@pytest.mark.parametrize(
    ("phone", "found"),
    [
        (HELP_DESK_PHONE + " ", [(2, 1, "Mcleod, Mary ann"), (3, 0, "Lee, ")]),
        ("5125550114", []),
        ("", []),
    ],
)
def test_find_by_phone_returns_complete_matching_profiles(migrated, phone, found):
    profiles_df = find_by_phone(*tables(migrated), phone)
    assert to_multiset(
        profiles_df, "employee_id", "direct_report_count", "manager_name"
    ) == to_multiset(found)


def test_multiple_child_rows_fan_out_profile(spark, editable):
    editable.append(CONTACT, create_df(spark, CONTACT, [(9, 1, "5125550999 ", 1)]))
    editable.append(
        ANSWER_WIDE, create_df(spark, ANSWER_WIDE, [(2, 1, 1, 2, "c", "d")])
    )
    directory_df = employee_directory(*tables(editable)).filter("employee_id = 1")
    assert to_multiset(directory_df, "primary_phone") == {
        ("5125550111",): 2,
        ("5125550999 ",): 2,
    }
    matches_df = find_by_phone(*tables(editable), "5125550999")
    assert to_multiset(matches_df, "primary_phone") == {("5125550999 ",): 2}


def test_contact_views_handle_unknown_types_differently(spark, editable):
    editable.append(CONTACT, create_df(spark, CONTACT, [(9, 5, "5125550999", 9)]))
    assert to_multiset(get_contact_lists(editable, 5)) == to_multiset(
        [(9, 5, 9, None, "5125550999")]
    )
    columns = ("emp_employee_id", "cnt_contact_id", "ctp_contact_type")
    assert to_multiset(full_join_contacts(editable, 5), *columns) == to_multiset(
        [(5, 9, None)]
    )
    assert to_multiset(get_typed_contacts(editable, 5), *columns) == to_multiset(
        [(5, None, None)]
    )


def test_orphan_contact_appears_only_in_unfiltered_view(migrated):
    assert (
        get_contact_lists(migrated, 4).isEmpty()
        and full_join_contacts(migrated, 4).isEmpty()
    )
    orphans_df = full_join_contacts(migrated).filter("emp_employee_id is null")
    assert to_multiset(orphans_df, "cnt_employee_id") == to_multiset([(4,)])


def test_employee_id_filter_is_pushed_down_to_both_scans(migrated):
    scans = get_physical_plan(get_contact_lists(migrated, 2)).splitlines()
    scans = [line for line in scans if "FileScan" in line and "employee_id" in line]
    assert scans and all("EqualTo(employee_id,2)" in line for line in scans)


def find_column_scans(df, column):
    lines = get_physical_plan(df).splitlines()
    return [line for line in lines if "FileScan" in line and f"{column}#" in line]


def test_contacts_are_scanned_once(migrated, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        len(find_column_scans(employee_directory(*tables(migrated)), "contact_type_id"))
        == 1
    )
    matches_df = find_by_phone(*tables(migrated), HELP_DESK_PHONE)
    assert len(
        find_column_scans(matches_df, "contact_type_id")
    ) == 1 and "LeftSemi" not in get_physical_plan(matches_df)


def test_requests_with_null_duplicate_and_unmatched_phones_are_read_once(
    spark, migrated, tmp_path
):
    numbers = (
        HELP_DESK_PHONE,
        HELP_DESK_PHONE,
        HELP_DESK_PHONE + " ",
        " 5125550122",
        "5125550114",
        "",
        None,
    )
    requests = [{"request_id": 1, "phone": number} for number in numbers]
    extracts = ExtractStore(
        spark, write_extracts(tmp_path, {LOOKUP_REQUESTS.name: requests})
    )
    matches_df = find_by_phone(*tables(migrated), extracts.read(LOOKUP_REQUESTS))
    assert to_multiset(matches_df, "searched_phone", "employee_id") == to_multiset(
        [(HELP_DESK_PHONE, 2), (HELP_DESK_PHONE, 3)]
    )
    assert not [
        path for path in matches_df.inputFiles() if LOOKUP_REQUESTS.name in path
    ]


def test_department_and_phone_filters_are_pushed_down(migrated, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    department_df = employee_directory(*tables(migrated)).filter("department_id = 2")
    scans = find_column_scans(department_df, "department_id")
    assert len(scans) == 2 and all("EqualTo(department_id,2)" in line for line in scans)
    (username_scan,) = find_column_scans(
        find_by_phone(*tables(migrated), HELP_DESK_PHONE), "username"
    )
    assert "LessThanOrEqual(employee_id,3)" in username_scan


def test_export_overwrites_previous_output_and_omits_answers(spark, migrated, tmp_path):
    # The recovery answer is synthetic test data.
    answers_df = create_df(
        spark, ANSWER_LONG, [(1, 1, 1, 8, "goldfish"), (2, 1, 2, 3, "goldfish")]
    )
    documents_df = build_profile_documents(migrated, answers_df)
    export_profiles(documents_df, str(tmp_path))
    export_profiles(documents_df.filter("department_id = 2"), str(tmp_path))

    exported_df = read_profiles(spark, str(tmp_path))
    assert {row.employee_id: row.question_ids for row in exported_df.collect()} == {
        1: [3, 8],
        2: [],
    }
    assert {Path(file).parent.name for file in exported_df.inputFiles()} == {
        "department_id=2"
    }
    assert not any("goldfish" in file.read_text() for file in tmp_path.rglob("*.json"))
