"""Runs after the initial migration: new-hire loads, snapshot syncs, and rekeying after a reload."""

import pytest

from staffloom.parallel import run_concurrently
from staffloom.plans.audits.integrity import migration_exclusions
from staffloom.plans.audits.reconciliation import reconcile_migration
from staffloom.plans.directory.profiles import employee_directory
from staffloom.plans.edits.later_phones import PHONE_CONFLICTS, merge_later_phones
from staffloom.plans.edits.statements import update_by_key
from staffloom.plans.migration.new_hires import NewHireLoader
from staffloom.plans.migration.rekeying import PREVIOUS_KEYS, rekey_answers, unowned
from staffloom.plans.migration.runner import Migration
from staffloom.plans.migration.selection import MigrationRules
from staffloom.plans.migration.sync import SnapshotSync, get_later_sources
from staffloom.schemas import staff
from staffloom.schemas.legacy import LEGACY_EMPLOYEE
from staffloom.schemas.staging import STAGED_EMPLOYEE, STAGED_LOCATION
from staffloom.sources.database import Database, TableNotFoundError
from staffloom.sources.extracts import ExtractStore
from tests.builders import (
    account,
    to_multiset,
    employee,
    get_file_mtimes,
    create_df,
    write_extracts,
)
from tests.company import HELP_DESK_PHONE, build_company_tables
from tests.crashes import CrashingDatabase


def folded(value):
    return value.lower().rstrip(" ") if isinstance(value, str) else value


def build_key_lookups(database):
    """Return a mapping from surrogate key to natural key for each key column."""
    tables = (
        (database.read(STAGED_EMPLOYEE), "old_id"),
        (database.read(STAGED_LOCATION), "old_location_id"),
        (database.read_offered(staff.TITLE), "title"),
        (database.read(staff.DEPARTMENT), "department_number", "department_name"),
        (database.read(staff.CONTACT), "employee_id", "contact_type_id"),
        *(
            (database.read_offered(t), "employee_id")
            for t in (staff.USER_ACCOUNT, staff.ALIAS)
        ),
        (database.read(staff.ENTRY), "employee_id"),
    )
    lookups = {}
    for df, *columns in tables:
        lookups[df.columns[0]] = {
            row[0]: resolve_row_keys(row, columns, lookups) for row in df.collect()
        }
    return lookups | {"manager_id": lookups["employee_id"]}


def resolve_row_keys(row, columns, lookups):
    return tuple(
        (lookups[name].get if name in lookups else folded)(row[name])
        for name in columns
    )


def snapshot_with_resolved_keys(database):
    """Return each table's stored and quarantined rows, with surrogate keys resolved to natural keys."""
    lookups = build_key_lookups(database)
    offered_dfs = map(database.read_offered, staff.MIGRATED_TABLES)
    return [
        to_multiset(
            [resolve_row_keys(row, df.columns, lookups) for row in df.collect()]
        )
        for df in offered_dfs
    ]


@pytest.fixture
def grown(spark, tmp_path):
    """Company extracts with three new hires; the legacy data already lists the first as a manager."""
    tables = build_company_tables(p101={"manager_id": 7})
    tables["legacy_employee"] += [
        employee(
            7, title="Chair", dept_id=30, loc_id=4, alias="BO", mobile="5125550107"
        ),
        employee(200, title="DIRECTOR ", dept_id=10, loc_id=1, manager_id=101),
        employee(201, dept_id=10, last_name="W" * 22),
    ]
    tables["directory_export"] += map(account, (7, 200, 201))
    return ExtractStore(spark, write_extracts(tmp_path / "grown", tables))


def test_new_hires_are_loaded_once_despite_a_crash(spark, grown, database):
    initial_df = grown.read(LEGACY_EMPLOYEE).filter("id between 101 and 110")
    Migration(grown.substituting(LEGACY_EMPLOYEE, initial_df), database).run()
    database.append(
        staff.CONTACT, create_df(spark, staff.CONTACT, [(50, 1, "5125550150", 3)])
    )

    for table in (staff.CONTACT, staff.EMPLOYEE):
        with pytest.raises(OSError, match="crashed"):
            NewHireLoader(grown, CrashingDatabase(database, table)).run()
    NewHireLoader(grown, database).run()

    manual_dfs = map(grown.read, (staff.ORGANIZATIONS, staff.ANSWER_WIDE))
    profiles_df = employee_directory(database, *manual_dfs).filter(
        "employee_id not in (2, 3, 5)"
    )
    columns = (
        "employee_id",
        "manager_id",
        "title",
        "department_name",
        "location_name",
        "alias",
    )
    assert to_multiset(
        profiles_df, *columns, "username", "cellphone", "escalation1"
    ) == to_multiset(
        [
            (1, 7, "Director", "Ops", "HQ", "Mae", "user101", None, "5125550150"),
            (7, None, "Chair", "Legal", "Closed", "Bo", "user7", "5125550107", None),
            (8, 1, "Director", "Ops", "HQ", None, "user200", None, None),
        ]
    )
    assert to_multiset(
        database.read(staff.CONTACT).filter("employee_id = 7"), "contact_id"
    ) == {(51,): 1}
    exclusions_df = migration_exclusions(grown.read(LEGACY_EMPLOYEE), database)
    assert to_multiset(exclusions_df.filter("id >= 200")) == to_multiset(
        [(200, 8, "listed"), (201, 9, "too_wide")]
    )

    mtimes = get_file_mtimes(database.root)
    NewHireLoader(grown, database).run()
    Migration(grown, database).run(resume=True)
    assert get_file_mtimes(database.root) == mtimes


def test_incremental_load_matches_full_load(spark, folders, database, small_ranges):
    sources = ExtractStore(spark, folders["awkward"])
    employees_df = sources.read(LEGACY_EMPLOYEE)
    Migration(
        sources.substituting(LEGACY_EMPLOYEE, employees_df.filter("id % 3 = 0")),
        database,
    ).run()
    for batch_df in (employees_df.filter("id % 3 <> 1"), employees_df):
        NewHireLoader(sources.substituting(LEGACY_EMPLOYEE, batch_df), database).run()
    full_db = Database(spark, f"{database.root}-at-once")
    Migration(sources, full_db).run()

    assert (
        reconcile_migration(employees_df, database)
        .filter("outcome = 'changed'")
        .isEmpty()
    )
    (employees, *other_tables), (full_employees, *full_other_tables) = (
        snapshot_with_resolved_keys(database),
        snapshot_with_resolved_keys(full_db),
    )
    assert other_tables == full_other_tables
    # Incremental loads keep a stored employee's department or location even if a later hire makes
    # it ambiguous, and don't backfill a quarantined employee's manager who is hired later.
    assert {row[:6] for row in employees} == {row[:6] for row in full_employees}
    managers = {row[0]: row[7] for row in employees}
    assert all(managers[row[0]] == row[7] for row in full_employees if row[-1] is None)
    for table in staff.MIGRATED_TABLES[1:]:
        keys, expected = (
            to_multiset(db.read_offered(table), *table.key)
            for db in (database, full_db)
        )
        assert keys == expected


def test_new_hire_load_uses_stored_rules_and_preserves_manual_manager_edit(
    spark, grown, database
):
    initial_df = grown.read(LEGACY_EMPLOYEE).filter("id between 101 and 110")
    Migration(
        grown.substituting(LEGACY_EMPLOYEE, initial_df),
        database,
        MigrationRules(organization_id=5),
    ).run()
    update_by_key(
        database, staff.EMPLOYEE, spark.sql("select 1 as employee_id, 3 as manager_id")
    )
    NewHireLoader(grown, database).run()
    stored_df = database.read(staff.EMPLOYEE).filter("employee_id in (1, 7)")
    assert to_multiset(stored_df, "manager_id", "organization_id") == to_multiset(
        [(3, 5), (None, 5)]
    )


def test_sync_matches_fresh_migration_and_preserves_keys(
    spark, folders, database, monkeypatch
):
    sources = ExtractStore(spark, folders["awkward"])
    later_sources = get_later_sources(sources)
    fresh_db = Database(spark, f"{database.root}-fresh")
    run_concurrently(
        spark,
        [Migration(sources, database).run, Migration(later_sources, fresh_db).run],
    )
    old_lookups = build_key_lookups(database)

    def crash_on_contacts(self, table, checked):
        if table == staff.CONTACT:
            raise OSError("lost the cluster")
        original_load(self, table, checked)

    original_load = Database.load
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Database, "load", crash_on_contacts)
        SnapshotSync(later_sources, database).run()
    SnapshotSync(later_sources, database).run()

    assert snapshot_with_resolved_keys(database) == snapshot_with_resolved_keys(
        fresh_db
    )
    for key_column, new_lookup in build_key_lookups(database).items():
        key_pairs = {*old_lookups[key_column].items(), *new_lookup.items()}
        assert (
            len(key_pairs)
            == len(dict(key_pairs))
            == len({natural_key for _, natural_key in key_pairs})
        )
    mtimes = get_file_mtimes(database.root)
    assert (
        SnapshotSync(later_sources, database)
        .run()
        .filter("action <> 'unchanged'")
        .isEmpty()
    )
    assert get_file_mtimes(database.root) == mtimes


def test_deleted_keys_are_never_reused(spark, company, grown, editable):
    reduced_sources = company.substituting(
        LEGACY_EMPLOYEE, company.read(LEGACY_EMPLOYEE).filter("id < 104")
    )
    assert to_multiset(
        SnapshotSync(reduced_sources, editable).run(), "old_id", "action"
    ) == to_multiset(
        [(101, "unchanged"), (102, "unchanged"), (103, "unchanged"), (105, "deleted")]
    )
    new_hire_sources = grown.substituting(
        LEGACY_EMPLOYEE, grown.read(LEGACY_EMPLOYEE).filter("id < 104")
    )
    NewHireLoader(new_hire_sources, editable).run()
    assert to_multiset(editable.read(staff.CONTACT).filter("contact_id > 4")) == {
        (6, 7, "5125550107", 2): 1
    }
    assert to_multiset(editable.read(staff.TITLE)) == to_multiset(
        [(2, "Director"), (3, "Engineer"), (4, "Chair")]
    )


def test_phone_merge_applies_only_to_unedited_contacts(spark, editable):
    edits = [(2, 2, "5125550777", 2), (20, 3, "5125550133 ", 2), (21, 3, None, 2)]
    editable.upsert(staff.CONTACT, create_df(spark, staff.CONTACT, edits))
    updated_tables = build_company_tables(
        p101={"business_phone": "5125550100", "esc_alt2": " 5125550115", "status": "T"},
        p102={"mobile": "5125550888", "esc_primary": "0"},
        p103={"mobile": "5125550133"},
    )
    later_df = create_df(
        spark, LEGACY_EMPLOYEE, updated_tables["legacy_employee"]
    ).filter("id <> 104")
    merged_df = merge_later_phones(editable, editable.read(STAGED_EMPLOYEE), later_df)
    assert to_multiset(
        merged_df, "employee_id", "contact_type_id", "outcome"
    ) == to_multiset(
        [
            (1, 1, "updated"),
            (1, 5, "inserted"),
            (2, 2, "conflict"),
            (2, 3, "deleted"),
            (3, 2, "agreed"),
        ]
    )

    merge_later_phones(editable, editable.read(STAGED_EMPLOYEE), later_df)
    unchanged_rows = [(4, 3, HELP_DESK_PHONE, 4), (5, 4, "5125550114", 1), *edits]
    assert to_multiset(editable.read(staff.CONTACT)) == to_multiset(
        [(1, 1, "5125550100", 1), (22, 1, "5125550115", 5), *unchanged_rows]
    )
    assert to_multiset(editable.read(PHONE_CONFLICTS)) == {
        (2, 2, "5125550122", "5125550888"): 1
    }


def test_new_hire_load_requires_completed_migration(company, database):
    with pytest.raises(TableNotFoundError):
        NewHireLoader(company, database).run()


def test_rekeying_remaps_answers_after_multiple_reloads(
    spark, company, editable, caplog
):
    # Synthetic answers for legacy employees 101 and 102, and for a key that is not yet assigned.
    answers = [(1, 1, 1, 1, "a"), (2, 2, 1, 1, "b"), (3, 7, 1, 1, "c")]
    editable.replace(staff.ANSWER_LONG, create_df(spark, staff.ANSWER_LONG, answers))
    employees_df = company.read(LEGACY_EMPLOYEE).filter("id <> 102")
    for hire_id in (7, 8):
        employees_df = employees_df.union(
            create_df(spark, LEGACY_EMPLOYEE, [employee(hire_id)])
        )
        Migration(company.substituting(LEGACY_EMPLOYEE, employees_df), editable).run()
    assert "need rekeying" in caplog.text

    with pytest.raises(OSError, match="crashed"):
        rekey_answers(CrashingDatabase(editable, unowned(staff.ANSWER_LONG)))
    for _ in range(2):
        rekey_answers(editable)

    assert to_multiset(editable.read(staff.ANSWER_LONG)) == to_multiset(
        [(1, 3, 1, 1, "a")]
    )
    assert to_multiset(editable.read(staff.ANSWER_WIDE), "employee_id") == {(3,): 1}
    orphaned_df = editable.read(unowned(staff.ANSWER_LONG))
    assert to_multiset(orphaned_df, "answer", "old_id") == to_multiset(
        [("b", 102), ("c", None)]
    )
    assert not editable.exists(PREVIOUS_KEYS)
