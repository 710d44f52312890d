import pyarrow.parquet as pq
import pytest

from staffloom import commands
from staffloom.plans.audits.reconciliation import reconcile_migration
from staffloom.plans.edits.statements import update_by_key
from staffloom.plans.migration import runner
from staffloom.plans.migration.incremental import (
    register_new_hires,
    read_registered_keys,
)
from staffloom.plans.migration.locations import LOCATION_EXCEPTIONS
from staffloom.plans.migration.runner import LOAD_VIOLATIONS, Migration, migrate
from staffloom.plans.migration.selection import MigrationRules, select_staff_accounts
from staffloom.plans.migration.settings import SettingsMismatchError
from staffloom.plans.migration.staging import stage_employees, stage_titles
from staffloom.schemas import staff
from staffloom.schemas.legacy import (
    DIRECTORY_EXPORT,
    LEGACY_DEPARTMENT,
    LEGACY_EMPLOYEE,
    MIGRATION_SOURCES,
)
from staffloom.schemas.table import SchemaMismatchError
from staffloom.sources.database import Database
from staffloom.sources.extracts import ExtractStore
from tests.builders import (
    account,
    to_multiset,
    employee,
    get_file_mtimes,
    create_df,
    write_extracts,
)
from tests.company import HELP_DESK_PHONE, HIRE_DATE, build_company_tables


def snapshot_migrated_tables(database):
    return {
        table.name: (
            to_multiset(database.read(table)),
            to_multiset(database.read_quarantine(table)),
        )
        for table in staff.MIGRATED_TABLES
    }


def test_dimensions_contain_values_referenced_by_source_rows(migrated):
    assert to_multiset(migrated.read(staff.TITLE)) == to_multiset(
        [(1, "Counsel"), (2, "Director"), (3, "Engineer")]
    )
    assert to_multiset(migrated.read(staff.DEPARTMENT)) == to_multiset(
        [(1, None, None), (2, "100", "Ops"), (3, "200", "Sales")]
    )
    assert to_multiset(
        migrated.read(staff.LOCATION), "location_name", "postal_code"
    ) == to_multiset([("HQ", "78701"), ("Depot", "787"), ("Yard", "78703")])


def test_employees_reference_new_surrogate_keys(migrated):
    assert to_multiset(migrated.read(staff.EMPLOYEE)) == to_multiset(
        [
            (1, "Mary ann", "Mcleod", None, 1, 2, 2, None, 1),
            (2, None, "Lee", None, 1, 3, 2, 1, 1),
            (3, "X", "Ortiz", None, 1, 3, 3, 2, 2),
            (5, "Sam", "Roy", None, 1, 3, 3, 4, None),
        ]
    )


def test_child_rows_of_unloaded_employees_are_retained(migrated):
    assert to_multiset(migrated.read(staff.CONTACT)) == to_multiset(
        [
            (1, 1, "5125550111", 1),
            (2, 2, "5125550122", 2),
            (3, 2, HELP_DESK_PHONE, 3),
            (4, 3, HELP_DESK_PHONE, 4),
            (5, 4, "5125550114", 1),
        ]
    )
    assert to_multiset(migrated.read(staff.ALIAS)) == to_multiset(
        [(1, 1, "Mae"), (2, 4, "Kp")]
    )
    assert to_multiset(
        migrated.read(staff.USER_ACCOUNT), "user_id", "employee_id"
    ) == to_multiset([(1, 1), (2, 2), (3, 3), (4, 5), (5, 6)])
    assert to_multiset(migrated.read(staff.ENTRY), "entry_date") == {
        (HIRE_DATE,): 5,
        (None,): 1,
    }


def test_keys_are_independent_of_row_order_and_partitioning(
    spark, folders, tmp_path, request
):
    sources = ExtractStore(spark, folders["awkward"])
    baseline_db, shuffled_db = (
        Database(spark, str(tmp_path / name)) for name in ("plain", "shuffled")
    )
    Migration(sources, baseline_db).run()

    request.getfixturevalue("small_ranges")
    for table in MIGRATION_SOURCES:
        sources = sources.substituting(table, sources.read(table).repartition(3))
    Migration(sources, shuffled_db).run()
    assert snapshot_migrated_tables(shuffled_db) == snapshot_migrated_tables(
        baseline_db
    )


def test_single_employee_write_matches_load_then_merge(spark, folders, tmp_path):
    sources = ExtractStore(spark, folders["awkward"])
    single_write_db, stepwise_db = (
        Database(spark, str(tmp_path / name)) for name in ("at_once", "in_steps")
    )
    Migration(sources, single_write_db).run()
    migration = Migration(sources, stepwise_db)
    migration.start()
    migration.load(staff.EMPLOYEE, staff.USER_ACCOUNT)
    migration.merge_locations()

    assert to_multiset(single_write_db.read_offered(staff.EMPLOYEE)) == to_multiset(
        stepwise_db.read_offered(staff.EMPLOYEE)
    )
    assert to_multiset(single_write_db.read(LOCATION_EXCEPTIONS)) == to_multiset(
        stepwise_db.read(LOCATION_EXCEPTIONS)
    )
    assert (
        single_write_db.revision(staff.EMPLOYEE)
        == stepwise_db.revision(staff.EMPLOYEE) - 1
    )


def test_crashed_migration_resumes_from_storage(
    spark, company, migrated, database, monkeypatch
):
    def crash_on_contacts(database, table, *args):
        if table == staff.CONTACT:
            raise OSError("lost the cluster")
        original_load_table(database, table, *args)

    original_load_table = runner.load_table
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(runner, "load_table", crash_on_contacts)
        Migration(company, database).run()
    assert database.read(staff.CONTACT).isEmpty()
    title_mtimes = get_file_mtimes(f"{database.root}/title")

    missing_sources = ExtractStore(spark, f"{database.root}/nowhere")
    Migration(missing_sources, database).run(resume=True)
    assert snapshot_migrated_tables(database) == snapshot_migrated_tables(migrated)
    assert get_file_mtimes(f"{database.root}/title") == title_mtimes

    all_mtimes = get_file_mtimes(database.root)
    Migration(missing_sources, database).run(resume=True)
    assert get_file_mtimes(database.root) == all_mtimes


def test_reload_overwrites_only_migrated_tables(spark, company, migrated, editable):
    earlier_df = create_df(
        spark, LEGACY_EMPLOYEE, [employee(105, dept_id=30, title="T" * 51)]
    )
    Migration(company.substituting(LEGACY_EMPLOYEE, earlier_df), editable).run()
    assert editable.read_quarantine(staff.TITLE).count() == 1
    answer_mtimes = get_file_mtimes(f"{editable.root}/answer_wide")

    Migration(company, editable).run()
    assert snapshot_migrated_tables(editable) == snapshot_migrated_tables(migrated)
    assert get_file_mtimes(f"{editable.root}/answer_wide") == answer_mtimes


def test_all_or_nothing_fails_whole_statements(spark, tmp_path, database):
    tables = build_company_tables(
        p101={"alias": "n" * 1001}, p103={"payroll_id": "P102"}
    )
    sources = write_extracts(tmp_path / "sources", tables)
    summary_df = migrate(spark, sources, database.root, all_or_nothing=True)

    assert to_multiset(summary_df.filter("not committed")) == to_multiset(
        [("alias", 2, 1, False, 0)]
    )
    assert to_multiset(database.read(LOAD_VIOLATIONS)) == to_multiset(
        [("alias", 1, "too_wide")]
    )
    assert not database.exists(LOCATION_EXCEPTIONS)
    exceptions_df = commands.merge_locations(spark, database.root)
    assert to_multiset(exceptions_df) == to_multiset([(2, "conflict"), (3, "conflict")])
    assert to_multiset(database.read(staff.EMPLOYEE), "location_id") == {(None,): 4}


def test_failed_user_account_load_does_not_affect_other_tables(
    spark, company, tmp_path
):
    overlong_df = company.read(DIRECTORY_EXPORT).replace("User101", "u" * 1001)
    baseline_db, failed_db = (
        Database(spark, str(tmp_path / name)) for name in ("sound", "failed")
    )
    Migration(company, baseline_db, all_or_nothing=True).run()
    Migration(
        company.substituting(DIRECTORY_EXPORT, overlong_df),
        failed_db,
        all_or_nothing=True,
    ).run()
    expected = snapshot_migrated_tables(baseline_db)
    actual = snapshot_migrated_tables(failed_db)
    assert [name for name in actual if actual[name] != expected[name]] == [
        "user_account"
    ]


def test_resumed_migration_keeps_original_settings(company, database):
    Migration(company, database, MigrationRules(organization_id=5)).start()
    for conflicting_settings in ({"rules": MigrationRules()}, {"all_or_nothing": True}):
        with pytest.raises(SettingsMismatchError):
            Migration(company, database, **conflicting_settings).run(resume=True)
    Migration(company, database).run(resume=True)
    assert to_multiset(database.read(staff.EMPLOYEE), "organization_id") == {(5,): 4}


def test_missing_source_column_fails_before_dropping_tables(spark, tmp_path, editable):
    sources = ExtractStore(
        spark, write_extracts(tmp_path / "sources", build_company_tables())
    )
    path = sources.path(LEGACY_EMPLOYEE)
    pq.write_table(pq.read_table(path).drop_columns("status"), path)
    mtimes = get_file_mtimes(editable.root)
    with pytest.raises(SchemaMismatchError, match="status"):
        Migration(sources, editable).run()
    assert get_file_mtimes(editable.root) == mtimes


def test_exact_text_compares_byte_for_byte(spark, company):
    employees = [
        employee(101, title="clerk"),
        employee(102, payroll_id="p102"),
        employee(103, title="CONTRACTOR"),
        employee(105, status="a"),
    ]
    rules = MigrationRules(exact_text=True)
    lookup_dfs = map(company.read, (LEGACY_DEPARTMENT, DIRECTORY_EXPORT))
    staged_df = stage_employees(
        create_df(spark, LEGACY_EMPLOYEE, employees), *lookup_dfs, rules
    )
    assert to_multiset(staged_df, "old_id", "account_matches") == to_multiset(
        [(101, 1), (102, 0), (103, 1)]
    )
    assert stage_titles(staged_df, rules).count() == 3


def test_search_base_is_configurable(spark):
    export_df = create_df(
        spark, DIRECTORY_EXPORT, [account(1), account(2, dn=r"CN=b,OU=R\,D (Süd)")]
    )
    assert to_multiset(
        select_staff_accounts(export_df, r"ou=r\,d (SÜD)"), "username"
    ) == to_multiset([("user2",)])


def test_registering_new_hires_preserves_existing_keys(spark, company, editable):
    hires = [employee(7, title="Analyst"), employee(200, title="DIRECTOR ")]
    employees_df = company.read(LEGACY_EMPLOYEE).union(
        create_df(spark, LEGACY_EMPLOYEE, hires)
    )
    register_new_hires(editable, employees_df)
    keys_df = read_registered_keys(editable)
    assert to_multiset(keys_df.filter("employee_run = 2")) == to_multiset(
        [(7, 7, 2, 4, 2), (200, 8, 2, 2, 1)]
    )
    assert to_multiset(
        keys_df.filter("employee_run = 1"), "old_id", "employee_id"
    ) == to_multiset([(100 + key, key) for key in range(1, 7)])

    mtimes = get_file_mtimes(editable.root)
    register_new_hires(editable, employees_df)
    assert get_file_mtimes(editable.root) == mtimes


def test_reconciliation_detects_changed_value(spark, company, editable):
    update_by_key(
        editable, staff.EMPLOYEE, spark.sql("select 3 as employee_id, 1 as manager_id")
    )
    report_df = reconcile_migration(company.read(LEGACY_EMPLOYEE), editable)
    assert to_multiset(
        report_df.filter("outcome in ('changed', 'lost')")
    ) == to_multiset(
        [
            ("manager_id", "changed", 1, 103),
            ("manager_id", "lost", 1, 105),
            ("loc_id", "lost", 1, 105),
            ("business_phone", "lost", 3, 102),
        ]
    )
