"""Tests for the shuffle and storage costs of staging. The overlong aliases are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from staffloom.operators.reshape import tabulate_counts
from staffloom.plans.migration.runner import Migration
from staffloom.plans.migration.staging import (
    CHILD_TABLES,
    select_child_keys,
    stage_employees,
)
from staffloom.schemas.legacy import (
    DIRECTORY_EXPORT,
    LEGACY_DEPARTMENT,
    LEGACY_EMPLOYEE,
)
from staffloom.schemas.staff import ALIAS, CONTACT, DEPARTMENT, EMPLOYEE, TITLE
from staffloom.schemas.staging import STAGED_EMPLOYEE_WITH_COUNTS
from staffloom.sources.database import Database
from staffloom.sources.extracts import ExtractStore
from tests.builders import (
    account,
    to_multiset,
    employee,
    create_df,
    generate_employee_extracts,
    write_extracts,
)
from tests.costs import measured


def staged(spark, employees, accounts):
    tables = (
        (LEGACY_EMPLOYEE, employees),
        (LEGACY_DEPARTMENT, []),
        (DIRECTORY_EXPORT, accounts),
    )
    return stage_employees(*(create_df(spark, *table) for table in tables))


def test_account_join_and_key_assignment_shuffle_full_rows_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(3)
    employees = [employee(id, alias=rng.randbytes(2_000).hex()) for id in range(200)]
    with measured(spark) as metrics:
        rows = staged(spark, employees, [account(id) for id in range(200)]).collect()
    usernames = {row.employee_id: row.username for row in rows}
    assert usernames == {id + 1: f"user{id}" for id in range(200)}
    assert metrics.shuffled_bytes < 1.5 * 4_000 * len(employees)


def test_rows_with_duplicate_or_null_ids_join_to_correct_accounts(spark, small_ranges):
    id_pairs = [
        (id, 3 * (id or 0) + n) for id in (None, 1, 2, 3, 4) for n in (0, 0, 1, 2)
    ]
    employees = [employee(id, payroll_id=f"P{number}") for id, number in id_pairs]
    rows = staged(
        spark, employees, [account(number) for number in range(0, 15, 2)]
    ).collect()
    expected = [
        (id, None if number % 2 else f"user{number}") for id, number in id_pairs
    ]
    assert to_multiset([(row.old_id, row.username) for row in rows]) == to_multiset(
        expected
    )
    assert sorted(row.employee_id for row in rows) == [*range(1, 21)]


def test_migrated_tables_use_zstd_compression(migrated):
    footers = [
        pq.read_metadata(path) for path in Path(migrated.root).rglob("part-*.parquet")
    ]
    row_groups = [footer.row_group(0) for footer in footers if footer.num_rows]
    assert {group.column(0).compression for group in row_groups} == {"ZSTD"}


def test_loads_share_employee_scans(spark, tmp_path, database):
    sources = ExtractStore(
        spark, write_extracts(tmp_path / "sources", generate_employee_extracts(1_000))
    )
    with measured(spark) as metrics:
        Migration(sources, database).run()
    assert database.read(EMPLOYEE).count() == 1_000
    assert metrics.rows_read < 18 * 1_000


def test_shared_scans_match_separate_scans_with_nulls_and_duplicates(
    spark, company, small_ranges
):
    employees_df = company.read(LEGACY_EMPLOYEE)
    employees_df = employees_df.union(employees_df).union(
        create_df(spark, LEGACY_EMPLOYEE, [employee(None, alias="")])
    )
    sources = company.substituting(LEGACY_EMPLOYEE, employees_df)
    tables = (*CHILD_TABLES, TITLE, DEPARTMENT)
    shared, separate = (Migration(sources, Database.temporary(spark)) for _ in range(2))
    shared.staged.prepare_all_loads()
    for migration in (shared, separate):
        migration.load(*tables)
    for table in tables:
        assert to_multiset(shared.database.read(table)) == to_multiset(
            separate.database.read(table)
        )
    indexed_child_dfs = enumerate(map(separate.database.read, CHILD_TABLES))
    expected_keys = [
        (table_index, row[0])
        for table_index, df in indexed_child_dfs
        for row in df.collect()
    ]
    assert to_multiset(select_child_keys(shared.staged.parents())) == to_multiset(
        expected_keys
    )


def test_shared_key_check_rejects_duplicate_keys(spark, company, database):
    counts = {"key_range": 0, "alias_tally": 1, "user_tally": 0}
    common_fields = {"alias": "Al", "phone": 5125550111, **counts}
    rows = [{"employee_id": n, "contact_tally": n, **common_fields} for n in (1, 2)]
    database.replace(
        STAGED_EMPLOYEE_WITH_COUNTS, create_df(spark, STAGED_EMPLOYEE_WITH_COUNTS, rows)
    )
    migration = Migration(company, database)
    migration.staged.prepare_all_loads()
    migration.load(ALIAS, CONTACT)
    assert to_multiset(database.read_offered(ALIAS), "reject_reason") == {
        ("repeated_key",): 2
    }
    assert to_multiset(database.read(CONTACT), "contact_id") == {(1,): 1, (2,): 1}


def test_tabulate_counts_scans_repeated_table_once(spark, migrated):
    cells = {
        "twice": {"before": migrated.read(CONTACT), "after": migrated.read(CONTACT)},
        "empty": {"after": migrated.read(CONTACT).limit(0)},
    }
    with measured(spark) as metrics:
        counts = to_multiset(tabulate_counts(cells, "name"))
    assert counts == to_multiset([("twice", 5, 5), ("empty", None, 0)])
    assert metrics.rows_read < 2 * 5
