"""Shuffle and I/O cost tests for snapshot sync. The oversized strings are synthetic test data."""

from staffloom.operators.snapshots import have_same_rows
from staffloom.plans.migration.runner import Migration
from staffloom.plans.migration.sync import SnapshotSync, diff_profiles
from staffloom.schemas.legacy import LEGACY_EMPLOYEE
from staffloom.schemas.staff import ALIAS, CONTACT, EMPLOYEE, ENTRY, USER_ACCOUNT
from staffloom.sources.extracts import ExtractStore
from tests.builders import (
    to_multiset,
    employee,
    create_df,
    generate_employee_extracts,
    write_extracts,
)
from tests.company import build_company_tables
from tests.costs import measured

TEXT_SQL_EXPR = (
    "array_join(transform(sequence(1, 16), n -> sha2(concat(id, '/', n), 256)), '')"
)
TEXT_BYTES = 1_024


def test_detects_table_mismatch_without_full_shuffle(spark):
    df = spark.range(1_000)
    with measured(spark) as metrics:
        assert not have_same_rows(df, df.selectExpr("if(id = 7, 8, id) as id"))
    assert metrics.shuffled_rows < 500


def test_checksum_collision_is_not_treated_as_row_equality(spark):
    # Spark's hash functions skip nulls, so these two rows have the same hash.
    df = spark.sql("select 1 as a, int(null) as b")
    assert not have_same_rows(df, df.selectExpr("b as a", "a as b"))
    assert have_same_rows(df, df.select("b", "a"))


def test_profiles_are_shuffled_once_for_diff_and_key_lookup(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    before_df, after_df = (
        spark.range(*id_range).selectExpr(
            "id as employee_id", f"struct({TEXT_SQL_EXPR} as alias) as profile"
        )
        for id_range in ((0, 500), (1, 501))
    )
    key_map_df = spark.range(600).selectExpr("-id as old_id", "id as employee_id")
    with measured(spark) as metrics:
        rows = diff_profiles(before_df, after_df, key_map_df).collect()
    expected = [
        (0, "deleted"),
        (-500, "inserted"),
        *((-id, "unchanged") for id in range(1, 500)),
    ]
    assert to_multiset([(row.old_id, row.action) for row in rows]) == to_multiset(
        expected
    )
    assert metrics.shuffled_bytes < 2.5 * 500 * TEXT_BYTES


def test_syncing_few_new_hires_reads_bounded_row_count(spark, tmp_path, database):
    later_extracts = ExtractStore(
        spark, write_extracts(tmp_path / "later", generate_employee_extracts(1_000))
    )
    earlier_df = later_extracts.read(LEGACY_EMPLOYEE).filter("id % 100 <> 0")
    Migration(later_extracts.substituting(LEGACY_EMPLOYEE, earlier_df), database).run()
    with measured(spark) as metrics:
        changes_df = SnapshotSync(later_extracts, database).run()
    assert to_multiset(changes_df, "action") == {("inserted",): 10, ("unchanged",): 990}
    assert metrics.rows_read < 60 * 1_000


def test_syncing_new_hires_rewrites_only_changed_tables(spark, company, editable):
    editable.append(ENTRY, create_df(spark, ENTRY, [(7, 7, None, 1)]))
    employees = build_company_tables(p101={"alias": "MAY"})["legacy_employee"]
    employees += [employee(200, mobile="5125550120")]
    later_extracts = company.substituting(
        LEGACY_EMPLOYEE, create_df(spark, LEGACY_EMPLOYEE, employees)
    )
    tables = (EMPLOYEE, USER_ACCOUNT, ALIAS, ENTRY, CONTACT)
    old_revisions = {table.name: editable.revision(table) for table in tables}
    SnapshotSync(later_extracts, editable).run()
    rewritten = [
        table.name
        for table in tables
        if editable.revision(table) > old_revisions[table.name]
    ]
    assert rewritten == ["alias", "contact"]


def test_skips_new_hires_with_null_id_and_quarantines_duplicates(
    spark, company, editable
):
    hires_df = create_df(
        spark, LEGACY_EMPLOYEE, [employee(id, alias="al") for id in (None, 200, 200)]
    )
    later_extracts = company.substituting(
        LEGACY_EMPLOYEE, company.read(LEGACY_EMPLOYEE).union(hires_df)
    )
    SnapshotSync(later_extracts, editable).run()
    aliases_df = editable.read(ALIAS).filter("employee_id > 6")
    assert to_multiset(aliases_df, "alias_id", "employee_id") == to_multiset(
        [(3, 8), (4, 8), (5, 9), (6, 9)]
    )
    assert to_multiset(editable.read_quarantine(ENTRY), "entry_id") == {
        (8,): 2,
        (9,): 2,
    }
