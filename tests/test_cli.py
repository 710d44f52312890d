import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from staffloom.cli import main
from staffloom.operators.constraints import ConstraintViolation
from staffloom.plans.directory.export import read_profiles
from staffloom.schemas.feeds import CONTACT_CHANGES
from staffloom.schemas.legacy import DIRECTORY_EXPORT, MIGRATION_SOURCES
from staffloom.sources.delimited import write_csv
from staffloom.sources.ldif import write_ldif
from tests.awkward import START
from tests.builders import (
    build_arrow_table,
    to_multiset,
    get_file_mtimes,
    write_extracts,
)
from tests.company import build_company_tables


def run(*args):
    main(list(map(str, args)))


def test_end_to_end_from_text_dumps_to_directory_export(spark, company, tmp_path):
    extracts_dir = tmp_path / "extracts"
    database_dir = tmp_path / "database"
    for table in MIGRATION_SOURCES:
        dump_path = str(tmp_path / table.name)
        if table == DIRECTORY_EXPORT:
            category = lit("CN=Person,CN=Schema,CN=Configuration,DC=example,DC=org")
            write_ldif(
                company.read(table).withColumn("object_category", category), dump_path
            )
            run("extract-ldif", extracts_dir, dump_path)
        else:
            write_csv(company.read(table), dump_path)
            run("extract-csv", extracts_dir, table.name, dump_path)
    run("migrate", extracts_dir, database_dir)
    run("import-table", company.folder, database_dir, "organizations")

    run(
        "directory",
        database_dir,
        "--phone",
        "5125550111",
        "--output",
        tmp_path / "found",
    )
    result_df = spark.read.parquet(str(tmp_path / "found"))
    actual = to_multiset(result_df, "last_name", "organization", "city")
    assert actual == to_multiset([("Mcleod", "Head Office", "Town")])
    run("export", database_dir, tmp_path / "export")
    assert read_profiles(spark, str(tmp_path / "export")).count() == 4


@pytest.mark.parametrize("command", ["edit", "stream"])
def test_inserted_contact_appears_in_contact_list(editable, tmp_path, capsys, command):
    feed_dir = tmp_path / CONTACT_CHANGES.name
    feed_dir.mkdir()
    insert_change = (1, START, "insert", 9, 5, "5125550199", 2)
    pq.write_table(
        build_arrow_table(CONTACT_CHANGES, [insert_change]), feed_dir / "1.parquet"
    )
    job_args = (
        ("merge-contacts", feed_dir)
        if command == "edit"
        else ("contact-changes", tmp_path)
    )
    run(command, editable.root, *job_args)
    run("contacts", editable.root, 5)
    assert "Mobile Phone|5125550199" in capsys.readouterr().out


def test_diffs_merges_and_syncs_updated_extract(company, editable, tmp_path, capsys):
    updated_dir = write_extracts(
        tmp_path / "newer", build_company_tables(p105={"mobile": "5125550155"})
    )
    run("diff", company.folder, updated_dir)
    assert "[mobile]" in capsys.readouterr().out
    run("merge-phones", updated_dir, editable.root)
    assert "5125550155|inserted" in capsys.readouterr().out
    run("sync", updated_dir, editable.root)
    assert capsys.readouterr().out.count("unchanged") == 4


def test_show_and_query_print_results(company, migrated, capsys):
    run("show", migrated.root, "department")
    run("query", company.folder, "stale_directory_accounts")
    output = capsys.readouterr().out
    assert "Sales" in output and "not_active" in output


@pytest.mark.parametrize(("options", "found"), [([], 3), (["--exact-text"], 0)])
def test_sql_uses_database_collation_by_default(
    spark, migrated, tmp_path, options, found
):
    statement = """select count(*) from staged_employee s join title t on s.title = t.title
                   where t.title like 'ENGIN%' and s.old_location_id in (1, 2)"""
    run("sql", migrated.root, statement, *options, "--output", tmp_path / "count")
    assert spark.read.parquet(str(tmp_path / "count")).first()[0] == found


def test_audit_commands_report_on_migrated_database(company, migrated, capsys):
    run("orphans", migrated.root)
    for command in ("exclusions", "reconcile"):
        run(command, company.folder, migrated.root)
    output = capsys.readouterr().out
    assert all(
        text in output for text in ("employee.manager_id", "no_department", "cleaned")
    )


def test_reruns_leave_up_to_date_database_unchanged(company, editable):
    mtimes_before = get_file_mtimes(f"{editable.root}/employee"), get_file_mtimes(
        f"{editable.root}/answer_wide"
    )
    run("new-hires", company.folder, editable.root)
    run("rekey-answers", editable.root)
    mtimes_after = get_file_mtimes(f"{editable.root}/employee"), get_file_mtimes(
        f"{editable.root}/answer_wide"
    )
    assert mtimes_after == mtimes_before


def test_constraint_violation_aborts_entire_import(tmp_path):
    tables = {
        "organizations": [(1, "Main")],
        "questions": [(1, "Pet?"), (1, "Street?")],
    }
    extracts_dir = write_extracts(tmp_path / "extracts", tables)
    with pytest.raises(ConstraintViolation, match="questions"):
        run("import-table", extracts_dir, tmp_path / "database", *tables)
    assert not get_file_mtimes(tmp_path / "database")
