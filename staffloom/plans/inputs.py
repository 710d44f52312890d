"""Input builders for the ``queries`` entry points, reading from a folder of extracts.

All databases are temporary, so each entry point is a dry run that cannot modify a real database.
"""

from pyspark.sql import DataFrame, SparkSession

from staffloom.operators.ranges import RANGE
from staffloom.plans.migration.hand_kept import import_tables
from staffloom.plans.migration.loads import load_table
from staffloom.plans.migration.runner import Migration
from staffloom.plans.migration.selection import is_staff, select_staff_accounts
from staffloom.plans.migration.staging import (
    clean_staff,
    employee_numbering,
    stage_contacts,
    with_child_keys,
    with_running_counts,
)
from staffloom.schemas.legacy import DIRECTORY_EXPORT, LEGACY_EMPLOYEE
from staffloom.schemas.staff import ANSWER_LONG, CONTACT
from staffloom.schemas.staging import STAGED_PHONE_COLUMNS
from staffloom.schemas.table import Table
from staffloom.scratch import checkpoint
from staffloom.sources.database import Database
from staffloom.sources.extracts import ExtractStore


def read_legacy_employees(spark: SparkSession, source_folder: str) -> DataFrame:
    """Read the legacy employee table."""
    return ExtractStore(spark, source_folder).read(LEGACY_EMPLOYEE)


def read_employees_and_accounts(
    spark: SparkSession, source_folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read the legacy employees and the directory's enabled staff accounts."""
    directory_export = ExtractStore(spark, source_folder).read(DIRECTORY_EXPORT)
    return read_legacy_employees(spark, source_folder), select_staff_accounts(
        directory_export
    )


def generate_staff_keys(spark: SparkSession, source_folder: str) -> DataFrame:
    """Generate every staged ``employee_id``. Keys are contiguous, so only a count is needed."""
    staff_count = read_legacy_employees(spark, source_folder).filter(is_staff()).count()
    return spark.range(1, staff_count + 1).toDF("employee_id")


def select_staged_columns(
    spark: SparkSession, source_folder: str, *columns: str
) -> DataFrame:
    """Select the staged employees' keys and the given employee ``columns`` without a join."""
    staff = read_legacy_employees(spark, source_folder).filter(is_staff())
    cleaned = clean_staff(staff, employee_numbering(staff))
    selected = cleaned.select("employee_id", "old_id", RANGE, *columns)
    return with_child_keys(checkpoint(with_running_counts(selected)))


def build_staged_contacts(spark: SparkSession, source_folder: str) -> DataFrame:
    """Build the staged rows that the migration attempts to load into the contact table."""
    return stage_contacts(
        select_staged_columns(spark, source_folder, *STAGED_PHONE_COLUMNS.values())
    )


def run_partial_migration(
    spark: SparkSession, source_folder: str, *tables: Table
) -> Migration:
    """Create a migration and load only the given ``tables``."""
    migration = Migration(ExtractStore(spark, source_folder), Database.temporary(spark))
    migration.load(*tables)
    return migration


def build_migrated_database(spark: SparkSession, source_folder: str) -> Database:
    """Run the full migration and return its database."""
    migration = run_partial_migration(spark, source_folder)
    migration.run()
    return migration.database


def build_single_table_database(table: Table, df: DataFrame) -> Database:
    """Build a database and load only ``table`` from ``df``, matching columns by position."""
    database = Database.temporary(df.sparkSession)
    load_table(database, table, table.by_position(df))
    return database


def build_contact_database(spark: SparkSession, source_folder: str) -> Database:
    """Build a database with only the migrated contacts. No directory export is required."""
    return build_single_table_database(
        CONTACT, build_staged_contacts(spark, source_folder)
    )


def build_answer_database(spark: SparkSession, source_folder: str) -> Database:
    """Build a database with only the long-format answer table."""
    database = Database.temporary(spark)
    import_tables(ExtractStore(spark, source_folder), database, ANSWER_LONG)
    return database
