"""Entry points that run the audits on a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession

from staffloom.operators.profiling import profile_columns
from staffloom.operators.snapshots import diff_table_for, diff_snapshots
from staffloom.plans.audits import accounts, integrity, readiness, reconciliation
from staffloom.plans.inputs import (
    read_employees_and_accounts,
    read_legacy_employees,
    build_migrated_database,
    run_partial_migration,
)
from staffloom.schemas.legacy import (
    DIRECTORY_EXPORT,
    LEGACY_DEPARTMENT,
    LEGACY_EMPLOYEE,
    LEGACY_EMPLOYEE_LATER,
)
from staffloom.schemas.staff import (
    ANSWER_LONG,
    ANSWER_WIDE,
    EMPLOYEE,
    MANUALLY_MAINTAINED_TABLES,
    TITLE,
)
from staffloom.sources.database import Database
from staffloom.sources.extracts import ExtractStore, read_extracts


def check_candidate_keys(spark: SparkSession, source_folder: str) -> DataFrame:
    """Find null and duplicate values in the candidate key columns."""
    return readiness.check_candidate_keys(ExtractStore(spark, source_folder).read)


def diff_legacy_snapshots(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return employees added, removed or changed between the two extracts, with changed columns."""
    snapshots = read_extracts(
        spark, source_folder, LEGACY_EMPLOYEE, LEGACY_EMPLOYEE_LATER
    )
    changes = diff_snapshots(LEGACY_EMPLOYEE, *snapshots)
    stored_changes = Database.temporary(spark).replace(
        diff_table_for(LEGACY_EMPLOYEE), changes
    )
    return stored_changes.drop("earlier", "later")


def check_required_columns(spark: SparkSession, source_folder: str) -> DataFrame:
    """Count missing values in source columns that map to required target columns."""
    return readiness.check_required_columns(ExtractStore(spark, source_folder).read)


def check_column_widths(spark: SparkSession, source_folder: str) -> DataFrame:
    """Count source values that exceed their target column's width."""
    return readiness.check_column_widths(ExtractStore(spark, source_folder).read)


def profile_legacy_columns(spark: SparkSession, source_folder: str) -> DataFrame:
    """Compute null count, distinct count and top value frequency per legacy employee column."""
    return profile_columns(read_legacy_employees(spark, source_folder))


def phone_cleaning_outcomes(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the cleaning outcome for each legacy phone value."""
    return readiness.phone_cleaning_outcomes(
        read_legacy_employees(spark, source_folder)
    )


def department_number_conflicts(spark: SparkSession, source_folder: str) -> DataFrame:
    """Find department numbers with multiple names and count the affected employees."""
    tables = read_extracts(spark, source_folder, LEGACY_EMPLOYEE, LEGACY_DEPARTMENT)
    return readiness.department_number_conflicts(*tables)


def sample_for_review(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return a deterministic 2% sample of each department's staged employees for manual review."""
    return readiness.sample_for_review(read_legacy_employees(spark, source_folder))


def join_hr_to_directory(spark: SparkSession, source_folder: str) -> DataFrame:
    """Join staged employees to all matching directory accounts, keeping unmatched employees."""
    return accounts.join_hr_to_directory(
        *read_employees_and_accounts(spark, source_folder)
    )


def stale_directory_accounts(spark: SparkSession, source_folder: str) -> DataFrame:
    """Find enabled accounts with no matching active employee."""
    return accounts.find_stale_accounts(
        *read_employees_and_accounts(spark, source_folder)
    )


def directory_attribute_drift(spark: SparkSession, source_folder: str) -> DataFrame:
    """Find names and phone numbers that differ between the directory and HR."""
    return accounts.find_attribute_drift(
        *read_employees_and_accounts(spark, source_folder)
    )


def directory_unit_counts(spark: SparkSession, source_folder: str) -> DataFrame:
    """Count directory entries per unit to show what a one-level LDAP search misses."""
    return accounts.count_entries_by_unit(
        ExtractStore(spark, source_folder).read(DIRECTORY_EXPORT)
    )


def approx_account_membership(spark: SparkSession, source_folder: str) -> DataFrame:
    """Test HR payroll ids against a stored Bloom filter of the directory's payroll ids."""
    employees, directory_accounts = read_employees_and_accounts(spark, source_folder)
    bloom_filter = accounts.build_payroll_filter(directory_accounts)
    stored_filter = Database.temporary(spark).replace(
        accounts.PAYROLL_FILTER, bloom_filter
    )
    return accounts.screen_payroll_ids(employees, stored_filter)


def migration_exclusions(spark: SparkSession, source_folder: str) -> DataFrame:
    """Label each legacy employee as listed in the directory or with an exclusion reason."""
    database = run_partial_migration(spark, source_folder, EMPLOYEE, TITLE).database
    employees = read_legacy_employees(spark, source_folder)
    return integrity.migration_exclusions(employees, database)


def orphan_reference_audit(spark: SparkSession, source_folder: str) -> DataFrame:
    """Count orphaned foreign keys in the migrated and manually maintained tables."""
    database = build_migrated_database(spark, source_folder)
    extracts = ExtractStore(spark, source_folder)
    return integrity.count_orphans(
        lambda table: (
            extracts if table in MANUALLY_MAINTAINED_TABLES else database
        ).read(table)
    )


def answer_table_disagreements(spark: SparkSession, source_folder: str) -> DataFrame:
    """Find answer slots that differ between the wide and long answer tables."""
    tables = read_extracts(spark, source_folder, ANSWER_LONG, ANSWER_WIDE)
    return integrity.answer_table_disagreements(*tables)


def reconcile_migration(spark: SparkSession, source_folder: str) -> DataFrame:
    """Count the values that the migration kept, cleaned, lost or changed per legacy column."""
    employees = read_legacy_employees(spark, source_folder)
    return reconciliation.reconcile_migration(
        employees, build_migrated_database(spark, source_folder)
    )
