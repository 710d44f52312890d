"""Run the migration or its individual steps from an extract folder into a temporary database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from staffloom import scratch
from staffloom.operators.joins import join_skewed
from staffloom.operators.mutations import UPDATED
from staffloom.parallel import run_concurrently
from staffloom.plans.inputs import (
    build_contact_database,
    read_legacy_employees,
    build_single_table_database,
    build_migrated_database,
    select_staged_columns,
    build_staged_contacts,
    run_partial_migration,
)
from staffloom.plans.migration import staging
from staffloom.plans.migration.loads import preview_employees
from staffloom.plans.migration.locations import LOCATION_EXCEPTIONS, location_map
from staffloom.plans.migration.runner import Migration, migrate
from staffloom.plans.migration.selection import is_staff, select_staff_accounts
from staffloom.plans.migration.sync import SnapshotSync, get_later_sources
from staffloom.schemas.legacy import DIRECTORY_EXPORT
from staffloom.schemas.staff import (
    ALIAS,
    CONTACT,
    DEPARTMENT,
    EMPLOYEE,
    ENTRY,
    HIRE_ENTRY_TYPE,
    LOCATION,
    TITLE,
    USER_ACCOUNT,
)
from staffloom.schemas.staging import STAGED_EMPLOYEE
from staffloom.schemas.table import Table
from staffloom.sources.database import Database
from staffloom.sources.extracts import ExtractStore


def migrate_hr_database(spark: SparkSession, source_folder: str) -> DataFrame:
    """Run the full migration and return the loaded and rejected row counts per table."""
    return migrate(
        spark, source_folder, scratch.create_scratch_folder(spark, "database")
    )


def migrate_all_or_nothing(spark: SparkSession, source_folder: str) -> DataFrame:
    """Run the migration, failing any table with an invalid row, and report which tables pass."""
    return migrate(
        spark,
        source_folder,
        scratch.create_scratch_folder(spark, "database"),
        all_or_nothing=True,
    )


def resume_stopped_migration(spark: SparkSession, source_folder: str) -> DataFrame:
    """Run a partial migration, resume it, and join employees to the tables from both runs."""
    initial_run = run_partial_migration(spark, source_folder)
    initial_run.start()
    initial_run.load(EMPLOYEE, DEPARTMENT, TITLE)

    database = Database(spark, initial_run.database.root)
    Migration(ExtractStore(spark, source_folder), database).run(resume=True)

    hire_entries = database.read(ENTRY).filter(col("entry_type") == HIRE_ENTRY_TYPE)
    rows = (
        database.read(EMPLOYEE)
        .join(database.read(USER_ACCOUNT), "employee_id", "left")
        .join(hire_entries, "employee_id", "left")
        .join(
            database.read(CONTACT).groupBy("employee_id").count(), "employee_id", "left"
        )
    )
    for dimension in (TITLE, DEPARTMENT, LOCATION):
        rows = rows.join(database.read(dimension), list(dimension.key), "left")
    return rows.selectExpr(
        "employee_id",
        "last_name",
        "manager_id",
        "title",
        "department_name",
        "username",
        "entry_date as hire_date",
        "location_name",
        "coalesce(count, 0) as contact_count",
    )


def sync_hr_database(spark: SparkSession, source_folder: str) -> DataFrame:
    """Migrate, sync the database to the later snapshot, and return each employee's outcome."""
    later_sources = get_later_sources(ExtractStore(spark, source_folder))
    return SnapshotSync(
        later_sources, build_migrated_database(spark, source_folder)
    ).run()


def scan_directory_accounts(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the enabled staff accounts in the directory export."""
    accounts = select_staff_accounts(
        ExtractStore(spark, source_folder).read(DIRECTORY_EXPORT)
    )
    return accounts.select("raw_guid", "object_guid", "payroll_id", "username", "mail")


def stage_employees(spark: SparkSession, source_folder: str) -> DataFrame:
    """Build the main staging table of filtered, cleaned and enriched employees with new keys."""
    staged = run_partial_migration(spark, source_folder).staged
    staged.clear()
    return STAGED_EMPLOYEE.conform(staged.employees())


def stage_managers(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the staged employees who manage at least one staged employee."""
    return staging.stage_managers(
        select_staged_columns(spark, source_folder, "old_manager_id")
    )


def stage_locations(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the locations that have active staff, with surrogate keys, before validation."""
    return run_partial_migration(spark, source_folder).staged.locations()


def stage_titles(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the staged employees' distinct titles with surrogate keys."""
    return staging.stage_titles(
        read_legacy_employees(spark, source_folder).filter(is_staff())
    )


def stage_departments(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the departments of staged employees who have a GUID, with surrogate keys."""
    return run_partial_migration(spark, source_folder).staged.departments()


def stage_contacts(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the staged employees' valid phone numbers as integers, each with a key and type."""
    return build_staged_contacts(spark, source_folder)


def stage_entries(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return one hire entry per staged employee."""
    return staging.stage_entries(
        select_staged_columns(spark, source_folder, "anniversary")
    )


def stage_users(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the staged employees' user accounts with surrogate keys."""
    return staging.stage_users(
        run_partial_migration(spark, source_folder).staged.parents()
    )


def stage_aliases(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the staged employees' aliases with both the new and legacy employee keys."""
    return staging.stage_aliases(select_staged_columns(spark, source_folder, "alias"))


def preview_staged_employees(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return a denormalized preview of the staged employees before loading."""
    staged = run_partial_migration(spark, source_folder).staged
    tables = run_concurrently(
        spark, [staged.employees, staged.titles, staged.departments]
    )
    return preview_employees(*tables)


def preview_employee_rows(spark: SparkSession, source_folder: str) -> DataFrame:
    """Select the employee table's columns from the preview, retaining any duplicate keys."""
    columns = [name for name in EMPLOYEE.columns if name != "location_id"]
    return preview_staged_employees(spark, source_folder).select(*columns)


def load_employees(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the loaded and rejected employees with their titles and department names."""
    migration = run_partial_migration(spark, source_folder, EMPLOYEE)
    rows = migration.database.read_offered(EMPLOYEE)
    rows = join_skewed(rows, migration.staged.titles(), "title_id")
    return join_skewed(rows, migration.staged.departments(), "department_id").select(
        "employee_id",
        "first_name",
        "last_name",
        "mail",
        "organization_id",
        "title_id",
        "title",
        "department_id",
        "department_name",
        "manager_id",
        "reject_reason",
    )


def load_departments(spark: SparkSession, source_folder: str) -> DataFrame:
    """Load and return the department table."""
    return run_partial_migration(spark, source_folder, DEPARTMENT).database.read(
        DEPARTMENT
    )


def load_titles(spark: SparkSession, source_folder: str) -> DataFrame:
    """Load job titles and return the loaded and rejected rows."""
    return build_single_table_database(
        TITLE, stage_titles(spark, source_folder)
    ).read_offered(TITLE)


def load_user_accounts(spark: SparkSession, source_folder: str) -> DataFrame:
    """Load user accounts and return the loaded and rejected rows."""
    return run_partial_migration(
        spark, source_folder, USER_ACCOUNT
    ).database.read_offered(USER_ACCOUNT)


def load_aliases(spark: SparkSession, source_folder: str) -> DataFrame:
    """Load aliases and return the loaded and rejected rows."""
    aliases = stage_aliases(spark, source_folder).drop("old_id")
    return build_single_table_database(ALIAS, aliases).read_offered(ALIAS)


def load_hire_entries(spark: SparkSession, source_folder: str) -> DataFrame:
    """Load and return the hire entries."""
    return build_single_table_database(ENTRY, stage_entries(spark, source_folder)).read(
        ENTRY
    )


def load_contacts(spark: SparkSession, source_folder: str) -> DataFrame:
    """Load and return the contact table."""
    return build_contact_database(spark, source_folder).read(CONTACT)


def load_locations(spark: SparkSession, source_folder: str) -> DataFrame:
    """Load locations and return the loaded and rejected rows with their legacy IDs."""
    migration = run_partial_migration(spark, source_folder, LOCATION)
    legacy_ids = migration.staged.locations().select("location_id", "old_location_id")
    return legacy_ids.join(migration.database.read_offered(LOCATION), "location_id")


def employee_location_map(spark: SparkSession, source_folder: str) -> DataFrame:
    """Preview the row-level matches for the location merge."""
    migration = _prepare_location_backfill(spark, source_folder, USER_ACCOUNT)
    users = migration.database.read(USER_ACCOUNT)
    return location_map(
        migration.staged.employees(), users, migration.staged.locations()
    )


def backfill_employee_locations(spark: SparkSession, source_folder: str) -> DataFrame:
    """Merge locations into the employee table and return each row with its merge outcome."""
    migration = _prepare_location_backfill(spark, source_folder, EMPLOYEE, USER_ACCOUNT)
    migration.merge_locations()
    database = migration.database
    rows = database.read(EMPLOYEE).join(
        database.read(LOCATION_EXCEPTIONS), "employee_id", "left"
    )
    return join_skewed(rows, migration.staged.locations(), "location_id").select(
        "employee_id",
        "last_name",
        "manager_id",
        "location_id",
        "old_location_id",
        coalesce("outcome", lit(UPDATED)).alias("outcome"),
    )


def _prepare_location_backfill(
    spark: SparkSession, source_folder: str, *tables: Table
) -> Migration:
    migration = run_partial_migration(spark, source_folder)
    run_concurrently(
        spark, [lambda: migration.load(*tables), migration.staged.locations]
    )
    return migration
