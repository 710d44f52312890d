"""Entry points that run each repair on a fresh migration of a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession

from staffloom.plans.inputs import (
    read_legacy_employees,
    build_single_table_database,
    select_staged_columns,
    run_partial_migration,
)
from staffloom.plans.migration.staging import stage_contacts
from staffloom.plans.repairs.managers import relink_managers
from staffloom.plans.repairs.phones import recover_phones
from staffloom.schemas.staff import CONTACT, EMPLOYEE
from staffloom.schemas.staging import STAGED_PHONE_COLUMNS


def recover_dropped_phones(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the contacts recovered from legacy numbers with punctuation or a prefix."""
    staged = select_staged_columns(spark, source_folder, *STAGED_PHONE_COLUMNS.values())
    database = build_single_table_database(CONTACT, stage_contacts(staged))
    return recover_phones(database, read_legacy_employees(spark, source_folder), staged)


def repair_manager_links(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return loaded employees whose missing manager is replaced or dangling reference cleared."""
    migration = run_partial_migration(spark, source_folder, EMPLOYEE)
    employees = read_legacy_employees(spark, source_folder)
    return relink_managers(migration.database, employees, migration.staged.employees())
