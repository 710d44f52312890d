"""Read query entry points. Each first migrates the tables it needs from a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession

from staffloom import scratch
from staffloom.parallel import run_concurrently
from staffloom.plans.directory import contacts, export, listings, profiles
from staffloom.plans.edits.contacts import insert_contacts
from staffloom.plans.inputs import (
    build_contact_database,
    build_migrated_database,
    generate_staff_keys,
    run_partial_migration,
)
from staffloom.plans.migration.staging import stage_contact_types
from staffloom.schemas.feeds import CONTACT_CHANGES, LOOKUP_REQUESTS
from staffloom.schemas.staff import (
    ANSWER_LONG,
    ANSWER_WIDE,
    CONTACT,
    CONTACT_TYPE,
    DEPARTMENT,
    EMPLOYEE,
    ORGANIZATIONS,
    QUESTIONS,
)
from staffloom.sources.database import Database
from staffloom.sources.extracts import ExtractStore, read_extracts


def employee_directory(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return every employee's full profile."""
    extracts = read_extracts(spark, source_folder, ORGANIZATIONS, ANSWER_WIDE)
    return profiles.employee_directory(
        build_migrated_database(spark, source_folder), *extracts
    )


def find_employees_by_phone(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the profiles matching each requested phone number."""
    extracts = read_extracts(
        spark, source_folder, ORGANIZATIONS, ANSWER_WIDE, LOOKUP_REQUESTS
    )
    return profiles.find_by_phone(
        build_migrated_database(spark, source_folder), *extracts
    )


def lookup_catalog(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return contact types, organizations and questions as one numbered list."""
    extracts = read_extracts(spark, source_folder, ORGANIZATIONS, QUESTIONS)
    return listings.lookup_catalog(stage_contact_types(spark), *extracts)


def employee_contact_lists(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the contacts of each requested employee."""
    requests = ExtractStore(spark, source_folder).read(LOOKUP_REQUESTS)
    return contacts.get_contact_lists(
        _build_database_with_inserted_contacts(spark, source_folder), requests
    )


def employee_contacts_full(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the full outer join of employees and contacts."""
    return contacts.full_join_contacts(
        _build_database_with_inserted_contacts(spark, source_folder)
    )


def employee_typed_contacts(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return each requested employee's record with their contacts that have a known type."""
    requests = ExtractStore(spark, source_folder).read(LOOKUP_REQUESTS)
    return contacts.get_typed_contacts(
        _build_database_with_inserted_contacts(spark, source_folder), requests
    )


def employee_answers(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the loaded employees' recovery answers with their questions."""
    employees = run_partial_migration(spark, source_folder, EMPLOYEE).database.read(
        EMPLOYEE
    )
    extracts = read_extracts(spark, source_folder, ANSWER_LONG, QUESTIONS)
    return listings.employee_answers(employees, *extracts)


def pivot_contacts_by_type(spark: SparkSession, source_folder: str) -> DataFrame:
    """Pivot each staged employee's migrated and inserted contacts into five phone columns."""
    database = build_contact_database(spark, source_folder)
    insert_contacts(database, ExtractStore(spark, source_folder).read(CONTACT_CHANGES))
    return profiles.with_phone_columns(
        generate_staff_keys(spark, source_folder), database.read(CONTACT)
    )


def export_employee_profiles(spark: SparkSession, source_folder: str) -> DataFrame:
    """Export employee profiles as JSON and read them back."""
    database = run_partial_migration(
        spark, source_folder, EMPLOYEE, DEPARTMENT, CONTACT
    ).database
    answers = ExtractStore(spark, source_folder).read(ANSWER_LONG)
    folder = scratch.create_scratch_folder(spark, "export")
    export.export_profiles(export.build_profile_documents(database, answers), folder)
    return export.read_profiles(spark, folder)


def _build_database_with_inserted_contacts(
    spark: SparkSession, source_folder: str
) -> Database:
    migration = run_partial_migration(spark, source_folder)

    def load_contacts() -> None:
        migration.load(CONTACT)
        insert_contacts(
            migration.database, ExtractStore(spark, source_folder).read(CONTACT_CHANGES)
        )

    run_concurrently(
        spark, [load_contacts, lambda: migration.load(EMPLOYEE, CONTACT_TYPE)]
    )
    return migration.database
