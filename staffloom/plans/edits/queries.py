"""Entry points that run the edit jobs on temporary tables built from a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession

from staffloom.parallel import run_concurrently
from staffloom.plans.edits import answers, contacts, history, later_phones, phone_book
from staffloom.plans.inputs import (
    build_answer_database,
    build_contact_database,
    build_single_table_database,
    generate_staff_keys,
    select_staged_columns,
)
from staffloom.plans.migration.staging import stage_contacts
from staffloom.schemas.feeds import ANSWER_CHANGES, CONTACT_CHANGES, LOOKUP_REQUESTS
from staffloom.schemas.legacy import LEGACY_EMPLOYEE_LATER
from staffloom.schemas.staff import ANSWER_LONG, ANSWER_WIDE, CONTACT
from staffloom.schemas.staging import STAGED_PHONE_COLUMNS
from staffloom.sources.extracts import ExtractStore


def insert_contacts(spark: SparkSession, source_folder: str) -> DataFrame:
    """Apply the change feed's inserts and return the contact table."""
    database = build_contact_database(spark, source_folder)
    contacts.insert_contacts(
        database, ExtractStore(spark, source_folder).read(CONTACT_CHANGES)
    )
    return contacts.read_edited_contacts(database)


def update_contacts(spark: SparkSession, source_folder: str) -> DataFrame:
    """Apply the change feed's updates and return the contact table."""
    database = build_contact_database(spark, source_folder)
    contacts.update_contacts(
        database, ExtractStore(spark, source_folder).read(CONTACT_CHANGES)
    )
    return contacts.read_edited_contacts(database)


def apply_contact_changes(spark: SparkSession, source_folder: str) -> DataFrame:
    """Apply the full change feed and return each contact with its count of applied changes."""
    database = build_contact_database(spark, source_folder)
    contacts.apply_contact_changes(
        database, ExtractStore(spark, source_folder).read(CONTACT_CHANGES)
    )
    return database.read(contacts.MERGED_CONTACT).selectExpr(
        *CONTACT.columns,
        "edited.change_id",
        "coalesce(applied_changes, 0) as applied_changes"
    )


def refused_contact_changes(spark: SparkSession, source_folder: str) -> DataFrame:
    """Apply the contact feed and return the quarantined changes with their reject reasons."""
    database = build_contact_database(spark, source_folder)
    contacts.apply_contact_changes(
        database, ExtractStore(spark, source_folder).read(CONTACT_CHANGES)
    )
    return database.read(contacts.REJECTED_CONTACT_CHANGES)


def contact_change_outcomes(spark: SparkSession, source_folder: str) -> DataFrame:
    """Preview whether each contact change would be applied, rejected or silently ignored."""
    changes = ExtractStore(spark, source_folder).read(CONTACT_CHANGES)
    return contacts.preview_change_outcomes(
        build_contact_database(spark, source_folder), changes
    )


def merge_later_phones(spark: SparkSession, source_folder: str) -> DataFrame:
    """Merge the later snapshot's phone changes into the edited contacts and return the outcomes."""
    extracts = ExtractStore(spark, source_folder)
    staged = select_staged_columns(spark, source_folder, *STAGED_PHONE_COLUMNS.values())
    database = build_single_table_database(CONTACT, stage_contacts(staged))
    contacts.apply_contact_changes(database, extracts.read(CONTACT_CHANGES))
    slot_outcomes = later_phones.merge_later_phones(
        database, staged, extracts.read(LEGACY_EMPLOYEE_LATER)
    )
    return later_phones.with_slot_contacts(slot_outcomes, database)


def insert_answers(spark: SparkSession, source_folder: str) -> DataFrame:
    """Apply the change feed's inserts and return the answer table."""
    database = build_answer_database(spark, source_folder)
    answers.insert_answers(
        database, ExtractStore(spark, source_folder).read(ANSWER_CHANGES)
    )
    return answers.read_edited_answers(database)


def update_answers(spark: SparkSession, source_folder: str) -> DataFrame:
    """Apply the change feed's updates and return the answer table."""
    database = build_answer_database(spark, source_folder)
    answers.update_answers(
        database, ExtractStore(spark, source_folder).read(ANSWER_CHANGES)
    )
    return answers.read_edited_answers(database)


def merge_wide_answers(spark: SparkSession, source_folder: str) -> DataFrame:
    """Merge the older wide answer table into the long table and label each row with its origin."""
    database = build_answer_database(spark, source_folder)
    answers.merge_wide_answers(
        database, ExtractStore(spark, source_folder).read(ANSWER_WIDE)
    )
    merged = database.read(answers.STAMPED_ANSWER)
    return merged.selectExpr(*ANSWER_LONG.columns, "coalesce(origin, 'long') as origin")


def refresh_phone_book(spark: SparkSession, source_folder: str) -> DataFrame:
    """Apply the contact feed, refresh the phone book and flag modified entries as ``changed``."""
    changes = ExtractStore(spark, source_folder).read(CONTACT_CHANGES)
    database = build_contact_database(spark, source_folder)
    original_contacts = database.read(CONTACT)
    original_phone_book, edited_contacts = run_concurrently(
        spark,
        [
            lambda: phone_book.build_phone_book(
                database, generate_staff_keys(spark, source_folder), original_contacts
            ),
            lambda: contacts.apply_contact_changes(database, changes),
        ],
    )
    return (
        phone_book.refresh_phone_book(database, original_contacts, edited_contacts)
        .join(
            original_phone_book.selectExpr("employee_id", "numbers as first_numbers"),
            "employee_id",
        )
        .selectExpr(
            *phone_book.PHONE_BOOK.columns, "numbers <> first_numbers as changed"
        )
    )


def contact_history(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return every version of each contact with its validity period (SCD Type 2)."""
    changes = ExtractStore(spark, source_folder).read(CONTACT_CHANGES)
    return history.record_contact_history(
        build_contact_database(spark, source_folder), changes
    )


def phone_owners_at_request_time(spark: SparkSession, source_folder: str) -> DataFrame:
    """Resolve each reverse phone lookup against the contact history as of the request time."""
    requests = ExtractStore(spark, source_folder).read(LOOKUP_REQUESTS)
    return history.phone_owners_at_request_time(
        contact_history(spark, source_folder), requests
    )
