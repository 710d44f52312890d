"""Recover phone numbers that the migration drops only because of their formatting."""

from pyspark.sql import DataFrame

from staffloom.functions.phones import (
    parse_phone,
    normalize_phone,
    valid_number_or_null,
)
from staffloom.operators.joins import anti_join
from staffloom.operators.mutations import with_generated_keys
from staffloom.operators.reshape import unpivot_typed
from staffloom.schemas.legacy import LEGACY_PHONE_COLUMNS
from staffloom.schemas.staff import CONTACT
from staffloom.scratch import checkpoint
from staffloom.sources.database import Database

_CONTACT_SLOT_KEY = ("employee_id", "contact_type_id")


def recover_phones(
    database: Database, employees: DataFrame, staged: DataFrame
) -> DataFrame:
    """Insert recovered contacts for the ``staged`` employees and return them with ``raw_value``.

    Contact types an employee already has are skipped, so edits are kept and reruns are idempotent.
    """
    phones = unpivot_typed(
        employees, ["id"], LEGACY_PHONE_COLUMNS, "contact_type_id", "raw_value"
    )
    recoverable = (
        phones.withColumn("number", parse_phone("raw_value"))
        .filter(valid_number_or_null("number").isNull())
        .withColumn("contact", normalize_phone("raw_value"))
        .filter("contact is not null")
        .join(staged.selectExpr("old_id as id", "employee_id"), "id")
    )
    stored = database.read(CONTACT)
    missing = checkpoint(anti_join(recoverable, stored, _CONTACT_SLOT_KEY))
    new_contacts = with_generated_keys(stored, missing, "contact_id", _CONTACT_SLOT_KEY)
    database.append(CONTACT, new_contacts)
    return new_contacts.select(*CONTACT.columns, "raw_value")
