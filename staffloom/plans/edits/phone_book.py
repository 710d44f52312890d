"""A materialized phone book with one entry per employee, refreshed incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    sort_array,
    struct,
)

from staffloom.operators.joins import semi_join
from staffloom.schemas.staff import CONTACT
from staffloom.schemas.table import Table
from staffloom.scratch import checkpoint
from staffloom.sources.database import Database

PHONE_BOOK = Table(
    "phone_book",
    {"employee_id": "bigint", "contact_count": "bigint", "numbers": "string"},
    key=("employee_id",),
)


def build_phone_book_entries(employees: DataFrame, contacts: DataFrame) -> DataFrame:
    """Format each employee's contacts as ``type:number;...``, sorted by type, then contact ID."""
    employee_ids = employees.select("employee_id")
    line = concat_ws("", col("contact_type_id").cast("string"), lit(":"), "contact")
    lines = collect_list(struct("contact_type_id", "contact_id", line.alias("line")))
    entries = (
        semi_join(contacts, employee_ids, "employee_id")
        .groupBy("employee_id")
        .agg(
            count("*").alias("contact_count"),
            array_join(sort_array(lines)["line"], ";").alias("numbers"),
        )
    )
    return employee_ids.join(entries, "employee_id", "left").fillna(
        {"contact_count": 0, "numbers": ""}
    )


def build_phone_book(
    database: Database, employees: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Overwrite the phone book with entries for ``employees`` and read it back."""
    return database.replace(PHONE_BOOK, build_phone_book_entries(employees, contacts))


def refresh_phone_book(
    database: Database, previous_contacts: DataFrame, changed_contacts: DataFrame
) -> DataFrame:
    """Upsert only the entries affected by ``changed_contacts`` and read the phone book back.

    ``previous_contacts`` is the snapshot that the phone book currently reflects. It supplies the
    previous owners, whose entries must also be refreshed when a contact is reassigned.
    """
    previous_rows = previous_contacts.join(changed_contacts, "contact_id", "left_semi")
    owner_ids = changed_contacts.select("employee_id").union(
        previous_rows.select("employee_id")
    )
    existing_ids = database.read(PHONE_BOOK).select("employee_id")
    affected_ids = checkpoint(semi_join(existing_ids, owner_ids, "employee_id"))
    database.upsert(
        PHONE_BOOK, build_phone_book_entries(affected_ids, database.read(CONTACT))
    )
    return database.read(PHONE_BOOK)
