"""Merge post-migration phone changes from the legacy system into user-edited contacts.

This is a three-way merge per *slot*, an employee's contacts of one type. A legacy change applies
only if the slot is unchanged since migration; on conflict, the user's edit is preserved.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    rtrim,
    sort_array,
    struct,
)

from staffloom.functions.phones import parse_phone, valid_number_or_null
from staffloom.operators.joins import join_skewed, semi_join
from staffloom.operators.ordering import number_rows
from staffloom.plans.edits.contacts import STAMPED_CONTACT
from staffloom.plans.migration.settings import get_next_key, advance_key_watermark
from staffloom.schemas.legacy import LEGACY_PHONE_COLUMNS
from staffloom.schemas.staff import CONTACT
from staffloom.schemas.staging import STAGED_PHONE_COLUMNS
from staffloom.schemas.table import Table
from staffloom.scratch import materialize
from staffloom.sources.database import Database

CONTACT_SLOT_KEY = ["employee_id", "contact_type_id"]

PHONE_CONFLICTS = Table(
    "phone_conflicts",
    {
        "employee_id": "bigint",
        "contact_type_id": "bigint",
        "earlier_contact": "string",
        "later_contact": "string",
    },
    key=tuple(CONTACT_SLOT_KEY),
)

_MERGE_OUTCOME_EXPR = """case when holds_later or (later_contact is null and held = 0) then 'agreed'
                   when earlier_contact is null and held = 0 then 'inserted'
                   when held <> 1 or holds_earlier is not true then 'conflict'
                   when later_contact is null then 'deleted'
                   else 'updated' end"""


def merge_later_phones(
    database: Database, staged: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Merge phones from a later legacy ``snapshot``, using the ``staged`` employees as the base.

    Returns each slot that the legacy system changed, with its ``outcome``: 'agreed' (already up to
    date), 'conflict', 'inserted', 'deleted' or 'updated'. Conflicts are also stored in
    ``PHONE_CONFLICTS`` for review. Contacts are modified in a single write; reruns are idempotent.
    """
    slots = materialize(find_changed_slots(staged, snapshot))
    existing = database.read(STAMPED_CONTACT)
    phone = rtrim("contact")
    slot_stats = (
        join_skewed(existing, slots, CONTACT_SLOT_KEY, "inner")
        .groupBy(*CONTACT_SLOT_KEY)
        .agg(
            count("*").alias("held"),
            F.min("contact_id").alias("contact_id"),
            bool_or(phone == col("earlier_contact")).alias("holds_earlier"),
            bool_or(phone == col("later_contact")).alias("holds_later"),
        )
    )
    outcomes = slots.join(slot_stats, CONTACT_SLOT_KEY, "left").fillna({"held": 0})
    outcomes = materialize(
        outcomes.selectExpr(
            *slots.columns, "contact_id", f"{_MERGE_OUTCOME_EXPR} as outcome"
        )
    )
    database.replace(PHONE_CONFLICTS, outcomes.filter("outcome = 'conflict'"))

    start_key = get_next_key(database, existing, "contact_id")
    advance_key_watermark(database, "contact_id", start_key)
    inserted = number_rows(
        outcomes.filter("outcome = 'inserted'"),
        "contact_id",
        CONTACT_SLOT_KEY,
        start_key,
    )
    stamps = existing.select("contact_id", "created", "edited")
    changed = outcomes.filter("outcome in ('updated', 'deleted')").join(
        stamps, "contact_id"
    )
    rows = changed.unionByName(inserted, allowMissingColumns=True)
    rows = rows.selectExpr(
        "*", "later_contact as contact", "outcome = 'deleted' as removed"
    )
    database.upsert(STAMPED_CONTACT, rows)
    return outcomes.drop("contact_id")


def find_changed_slots(staged: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return slots whose valid number changed, for staged employees still in ``snapshot``."""
    columns = LEGACY_PHONE_COLUMNS.items()
    parsed = (parse_phone(name).alias(f"later{type_id}") for type_id, name in columns)
    slots = (
        struct(
            lit(type_id).cast("bigint").alias("contact_type_id"),
            valid_number_or_null(name).cast("string").alias("earlier_contact"),
            valid_number_or_null(f"later{type_id}")
            .cast("string")
            .alias("later_contact"),
        )
        for type_id, name in STAGED_PHONE_COLUMNS.items()
    )
    return (
        staged.join(snapshot.select(col("id").alias("old_id"), *parsed), "old_id")
        .select("employee_id", inline(array(*slots)))
        .filter("earlier_contact is distinct from later_contact")
    )


def with_slot_contacts(slots: DataFrame, database: Database) -> DataFrame:
    """Add a ``contacts`` array of each slot's current contacts, sorted by ``contact_id``."""
    contacts_agg = sort_array(collect_list(struct("contact_id", "contact"))).alias(
        "contacts"
    )
    slot_contacts = (
        semi_join(database.read(CONTACT), slots, CONTACT_SLOT_KEY)
        .groupBy(*CONTACT_SLOT_KEY)
        .agg(contacts_agg)
    )
    return slots.join(slot_contacts, CONTACT_SLOT_KEY, "left").withColumn(
        "contacts", coalesce("contacts", array())
    )
