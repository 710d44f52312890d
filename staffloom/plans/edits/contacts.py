"""Insert and update contacts. Inserts use the keys supplied by the feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, max_by, struct

from staffloom.operators.constraints import DUPLICATE_KEY
from staffloom.operators.joins import join_skewed, filter_new_rows
from staffloom.operators.mutations import first_per_key
from staffloom.parallel import run_concurrently
from staffloom.plans.edits.changes import (
    INSERT,
    CHANGE_STAMP_TYPE,
    UPDATE,
    get_quarantine_table,
    validate_changes,
    get_updated_rows,
    with_change_stamps,
)
from staffloom.schemas.feeds import CONTACT_CHANGES
from staffloom.schemas.staff import CONTACT
from staffloom.schemas.table import Table
from staffloom.scratch import checkpoint
from staffloom.sources.database import Database

CONTACT_VALUE_COLUMNS = ("employee_id", "contact", "contact_type_id")

STAMPED_CONTACT = with_change_stamps(CONTACT)
MERGED_CONTACT = STAMPED_CONTACT.plus(applied_changes="bigint")
REJECTED_CONTACT_CHANGES = get_quarantine_table(CONTACT_CHANGES)

_CHANGE_STRUCT_TYPE = f"struct<stamp: {CHANGE_STAMP_TYPE}, employee_id: bigint, contact: string, contact_type_id: bigint>"

# For a non-migrated key, only the first insert and last update streamed so far determine its row.
NET_CONTACT_CHANGES = Table(
    "deciding_contact_changes",
    {
        "contact_id": "bigint",
        "first_insert": _CHANGE_STRUCT_TYPE,
        "last_update": _CHANGE_STRUCT_TYPE,
    },
    key=("contact_id",),
)


def read_edited_contacts(database: Database) -> DataFrame:
    """Read the stored contacts, each with the ID of the last change applied to it."""
    return database.read(STAMPED_CONTACT).select(*CONTACT.columns, "edited.change_id")


def validate_contact_changes(
    feed: DataFrame, *change_kinds: str
) -> tuple[DataFrame, DataFrame]:
    """Split contact changes of the given kinds into valid and rejected rows."""
    return validate_changes(feed, change_kinds, CONTACT, list(CONTACT.columns))


def insert_contacts(database: Database, feed: DataFrame) -> None:
    """Append the feed's inserts, keeping the earliest valid insert for each new key."""
    inserts, invalid = validate_contact_changes(feed, INSERT)
    existing = database.read(STAMPED_CONTACT)
    inserted = get_inserted_rows(existing, inserts)
    rejected = invalid.unionByName(
        find_conflicting_inserts(inserts, existing.unionByName(inserted))
    )
    run_concurrently(
        database.spark,
        [
            lambda: database.append(STAMPED_CONTACT, inserted),
            lambda: database.upsert(REJECTED_CONTACT_CHANGES, rejected),
        ],
    )


def update_contacts(database: Database, feed: DataFrame) -> None:
    """Apply the feed's updates to employee, number and contact type. Unknown keys are ignored."""
    updates, rejected = validate_contact_changes(feed, UPDATE)
    updated = get_updated_rows(
        database.read(STAMPED_CONTACT), updates, CONTACT.key, CONTACT_VALUE_COLUMNS
    )
    run_concurrently(
        database.spark,
        [
            lambda: database.upsert(STAMPED_CONTACT, updated),
            lambda: database.upsert(REJECTED_CONTACT_CHANGES, rejected),
        ],
    )


def apply_contact_changes(database: Database, feed: DataFrame) -> DataFrame:
    """Merge inserts and updates in a single upsert, as if applied sequentially in stamp order.

    Returns the upserted rows. ``applied_changes`` counts each row's changes in this merge.
    """
    changes, invalid = validate_contact_changes(feed, INSERT, UPDATE)
    existing = database.read(STAMPED_CONTACT)
    inserted = get_inserted_rows(existing, changes)
    rejected = invalid.unionByName(
        find_conflicting_inserts(changes, existing.unionByName(inserted))
    )

    def merge() -> DataFrame:
        latest_row = max_by(struct(*STAMPED_CONTACT.columns), "edited")
        merged = checkpoint(
            build_row_versions(existing, inserted, changes)
            .groupBy("contact_id")
            .agg(latest_row.alias("row"), count("*").alias("applied_changes"))
            .select("row.*", "applied_changes")
        )
        database.upsert(MERGED_CONTACT, merged)
        return merged

    merged, _ = run_concurrently(
        database.spark,
        [merge, lambda: database.upsert(REJECTED_CONTACT_CHANGES, rejected)],
    )
    return merged


def get_inserted_rows(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the earliest insert in the valid ``changes`` for each key not in ``existing``."""
    inserts = changes.filter(col("change_kind") == INSERT).selectExpr(
        *CONTACT.columns, "stamp as created", "stamp as edited"
    )
    first_inserts = first_per_key(inserts, CONTACT.key, "created")
    return checkpoint(filter_new_rows(first_inserts, existing, "contact_id"))


def build_row_versions(
    existing: DataFrame, inserted: DataFrame, changes: DataFrame
) -> DataFrame:
    """Build one row version for each of the valid ``changes`` that takes effect.

    ``inserted`` is the result of ``get_inserted_rows`` for the same changes. An update applies
    only if its key exists as of its stamp.
    """
    updates = changes.filter(col("change_kind") == UPDATE).select(
        *CONTACT.columns, "stamp"
    )
    stamps = existing.unionByName(inserted).select("contact_id", "created", "edited")
    return (
        join_skewed(updates.distinct(), stamps, "contact_id", "inner")
        .filter("edited is null or stamp > edited")
        .selectExpr(*CONTACT.columns, "created", "stamp as edited")
        .unionByName(inserted)
    )


def find_conflicting_inserts(changes: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return valid inserts that created no row in ``contacts`` because of a duplicate key."""
    inserts = changes.filter(col("change_kind") == INSERT)
    applied_ids = contacts.filter("created is not null").select("created.change_id")
    conflicts = (
        inserts.drop("stamp").distinct().join(applied_ids, "change_id", "left_anti")
    )
    return conflicts.withColumn("reject_reason", lit(DUPLICATE_KEY))


def preview_change_outcomes(database: Database, feed: DataFrame) -> DataFrame:
    """Return the outcome of each change in a dry run of ``apply_contact_changes``.

    In addition to 'applied' and the reject reasons, this reports changes that would be silently
    dropped: 'unknown_kind' and, for updates, 'unknown_key' or 'older_than_row'.
    """
    changes, invalid = validate_contact_changes(feed, INSERT, UPDATE)
    existing = database.read(STAMPED_CONTACT)
    stamps = existing.unionByName(get_inserted_rows(existing, changes)).selectExpr(
        "contact_id", "created", "edited", "true as is_known"
    )
    outcome = f"""case when stamp in (created, edited) then 'applied'
                       when change_kind = '{INSERT}' then '{DUPLICATE_KEY}'
                       when is_known is null then 'unknown_key'
                       when stamp < edited then 'older_than_row'
                       else 'applied' end"""
    output_columns = ("change_id", "change_kind", "contact_id")
    unknown = (
        feed.filter(~col("change_kind").isin(INSERT, UPDATE))
        .select(*output_columns)
        .distinct()
    )
    return (
        join_skewed(
            changes.select(*output_columns, "stamp").distinct(), stamps, "contact_id"
        )
        .selectExpr(*output_columns, f"{outcome} as outcome")
        .union(invalid.select(*output_columns, "reject_reason"))
        .union(unknown.withColumn("outcome", lit("unknown_kind")))
    )
