"""SCD Type 2 contact history and point-in-time lookups against it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, rtrim, struct

from staffloom.operators.joins import semi_join
from staffloom.operators.ordering import SkewAwareWindow
from staffloom.plans.edits.changes import INSERT, UPDATE
from staffloom.plans.edits.contacts import (
    CONTACT_VALUE_COLUMNS,
    STAMPED_CONTACT,
    get_inserted_rows,
    build_row_versions,
    validate_contact_changes,
)
from staffloom.schemas.staff import CONTACT
from staffloom.schemas.table import Table
from staffloom.scratch import checkpoint, materialize
from staffloom.sources.database import Database

CONTACT_HISTORY = Table(
    "contact_history",
    {
        "contact_id": "bigint",
        "version": "int",
        "employee_id": "bigint",
        "contact": "string",
        "contact_type_id": "bigint",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
    key=("contact_id", "version"),
)

_TIME_ORDER = ("valid_from", "change_id")


def record_contact_history(database: Database, feed: DataFrame) -> DataFrame:
    """Build the history from the stored contacts and ``feed``, write it and read it back.

    An existing or inserted row is version 1, and each update that changes a value adds a version.
    ``valid_from`` is inclusive and ``valid_to`` is exclusive; null means unbounded. The contact
    table itself is not modified.
    """
    changes, _ = validate_contact_changes(feed, INSERT, UPDATE)
    existing = database.read(STAMPED_CONTACT)
    applied = materialize(
        _select_history_columns(
            build_row_versions(existing, get_inserted_rows(existing, changes), changes)
        )
    )
    changed_ids = applied.select("contact_id").distinct()

    timeline = _select_history_columns(
        existing.join(changed_ids, "contact_id", "left_semi")
    ).unionByName(applied)
    versions = _build_scd2_versions(
        timeline, SkewAwareWindow(applied, CONTACT.key, _TIME_ORDER)
    )
    unchanged = _select_history_columns(
        existing.join(changed_ids, "contact_id", "left_anti")
    )
    history = versions.unionByName(
        unchanged.withColumn("version", lit(1)), allowMissingColumns=True
    )
    return database.replace(CONTACT_HISTORY, history)


def _select_history_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *CONTACT.columns, "edited.changed_at as valid_from", "edited.change_id"
    )


def _build_scd2_versions(timeline: DataFrame, window: SkewAwareWindow) -> DataFrame:
    """Drop consecutive duplicates, number the versions and set ``valid_to`` from the next one."""

    def checkpoint_if_skewed(df: DataFrame) -> DataFrame:
        return checkpoint(df) if window.splits_groups else df

    values = struct(*CONTACT_VALUE_COLUMNS)
    # Emulate lag(): the max (time, values) struct over preceding rows is the previous row.
    previous = {"previous": struct(*_TIME_ORDER, values.alias("values"))}
    with_previous = window.running(
        checkpoint_if_skewed(timeline), previous, F.max, "before"
    )
    changed = with_previous.filter(~col("previous.values").eqNullSafe(values)).drop(
        "previous"
    )
    numbered = window.number(checkpoint_if_skewed(changed), "version")
    return window.running(
        checkpoint_if_skewed(numbered), {"valid_to": col("valid_from")}, F.min, "after"
    )


def phone_owners_at_request_time(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the contacts matching each phone search at request time, with IDs for a unique match.

    A shared number, such as a help desk's, has many owners and many searches, so a join would
    produce their Cartesian product. Instead, running sums are computed over each number's events
    in time order: a version adds 1 to the count and its IDs to two totals when it starts, and
    subtracts them when it ends. Whenever the count is 1, the totals are the IDs of the only match.
    """
    searches = (
        requests.filter("phone is not null")
        .selectExpr(
            "request_id", "phone", "rtrim(phone) as number", "requested_at as moment"
        )
        .distinct()
    )
    versions = history.withColumn("number", rtrim("contact"))
    events = (
        semi_join(versions, searches, "number")
        .selectExpr(
            "number",
            "contact_id",
            "version",
            "employee_id",
            "stack(2, valid_from, 1, valid_to, -1) as (moment, step)",
        )
        .filter("step = 1 or moment is not null")
    )
    timeline = checkpoint(searches.unionByName(events, allowMissingColumns=True))
    totals = {
        "holders": coalesce("step", lit(0)),
        "contact_total": expr("step * cast(contact_id as decimal(19, 0))"),
        "employee_total": expr("step * cast(employee_id as decimal(19, 0))"),
    }
    # Events have a null request_id, so they sort before searches with the same timestamp.
    window = SkewAwareWindow(
        timeline, ["number"], ["moment", "request_id", "contact_id", "version"]
    )
    return (
        window.running(timeline, totals)
        .filter("request_id is not null")
        .selectExpr(
            "request_id",
            "moment as requested_at",
            "phone",
            "holders as matching_contacts",
            "cast(if(holders = 1, contact_total, null) as bigint) as contact_id",
            "cast(if(holders = 1, employee_total, null) as bigint) as employee_id",
        )
    )
