"""Shared helpers for edit jobs: validate a change feed, order its changes and apply updates.

Changes are applied in order of their *stamp*, a ``(changed_at, change_id)`` struct. Each row
stores the stamp of its insert in ``created`` and the stamp of its latest change in ``edited``;
both are null if no feed has modified the row. A change applies only if it is newer than the row,
so late-arriving and duplicate changes are safe to process.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from staffloom.operators.constraints import violation_reason
from staffloom.operators.mutations import last_per_key
from staffloom.schemas.table import Table

INSERT = "insert"
UPDATE = "update"

CHANGE_STAMP_TYPE = "struct<changed_at: timestamp_ntz, change_id: bigint>"


def with_change_stamps(table: Table) -> Table:
    """Extend ``table`` with the ``created`` and ``edited`` columns used by the edit jobs."""
    return table.plus(created=CHANGE_STAMP_TYPE, edited=CHANGE_STAMP_TYPE)


def get_quarantine_table(feed: Table) -> Table:
    """Define the quarantine table for ``feed``: one row per rejected change, with its reason."""
    columns = {**feed.columns, "reject_reason": "string"}
    return Table(f"refused_{feed.name}", columns, key=("change_id",))


def validate_changes(
    feed: DataFrame, change_kinds: Sequence[str], table: Table, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Validate changes of the given kinds against ``table``'s constraints on ``columns``.

    Returns the valid changes with a ``stamp`` and the rejected changes with a ``reject_reason``.
    """
    required = [name for name in (*table.key, *table.required) if name in columns]
    max_lengths = {
        name: limit for name, limit in table.widths.items() if name in columns
    }
    checked = feed.filter(col("change_kind").isin(*change_kinds)).withColumn(
        "reject_reason", violation_reason(required, max_lengths)
    )
    valid = checked.filter("reject_reason is null").drop("reject_reason")
    return (
        valid.withColumn("stamp", struct("changed_at", "change_id")),
        checked.filter("reject_reason is not null").distinct(),
    )


def get_updated_rows(
    existing: DataFrame, updates: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return existing rows that have a newer update, with ``columns`` from the latest one."""
    latest_updates = last_per_key(updates.select(*key, *columns, "stamp"), key, "stamp")
    return (
        existing.drop(*columns)
        .join(latest_updates, list(key))
        .filter("edited is null or stamp > edited")
        .withColumn("edited", col("stamp"))
        .select(*existing.columns)
    )
