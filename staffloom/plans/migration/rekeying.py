"""Remap account recovery answers to the new employee keys after a reload.

A reload does not update the answer tables, so until they are rekeyed an answer may unlock the
account of a different employee who now has that ``employee_id``.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from staffloom.operators.joins import join_skewed
from staffloom.parallel import run_concurrently
from staffloom.plans.edits.answers import STAMPED_ANSWER
from staffloom.schemas.staff import ANSWER_WIDE
from staffloom.schemas.staging import STAGED_EMPLOYEE
from staffloom.schemas.table import Table
from staffloom.scratch import checkpoint
from staffloom.sources.database import Database

ANSWER_TABLES = (STAMPED_ANSWER, ANSWER_WIDE)

# Snapshot of the keys the answer tables still reference. Exists from a reload until rekeying ends.
PREVIOUS_KEYS = Table(
    "former_keys", {"employee_id": "bigint", "old_id": "bigint"}, key=("employee_id",)
)


def unowned(table: Table) -> Table:
    """Return the quarantine table for answers with no staged employee, including the legacy ID."""
    return replace(table, name=f"unowned_{table.name}", key=()).plus(old_id="bigint")


def save_previous_keys(database: Database) -> None:
    """Snapshot the employee keys before a reload replaces them, if any answer table exists."""
    has_answers = any(map(database.exists, ANSWER_TABLES))
    if (
        has_answers
        and database.exists(STAGED_EMPLOYEE)
        and not database.exists(PREVIOUS_KEYS)
    ):
        database.replace(PREVIOUS_KEYS, database.read(STAGED_EMPLOYEE))


def rekey_answers(database: Database) -> None:
    """Remap both answer tables to the current employee keys and quarantine orphaned rows.

    Run this after a reload and before any edit or further reload. The operation is idempotent.
    """
    if not database.exists(PREVIOUS_KEYS):
        return
    current_keys = database.read(STAGED_EMPLOYEE).selectExpr(
        "old_id", "employee_id as new_id"
    )
    key_mapping = checkpoint(
        database.read(PREVIOUS_KEYS).join(current_keys, "old_id", "left")
    )
    tag = f"rekeyed-{database.revision(PREVIOUS_KEYS)}"
    pending_steps = [
        partial(_rekey_table, database, table, key_mapping, tag)
        for table in ANSWER_TABLES
        if database.exists(table) and not database.has_tag(table, tag)
    ]
    run_concurrently(database.spark, pending_steps)
    database.drop(PREVIOUS_KEYS)


def _rekey_table(database: Database, table: Table, moves: DataFrame, tag: str) -> None:
    rows = checkpoint(join_skewed(database.read(table), moves, "employee_id"))
    database.append_once(unowned(table), rows.filter("new_id is null"), tag)
    matched = rows.filter("new_id is not null").drop("employee_id")
    database.replace(table, matched.withColumnRenamed("new_id", "employee_id"), tag)
