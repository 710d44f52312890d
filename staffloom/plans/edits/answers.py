"""Insert and update recovery answers. New answers get generated keys."""

from pyspark.sql import DataFrame

from staffloom.operators.constraints import require_unique_key
from staffloom.operators.joins import filter_new_rows, anti_join
from staffloom.operators.mutations import last_per_key, next_key, with_generated_keys
from staffloom.operators.ordering import number_rows
from staffloom.operators.pruning import key_range_predicate
from staffloom.parallel import run_concurrently
from staffloom.plans.edits.changes import (
    INSERT,
    UPDATE,
    get_quarantine_table,
    validate_changes,
    get_updated_rows,
    with_change_stamps,
)
from staffloom.schemas.feeds import ANSWER_CHANGES
from staffloom.schemas.staff import ANSWER_LONG
from staffloom.scratch import checkpoint
from staffloom.sources.database import Database

ANSWER_VALUE_COLUMNS = ("question_number", "question_id", "answer")
ANSWER_SLOT_KEY = ("employee_id", "question_number")

# ``origin`` is 'wide' for answers backfilled from the older wide table, and null otherwise.
STAMPED_ANSWER = with_change_stamps(ANSWER_LONG).plus(origin="string")
REJECTED_ANSWER_CHANGES = get_quarantine_table(ANSWER_CHANGES)

_FIRST_KEY_TAG_PREFIX = "keys-from-"


def read_edited_answers(database: Database) -> DataFrame:
    """Read the stored answers, each with the ID of the last change applied to it."""
    return database.read(STAMPED_ANSWER).select(
        *ANSWER_LONG.columns, "edited.change_id"
    )


def insert_answers(database: Database, feed: DataFrame) -> None:
    """Append the feed's inserts, assigning consecutive keys in stamp order.

    Previously applied inserts are skipped, so replaying a feed is idempotent.
    """
    inserts, rejected = validate_changes(
        feed, [INSERT], ANSWER_LONG, ["employee_id", *ANSWER_VALUE_COLUMNS]
    )
    existing = database.read(STAMPED_ANSWER)

    def append() -> None:
        in_key_range = key_range_predicate(
            inserts, "change_id", stored_as="created.change_id"
        )
        applied_ids = existing.filter(in_key_range).select("created.change_id")
        pending = checkpoint(
            filter_new_rows(inserts.distinct(), applied_ids, "change_id")
        )
        start_key = _next_answer_key(database, existing)
        rows = number_rows(
            pending, "employee_answer_id", ["changed_at", "change_id"], start_key
        )
        lineage_exprs = ("stamp as created", "stamp as edited", "null as origin")
        rows = rows.selectExpr(*ANSWER_LONG.columns, *lineage_exprs)
        database.append(STAMPED_ANSWER, rows, f"{_FIRST_KEY_TAG_PREFIX}{start_key}")

    run_concurrently(
        database.spark,
        [append, lambda: database.upsert(REJECTED_ANSWER_CHANGES, rejected)],
    )


def update_answers(database: Database, feed: DataFrame) -> None:
    """Apply updates to question number, question ID and answer. ``employee_id`` never changes."""
    updates, rejected = validate_changes(
        feed, [UPDATE], ANSWER_LONG, ANSWER_VALUE_COLUMNS
    )

    def update() -> None:
        existing = database.read(STAMPED_ANSWER).filter(
            key_range_predicate(updates, "employee_answer_id")
        )
        updated = get_updated_rows(
            existing, updates, ANSWER_LONG.key, ANSWER_VALUE_COLUMNS
        )
        database.upsert(STAMPED_ANSWER, updated)

    run_concurrently(
        database.spark,
        [update, lambda: database.upsert(REJECTED_ANSWER_CHANGES, rejected)],
    )


def unpivot_wide_answers(wide: DataFrame) -> DataFrame:
    """Unpivot each row of the older two-answer table into two long-format rows."""
    return wide.selectExpr(
        "employee_answer_id",
        "employee_id",
        "stack(2, 1, question1_id, answer1, 2, question2_id, answer2)"
        " as (question_number, question_id, answer)",
    )


def unpivot_latest_wide_answers(wide: DataFrame) -> DataFrame:
    """Apply ``unpivot_wide_answers`` to each employee's latest row."""
    return unpivot_wide_answers(
        last_per_key(wide, ["employee_id"], "employee_answer_id")
    )


def merge_wide_answers(database: Database, wide: DataFrame) -> None:
    """Append wide-table answers whose (employee, question number) is not in the long table."""
    existing = database.read(STAMPED_ANSWER)
    missing = checkpoint(
        anti_join(unpivot_latest_wide_answers(wide), existing, ANSWER_SLOT_KEY)
    )
    rows = with_generated_keys(
        existing, missing, "employee_answer_id", ANSWER_SLOT_KEY
    ).selectExpr(
        *ANSWER_LONG.columns, "null as created", "null as edited", "'wide' as origin"
    )
    require_unique_key(existing.unionByName(rows), ANSWER_LONG)
    database.append(STAMPED_ANSWER, rows)


def _next_answer_key(database: Database, existing: DataFrame) -> int:
    """Return the next key, using the last insert's first-key tag to avoid scanning lower keys."""
    tag = database.last_tag(STAMPED_ANSWER) or ""
    lower_bound = (
        int(tag.removeprefix(_FIRST_KEY_TAG_PREFIX))
        if tag.startswith(_FIRST_KEY_TAG_PREFIX)
        else 1
    )
    recent = existing.filter(f"employee_answer_id >= {lower_bound}L")
    return max(next_key(recent, "employee_answer_id"), lower_bound)
