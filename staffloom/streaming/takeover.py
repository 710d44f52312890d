"""Alert when an employee's contact details are edited soon after their recovery answers."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from staffloom.operators.joins import join_many_to_many, filter_new_rows
from staffloom.operators.pruning import key_range_predicate
from staffloom.operators.reshape import union_tagged
from staffloom.schemas.table import Table
from staffloom.scratch import materialized
from staffloom.sources.database import Database
from staffloom.streaming.runner import StreamRunner

PAIRED_EDITS = Table(
    "paired_edits",
    {
        "employee_id": "bigint",
        "answer_change_id": "bigint",
        "contact_change_id": "bigint",
        "answer_changed_at": "timestamp_ntz",
        "contact_changed_at": "timestamp_ntz",
    },
    key=("answer_change_id", "contact_change_id"),
)

WINDOW_MINUTES = 60

_EDIT_COLUMNS = ("change_id", "employee_id", "changed_at")

# All processed edits. ``slot`` is the index of the edit's tumbling window since the Unix epoch.
SEEN_EDITS = Table(
    "seen_edits",
    {
        "slot": "bigint",
        "feed": "string",
        "change_id": "bigint",
        "employee_id": "bigint",
        "changed_at": "timestamp_ntz",
    },
    key=("slot", "feed", "change_id"),
)


def union_edits(answer_feed: DataFrame, contact_feed: DataFrame) -> DataFrame:
    """Union streaming or batch feeds into ``SEEN_EDITS`` columns, dropping null employee IDs."""
    feeds = {"answer": answer_feed, "contact": contact_feed}
    edits = {name: feed.select(*_EDIT_COLUMNS) for name, feed in feeds.items()}
    elapsed = "changed_at - timestamp_ntz '1970-01-01'"
    slot = expr(f"({elapsed}) div interval {WINDOW_MINUTES} minutes")
    return (
        union_tagged(edits, "feed")
        .filter("employee_id is not null")
        .withColumn("slot", slot)
    )


def paired_edits(answers: DataFrame, contacts: DataFrame) -> DataFrame:
    """Join each answer edit to the same employee's contact edits within the following hour.

    Each answer edit is exploded into its own time slot and the next, so only edits close in time
    are compared. Skewed (employee, slot) join keys are split across tasks.
    """

    def prepare_join_side(edits: DataFrame, feed: str, slot_expr: str) -> DataFrame:
        return (
            edits.filter(col("feed") == feed)
            .withColumn("slot", expr(slot_expr))
            .selectExpr(
                "xxhash64(employee_id, slot) as meeting",
                *(f"{name} as {feed}_{name}" for name in _EDIT_COLUMNS),
            )
        )

    answer_edits = prepare_join_side(
        answers, "answer", "explode(array(slot, slot + 1))"
    )
    window_end = f"answer_changed_at + interval {WINDOW_MINUTES} minutes"
    return (
        join_many_to_many(
            answer_edits,
            prepare_join_side(contacts, "contact", "slot"),
            "meeting",
            "inner",
        )
        .filter("answer_employee_id = contact_employee_id")
        .filter(f"contact_changed_at between answer_changed_at and {window_end}")
        .withColumnRenamed("answer_employee_id", "employee_id")
        .select(*PAIRED_EDITS.columns)
    )


def alert_on_paired_edits(
    runner: StreamRunner, answer_feed: DataFrame, contact_feed: DataFrame
) -> StreamingQuery:
    """Append each ``paired_edits`` match to the alerts table once, regardless of arrival order.

    Earlier edits are stored in a table because streaming join state could neither evict them nor
    split a hot key. Each batch reads only the time slots around its own edits.
    """
    edits = union_edits(answer_feed, contact_feed)
    return runner.for_each_batch(
        "edit_pairs", edits, partial(_pair_edits_in_batch, runner.database)
    )


def read_alerts(database: Database) -> DataFrame:
    """Return the alerts from committed batches only."""
    return database.read_or_empty(PAIRED_EDITS)


def _pair_edits_in_batch(database: Database, batch: DataFrame) -> None:
    """Append alerts before storing the edits, so a retried batch treats the same edits as new."""
    slots = batch.selectExpr("explode(sequence(slot - 1, slot + 1)) as slot")
    seen = database.read_or_empty(SEEN_EDITS).filter(key_range_predicate(slots, "slot"))
    tag = f"after-{database.revision(SEEN_EDITS)}"
    with materialized(
        database.spark, filter_new_rows(batch.distinct(), seen, SEEN_EDITS.key)
    ) as new:
        if database.last_tag(PAIRED_EDITS) != tag:
            pairs = paired_edits(new, seen.unionByName(new)).union(
                paired_edits(seen, new)
            )
            database.append(PAIRED_EDITS, pairs, tag)
        database.append(SEEN_EDITS, new.sortWithinPartitions("slot"))
