"""Apply streaming change feeds to the contact and answer tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, struct, when
from pyspark.sql.streaming import StreamingQuery

from staffloom.operators.joins import semi_join
from staffloom.operators.pruning import key_range_predicate
from staffloom.parallel import run_concurrently
from staffloom.plans.edits.answers import insert_answers, update_answers
from staffloom.plans.edits.changes import INSERT, UPDATE
from staffloom.plans.edits.contacts import (
    CONTACT_VALUE_COLUMNS,
    NET_CONTACT_CHANGES,
    REJECTED_CONTACT_CHANGES,
    STAMPED_CONTACT,
    find_conflicting_inserts,
    validate_contact_changes,
)
from staffloom.scratch import checkpoint
from staffloom.sources.database import Database
from staffloom.streaming.runner import StreamRunner


def follow_contact_changes(runner: StreamRunner, feed: DataFrame) -> StreamingQuery:
    """Merge changes into the contact table in ``stamp`` order, regardless of arrival order."""
    return runner.for_each_batch(
        "contact_changes", feed, partial(_merge_batch, runner.database)
    )


def follow_answer_updates(runner: StreamRunner, feed: DataFrame) -> StreamingQuery:
    """Merge each batch of updates into the answer table; stale edits never overwrite newer ones."""
    return runner.for_each_batch(
        "answer_updates", feed, partial(update_answers, runner.database)
    )


def follow_answer_inserts(runner: StreamRunner, feed: DataFrame) -> StreamingQuery:
    """Append each new answer exactly once, assigning gapless sequential keys across batches."""
    return runner.for_each_batch(
        "answer_inserts", feed, partial(insert_answers, runner.database)
    )


def follow_answer_changes(runner: StreamRunner, feed: DataFrame) -> StreamingQuery:
    """Apply inserts and updates in one query, so that the answer table has a single writer."""

    def process_batch(batch_df: DataFrame) -> None:
        insert_answers(runner.database, batch_df)
        update_answers(runner.database, batch_df)

    return runner.for_each_batch("answer_changes", feed, process_batch)


def _merge_batch(database: Database, feed: DataFrame) -> None:
    """Merge one micro-batch of contact changes, which may supersede those of earlier batches.

    An update is buffered in ``NET_CONTACT_CHANGES`` until its insert arrives, and an insert with
    an earlier stamp replaces the existing insert for its key. That state table is written last,
    so that an interrupted batch is retried from the same state.
    """
    changes_df, invalid_df = validate_contact_changes(feed, INSERT, UPDATE)
    in_key_range = key_range_predicate(changes_df, "contact_id")
    state_df, contacts_df = (
        semi_join(df.filter(in_key_range), changes_df, "contact_id")
        for df in (
            database.read_or_empty(NET_CONTACT_CHANGES),
            database.read(STAMPED_CONTACT),
        )
    )
    resolved_df = checkpoint(
        _resolve_effective_changes(
            _select_deciding_changes(changes_df, state_df), contacts_df
        )
    )

    upserts_df = resolved_df.filter("latest is not null").selectExpr(
        "contact_id", "latest.*", "created", "latest.stamp as edited"
    )
    prior_inserts_df = resolved_df.filter("former_insert is not null").selectExpr(
        "contact_id",
        "former_insert.*",
        "former_insert.stamp.*",
        f"'{INSERT}' as change_kind",
    )
    rejected_df = invalid_df.unionByName(
        find_conflicting_inserts(changes_df.unionByName(prior_inserts_df), resolved_df)
    )
    run_concurrently(
        database.spark,
        [
            lambda: database.upsert(STAMPED_CONTACT, upserts_df),
            lambda: database.upsert(REJECTED_CONTACT_CHANGES, rejected_df),
        ],
    )
    database.upsert(
        NET_CONTACT_CHANGES,
        resolved_df.filter("is_stored is null or created is not null"),
    )


def _select_deciding_changes(changes_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return each key's earliest insert, latest update and earliest insert before this batch."""
    change = struct("stamp", *CONTACT_VALUE_COLUMNS)
    change_kind = col("change_kind")
    incoming_df = changes_df.select(
        "contact_id",
        when(change_kind == INSERT, change).alias("first_insert"),
        when(change_kind == UPDATE, change).alias("last_update"),
    )
    return (
        state_df.withColumn("former_insert", col("first_insert"))
        .unionByName(incoming_df, allowMissingColumns=True)
        .groupBy("contact_id")
        .agg(
            F.min("first_insert").alias("first_insert"),
            F.max("last_update").alias("last_update"),
            F.min("former_insert").alias("former_insert"),
        )
    )


def _resolve_effective_changes(
    net_changes_df: DataFrame, contacts_df: DataFrame
) -> DataFrame:
    """Add each key's ``created`` stamp and its ``latest`` effective change, if any."""
    value_columns = ", ".join(CONTACT_VALUE_COLUMNS)
    existing_df = contacts_df.selectExpr(
        "contact_id",
        "true as is_stored",
        "created",
        f"if(edited <=> created, null, struct(edited as stamp, {value_columns})) as stored_update",
    )
    insert_applies = expr("is_stored is null or first_insert.stamp < created")
    row_exists = expr("is_stored or insert is not null")
    return (
        net_changes_df.join(existing_df, "contact_id", "left")
        .withColumn("insert", when(insert_applies, col("first_insert")))
        .withColumn("created", coalesce("insert.stamp", "created"))
        .withColumn(
            "update", expr("if(last_update.stamp < created, null, last_update)")
        )
        .withColumn(
            "latest", when(row_exists, greatest("insert", "update", "stored_update"))
        )
    )
