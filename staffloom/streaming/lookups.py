"""Serve streaming directory lookups and aggregate hourly request metrics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, isnotnull, rtrim, when, window
from pyspark.sql.streaming import StreamingQuery

from staffloom.functions.text import display_name
from staffloom.operators.joins import flag_matched, join_skewed, semi_join
from staffloom.operators.pruning import key_range_predicate
from staffloom.schemas.staff import CONTACT, EMPLOYEE
from staffloom.schemas.table import Table
from staffloom.sources.database import Database
from staffloom.streaming.runner import StreamRunner

_REPLY_COLUMNS = {
    "match_count": "bigint",
    "employee_id": "bigint",
    "display_name": "string",
}

PHONE_HOLDERS = Table(
    "phone_holders", {"number": "string", **_REPLY_COLUMNS}, key=("number",)
)

DISTINCT_PHONE_NUMBERS = Table("held_numbers", {"number": "string"}, key=("number",))

PHONE_REPLIES = Table(
    "phone_replies",
    {"request_id": "bigint", "phone": "string", **_REPLY_COLUMNS},
    key=("request_id",),
)

_HOURLY_COUNT_COLUMNS = ("requests", "callers", "misses")

HOURLY_LOOKUPS = Table(
    "hourly_lookups",
    {
        "hour_start": "timestamp_ntz",
        "request_kind": "string",
        **dict.fromkeys(_HOURLY_COUNT_COLUMNS, "bigint"),
    },
    key=("hour_start", "request_kind"),
)


def phone_holders(database: Database) -> DataFrame:
    """Return the precomputed reply for every phone number that belongs to a loaded employee.

    The result is materialized and refreshed only when employees or contacts change, so a hot key
    such as a help desk number is aggregated once rather than once per request.
    """
    return _materialize_sorted_by_number(
        database, PHONE_HOLDERS, _count_holders, EMPLOYEE, CONTACT
    )


def _materialize_sorted_by_number(
    database: Database,
    table: Table,
    build_df: Callable[[Database], DataFrame],
    *sources: Table,
) -> DataFrame:
    """Read a derived table, rebuilding it if stale. Sorting by number enables data skipping."""
    revision_tag = "-".join(str(database.revision(source)) for source in sources)
    if database.last_tag(table) == revision_tag:
        return database.read(table)
    return database.replace(table, build_df(database).orderBy("number"), revision_tag)


def _get_distinct_numbers(database: Database) -> DataFrame:
    return (
        database.read(CONTACT)
        .select(rtrim("contact").alias("number"))
        .dropna()
        .distinct()
    )


def _count_holders(database: Database) -> DataFrame:
    names_df = database.read(EMPLOYEE).select(
        "employee_id", display_name().alias("display_name")
    )
    match_counts_df = (
        join_skewed(database.read(CONTACT), names_df, "employee_id", "left_semi")
        .filter("contact is not null")
        .groupBy(rtrim("contact").alias("number"))
        .agg(
            count_distinct("employee_id").alias("match_count"),
            F.min("employee_id").alias("employee_id"),
        )
    )
    return join_skewed(match_counts_df, names_df, "employee_id")


def answer_phone_lookups(runner: StreamRunner, requests: DataFrame) -> StreamingQuery:
    """Append one reply per phone lookup, with the match count and the lowest-ID employee."""
    database = runner.database

    def write_replies(batch_df: DataFrame, tag: str) -> None:
        pruned_df = phone_holders(database).filter(
            key_range_predicate(batch_df, "number")
        )
        matched_df = semi_join(pruned_df, batch_df, "number")
        replies_df = join_skewed(batch_df, matched_df, "number").fillna(
            {"match_count": 0}
        )
        database.append(PHONE_REPLIES, replies_df, tag)

    phone_requests_df = (
        requests.filter("phone is not null")
        .selectExpr("request_id", "phone", "rtrim(phone) as number")
        .dropDuplicates(["request_id"])
    )
    return runner.write_once(
        "phone_lookups", phone_requests_df, PHONE_REPLIES, write_replies
    )


def count_hourly_lookups(runner: StreamRunner, requests: DataFrame) -> StreamingQuery:
    """Count requests, distinct callers and misses per hourly tumbling window and request kind.

    The stream is deduplicated in two branches: one by request ID, and one by caller, hour and
    kind. This makes all three counts exact and additive across micro-batches.
    """
    database = runner.database
    key = HOURLY_LOOKUPS.key

    def upsert_counts(batch_df: DataFrame, tag: str) -> None:
        numbers_df = _materialize_sorted_by_number(
            database, DISTINCT_PHONE_NUMBERS, _get_distinct_numbers, CONTACT
        )
        flagged_df = batch_df
        for join_key, lookup_df in (
            ("number", numbers_df),
            ("employee_id", database.read(CONTACT)),
        ):
            pruned_df = lookup_df.filter(key_range_predicate(batch_df, join_key))
            lookup_keys_df, batch_keys_df = (
                df.select(join_key).distinct() for df in (pruned_df, batch_df)
            )
            matched_keys_df = lookup_keys_df.join(batch_keys_df, join_key, "left_semi")
            flagged_df = flag_matched(
                flagged_df, matched_keys_df, join_key, f"{join_key}_found"
            )
        is_hit = "if(request_kind = 'phone', number_found, employee_id_found)"
        counts_df = flagged_df.selectExpr(
            *key,
            "bigint(request_id is not null) as requests",
            "bigint(caller_id is not null) as callers",
            f"bigint(request_id is not null and not {is_hit}) as misses",
        )
        existing_df = semi_join(database.read_or_empty(HOURLY_LOOKUPS), batch_df, key)
        sums = (F.sum(name).alias(name) for name in _HOURLY_COUNT_COLUMNS)
        database.upsert(
            HOURLY_LOOKUPS,
            counts_df.unionByName(existing_df).groupBy(*key).agg(*sums),
            tag,
        )

    request_kind = when(isnotnull("phone"), "phone").when(
        isnotnull("employee_id"), "employee"
    )
    enriched_df = requests.select(
        "*",
        window("requested_at", "1 hour")["start"].alias("hour_start"),
        request_kind.otherwise("empty").alias("request_kind"),
        rtrim("phone").alias("number"),
    )
    request_events_df = enriched_df.select(*key, "request_id", "number", "employee_id")
    callers_df = enriched_df.select(*key, "caller_id").dropna().distinct()
    events_df = request_events_df.dropDuplicates(["request_id"]).unionByName(
        callers_df, allowMissingColumns=True
    )
    return runner.write_once("hourly_lookups", events_df, HOURLY_LOOKUPS, upsert_counts)
