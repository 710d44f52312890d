"""Sessionize each caller's requests to help detect bulk contact scraping.

Spark's session windows emit only after the watermark passes and drop late data. Sessions are
stored in a table instead, so late requests can still extend or merge them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from staffloom.operators.pruning import key_range_predicate
from staffloom.schemas.table import Table
from staffloom.streaming.runner import StreamRunner

_COUNT_COLUMNS = ("requests", "phone_requests", "employee_requests")

LOOKUP_SESSIONS = Table(
    "lookup_sessions",
    {
        "caller_id": "bigint",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    },
    key=("caller_id", "session_start"),
)


def track_lookup_sessions(
    runner: StreamRunner, requests: DataFrame, gap_minutes: int = 30
) -> StreamingQuery:
    """Upsert sessions for known callers. Inactivity over ``gap_minutes`` starts a new session."""
    database = runner.database

    def upsert_sessions(batch: DataFrame, tag: str) -> None:
        # Collect the timestamp as a string to avoid time zone conversion.
        cutoff = expr(f"string(min(requested_at) - interval {gap_minutes} minutes)")
        is_recent = col("session_end") >= lit(batch.agg(cutoff).first()[0]).cast(
            "timestamp_ntz"
        )
        is_candidate = is_recent & key_range_predicate(batch, "caller_id")
        sessions = database.read_or_empty(LOOKUP_SESSIONS).filter(is_candidate)
        database.upsert(
            LOOKUP_SESSIONS, compute_session_changes(sessions, batch, gap_minutes), tag
        )

    unique_requests = requests.filter("caller_id is not null").dropDuplicates(
        ["request_id"]
    )
    return runner.write_once(
        "lookup_sessions", unique_requests, LOOKUP_SESSIONS, upsert_sessions
    )


def compute_session_changes(
    sessions: DataFrame, requests: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return new and updated sessions, marking those merged into another as ``removed``.

    Requests in the same ``gap_minutes`` tumbling window always share a session, so they are
    pre-aggregated into time buckets. The window functions then process only one or two rows per
    caller and bucket, regardless of request volume.
    """
    gap = f"interval {gap_minutes} minutes"
    buckets = requests.groupBy(
        "caller_id", window("requested_at", f"{gap_minutes} minutes")
    ).agg(
        F.min("requested_at").alias("session_start"),
        F.max("requested_at").alias("session_end"),
        count("*").alias("requests"),
        count("phone").alias("phone_requests"),
        count("employee_id").alias("employee_requests"),
        lit(False).alias("is_stored"),
    )
    time_bounds = requests.groupBy("caller_id").agg(
        expr(f"min(requested_at) - {gap} as earliest"),
        expr(f"max(requested_at) + {gap} as latest"),
    )
    candidate_sessions = (
        sessions.join(time_bounds, "caller_id")
        .filter("session_end >= earliest and session_start <= latest")
        .selectExpr(*sessions.columns, "true as is_stored")
    )

    caller_window = Window.partitionBy("caller_id").orderBy(
        "session_start", desc("is_stored")
    )
    preceding_window = caller_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_expiry = F.max(expr(f"session_end + {gap}")).over(preceding_window)
    starts_session = coalesce(col("session_start") > previous_expiry, lit(True))
    session_window = Window.partitionBy("caller_id", "session")
    return (
        buckets.drop("window")
        .unionByName(candidate_sessions)
        .withColumn("opens", starts_session)
        .withColumn("session", count_if("opens").over(caller_window))
        .select(
            "caller_id",
            "session_start",
            F.max("session_end").over(session_window).alias("session_end"),
            *(F.sum(name).over(session_window).alias(name) for name in _COUNT_COLUMNS),
            expr("not opens").alias("removed"),
            bool_and("is_stored").over(session_window).alias("unchanged"),
            "is_stored",
        )
        .filter("not unchanged and (is_stored or not removed)")
        .drop("unchanged", "is_stored")
    )
