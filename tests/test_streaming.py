"""Streaming job tests covering multiple micro-batches, late and duplicate rows, and crash recovery."""

import os
from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from staffloom.plans.edits.answers import REJECTED_ANSWER_CHANGES, read_edited_answers
from staffloom.plans.edits.contacts import (
    REJECTED_CONTACT_CHANGES,
    apply_contact_changes,
    read_edited_contacts,
)
from staffloom.plans.migration.runner import Migration
from staffloom.schemas.feeds import ANSWER_CHANGES, CONTACT_CHANGES, LOOKUP_REQUESTS
from staffloom.schemas.staff import ANSWER_LONG, CONTACT
from staffloom.streaming import edits, lookups, sessions, takeover
from staffloom.streaming.runner import StreamRunner, read_feed
from tests.awkward import START, generate_edge_case_tables
from tests.builders import build_arrow_table, to_multiset, create_df
from tests.company import HELP_DESK_PHONE
from tests.crashes import CrashingDatabase
from tests.replay import replay_answer_updates, replay_contacts, validate_answer_changes

TABLES = generate_edge_case_tables()
REQUESTS = set(TABLES["lookup_requests"])
CONTACTS = [(key, key // 2, "5125550100", 1) for key in range(1, 25)]


class LandingZone:
    """A streaming source directory where each delivered file becomes one micro-batch."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.deliveries = 0

    def deliver(self, feed, rows):
        self.deliveries += 1
        path = self.folder / feed.name / f"{self.deliveries}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(build_arrow_table(feed, rows), path)
        os.utime(path, (path.stat().st_mtime + self.deliveries,) * 2)

    def run(self, job, database, *feeds):
        streams = [
            read_feed(self.spark, str(self.folder / feed.name), feed, 1)
            for feed in feeds
        ]
        query = job(StreamRunner(database, state_partitions=2), *streams)
        query.awaitTermination()
        return query


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


def run_with_injected_crash(landing, job, database, feed, crash_table):
    rows = TABLES[feed.name]
    landing.deliver(feed, rows[0::3])
    landing.run(job, database, feed)
    landing.deliver(feed, rows[1::3])
    with pytest.raises(StreamingQueryException, match="crashed"):
        landing.run(job, CrashingDatabase(database, crash_table), feed)
    landing.deliver(feed, rows[2::3])
    landing.run(job, database, feed)


def test_contact_changes_apply_in_event_time_order(spark, database, landing):
    database.replace(CONTACT, create_df(spark, CONTACT, CONTACTS))
    run_with_injected_crash(
        landing, edits.follow_contact_changes, database, CONTACT_CHANGES, CONTACT
    )
    expected, rejected = replay_contacts(CONTACTS, TABLES["contact_changes"])
    assert to_multiset(read_edited_contacts(database)) == to_multiset(expected)
    quarantine_df = database.read(REJECTED_CONTACT_CHANGES)
    assert to_multiset(quarantine_df, "change_id", "reject_reason") == to_multiset(
        [*rejected.items()]
    )


def test_contact_stream_resumes_from_batch_run(spark, database, landing):
    def make_change(id, kind, key, phone):
        return id, START + timedelta(hours=id), kind, key, 1, phone, 1

    batch = [
        make_change(2, "insert", 1, "b"),
        make_change(5, "update", 1, "e"),
        make_change(6, "insert", 2, "f"),
    ]
    late = [
        make_change(1, "insert", 1, "a"),
        make_change(4, "update", 2, "d"),
        make_change(7, "insert", 2, "g"),
    ]
    database.create(CONTACT)
    apply_contact_changes(database, create_df(spark, CONTACT_CHANGES, batch))
    landing.deliver(CONTACT_CHANGES, late)
    landing.run(edits.follow_contact_changes, database, CONTACT_CHANGES)
    assert to_multiset(read_edited_contacts(database)) == to_multiset(
        replay_contacts([], batch + late)[0]
    )


def test_streamed_contacts_do_not_reappear_after_reload(company, editable, landing):
    for id, phone in ((1, "5125550901"), (2, "5125550902")):
        if id == 2:
            Migration(company, editable).run()
        landing.deliver(CONTACT_CHANGES, [(id, START, "insert", 900, id, phone, 1)])
        landing.run(edits.follow_contact_changes, editable, CONTACT_CHANGES)
    assert to_multiset(editable.read(CONTACT).filter("contact_id = 900")) == {
        (900, 2, "5125550902", 1): 1
    }
    assert editable.read(REJECTED_CONTACT_CHANGES).isEmpty()


def test_late_answer_update_does_not_overwrite_newer_update(spark, database, landing):
    database.replace(ANSWER_LONG, create_df(spark, ANSWER_LONG, TABLES["answer_long"]))
    run_with_injected_crash(
        landing, edits.follow_answer_updates, database, ANSWER_CHANGES, ANSWER_LONG
    )
    expected = replay_answer_updates(TABLES["answer_long"], TABLES["answer_changes"])
    assert to_multiset(read_edited_answers(database)) == to_multiset(expected)


def test_answers_are_inserted_exactly_once_with_consecutive_keys(
    spark, database, landing
):
    database.replace(ANSWER_LONG, create_df(spark, ANSWER_LONG, [(40, 1, 1, 1, "a")]))
    run_with_injected_crash(
        landing, edits.follow_answer_inserts, database, ANSWER_CHANGES, ANSWER_LONG
    )
    inserts, rejected = validate_answer_changes(TABLES["answer_changes"], "insert")
    stored = read_edited_answers(database).orderBy("employee_answer_id").collect()
    assert [row[0] for row in stored] == list(range(40, 41 + len(inserts)))
    assert to_multiset([row[1:] for row in stored[1:]]) == to_multiset(
        [(*row[4:], row[0]) for row in inserts]
    )
    quarantine_df = database.read(REJECTED_ANSWER_CHANGES)
    assert to_multiset(quarantine_df, "change_id", "reject_reason") == to_multiset(
        [*rejected.items()]
    )


def test_answer_stream_updates_rows_inserted_in_earlier_batch(database, landing):
    database.create(ANSWER_LONG)
    landing.deliver(ANSWER_CHANGES, [(1, START, "insert", None, 7, 1, 1, "first")])
    landing.deliver(ANSWER_CHANGES, [(2, START, "update", 1, None, 2, 2, "second")])
    landing.run(edits.follow_answer_changes, database, ANSWER_CHANGES)
    assert to_multiset(read_edited_answers(database)) == to_multiset(
        [(1, 7, 2, 2, "second", 2)]
    )


def test_phone_replies_reflect_contact_upserts(spark, editable, landing):
    for request_id in (1, 2):
        landing.deliver(
            LOOKUP_REQUESTS, [(request_id, START, None, "5125550199", None)]
        )
        landing.run(lookups.answer_phone_lookups, editable, LOOKUP_REQUESTS)
        editable.upsert(CONTACT, create_df(spark, CONTACT, [(9, 5, "5125550199", 2)]))
    replies_df = editable.read(lookups.PHONE_REPLIES)
    assert to_multiset(replies_df, "request_id", "display_name") == to_multiset(
        [(1, None), (2, "Roy, Sam")]
    )


def test_each_phone_lookup_gets_exactly_one_reply(editable, landing):
    table = lookups.PHONE_REPLIES
    run_with_injected_crash(
        landing, lookups.answer_phone_lookups, editable, LOOKUP_REQUESTS, table
    )
    matches_by_phone = {
        HELP_DESK_PHONE: (2, 2, "Lee, "),
        "5125550111": (1, 1, "Mcleod, Mary ann"),
        "5125550122": (1, 2, "Lee, "),
    }
    expected = [
        (request_id, phone, *matches_by_phone.get(phone.rstrip(" "), (0, None, None)))
        for request_id, _, _, phone, _ in REQUESTS
        if phone is not None
    ]
    assert to_multiset(editable.read(table)) == to_multiset(expected)


def test_hourly_counts_are_exact(editable, landing):
    table = lookups.HOURLY_LOOKUPS
    run_with_injected_crash(
        landing, lookups.count_hourly_lookups, editable, LOOKUP_REQUESTS, table
    )
    _, employee_ids, phones, _ = zip(*editable.read(CONTACT).collect())
    hourly_requests = defaultdict(list)
    for _, event_time, caller, phone, employee_id in REQUESTS:
        kind = (
            "phone"
            if phone is not None
            else "empty" if employee_id is None else "employee"
        )
        hit = (
            phone.rstrip(" ") in phones
            if kind == "phone"
            else employee_id in employee_ids
        )
        hourly_requests[event_time.replace(minute=0), kind].append((caller, hit))
    expected = []
    for key, requests in hourly_requests.items():
        callers, hits = zip(*requests)
        expected.append(
            (*key, len(requests), len(set(callers) - {None}), hits.count(False))
        )
    assert to_multiset(editable.read(table)) == to_multiset(expected)


def test_late_requests_extend_and_merge_sessions(database, landing):
    table = sessions.LOOKUP_SESSIONS
    run_with_injected_crash(
        landing, sessions.track_lookup_sessions, database, LOOKUP_REQUESTS, table
    )
    expected, open_sessions = [], {}
    for _, event_time, caller, phone, employee_id in sorted(
        REQUESTS, key=lambda request: request[1]
    ):
        session = open_sessions.get(caller)
        if not session or event_time - session[2] > timedelta(minutes=30):
            session = open_sessions[caller] = [caller, event_time, event_time, 0, 0, 0]
            expected.append(session)
        session[2] = event_time
        for index, increment in enumerate(
            (True, phone is not None, employee_id is not None), 3
        ):
            session[index] += increment
    assert to_multiset(database.read(table)) == to_multiset(
        [row for row in expected if row[0] is not None]
    )


def test_edits_are_paired_regardless_of_arrival_order(database, landing):
    feeds = (ANSWER_CHANGES, CONTACT_CHANGES)
    for batch_index in (0, 1):
        for feed in feeds:
            landing.deliver(feed, TABLES[feed.name][batch_index::2])
        crashing_db = CrashingDatabase(
            database, (takeover.PAIRED_EDITS, takeover.SEEN_EDITS)[batch_index]
        )
        with pytest.raises(StreamingQueryException, match="crashed"):
            landing.run(takeover.alert_on_paired_edits, crashing_db, *feeds)
        landing.run(takeover.alert_on_paired_edits, database, *feeds)
    expected = [
        (answer[4], answer[0], contact[0], answer[1], contact[1])
        for answer in set(TABLES["answer_changes"])
        for contact in set(TABLES["contact_changes"])
        if answer[4] is not None
        and answer[4] == contact[4]
        and answer[1] <= contact[1] <= answer[1] + timedelta(hours=1)
    ]
    assert to_multiset(takeover.read_alerts(database)) == to_multiset(expected)


def test_uses_rocksdb_state_store_and_preserves_session_config(
    spark, database, landing
):
    original_conf = spark.conf.getAll
    landing.deliver(LOOKUP_REQUESTS, TABLES["lookup_requests"])
    query = landing.run(sessions.track_lookup_sessions, database, LOOKUP_REQUESTS)
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions == 2
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)
    assert spark.conf.getAll == original_conf
