import pytest

from staffloom.operators.constraints import ConstraintViolation
from staffloom.plans.edits import answers, contacts, queries, sql
from staffloom.plans.edits.phone_book import build_phone_book, refresh_phone_book
from staffloom.plans.edits.statements import insert_into, update_by_key
from staffloom.schemas.feeds import ANSWER_CHANGES, CONTACT_CHANGES
from staffloom.schemas.staff import ANSWER_LONG, ANSWER_WIDE, CONTACT, EMPLOYEE, TITLE
from tests.awkward import START, generate_edge_case_tables
from tests.builders import to_multiset, create_df
from tests.comparison import assert_matches_sql
from tests.replay import replay_answer_updates, replay_contacts, validate_answer_changes

TABLES = generate_edge_case_tables()
CONTACTS = [(key, key // 2, "5125550100", 1) for key in range(1, 25)]


def read_rejected_changes(database, table):
    return to_multiset(database.read(table), "change_id", "reject_reason")


@pytest.mark.parametrize(
    ("job", "kinds"),
    [
        (contacts.insert_contacts, ["insert"]),
        (contacts.update_contacts, ["update"]),
        (contacts.apply_contact_changes, ["insert", "update"]),
    ],
)
def test_contact_jobs_match_replay_and_are_idempotent(spark, database, job, kinds):
    expected, rejected = replay_contacts(CONTACTS, TABLES["contact_changes"], kinds)
    database.replace(CONTACT, create_df(spark, CONTACT, CONTACTS))
    for _ in range(2):
        job(database, create_df(spark, CONTACT_CHANGES, TABLES["contact_changes"]))
        assert to_multiset(contacts.read_edited_contacts(database)) == to_multiset(
            expected
        )
        assert read_rejected_changes(
            database, contacts.REJECTED_CONTACT_CHANGES
        ) == to_multiset([*rejected.items()])


def test_answer_edits_match_replay_and_are_idempotent(spark, database):
    feed = TABLES["answer_changes"]
    inserts, rejected = validate_answer_changes(feed, "insert")
    rejected |= validate_answer_changes(feed, "update")[1]
    expected = replay_answer_updates(TABLES["answer_long"], feed)
    expected += [
        (key, *row[4:], row[0]) for key, row in enumerate(inserts, max(expected)[0] + 1)
    ]

    database.replace(ANSWER_LONG, create_df(spark, ANSWER_LONG, TABLES["answer_long"]))
    for _ in range(2):
        answers.insert_answers(database, create_df(spark, ANSWER_CHANGES, feed))
        answers.update_answers(database, create_df(spark, ANSWER_CHANGES, feed))
        assert to_multiset(answers.read_edited_answers(database)) == to_multiset(
            expected
        )
        assert read_rejected_changes(
            database, answers.REJECTED_ANSWER_CHANGES
        ) == to_multiset([*rejected.items()])


def test_merge_wide_answers_is_idempotent(spark, database):
    database.replace(
        ANSWER_LONG, create_df(spark, ANSWER_LONG, [(-3, 5, 1, 1, "kept")])
    )
    wide_df = create_df(
        spark, ANSWER_WIDE, [(1, 5, 1, 2, "old", "old"), (2, 5, 3, 4, "new", "new")]
    )
    for _ in range(2):
        answers.merge_wide_answers(database, wide_df)
        assert to_multiset(database.read(ANSWER_LONG)) == to_multiset(
            [(-3, 5, 1, 1, "kept"), (1, 5, 2, 4, "new")]
        )


def test_phone_book_refresh_upserts_only_previous_and_new_owners(spark, editable):
    original_df = editable.read(CONTACT)
    build_phone_book(editable, editable.read(EMPLOYEE), original_df)
    changes_df = create_df(
        spark, CONTACT_CHANGES, [(1, START, "update", 1, 5, "5125550111", 2)]
    )
    phone_book_df = refresh_phone_book(
        editable, original_df, contacts.apply_contact_changes(editable, changes_df)
    )

    assert phone_book_df.count() == 4
    upserted_df = spark.read.parquet(f"{editable.root}/phone_book/*-upsert")
    assert to_multiset(upserted_df) == to_multiset([(1, 0, ""), (5, 1, "2:5125550111")])


@pytest.mark.usefixtures("small_ranges")
def test_history_matches_sql_when_contact_or_phone_spans_many_ranges(spark, folders):
    folder = folders["awkward"]
    assert_matches_sql(
        queries.contact_history(spark, folder), folder, sql.CONTACT_HISTORY
    )
    owners_df = queries.phone_owners_at_request_time(spark, folder)
    assert_matches_sql(owners_df, folder, sql.PHONE_OWNERS_AT_REQUEST_TIME)


def test_insert_maps_columns_by_position_and_generates_missing_keys(spark, database):
    insert_into(database, TITLE, spark.sql("select 42, '7'"), ["title", "title_id"])
    insert_into(
        database, TITLE, spark.sql("select explode(array('b', 'a', 'b')) as title")
    )
    insert_into(database, TITLE, spark.sql("select 0 as title_id"))
    assert to_multiset(database.read(TITLE)) == to_multiset(
        [(7, "42"), (8, "a"), (9, "b"), (10, "b"), (0, None)]
    )


def test_update_overwrites_only_given_columns_for_existing_keys(spark, database):
    database.replace(CONTACT, create_df(spark, CONTACT, CONTACTS[:2]))
    changes_df = spark.sql(
        "values (1, null), (99, 'a'), (99, 'b') as changes(contact_id, contact)"
    )
    update_by_key(database, CONTACT, changes_df)
    assert to_multiset(database.read(CONTACT)) == to_multiset(
        [(1, 0, None, 1), CONTACTS[1]]
    )


@pytest.mark.parametrize(
    ("statement", "rows", "problem"),
    [
        (insert_into, [(50, 1, "", 1), (1, 1, "", 1)], "repeated"),
        (insert_into, [(50, 1, "", 1), (51, None, "", 1)], "null_value"),
        (update_by_key, [(1, 1, "a", 1), (1, 1, "a", 1)], "repeated"),
        (update_by_key, [(1, 1, "a", 1), (2, 1, "1" * 11, 1)], "too_wide"),
    ],
)
def test_statement_fails_atomically_on_constraint_violation(
    spark, database, statement, rows, problem
):
    database.replace(CONTACT, create_df(spark, CONTACT, CONTACTS))
    with pytest.raises(ConstraintViolation, match=problem):
        statement(database, CONTACT, create_df(spark, CONTACT, rows))
    assert to_multiset(database.read(CONTACT)) == to_multiset(CONTACTS)
