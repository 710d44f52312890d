"""DuckDB SQL equivalents of the edit jobs, run against views named after the extracts."""

from staffloom.plans.migration.sql import (
    LOAD_CONTACTS,
    STAFF,
    VALID_PHONES,
    rewrite_for_later_snapshot,
    width,
)


def _with_contact_timeline(*change_kinds: str) -> str:
    """Build the ``timeline`` CTE: migrated rows plus all applicable changes of the given kinds."""
    return f"""
WITH migrated AS ({LOAD_CONTACTS}),
acceptable AS (
    SELECT DISTINCT * FROM contact_changes
    WHERE change_kind IN {list(change_kinds)} AND contact_id IS NOT NULL AND employee_id IS NOT NULL
      AND contact_type_id IS NOT NULL AND coalesce({width("contact")}, 0) <= 10),
replay AS (
    SELECT *, row_number() OVER so_far AS position,
           count(*) FILTER (change_kind IS DISTINCT FROM 'update') OVER so_far AS creations
    FROM (FROM migrated UNION ALL BY NAME FROM acceptable)
    WINDOW so_far AS (PARTITION BY contact_id ORDER BY changed_at NULLS FIRST, change_id)),
timeline AS (
    FROM replay WHERE CASE WHEN change_kind = 'update' THEN creations > 0 ELSE creations = 1 END)
"""


_FINAL_CONTACTS = """
SELECT contact_id, employee_id, contact, contact_type_id, change_id,
       count(change_id) OVER (PARTITION BY contact_id) AS applied_changes
FROM timeline QUALIFY position = max(position) OVER (PARTITION BY contact_id)
"""

APPLY_CONTACT_CHANGES = _with_contact_timeline("insert", "update") + _FINAL_CONTACTS

INSERT_CONTACTS = f"""{_with_contact_timeline("insert")}
SELECT * EXCLUDE (applied_changes) FROM ({_FINAL_CONTACTS})
"""

UPDATE_CONTACTS = f"""{_with_contact_timeline("update")}
SELECT * EXCLUDE (applied_changes) FROM ({_FINAL_CONTACTS})
"""

REFUSED_CONTACT_CHANGES = f"""{_with_contact_timeline("insert", "update")}
SELECT DISTINCT *,
       CASE WHEN list_count([contact_id, employee_id, contact_type_id]) < 3 THEN 'null_value'
            WHEN {width("contact")} > 10 THEN 'too_wide'
            WHEN change_kind = 'insert' THEN 'repeated_key' END AS reject_reason
FROM contact_changes ANTI JOIN timeline USING (change_id)
WHERE change_kind IN ('insert', 'update') AND reject_reason IS NOT NULL
"""

CONTACT_CHANGE_OUTCOMES = f"""{_with_contact_timeline("insert", "update")}
SELECT DISTINCT change_id, c.change_kind, c.contact_id,
       CASE WHEN c.change_kind NOT IN ('insert', 'update') THEN 'unknown_kind'
            WHEN reject_reason IS NOT NULL THEN reject_reason
            WHEN change_id IN (SELECT change_id FROM timeline) THEN 'applied'
            WHEN c.contact_id IN (SELECT contact_id FROM timeline) THEN 'older_than_row'
            ELSE 'unknown_key' END AS outcome
FROM contact_changes c LEFT JOIN ({REFUSED_CONTACT_CHANGES}) USING (change_id)
"""

CONTACT_HISTORY = f"""{_with_contact_timeline("insert", "update")}
SELECT contact_id, (row_number() OVER in_order)::INT AS version, employee_id, contact,
       contact_type_id, changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to
FROM (SELECT *, [employee_id::VARCHAR, contact, contact_type_id::VARCHAR] AS content FROM timeline
      QUALIFY content IS DISTINCT FROM
              lag(content) OVER (PARTITION BY contact_id ORDER BY position))
WINDOW in_order AS (PARTITION BY contact_id ORDER BY position)
"""

PHONE_OWNERS_AT_REQUEST_TIME = f"""
SELECT request_id, requested_at, phone, count(h.contact_id) AS matching_contacts,
       CASE WHEN matching_contacts = 1 THEN min(h.contact_id) END AS contact_id,
       CASE WHEN matching_contacts = 1 THEN min(h.employee_id) END AS employee_id
FROM (SELECT DISTINCT * FROM lookup_requests WHERE phone IS NOT NULL) r
LEFT JOIN ({CONTACT_HISTORY}) h
  ON rtrim(h.contact, ' ') = rtrim(r.phone, ' ')
 AND coalesce(valid_from <= requested_at, true) AND coalesce(valid_to > requested_at, true)
GROUP BY request_id, requested_at, phone
"""


def _phone_book_sql(contacts_sql: str) -> str:
    return f"""
SELECT employee_id, count(contact_id) AS contact_count,
       coalesce(string_agg(contact_type_id || ':' || coalesce(contact, ''), ';'
                           ORDER BY contact_type_id, contact_id), '') AS numbers
FROM ({STAFF}) LEFT JOIN ({contacts_sql}) USING (employee_id)
GROUP BY employee_id
"""


REFRESH_PHONE_BOOK = f"""
SELECT refreshed.*, refreshed.numbers <> original.numbers AS changed
FROM ({_phone_book_sql(APPLY_CONTACT_CHANGES)}) refreshed
JOIN ({_phone_book_sql(LOAD_CONTACTS)}) original USING (employee_id)
"""

_VALID_ANSWER_CHANGES = f"""
SELECT DISTINCT * FROM answer_changes
WHERE question_number IS NOT NULL AND question_id IS NOT NULL AND {width("answer")} <= 1000
"""

_MAX_ANSWER_KEY = "(SELECT greatest(max(employee_answer_id), 0) FROM answer_long)"

INSERT_ANSWERS = f"""
SELECT *, NULL::BIGINT AS change_id FROM answer_long
UNION ALL
SELECT {_MAX_ANSWER_KEY} + row_number() OVER (ORDER BY changed_at, change_id),
       employee_id, question_number, question_id, answer, change_id
FROM ({_VALID_ANSWER_CHANGES}) WHERE change_kind = 'insert' AND employee_id IS NOT NULL
"""

UPDATE_ANSWERS = f"""
SELECT employee_answer_id, a.employee_id,
       coalesce(u.question_number, a.question_number) AS question_number,
       coalesce(u.question_id, a.question_id) AS question_id,
       coalesce(u.answer, a.answer) AS answer, u.change_id
FROM answer_long a
LEFT JOIN (FROM ({_VALID_ANSWER_CHANGES}) WHERE change_kind = 'update'
           QUALIFY row_number() OVER (PARTITION BY employee_answer_id
                                      ORDER BY changed_at DESC, change_id DESC) = 1) u
USING (employee_answer_id)
"""

LATEST_UNPIVOTED_ANSWERS = """
SELECT employee_answer_id, employee_id, unnest([1, 2]) AS question_number,
       unnest([question1_id, question2_id]) AS question_id, unnest([answer1, answer2]) AS answer
FROM (FROM answer_wide
      QUALIFY employee_answer_id = max(employee_answer_id) OVER (PARTITION BY employee_id))
"""

MERGE_WIDE_ANSWERS = f"""
SELECT *, 'long' AS origin FROM answer_long
UNION ALL
SELECT {_MAX_ANSWER_KEY} + row_number() OVER (ORDER BY employee_id, question_number),
       employee_id, question_number, question_id, answer, 'wide'
FROM ({LATEST_UNPIVOTED_ANSWERS}) ANTI JOIN answer_long USING (employee_id, question_number)
"""

MERGE_LATER_PHONES = f"""
WITH edited AS (
    SELECT contact_id, employee_id, contact_type_id, contact FROM ({APPLY_CONTACT_CHANGES})),
slots AS (
    SELECT employee_id, contact_type_id, a.contact AS earlier_contact, b.contact AS later_contact
    FROM ({VALID_PHONES}) a
    FULL JOIN ({rewrite_for_later_snapshot(VALID_PHONES)}) b USING (id, contact_type_id)
    JOIN ({STAFF}) USING (id)
    WHERE a.contact IS DISTINCT FROM b.contact AND id IN (SELECT id FROM legacy_employee_later)),
judged AS (
    SELECT slots.*,
           CASE WHEN list_contains(held, later_contact) OR held IS NULL AND later_contact IS NULL
                THEN 'agreed'
                WHEN held IS DISTINCT FROM if(earlier_contact IS NULL, NULL, [earlier_contact])
                THEN 'conflict'
                WHEN earlier_contact IS NULL THEN 'inserted'
                WHEN later_contact IS NULL THEN 'deleted' ELSE 'updated' END AS outcome
    FROM slots
    LEFT JOIN (SELECT employee_id, contact_type_id, list(rtrim(contact, ' ')) AS held
               FROM edited GROUP BY ALL) USING (employee_id, contact_type_id)),
afterwards AS (
    SELECT contact_id, employee_id, contact_type_id,
           if(outcome = 'updated', later_contact, contact) AS contact
    FROM edited JOIN judged USING (employee_id, contact_type_id) WHERE outcome <> 'deleted'
    UNION ALL
    SELECT (SELECT greatest(max(contact_id), 0) FROM edited)
               + row_number() OVER (ORDER BY employee_id, contact_type_id),
           employee_id, contact_type_id, later_contact
    FROM judged WHERE outcome = 'inserted')
SELECT judged.*, coalesce(listed, []) AS contacts
FROM judged
LEFT JOIN (SELECT employee_id, contact_type_id,
                  list(struct_pack(contact_id, contact) ORDER BY contact_id) AS listed
           FROM afterwards GROUP BY ALL) USING (employee_id, contact_type_id)
"""
