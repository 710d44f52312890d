"""Brute-force DuckDB SQL equivalents of the matching jobs that have exact results."""

from staffloom.plans.migration.sql import (
    ACTIVE,
    STAFF,
    STAFF_ACCOUNTS,
    VALID_PHONES,
    folded,
)

DUPLICATE_PERSON_CLUSTERS = f"""
WITH RECURSIVE identifiers(id, identifier) AS (
    SELECT id, 'payroll ' || nullif({folded("payroll_id")}, '') FROM legacy_employee
    UNION ALL
    SELECT id, 'mobile ' || contact || nullif({folded("first_name")}, '')
    FROM legacy_employee JOIN ({VALID_PHONES}) USING (id) WHERE contact_type_id = 2),
links AS MATERIALIZED (
    SELECT a.id AS member, b.id AS other FROM identifiers a JOIN identifiers b USING (identifier)),
reach(id, member) AS (
    SELECT id, id FROM legacy_employee
    UNION
    SELECT id, other FROM reach JOIN links USING (member))
SELECT reach.id, min(member) AS person_id, count(*) AS row_count,
       count(*) FILTER ({ACTIVE}) AS active_rows
FROM reach JOIN legacy_employee e ON e.id = member GROUP BY reach.id
"""


def _full_name(first_name_column: str, last_name_column: str) -> str:
    return f"nullif(lower(trim({first_name_column}, ' ')), '') || ' ' || nullif(lower(trim({last_name_column}, ' ')), '')"


# DuckDB's levenshtein counts bytes, so map the characters in each name pair to single bytes first.
SUGGEST_ACCOUNT_MATCHES = f"""
WITH accounts AS ({STAFF_ACCOUNTS}),
seekers AS (
    SELECT id AS old_id, {_full_name("first_name", "last_name")} AS sought
    FROM ({STAFF}) e ANTI JOIN accounts a ON {folded("e.payroll_id")} = {folded("a.payroll_id")}),
candidates AS (
    SELECT raw_guid, {_full_name("given_name", "surname")} AS offered
    FROM accounts a
    ANTI JOIN legacy_employee e ON {folded("e.payroll_id")} = {folded("a.payroll_id")}),
near AS (
    SELECT *, list_distinct(split(sought || offered, '')) AS letters FROM seekers, candidates
    WHERE abs(length(sought) - length(offered)) <= 2 AND levenshtein(sought, offered) <= 8),
measured AS (
    SELECT old_id, raw_guid, levenshtein(
        array_to_string([chr(list_position(letters, c)) FOR c IN split(sought, '')], ''),
        array_to_string([chr(list_position(letters, c)) FOR c IN split(offered, '')], ''))::INT
        AS distance
    FROM near)
SELECT old_id, min(raw_guid) AS raw_guid, distance, count(*) AS tied_candidates
FROM measured WHERE distance <= 2 GROUP BY old_id, distance
QUALIFY distance = min(distance) OVER (PARTITION BY old_id)
"""
