"""DuckDB reference queries for the exact audits, run against views named after the extracts."""

from staffloom.plans.edits.sql import LATEST_UNPIVOTED_ANSWERS
from staffloom.plans.migration.sql import (
    ACTIVE,
    ENABLED_USER,
    PHONE_VALUES,
    STAFF,
    STAFF_ACCOUNTS,
    WITH_MIGRATED,
    folded,
    parsed_phone,
    width,
)
from staffloom.schemas.legacy import LEGACY_EMPLOYEE

CHECK_CANDIDATE_KEYS = f"""
WITH candidates(checked_column, value) AS (
    SELECT 'legacy_employee.payroll_id', payroll_id FROM legacy_employee
    UNION ALL SELECT 'legacy_department.dept_number', dept_number FROM legacy_department
    UNION ALL SELECT 'directory_export.payroll_id', payroll_id FROM directory_export
    UNION ALL SELECT 'directory_export.account_name', account_name FROM directory_export
    UNION ALL SELECT 'answer_wide.employee_id', employee_id::VARCHAR FROM answer_wide
    UNION ALL SELECT 'contact_changes.contact_id', contact_id::VARCHAR
              FROM (SELECT DISTINCT * FROM contact_changes WHERE change_kind = 'insert'))
SELECT checked_column, {folded("value")} AS key_value,
       CASE WHEN key_value IS NULL THEN 'null' ELSE 'repeated' END AS problem, count(*) AS row_count
FROM candidates GROUP BY 1, 2 HAVING key_value IS NULL OR row_count > 1
"""

CHECK_REQUIRED_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count,
               count(*) FILTER (trim({column}::VARCHAR, ' ') = '') AS blank_count,
               null_count = 0 AS passes
        FROM {table}"""
    for table, columns in {
        "legacy_location": "facility address1 address2 city st_abbr zip main_phone",
        "legacy_employee": "title dept_id",
        "contact_changes": "contact_id employee_id contact_type_id",
        "answer_changes": "employee_id question_number question_id answer",
    }.items()
    for column in columns.split()
)

CHECK_COLUMN_WIDTHS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {limit} AS allowed_width,
               count(*) FILTER ({width(column)} > {limit}) AS too_wide_count,
               max({width(column)})::INT AS max_width
        FROM {table}"""
    for table, limits in {
        "legacy_employee": {
            "first_name": 21,
            "last_name": 21,
            "title": 50,
            "alias": 1000,
        },
        "directory_export": {"account_name": 1000, "mail": 1000},
        "legacy_location": {"facility": 1000, "address1": 1000},
        "contact_changes": {"contact": 10},
        "answer_changes": {"answer": 1000},
    }.items()
    for column, limit in limits.items()
)

PROFILE_LEGACY_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
               count(DISTINCT {folded(column) if dtype == "string" else column})
                   AS folded_distinct_count,
               (SELECT coalesce(max(n), 0)
                FROM (SELECT count({column}) AS n FROM legacy_employee GROUP BY {column}))
                   AS top_count
        FROM legacy_employee""" for column, dtype in LEGACY_EMPLOYEE.columns.items()
)

PHONE_CLEANING_OUTCOMES = f"""
SELECT *, CASE WHEN trim(raw_value, ' ') = '' THEN 'blank'
               WHEN parsed_number IS NULL THEN 'malformed'
               WHEN parsed_number = 0 THEN 'zero'
               WHEN length(parsed_number::VARCHAR) < 10 THEN 'too_short'
               WHEN length(parsed_number::VARCHAR) > 10 THEN 'too_long'
               ELSE 'valid' END AS outcome
FROM ({PHONE_VALUES})
"""

DEPARTMENT_NUMBER_CONFLICTS = f"""
SELECT id AS dept_id, dept_number, name AS department_name,
       count(DISTINCT coalesce('=' || {folded("name")}, '')) OVER same_number AS name_count,
       coalesce(n, 0) AS staged_employees,
       (sum(coalesce(n, 0)) OVER same_number)::BIGINT AS affected_employees
FROM legacy_department
LEFT JOIN (SELECT dept_id AS id, count(*) AS n FROM ({STAFF}) GROUP BY dept_id) USING (id)
WHERE dept_number IS NOT NULL
WINDOW same_number AS (PARTITION BY {folded("dept_number")})
QUALIFY name_count > 1
"""

_PAYROLL_ID_JOIN_CONDITION = f"{folded('e.payroll_id')} = {folded('a.payroll_id')}"

JOIN_HR_TO_DIRECTORY = f"""
SELECT id AS old_id, e.payroll_id, raw_guid, object_guid, username, mail,
       count(raw_guid) OVER (PARTITION BY id) AS account_matches
FROM ({STAFF}) e LEFT JOIN ({STAFF_ACCOUNTS}) a ON {_PAYROLL_ID_JOIN_CONDITION}
"""

STALE_DIRECTORY_ACCOUNTS = f"""
SELECT raw_guid, username, a.payroll_id, count(id) AS hr_rows, max(id) AS last_old_id,
       CASE WHEN a.payroll_id IS NULL THEN 'no_payroll_id'
            WHEN hr_rows = 0 THEN 'unknown_payroll_id' ELSE 'not_active' END AS reason
FROM ({STAFF_ACCOUNTS}) a LEFT JOIN legacy_employee e ON {_PAYROLL_ID_JOIN_CONDITION}
GROUP BY raw_guid, username, a.payroll_id HAVING NOT bool_or({ACTIVE})
"""


def _normalize_attribute_sql(column: str) -> str:
    return f"""coalesce(CASE WHEN attribute = 'business_phone'
        THEN right(regexp_replace({column}, '[^0-9]', '', 'g'), 10) ELSE {folded(column)} END, '')"""


DIRECTORY_ATTRIBUTE_DRIFT = f"""
FROM (SELECT id AS old_id, raw_guid,
             unnest(['first_name', 'last_name', 'business_phone']) AS attribute,
             unnest([first_name, last_name, business_phone]) AS hr_value,
             unnest([given_name, surname, telephone]) AS directory_value
      FROM ({STAFF}) e JOIN ({STAFF_ACCOUNTS}) a ON {_PAYROLL_ID_JOIN_CONDITION})
WHERE {_normalize_attribute_sql("hr_value")} <> {_normalize_attribute_sql("directory_value")}
"""

DIRECTORY_UNIT_COUNTS = rf"""
WITH RECURSIVE above(unit_dn, levels, is_user) AS (
    SELECT {folded("dn")}, 0, {ENABLED_USER} FROM directory_export
    UNION ALL
    SELECT regexp_replace(unit_dn, '(?s)^([^\\,]|\\.)*,', ''), levels + 1, is_user
    FROM above WHERE regexp_matches(unit_dn, '(?s)^([^\\,]|\\.)*,'))
SELECT unit_dn, count(*) FILTER (levels = 1) AS direct_entries, count(*) AS all_entries,
       count(*) FILTER (levels = 1 AND is_user) AS direct_users,
       count(*) FILTER (is_user) AS all_users
FROM above WHERE levels > 0 GROUP BY unit_dn
"""

MIGRATION_EXCLUSIONS = f"""{WITH_MIGRATED}
SELECT id, s.employee_id,
       CASE WHEN NOT {ACTIVE} THEN 'inactive'
            WHEN e.payroll_id IS NULL THEN 'no_payroll_id'
            WHEN e.title IS NULL THEN 'no_title'
            WHEN s.employee_id IS NULL THEN 'contractor'
            WHEN account_matches = 0 THEN 'no_account'
            WHEN account_matches > 1 THEN 'several_accounts'
            WHEN object_guid IS NULL THEN 'bad_guid'
            WHEN department_number IS NULL THEN 'no_department'
            WHEN reject_reason IS NOT NULL THEN reject_reason
            WHEN title_id NOT IN (SELECT title_id FROM stored_title) THEN 'title_rejected'
            ELSE 'listed' END AS outcome
FROM legacy_employee e
LEFT JOIN staged s ON old_id = id
LEFT JOIN offered_employee o ON o.employee_id = s.employee_id
"""

ORPHAN_REFERENCE_AUDIT = WITH_MIGRATED + " UNION ALL ".join(
    f"""SELECT '{table.removeprefix("stored_")}.{column}' AS referring_column,
               count(r.{column}) AS checked_rows,
               count(r.{column}) FILTER (t.{key} IS NULL) AS orphan_rows,
               count(DISTINCT r.{column}) FILTER (t.{key} IS NULL) AS missing_keys
        FROM {table} r LEFT JOIN {target} t ON t.{key} = r.{column}"""
    for table, column, target, key in (
        ("stored_user_account", "employee_id", "stored_employee", "employee_id"),
        ("stored_alias", "employee_id", "stored_employee", "employee_id"),
        ("stored_entry", "employee_id", "stored_employee", "employee_id"),
        ("stored_contact", "employee_id", "stored_employee", "employee_id"),
        ("answer_long", "employee_id", "stored_employee", "employee_id"),
        ("answer_wide", "employee_id", "stored_employee", "employee_id"),
        ("stored_employee", "manager_id", "stored_employee", "employee_id"),
        ("stored_employee", "title_id", "stored_title", "title_id"),
        ("stored_employee", "department_id", "stored_department", "department_id"),
        ("stored_employee", "location_id", "stored_location", "location_id"),
        ("answer_long", "question_id", "questions", "question_id"),
    )
)

ANSWER_TABLE_DISAGREEMENTS = f"""
SELECT employee_id, question_number,
       CASE WHEN l.answer IS NULL THEN 'only_wide' WHEN w.answer IS NULL THEN 'only_long'
            WHEN w.question_id <> l.question_id THEN 'question'
            WHEN {folded("w.answer")} <> {folded("l.answer")} THEN 'answer' END AS difference,
       w.employee_answer_id AS wide_answer_id, l.employee_answer_id AS long_answer_id
FROM ({LATEST_UNPIVOTED_ANSWERS}) w
FULL JOIN (FROM answer_long WHERE question_number IN (1, 2)
           QUALIFY employee_answer_id
                   = max(employee_answer_id) OVER (PARTITION BY employee_id, question_number)) l
USING (employee_id, question_number)
WHERE difference IS NOT NULL
"""

RECONCILE_MIGRATION = f"""{WITH_MIGRATED},
rebuilt AS (
    SELECT s.old_id, e.first_name, e.last_name, a.alias, t.title, primary_phone AS business_phone,
           cellphone AS mobile, escalation1 AS esc_primary, escalation2 AS esc_alt1,
           escalation3 AS esc_alt2, entry_date AS anniversary, l.old_location_id AS loc_id,
           CASE WHEN e.manager_id IN (SELECT employee_id FROM stored_employee)
                THEN old_manager_id END AS manager_id
    FROM stored_employee e JOIN staged s USING (employee_id)
    LEFT JOIN phones USING (employee_id)
    LEFT JOIN stored_alias a USING (employee_id)
    LEFT JOIN stored_entry USING (employee_id)
    LEFT JOIN stored_title t USING (title_id)
    LEFT JOIN stored_location l USING (location_id))
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name,
               CASE WHEN r.{name} IS NULL AND (e.{name} IS NULL OR {normalize(f"e.{name}")} = {placeholder})
                        THEN 'absent'
                    WHEN r.{name} IS NULL THEN 'lost' WHEN r.{name} = e.{name} THEN 'kept'
                    WHEN {normalize(f"r.{name}")} = {normalize(f"e.{name}")} THEN 'cleaned'
                    ELSE 'changed' END AS outcome,
               count(*) AS employees, min(id) AS first_old_id
        FROM rebuilt r JOIN legacy_employee e ON id = old_id GROUP BY outcome"""
    for normalize, placeholder, columns in (
        (folded, "NULL", "first_name last_name alias title"),
        (parsed_phone, "0", "business_phone mobile esc_primary esc_alt1 esc_alt2"),
        (str, "NULL", "anniversary manager_id loc_id"),
    )
    for name in columns.split()
)

_COLUMN_NORMALIZERS = {
    name: folded if dtype == "string" else str
    for name, dtype in LEGACY_EMPLOYEE.columns.items()
    if name != "id"
}
_CHANGED_COLUMNS_SQL = ", ".join(
    f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
    for name in _COLUMN_NORMALIZERS
)
_NORMALIZED_EQUAL_SQL = " AND ".join(
    f"{normalize('a.' + name)} IS NOT DISTINCT FROM {normalize('b.' + name)}"
    for name, normalize in _COLUMN_NORMALIZERS.items()
)

DIFF_LEGACY_SNAPSHOTS = f"""
SELECT id, 'changed' AS change_kind,
       [name FOR name IN [{_CHANGED_COLUMNS_SQL}] IF name IS NOT NULL] AS changed_columns, {_NORMALIZED_EQUAL_SQL} AS cosmetic
FROM legacy_employee a JOIN legacy_employee_later b USING (id) WHERE len(changed_columns) > 0
UNION ALL
SELECT id, 'removed', [], false FROM legacy_employee ANTI JOIN legacy_employee_later USING (id)
UNION ALL
SELECT id, 'added', [], false FROM legacy_employee_later ANTI JOIN legacy_employee USING (id)
"""
