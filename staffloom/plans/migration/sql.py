"""DuckDB reference queries for the migration, over views named after the source extracts."""

ACTIVE = "coalesce(lower(rtrim(status, ' ')) = 'a', false)"

IS_STAFF = f"""({ACTIVE} AND payroll_id IS NOT NULL AND title IS NOT NULL
    AND NOT contains(lower(title), 'contractor'))"""

ENABLED_USER = """(lower(rtrim(object_category, ' ')) = 'person'
    AND list_contains([lower(rtrim(c, ' ')) FOR c IN object_class], 'user')
    AND coalesce(account_control, 0) & 2 = 0)"""


def folded(text: str) -> str:
    """Return SQL that lowercases ``text`` and trims trailing spaces."""
    return f"lower(rtrim({text}, ' '))"


def width(text: str) -> str:
    """Return SQL for the length of ``text``, excluding trailing spaces."""
    return f"length(rtrim({text}, ' '))"


def parsed_phone(text: str) -> str:
    """Return SQL that parses a legacy phone column as an integer."""
    return f"""CASE WHEN trim({text}, ' ') = '' THEN 0
        WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN try_cast({text} AS BIGINT) END"""


def _capitalized(text: str) -> str:
    return f"upper({text}[1]) || lower(regexp_replace({text}, ' +$', ' ')[2:])"


STAFF = f"""
SELECT row_number() OVER (ORDER BY id) AS employee_id, * FROM legacy_employee WHERE {IS_STAFF}
"""

PHONE_VALUES = f"""
SELECT *, {parsed_phone("raw_value")} AS parsed_number
FROM (SELECT id, unnest([1, 2, 3, 4, 5])::BIGINT AS contact_type_id,
             unnest([business_phone, mobile, esc_primary, esc_alt1, esc_alt2]) AS raw_value
      FROM legacy_employee)
WHERE raw_value IS NOT NULL
"""

VALID_PHONES = f"""
SELECT id, contact_type_id, parsed_number::VARCHAR AS contact
FROM ({PHONE_VALUES}) WHERE length(parsed_number::VARCHAR) = 10
"""

STAFF_ACCOUNTS = rf"""
SELECT h AS raw_guid,
       CASE WHEN length(h) = 32 THEN concat_ws('-', h[7:8] || h[5:6] || h[3:4] || h[1:2],
           h[11:12] || h[9:10], h[15:16] || h[13:14], h[17:20], h[21:32]) END AS object_guid,
       payroll_id, lower(account_name) AS username, lower(mail) AS mail,
       given_name, surname, telephone
FROM (SELECT hex(object_guid) AS h, * EXCLUDE (object_guid) FROM directory_export)
WHERE {ENABLED_USER}
  AND regexp_full_match({folded("dn")}, '(?s)([^\\,]|\\.)*,ou=staff,dc=example,dc=org')
"""

SCAN_DIRECTORY_ACCOUNTS = f"""
SELECT raw_guid, object_guid, payroll_id, username, mail FROM ({STAFF_ACCOUNTS})
"""

STAGE_EMPLOYEES = f"""
WITH accounts AS (SELECT *, {folded("payroll_id")} AS link FROM ({STAFF_ACCOUNTS})),
     counted AS (SELECT link, count(*) AS matches FROM accounts GROUP BY link),
     sole AS (SELECT * FROM accounts JOIN counted USING (link) WHERE matches = 1)
SELECT s.employee_id, s.id AS old_id, s.loc_id AS old_location_id, s.manager_id AS old_manager_id,
       {parsed_phone("s.business_phone")} AS phone, {parsed_phone("s.mobile")} AS mobile,
       {parsed_phone("s.esc_primary")} AS esc1, {parsed_phone("s.esc_alt1")} AS esc2,
       {parsed_phone("s.esc_alt2")} AS esc3, {_capitalized("s.first_name")} AS first_name,
       {_capitalized("s.last_name")} AS last_name, {_capitalized("s.alias")} AS alias,
       s.anniversary, sole.username, s.title, d.dept_number AS department_number,
       d.name AS department_name, s.payroll_id, sole.mail, sole.object_guid,
       coalesce(counted.matches, 0) AS account_matches
FROM ({STAFF}) s
LEFT JOIN legacy_department d ON d.id = s.dept_id
LEFT JOIN counted ON counted.link = {folded("s.payroll_id")}
LEFT JOIN sole ON sole.link = counted.link
"""

STAGE_MANAGERS = f"""
WITH staff AS ({STAFF})
SELECT employee_id, id AS old_id FROM staff WHERE id IN (SELECT manager_id FROM staff)
"""

LOAD_TITLES = f"""
SELECT row_number() OVER (ORDER BY form) AS title_id, title,
       CASE WHEN {width("title")} > 50 THEN 'too_wide' END AS reject_reason
FROM (SELECT {folded("title")} AS form, min(title) AS title FROM ({STAFF}) GROUP BY 1)
"""

LOAD_ALIASES = f"""
SELECT row_number() OVER (ORDER BY employee_id) AS alias_id, employee_id, alias,
       CASE WHEN {width("alias")} > 1000 THEN 'too_wide' END AS reject_reason
FROM (SELECT employee_id, {_capitalized("s.alias")} AS alias FROM ({STAFF}) s)
WHERE alias IS NOT NULL
"""

LOAD_HIRE_ENTRIES = f"""
SELECT row_number() OVER (ORDER BY employee_id) AS entry_id, employee_id,
       anniversary AS entry_date, 1 AS entry_type
FROM ({STAFF})
"""

LOAD_CONTACTS = f"""
SELECT row_number() OVER (ORDER BY employee_id, contact_type_id) AS contact_id,
       employee_id, contact, contact_type_id
FROM ({STAFF}) JOIN ({VALID_PHONES}) USING (id)
"""

CONTACT_TYPES = """
SELECT unnest([1, 2, 3, 4, 5])::BIGINT AS contact_type_id,
       unnest(['Primary Phone', 'Mobile Phone', 'Escalation 1', 'Escalation 2', 'Escalation 3'])
           AS contact_type
"""

LOAD_LOCATIONS = f"""
SELECT row_number() OVER (ORDER BY id) AS location_id, id AS old_location_id,
       facility AS location_name, address1, address2, city, st_abbr AS state,
       zip[1:5] AS postal_code, main_phone,
       CASE WHEN list_count(texts) < 7 THEN 'null_value'
            WHEN list_max([{width("t")} FOR t IN texts]) > 1000 THEN 'too_wide' END AS reject_reason
FROM (SELECT *, [facility, address1, address2, city, st_abbr, zip[1:5], main_phone] AS texts
      FROM legacy_location)
WHERE id IN (SELECT loc_id FROM legacy_employee WHERE {ACTIVE})
"""

# Common table expressions (CTEs) for every staging and target table.
WITH_MIGRATED = f"""
WITH staged AS ({STAGE_EMPLOYEES}),
offered_title AS ({LOAD_TITLES}),
offered_alias AS ({LOAD_ALIASES}),
offered_location AS ({LOAD_LOCATIONS}),
stored_entry AS ({LOAD_HIRE_ENTRIES}),
stored_contact AS ({LOAD_CONTACTS}),
stored_contact_type AS ({CONTACT_TYPES}),
stored_department AS (
    SELECT row_number() OVER (ORDER BY number_form NULLS FIRST, name_form NULLS FIRST)
               AS department_id, department_number, department_name
    FROM (SELECT department_number, department_name, {folded("department_number")} AS number_form,
                 {folded("department_name")} AS name_form
          FROM staged WHERE object_guid IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY number_form, name_form
                                     ORDER BY department_number, department_name) = 1)),
offered_user_account AS (
    SELECT row_number() OVER (ORDER BY employee_id) AS user_id, employee_id, username, object_guid,
           CASE WHEN {width("username")} > 1000 THEN 'too_wide' END AS reject_reason
    FROM staged WHERE username IS NOT NULL),
linked AS (
    SELECT s.* EXCLUDE (title, department_number, department_name), 1::BIGINT AS organization_id,
           t.title_id, t.title, d.*, boss.employee_id AS manager_id,
           CASE WHEN boss.old_id IS NOT NULL
                THEN concat(boss.last_name, ', ', boss.first_name) END AS manager_name,
           count(*) OVER (PARTITION BY s.employee_id) AS copies
    FROM staged s
    JOIN offered_title t ON {folded("t.title")} = {folded("s.title")}
    JOIN stored_department d ON {folded("d.department_number")} = {folded("s.department_number")}
    LEFT JOIN staged boss ON boss.old_id = s.old_manager_id
    WHERE s.object_guid IS NOT NULL),
offered_employee AS (
    SELECT DISTINCT employee_id, first_name, last_name, mail, organization_id, title_id, title,
           CASE WHEN copies = 1 THEN department_id END AS department_id,
           CASE WHEN copies = 1 THEN department_name END AS department_name, manager_id,
           CASE WHEN copies > 1 THEN 'repeated_key'
                WHEN {width("first_name")} > 21 OR {width("last_name")} > 21
                  OR {width("mail")} > 1000 THEN 'too_wide' END AS reject_reason
    FROM linked),
stored_title AS (FROM offered_title WHERE reject_reason IS NULL),
stored_alias AS (FROM offered_alias WHERE reject_reason IS NULL),
stored_location AS (FROM offered_location WHERE reject_reason IS NULL),
stored_user_account AS (FROM offered_user_account WHERE reject_reason IS NULL),
accepted_employee AS (FROM offered_employee WHERE reject_reason IS NULL),
location_map AS (
    SELECT s.old_id, u.employee_id, l.location_id, l.old_location_id
    FROM staged s
    LEFT JOIN stored_user_account u ON u.object_guid = s.object_guid
    LEFT JOIN offered_location l ON l.old_location_id = s.old_location_id),
stored_employee AS (
    SELECT e.* EXCLUDE (title, department_name, reject_reason),
           CASE WHEN matches = 1 THEN site END AS location_id,
           CASE WHEN matches = 1 THEN old_site END AS old_location_id,
           CASE WHEN matches = 1 THEN 'updated' WHEN matches > 1 THEN 'conflict'
                ELSE 'unmatched' END AS outcome
    FROM accepted_employee e
    LEFT JOIN (SELECT employee_id, count(*) AS matches, min(location_id) AS site,
                      min(old_location_id) AS old_site
               FROM location_map GROUP BY employee_id) USING (employee_id)),
phones AS (
    SELECT employee_id, min(contact) FILTER (contact_type_id = 1) AS primary_phone,
           min(contact) FILTER (contact_type_id = 2) AS cellphone,
           min(contact) FILTER (contact_type_id = 3) AS escalation1,
           min(contact) FILTER (contact_type_id = 4) AS escalation2,
           min(contact) FILTER (contact_type_id = 5) AS escalation3
    FROM stored_contact GROUP BY employee_id)
"""

STAGE_LOCATIONS = f"""
SELECT * EXCLUDE (old_location_id, reject_reason), old_location_id FROM ({LOAD_LOCATIONS})
"""

STAGE_TITLES = f"SELECT title_id, title FROM ({LOAD_TITLES})"

STAGE_DEPARTMENTS = f"{WITH_MIGRATED} FROM stored_department"

STAGE_CONTACTS = f"SELECT * REPLACE (contact::BIGINT AS contact) FROM ({LOAD_CONTACTS})"

STAGE_ENTRIES = LOAD_HIRE_ENTRIES

STAGE_USERS = (
    f"{WITH_MIGRATED} SELECT * EXCLUDE (reject_reason) FROM offered_user_account"
)

STAGE_ALIASES = f"""{WITH_MIGRATED}
SELECT alias_id, employee_id, a.alias, old_id FROM offered_alias a JOIN staged USING (employee_id)
"""

PREVIEW_EMPLOYEE_ROWS = f"""{WITH_MIGRATED}
SELECT employee_id, first_name, last_name, mail, organization_id, title_id, department_id,
       manager_id
FROM linked
"""

LOAD_EMPLOYEES = f"{WITH_MIGRATED} FROM offered_employee"

LOAD_DEPARTMENTS = STAGE_DEPARTMENTS

LOAD_USER_ACCOUNTS = f"{WITH_MIGRATED} FROM offered_user_account"

EMPLOYEE_LOCATION_MAP = f"{WITH_MIGRATED} FROM location_map"

BACKFILL_EMPLOYEE_LOCATIONS = f"""{WITH_MIGRATED}
SELECT employee_id, last_name, manager_id, location_id, old_location_id, outcome
FROM stored_employee
"""

PREVIEW_STAGED_EMPLOYEES = f"""{WITH_MIGRATED}
SELECT employee_id, alias, first_name, last_name, mail, organization_id, title_id, title,
       department_id, department_number, department_name, primary_phone::BIGINT AS primary_phone,
       cellphone::BIGINT AS cellphone, escalation1::BIGINT AS escalation1,
       escalation2::BIGINT AS escalation2, escalation3::BIGINT AS escalation3, u.username,
       u.object_guid, manager_id, manager_name, anniversary AS hire_date
FROM linked
LEFT JOIN phones USING (employee_id)
LEFT JOIN offered_user_account u USING (employee_id)
"""

_CHECKED_LOADS = ("employee", "title", "user_account", "alias", "location")
_CLEAN_LOADS = ("department", "entry", "contact", "contact_type")

_LOAD_COUNTS = " UNION ALL ".join(
    [
        f"SELECT '{t}', count(*), count(reject_reason) FROM offered_{t}"
        for t in _CHECKED_LOADS
    ]
    + [f"SELECT '{t}', count(*), 0 FROM stored_{t}" for t in _CLEAN_LOADS]
)

MIGRATE_HR_DATABASE = f"""{WITH_MIGRATED}
SELECT table_name, offered - rejected AS loaded_rows, rejected AS rejected_rows,
       CASE WHEN table_name = 'employee'
            THEN (SELECT count(location_id) FROM stored_employee) END AS located_rows
FROM ({_LOAD_COUNTS}) counts(table_name, offered, rejected)
"""

MIGRATE_ALL_OR_NOTHING = f"""{WITH_MIGRATED}
SELECT table_name, offered AS offered_rows, rejected AS violating_rows,
       rejected = 0 AS committed, CASE WHEN rejected = 0 THEN offered ELSE 0 END AS stored_rows
FROM ({_LOAD_COUNTS}) counts(table_name, offered, rejected)
WHERE table_name <> 'contact_type'
"""

RESUME_STOPPED_MIGRATION = f"""{WITH_MIGRATED}
SELECT employee_id, last_name, manager_id, title, department_name, username,
       entry_date AS hire_date, location_name,
       (SELECT count(*) FROM stored_contact c WHERE c.employee_id = e.employee_id) AS contact_count
FROM stored_employee e
LEFT JOIN stored_title USING (title_id)
LEFT JOIN stored_department USING (department_id)
LEFT JOIN stored_location USING (location_id)
LEFT JOIN stored_user_account USING (employee_id)
LEFT JOIN stored_entry USING (employee_id)
"""


def rewrite_for_later_snapshot(sql: str) -> str:
    """Rewrite ``sql`` to read the later employee snapshot and include the directory additions."""
    directory_sql = "(FROM directory_export UNION ALL FROM directory_additions)"
    sql = sql.replace("legacy_employee", "legacy_employee_later")
    return sql.replace("directory_export", directory_sql)


_PROFILE_TEXT_COLUMNS = (
    *("first_name", "last_name", "mail", "title"),
    *("department_name", "location_name", "username", "alias"),
)

# Denormalized profile of each loaded employee, with legacy IDs in place of surrogate keys.
_PROFILES = f"""{WITH_MIGRATED}
SELECT own.old_id, e.first_name, e.last_name, e.mail, boss.old_id AS boss_id, t.title,
       d.department_name, location_name, u.username, a.alias, entry_date AS hire_date
FROM stored_employee e
LEFT JOIN stored_title t USING (title_id)
LEFT JOIN stored_department d USING (department_id)
LEFT JOIN stored_location USING (location_id)
LEFT JOIN stored_user_account u USING (employee_id)
LEFT JOIN stored_alias a USING (employee_id)
LEFT JOIN stored_entry USING (employee_id)
JOIN staged own USING (employee_id)
LEFT JOIN staged boss ON boss.employee_id = e.manager_id
"""


def _keyed_profiles_sql(profiles_sql: str, contacts_table: str) -> str:
    return f"""
SELECT p.*, boss.employee_id AS manager_id, coalesce(listed, []) AS contacts,
       ({", ".join(map(folded, _PROFILE_TEXT_COLUMNS))}, manager_id, hire_date, contacts) AS comparable
FROM ({profiles_sql}) p
JOIN employee_keys own ON own.id = p.old_id
LEFT JOIN employee_keys boss ON boss.id = p.boss_id
LEFT JOIN (SELECT employee_id,
                  list(struct_pack(contact_id, contact_type_id, contact) ORDER BY contact_type_id)
                      AS listed
           FROM {contacts_table} GROUP BY employee_id) c ON c.employee_id = own.employee_id
"""


SYNC_HR_DATABASE = f"""
WITH employee_keys AS (
    SELECT id, row_number() OVER (ORDER BY min(run), id) AS employee_id
    FROM (SELECT id, 1 AS run FROM ({STAFF}) UNION ALL SELECT id, 2 FROM ({rewrite_for_later_snapshot(STAFF)}))
    GROUP BY id),
earlier_contacts AS ({LOAD_CONTACTS}),
later_contacts AS (
    SELECT coalesce(e.contact_id, (SELECT count(*) FROM earlier_contacts) + row_number() OVER (
               PARTITION BY e.contact_id ORDER BY employee_id, contact_type_id)) AS contact_id,
           employee_id, contact_type_id, p.contact
    FROM ({rewrite_for_later_snapshot(VALID_PHONES)}) p
    SEMI JOIN ({rewrite_for_later_snapshot(STAFF)}) USING (id)
    JOIN employee_keys USING (id)
    LEFT JOIN earlier_contacts e USING (employee_id, contact_type_id)),
earlier AS ({_keyed_profiles_sql(_PROFILES, "earlier_contacts")}),
later AS ({_keyed_profiles_sql(rewrite_for_later_snapshot(_PROFILES), "later_contacts")})
SELECT old_id, employee_id,
       CASE WHEN e.old_id IS NULL THEN 'inserted' WHEN l.old_id IS NULL THEN 'deleted'
            WHEN e.comparable IS DISTINCT FROM l.comparable THEN 'updated'
            ELSE 'unchanged' END AS action,
       l.first_name, l.last_name, l.mail, l.manager_id, l.title, l.department_name,
       l.location_name, l.username, l.alias, l.hire_date, l.contacts
FROM earlier e FULL JOIN later l USING (old_id) JOIN employee_keys ON id = old_id
"""
