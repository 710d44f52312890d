"""DuckDB SQL equivalents of the read queries, over views named after the extracts."""

from staffloom.plans.edits.sql import INSERT_CONTACTS
from staffloom.plans.migration.sql import CONTACT_TYPES, STAFF, WITH_MIGRATED

EMPLOYEE_DIRECTORY = f"""{WITH_MIGRATED}
SELECT e.employee_id,
       (SELECT count(*) FROM stored_employee r WHERE r.manager_id = e.employee_id)
           AS direct_report_count,
       alias, e.first_name, e.last_name, e.mail, e.organization_id, organization, e.title_id, title,
       e.department_id, department_number, department_name, phones.* EXCLUDE (employee_id),
       username, object_guid, boss.id AS manager_id, boss.name AS manager_name,
       (employee_answer_id IS NOT NULL)::INT AS has_qa, entry_date AS hire_date, city, location_name
FROM stored_employee e
JOIN stored_title USING (title_id)
JOIN stored_department USING (department_id)
LEFT JOIN stored_location USING (location_id)
LEFT JOIN organizations USING (organization_id)
LEFT JOIN phones USING (employee_id)
LEFT JOIN stored_alias USING (employee_id)
LEFT JOIN stored_user_account USING (employee_id)
LEFT JOIN stored_entry USING (employee_id)
LEFT JOIN answer_wide USING (employee_id)
LEFT JOIN (SELECT employee_id AS id, concat(last_name, ', ', first_name) AS name
           FROM stored_employee) boss ON boss.id = e.manager_id
"""

FIND_EMPLOYEES_BY_PHONE = f"""
FROM (SELECT unnest(list_distinct([primary_phone, cellphone, escalation1, escalation2,
                                   escalation3])) AS searched_phone, *
      FROM ({EMPLOYEE_DIRECTORY}))
WHERE searched_phone IN (SELECT rtrim(phone, ' ') FROM lookup_requests)
"""

LOOKUP_CATALOG = f"""
WITH entries(id, description, type) AS (
    SELECT *, 1 FROM ({CONTACT_TYPES})
    UNION ALL SELECT *, 2 FROM organizations
    UNION ALL SELECT *, 3 FROM questions)
SELECT row_number() OVER (ORDER BY type, id) AS meta_id, * FROM entries
"""

_WITH_CONTACTS = f"""{WITH_MIGRATED},
people AS (
    SELECT COLUMNS('(.*)') AS 'emp_\\1'
    FROM (SELECT * EXCLUDE (title, department_name, reject_reason) FROM accepted_employee)),
requested AS (FROM people WHERE emp_employee_id IN (SELECT employee_id FROM lookup_requests)),
numbers AS (
    SELECT c.contact_id AS cnt_contact_id, c.employee_id AS cnt_employee_id,
           c.contact AS cnt_contact, c.contact_type_id AS cnt_contact_type_id,
           t.contact_type_id AS ctp_contact_type_id, t.contact_type AS ctp_contact_type
    FROM ({INSERT_CONTACTS}) c LEFT JOIN stored_contact_type t USING (contact_type_id))
"""

EMPLOYEE_CONTACT_LISTS = f"""{_WITH_CONTACTS}
SELECT cnt_contact_id AS contact_id, emp_employee_id AS employee_id,
       cnt_contact_type_id AS contact_type_id, ctp_contact_type AS contact_type,
       cnt_contact AS contact
FROM requested LEFT JOIN numbers ON cnt_employee_id = emp_employee_id
"""

EMPLOYEE_CONTACTS_FULL = f"""{_WITH_CONTACTS}
FROM people FULL JOIN numbers ON cnt_employee_id = emp_employee_id
"""

EMPLOYEE_TYPED_CONTACTS = f"""{_WITH_CONTACTS}
FROM (FROM numbers WHERE ctp_contact_type_id IS NOT NULL)
RIGHT JOIN requested ON cnt_employee_id = emp_employee_id
"""

EMPLOYEE_ANSWERS = f"""{WITH_MIGRATED}
SELECT employee_answer_id, question_number, question_text AS question, questions.question_id, answer
FROM answer_long LEFT JOIN questions USING (question_id)
WHERE employee_id IN (SELECT employee_id FROM accepted_employee)
"""

PIVOT_CONTACTS_BY_TYPE = f"""
WITH lists AS (
    SELECT employee_id,
           coalesce(list(contact) FILTER (contact_type_id = 1), [NULL]) AS type1,
           coalesce(list(contact) FILTER (contact_type_id = 2), [NULL]) AS type2,
           coalesce(list(contact) FILTER (contact_type_id = 3), [NULL]) AS type3,
           coalesce(list(contact) FILTER (contact_type_id = 4), [NULL]) AS type4,
           coalesce(list(contact) FILTER (contact_type_id = 5), [NULL]) AS type5
    FROM ({STAFF}) LEFT JOIN ({INSERT_CONTACTS}) USING (employee_id)
    GROUP BY employee_id)
SELECT employee_id, primary_phone, cellphone, escalation1, escalation2, escalation3
FROM lists, unnest(type1) a(primary_phone), unnest(type2) b(cellphone),
     unnest(type3) c(escalation1), unnest(type4) d(escalation2), unnest(type5) e(escalation3)
"""

EXPORT_EMPLOYEE_PROFILES = f"""{WITH_MIGRATED}
SELECT employee_id, concat(last_name, ', ', first_name) AS display_name, mail, department_id,
       department_name, coalesce(contacts, []) AS contacts,
       coalesce(question_ids, []) AS question_ids
FROM accepted_employee
LEFT JOIN (SELECT employee_id, list_sort(list(struct_pack(contact_type_id, contact))) AS contacts
           FROM stored_contact GROUP BY employee_id) USING (employee_id)
LEFT JOIN (SELECT employee_id, list_sort(list(DISTINCT question_id)) AS question_ids
           FROM answer_long GROUP BY employee_id) USING (employee_id)
"""
