"""DuckDB SQL equivalents of the repair queries, over views named after the extracts."""

from staffloom.plans.hierarchy.sql import REPORTING_CLOSURE
from staffloom.plans.migration.sql import PHONE_VALUES, STAFF, WITH_MIGRATED

RECOVER_DROPPED_PHONES = rf"""{WITH_MIGRATED}
SELECT (SELECT count(*) FROM stored_contact)
           + row_number() OVER (ORDER BY employee_id, contact_type_id) AS contact_id,
       employee_id, right(digits, 10) AS contact, contact_type_id, raw_value
FROM (SELECT *, translate(regexp_replace(raw_value, '\.0 *$', ''), ' ().-', '') AS digits
      FROM ({PHONE_VALUES}))
JOIN ({STAFF}) USING (id)
ANTI JOIN stored_contact USING (employee_id, contact_type_id)
WHERE regexp_full_match(digits, '(\+?1)?[2-9][0-9]{{9}}')
"""

REPAIR_MANAGER_LINKS = f"""{WITH_MIGRATED},
loaded AS (
    SELECT old_id AS id, employee_id, manager_id AS former_manager_id
    FROM accepted_employee JOIN staged USING (employee_id)),
nearest AS (
    SELECT above.id, employee_id AS manager_id, distance - 1 AS skipped
    FROM ({REPORTING_CLOSURE}) above JOIN loaded ON loaded.id = ancestor_id
    QUALIFY distance = min(distance) OVER (PARTITION BY above.id))
SELECT employee_id, former_manager_id, manager_id, skipped
FROM loaded LEFT JOIN nearest USING (id)
WHERE manager_id IS DISTINCT FROM former_manager_id
  AND NOT EXISTS (FROM accepted_employee boss WHERE boss.employee_id = former_manager_id)
"""
