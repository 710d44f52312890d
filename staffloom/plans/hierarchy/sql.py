"""DuckDB SQL equivalents of the hierarchy reports, traversing one level at a time."""

from staffloom.plans.migration.sql import ACTIVE, STAFF

DIRECT_REPORT_COUNTS = f"""
SELECT e.id, boss.id AS manager_id,
       CASE WHEN boss.id IS NOT NULL
            THEN concat(boss.last_name, ', ', boss.first_name) END AS manager_name,
       (SELECT count(*) FROM legacy_employee WHERE manager_id = e.id) AS direct_report_count,
       (SELECT count(*) FROM legacy_employee WHERE manager_id = e.id AND {ACTIVE})
           AS active_report_count
FROM legacy_employee e LEFT JOIN legacy_employee boss ON boss.id = e.manager_id
"""

# ``reach`` pairs each row with itself and its ancestors; ``chain`` stops at the first terminal node.
_WITH_CHAINS = f"""
WITH RECURSIVE people AS (SELECT id, manager_id, {ACTIVE} AS active FROM legacy_employee),
steps AS (SELECT id, manager_id FROM people WHERE manager_id IN (SELECT id FROM people)),
reach(id, node, distance, seen) AS (
    SELECT id, id, 0, [id] FROM people
    UNION ALL
    SELECT reach.id, manager_id, distance + 1, list_append(seen, manager_id)
    FROM reach JOIN steps ON steps.id = node WHERE NOT list_contains(seen, manager_id)),
on_loop AS (
    SELECT reach.id, list_min(seen) AS cycle_id, len(seen) AS cycle_length
    FROM reach JOIN steps ON steps.id = node AND manager_id = reach.id),
ends AS (
    SELECT id AS node, 'loop' AS end_kind FROM on_loop
    UNION ALL
    SELECT id, CASE WHEN manager_id IS NULL THEN 'top' ELSE 'dangling' END
    FROM people ANTI JOIN steps USING (id)),
lines AS (
    SELECT id, node AS top_id, distance AS depth, end_kind, seen[-2] AS below_top_id
    FROM reach JOIN ends USING (node) QUALIFY distance = min(distance) OVER (PARTITION BY id)),
chain AS (SELECT id, node, distance FROM reach JOIN lines USING (id) WHERE distance <= depth),
closure AS (
    SELECT reach.id, node AS ancestor_id, distance, active AS ancestor_active
    FROM reach JOIN people ON people.id = node WHERE distance > 0),
staff AS (SELECT id, employee_id FROM ({STAFF}))
"""

REPORTING_LINES = f"{_WITH_CHAINS} FROM lines"

REPORTING_CLOSURE = f"{_WITH_CHAINS} FROM closure"

TOTAL_REPORT_COUNTS = f"""{_WITH_CHAINS}
SELECT ancestor_id AS id, count(*) FILTER (distance = 1) AS direct_reports,
       count(*) AS total_reports, count(*) FILTER (active) AS active_reports,
       max(distance) AS levels_below
FROM closure JOIN people USING (id) GROUP BY ancestor_id
"""

MANAGER_CYCLES = f"""{_WITH_CHAINS}
SELECT id, manager_id, cycle_id, cycle_length, rows_below
FROM on_loop JOIN people USING (id)
JOIN (SELECT cycle_id, count(*) FILTER (depth > 0) AS rows_below
      FROM lines JOIN on_loop ON on_loop.id = top_id GROUP BY cycle_id) USING (cycle_id)
"""

NEAREST_STAGED_MANAGER = f"""{_WITH_CHAINS}
SELECT id AS old_id, employee_id, manager_old_id, manager_id, skipped
FROM staff
LEFT JOIN (SELECT closure.id, ancestor_id AS manager_old_id, employee_id AS manager_id,
                  distance - 1 AS skipped
           FROM closure JOIN staff ON staff.id = ancestor_id
           QUALIFY distance = min(distance) OVER (PARTITION BY closure.id)) USING (id)
"""

LOOKUP_COMMON_MANAGERS = f"""{_WITH_CHAINS},
pairs AS (
    SELECT DISTINCT caller_id, r.employee_id, a.id AS caller, b.id AS sought
    FROM lookup_requests r
    JOIN staff a ON a.employee_id = caller_id JOIN staff b ON b.employee_id = r.employee_id)
SELECT caller_id, employee_id, common_old_id, caller_steps, employee_steps
FROM pairs
LEFT JOIN (SELECT caller, sought, a.node AS common_old_id, a.distance AS caller_steps,
                  b.distance AS employee_steps
           FROM pairs JOIN chain a ON a.id = caller
           JOIN chain b ON b.id = sought AND b.node = a.node
           QUALIFY a.distance = min(a.distance) OVER (PARTITION BY caller, sought))
USING (caller, sought)
"""
