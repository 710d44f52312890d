"""DuckDB SQL equivalents of the non-approximate reports, over views named after the extracts."""

from staffloom.plans.migration.sql import ACTIVE, IS_STAFF, STAFF, VALID_PHONES, folded

HEADCOUNT_ROLLUP = f"""
SELECT CASE grouping(state, loc_id, dept_id) WHEN 0 THEN 'department' WHEN 1 THEN 'site'
            WHEN 3 THEN 'state' ELSE 'total' END AS grain,
       state, loc_id, dept_id, count(*) AS headcount,
       count(*) FILTER (contains(lower(title), 'contractor')) AS contractors,
       count(*) FILTER ({IS_STAFF}) AS staged,
       count(DISTINCT {folded("title")}) AS distinct_titles,
       count(DISTINCT manager_id) AS distinct_managers
FROM legacy_employee
LEFT JOIN (SELECT id AS loc_id, upper(rtrim(st_abbr, ' ')) AS state FROM legacy_location)
USING (loc_id)
WHERE {ACTIVE}
GROUP BY ROLLUP (state, loc_id, dept_id)
"""

HIRES_BY_YEAR = f"""
WITH yearly AS (
    SELECT dept_id, year(anniversary)::INT AS hire_year, count(*) AS hires
    FROM ({STAFF}) WHERE anniversary IS NOT NULL GROUP BY ALL)
SELECT y.*, (sum(y.hires) OVER (PARTITION BY y.dept_id ORDER BY y.hire_year))::BIGINT
           AS cumulative_hires,
       y.hires - coalesce(earlier.hires, 0) AS change_from_last_year,
       cumulative_hires / (sum(y.hires) OVER (PARTITION BY y.dept_id))::DOUBLE AS cumulative_share
FROM yearly y
LEFT JOIN yearly earlier
  ON earlier.dept_id IS NOT DISTINCT FROM y.dept_id AND earlier.hire_year = y.hire_year - 1
"""

_NAME_ORDER = f"ORDER BY {folded('last_name')} NULLS FIRST, {folded('first_name')} NULLS FIRST, id"

NUMBER_EMPLOYEE_ROSTER = f"""
SELECT id, manager_id, row_number() OVER ({_NAME_ORDER}) AS roster_number,
       row_number() OVER (PARTITION BY manager_id {_NAME_ORDER}) AS team_number
FROM legacy_employee
"""

SHARED_PHONE_NUMBERS = f"""
SELECT contact, count(DISTINCT id) AS employee_count, count(*) AS use_count,
       count(*) FILTER (contact_type_id >= 3) AS escalation_uses,
       count(DISTINCT loc_id) AS location_count, min(id) AS first_old_id
FROM ({STAFF}) JOIN ({VALID_PHONES}) USING (id)
GROUP BY contact HAVING employee_count > 1
"""

ESCALATION_COVERAGE = f"""
WITH staff AS ({STAFF}),
best AS (
    SELECT id, contact, contact_type_id FROM staff JOIN ({VALID_PHONES}) USING (id)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY list_position([3, 4, 5, 2, 1], contact_type_id)) = 1)
SELECT staff.id AS old_id,
       CASE WHEN own.id IS NOT NULL THEN 'self' WHEN boss.id IS NOT NULL THEN 'manager'
            ELSE 'none' END AS reached_via,
       coalesce(own.id, boss.id) AS owner_old_id, coalesce(own.contact, boss.contact) AS contact,
       coalesce(own.contact_type_id, boss.contact_type_id) AS contact_type_id
FROM staff LEFT JOIN best own ON own.id = staff.id LEFT JOIN best boss ON boss.id = manager_id
"""

QUESTION_ENROLMENT = f"""
SELECT dept_id, count(*) AS employees, count(*) FILTER (wide) AS in_wide,
       count(*) FILTER (long) AS in_long, count(*) FILTER (long AND NOT wide) AS long_only,
       count(*) FILTER (NOT long AND NOT wide) AS in_neither,
       (employees - in_neither) / employees AS enrolled_share
FROM (SELECT dept_id, employee_id IN (SELECT employee_id FROM answer_wide) AS wide,
             employee_id IN (SELECT employee_id FROM answer_long) AS long
      FROM ({STAFF}))
GROUP BY dept_id
"""

MOST_COMMON_ANSWERS = f"""
WITH given AS (
    SELECT employee_id, question_id, {folded("answer")} AS answer FROM answer_long
    UNION SELECT employee_id, question1_id, {folded("answer1")} FROM answer_wide
    UNION SELECT employee_id, question2_id, {folded("answer2")} FROM answer_wide)
SELECT question_id, question_text AS question,
       (row_number() OVER (PARTITION BY question_id ORDER BY employee_count DESC, answer))::INT
           AS answer_rank,
       answer, employee_count, employee_count / respondents AS share
FROM (SELECT question_id, answer, count(*) AS employee_count FROM given GROUP BY ALL)
JOIN (SELECT question_id, count(DISTINCT employee_id) AS respondents FROM given GROUP BY ALL)
USING (question_id)
LEFT JOIN questions USING (question_id)
QUALIFY answer_rank <= 10
"""
