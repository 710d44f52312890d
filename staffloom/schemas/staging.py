"""Schemas for the staging tables, which map legacy ids to surrogate keys during a migration."""

from dataclasses import replace

from staffloom.schemas.staff import DEPARTMENT, LOCATION, TITLE
from staffloom.schemas.table import Table

# Maps each contact_type_id to its staged phone column.
STAGED_PHONE_COLUMNS = {1: "phone", 2: "mobile", 3: "esc1", 4: "esc2", 5: "esc3"}

STAGED_EMPLOYEE = Table(
    "staged_employee",
    {
        "employee_id": "bigint",
        "old_id": "bigint",
        "old_location_id": "bigint",
        "old_manager_id": "bigint",
        **dict.fromkeys(STAGED_PHONE_COLUMNS.values(), "bigint"),
        "first_name": "string",
        "last_name": "string",
        "alias": "string",
        "anniversary": "timestamp_ntz",
        "username": "string",
        "title": "string",
        "department_number": "string",
        "department_name": "string",
        "payroll_id": "string",
        "mail": "string",
        "object_guid": "string",
        "account_matches": "bigint",
    },
    key=("employee_id",),
)

# The staged employees as stored, with the running counts used to derive child table keys.
STAGED_EMPLOYEE_WITH_COUNTS = STAGED_EMPLOYEE.plus(
    key_range="int", contact_tally="bigint", alias_tally="bigint", user_tally="bigint"
)

# Staff hired since the migration. This table exists only while they are being loaded.
STAGED_HIRES = replace(STAGED_EMPLOYEE_WITH_COUNTS, name="staged_hires")

STAGED_TITLE = replace(TITLE, name="staged_title")
STAGED_DEPARTMENT = replace(DEPARTMENT, name="staged_department")
STAGED_LOCATION = replace(LOCATION, name="staged_location").plus(
    old_location_id="bigint"
)

STAGING_TABLES = (
    STAGED_EMPLOYEE,
    STAGED_TITLE,
    STAGED_DEPARTMENT,
    STAGED_LOCATION,
    STAGED_HIRES,
)
