"""Schemas for the four migration sources: three legacy HR tables and the directory export."""

from dataclasses import replace

from staffloom.schemas.table import Table

LEGACY_EMPLOYEE = Table(
    "legacy_employee",
    {
        "id": "bigint",
        "status": "string",
        "loc_id": "bigint",
        "dept_id": "bigint",
        "manager_id": "bigint",
        "business_phone": "string",
        "mobile": "string",
        "esc_primary": "string",
        "esc_alt1": "string",
        "esc_alt2": "string",
        "first_name": "string",
        "last_name": "string",
        "alias": "string",
        "anniversary": "timestamp_ntz",
        "title": "string",
        "payroll_id": "string",
    },
    key=("id",),
)

# Maps each contact_type_id to its legacy phone column.
LEGACY_PHONE_COLUMNS = {
    1: "business_phone",
    2: "mobile",
    3: "esc_primary",
    4: "esc_alt1",
    5: "esc_alt2",
}

LEGACY_DEPARTMENT = Table(
    "legacy_department",
    {"id": "bigint", "dept_number": "string", "name": "string"},
    key=("id",),
)

LEGACY_LOCATION = Table(
    "legacy_location",
    {
        "id": "bigint",
        "facility": "string",
        "address1": "string",
        "address2": "string",
        "city": "string",
        "st_abbr": "string",
        "zip": "string",
        "main_phone": "string",
    },
    key=("id",),
)

DIRECTORY_EXPORT = Table(
    "directory_export",
    {
        "object_guid": "binary",
        "payroll_id": "string",
        "account_name": "string",
        "mail": "string",
        "given_name": "string",
        "surname": "string",
        "telephone": "string",
        "object_category": "string",
        "object_class": "array<string>",
        "account_control": "int",
        "dn": "string",
    },
    key=("object_guid",),
    required=("object_category", "object_class", "dn"),
)

MIGRATION_SOURCES = (
    LEGACY_EMPLOYEE,
    LEGACY_DEPARTMENT,
    LEGACY_LOCATION,
    DIRECTORY_EXPORT,
)

# A second full employee extract, and the directory entries added since the first.
LEGACY_EMPLOYEE_LATER = replace(LEGACY_EMPLOYEE, name="legacy_employee_later")
DIRECTORY_ADDITIONS = replace(DIRECTORY_EXPORT, name="directory_additions")

LATER_SOURCES = (LEGACY_EMPLOYEE_LATER, DIRECTORY_ADDITIONS)
