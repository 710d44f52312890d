"""Validate staged rows and load them into the target tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, first, isnotnull, lit, when

from staffloom.functions.phones import valid_number_or_null
from staffloom.functions.text import display_name
from staffloom.operators.constraints import DUPLICATE_KEY, validate_rows
from staffloom.operators.joins import join_skewed
from staffloom.plans.migration.selection import DEFAULT_RULES, MigrationRules
from staffloom.schemas.staff import EMPLOYEE, PROFILE_PHONE_COLUMNS
from staffloom.schemas.staging import STAGED_PHONE_COLUMNS
from staffloom.schemas.table import Table
from staffloom.sources.database import Database

# Reject reason for valid rows in an all-or-nothing load that failed because of other rows.
WITHHELD = "withheld"


def load_table(
    database: Database,
    table: Table,
    rows: DataFrame,
    all_or_nothing: bool = False,
    key_is_sound: bool = False,
) -> None:
    """Overwrite ``table`` with ``rows``, preserving keys and quarantining constraint violations.

    With ``all_or_nothing``, one invalid row quarantines the entire load, just as it would fail the
    entire statement in a database. Values are never truncated or replaced with defaults.

    ``rows`` is evaluated for validation and again for the write; checkpoint it if it is expensive.
    Set ``key_is_sound`` if the keys have already been validated, to skip the first pass.
    """
    input_schema = (
        table.plus(reject_reason="string") if "reject_reason" in rows.columns else table
    )
    validated = validate_rows(input_schema.conform(rows), table, key_is_sound)
    if all_or_nothing and not validated.filter("reject_reason is not null").isEmpty():
        validated = validated.fillna({"reject_reason": WITHHELD})
    database.load(table, validated)


def build_employee_rows(
    staged: DataFrame,
    titles: DataFrame,
    departments: DataFrame,
    rules: MigrationRules = DEFAULT_RULES,
    colleagues: DataFrame | None = None,
) -> DataFrame:
    """Build the employee rows to load, with title, department and manager foreign keys.

    Departments are joined on number only. A number with several names would duplicate its
    employees, so each is emitted once and rejected as ``DUPLICATE_KEY``. If ``staged`` is a subset
    of the staff, pass the full set as ``colleagues`` for the manager lookup.
    """
    name_count = count("*")
    department_lookup = departments.groupBy(
        rules.comparable("department_number").alias("department_key")
    ).agg(
        when(name_count == 1, first("department_id")).alias("department_id"),
        when(name_count > 1, DUPLICATE_KEY).alias("reject_reason"),
    )
    resolved = _resolve_foreign_keys(
        staged,
        staged if colleagues is None else colleagues,
        titles,
        department_lookup,
        rules,
    )
    with_null_location = resolved.withColumn("location_id", lit(None))
    return EMPLOYEE.plus(reject_reason="string").conform(with_null_location)


def preview_employees(
    staged: DataFrame,
    titles: DataFrame,
    departments: DataFrame,
    rules: MigrationRules = DEFAULT_RULES,
) -> DataFrame:
    """Return a denormalized preview of the employees to be loaded.

    Constraints are not applied, and a department number with several names duplicates its employees.
    """
    keyed_departments = departments.withColumn(
        "department_key", rules.comparable("department_number")
    )
    return _resolve_foreign_keys(
        staged, staged, titles, keyed_departments, rules
    ).select(
        "employee_id",
        "alias",
        "first_name",
        "last_name",
        "mail",
        "organization_id",
        "title_id",
        "title",
        "department_id",
        "department_number",
        "department_name",
        *(
            valid_number_or_null(STAGED_PHONE_COLUMNS[phone_type]).alias(name)
            for phone_type, name in PROFILE_PHONE_COLUMNS.items()
        ),
        "username",
        when(isnotnull("username"), col("object_guid")).alias("object_guid"),
        "manager_id",
        "manager_name",
        col("anniversary").alias("hire_date"),
    )


def _resolve_foreign_keys(
    staged: DataFrame,
    all_employees: DataFrame,
    titles: DataFrame,
    departments: DataFrame,
    rules: MigrationRules,
) -> DataFrame:
    """Filter to employees with a GUID and department number; join title, department and manager."""
    managers = all_employees.select(
        col("old_id").alias("old_manager_id"),
        col("employee_id").alias("manager_id"),
        display_name().alias("manager_name"),
    )
    title_key = rules.comparable("title")
    rows = (
        staged.filter("object_guid is not null and department_number is not null")
        .withColumns(
            {
                "title_key": title_key,
                "department_key": rules.comparable("department_number"),
                "organization_id": lit(rules.organization_id).cast("bigint"),
            }
        )
        .drop("title", "department_number", "department_name")
    )
    rows = rows.join(titles.withColumn("title_key", title_key), "title_key", "left")
    rows = join_skewed(rows, departments, "department_key")
    # Join managers last, after surrogate keys have replaced the widest string columns.
    return rows.join(managers, "old_manager_id", "left")
