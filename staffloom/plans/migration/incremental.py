"""Assign surrogate keys to new hires incrementally, preserving all existing keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from staffloom.operators.dimensions import extract_dimension
from staffloom.operators.joins import join_skewed, anti_join
from staffloom.operators.mutations import next_key, with_generated_keys
from staffloom.plans.migration.selection import DEFAULT_RULES, MigrationRules, is_staff
from staffloom.schemas.staging import STAGED_EMPLOYEE, STAGED_TITLE
from staffloom.schemas.table import Table
from staffloom.scratch import checkpoint
from staffloom.sources.database import Database

EMPLOYEE_KEYS = Table(
    "employee_keys",
    {
        "old_id": "bigint",
        "employee_id": "bigint",
        "employee_run": "int",
        "title_id": "bigint",
    },
    key=("old_id",),
)

TITLE_KEYS = Table(
    "title_keys",
    {"title_id": "bigint", "title": "string", "title_run": "int"},
    key=("title_id",),
)


def register_new_hires(
    database: Database, employees: DataFrame, rules: MigrationRules = DEFAULT_RULES
) -> Column:
    """Assign keys to unregistered staff and titles, and append them to the key tables.

    If the database holds a full migration, the first call registers its keys as run 1. Titles
    are written before the employees that reference them, so an interrupted run is safe to retry.

    Returns a predicate on ``employee_id`` that excludes all previously registered employees.
    """
    if not database.exists(EMPLOYEE_KEYS) and database.exists(STAGED_TITLE):
        _register_staged_keys(database, rules)
    existing_keys = database.read_or_empty(EMPLOYEE_KEYS)
    staff = employees.filter(is_staff(rules)).selectExpr("id as old_id", "title")
    hires = checkpoint(staff.join(existing_keys, "old_id", "left_anti"))
    existing_titles = database.read_or_empty(TITLE_KEYS)
    source_titles = _with_title_key(staff.select("title").distinct(), rules)
    unmatched_titles = anti_join(
        source_titles, _with_title_key(existing_titles, rules), "title_key"
    )
    if hires.isEmpty() and unmatched_titles.isEmpty():
        return lit(False)
    # Keys increase across runs, so the maximum key belongs to the latest run. Parquet predicate
    # pushdown skips the lower keys.
    max_employee_id = next_key(existing_keys, "employee_id") - 1
    latest_record = existing_keys.filter(col("employee_id") >= max_employee_id)
    run_number = lit(next_key(latest_record, "employee_run"))

    new_titles = extract_dimension(
        unmatched_titles,
        ["title"],
        "title_id",
        rules.comparable,
        start=next_key(existing_titles, "title_id"),
    )
    database.append(TITLE_KEYS, new_titles.withColumn("title_run", run_number))

    keyed_hires = with_generated_keys(latest_record, hires, "employee_id", ["old_id"])
    _append_employees(
        database, keyed_hires.withColumn("employee_run", run_number), rules
    )
    return col("employee_id") > max_employee_id


def read_registered_keys(database: Database) -> DataFrame:
    """Return each registered employee's keys and the runs that assigned them."""
    title_runs = database.read_or_empty(TITLE_KEYS).select("title_id", "title_run")
    return join_skewed(database.read_or_empty(EMPLOYEE_KEYS), title_runs, "title_id")


def _register_staged_keys(database: Database, rules: MigrationRules) -> None:
    database.replace(
        TITLE_KEYS, database.read(STAGED_TITLE).withColumn("title_run", lit(1))
    )
    staged = database.read(STAGED_EMPLOYEE).withColumn("employee_run", lit(1))
    _append_employees(database, staged, rules)


def _append_employees(
    database: Database, employees: DataFrame, rules: MigrationRules
) -> None:
    titles = _with_title_key(database.read(TITLE_KEYS), rules).select(
        "title_key", "title_id"
    )
    rows = join_skewed(_with_title_key(employees, rules), titles, "title_key")
    database.append(EMPLOYEE_KEYS, rows)


def _with_title_key(rows: DataFrame, rules: MigrationRules) -> DataFrame:
    return rows.withColumn("title_key", rules.comparable("title"))
