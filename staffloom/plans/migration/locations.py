"""Backfill each loaded employee's location by joining on their directory GUID."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from staffloom.operators.constraints import validate_rows
from staffloom.operators.joins import join_many_to_many, join_skewed
from staffloom.operators.mutations import CONFLICT, UPDATED, merge_update
from staffloom.parallel import run_concurrently
from staffloom.schemas.staff import EMPLOYEE, USER_ACCOUNT
from staffloom.schemas.table import Table
from staffloom.scratch import checkpoint
from staffloom.sources.database import Database

LOCATION_EXCEPTIONS = Table(
    "location_exceptions",
    {"employee_id": "bigint", "outcome": "string"},
    key=("employee_id",),
)

_LOCATED = "located"


def location_map(
    staged: DataFrame, users: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the merge source: each staged employee's target ``employee_id`` and ``location_id``.

    Either key is null if unmatched. Employees who share an account also match each other's
    logins. All of those rows are included because they explain the merge conflicts.
    """
    employees = staged.select("old_id", "object_guid", "old_location_id")
    employee_locations = employees.join(
        _select_location_keys(locations), "old_location_id", "left"
    )
    logins = users.select("object_guid", "employee_id")
    return join_many_to_many(employee_locations, logins, "object_guid").select(
        "old_id",
        "employee_id",
        "location_id",
        when(isnotnull("location_id"), col("old_location_id")).alias("old_location_id"),
    )


def with_locations(
    employees: DataFrame, staged: DataFrame, users: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return ``employees`` with ``location_map`` merged in and a merge ``outcome`` for each row.

    Matches are counted per GUID instead of materializing the full mapping, which grows
    quadratically with the number of employees who share an account.
    """
    per_account = (
        staged.filter("object_guid is not null")
        .groupBy("object_guid")
        .agg(
            count("*").alias("holders"),
            F.min("old_location_id").alias("old_location_id"),
        )
    )
    logins = users.select("employee_id", "object_guid")
    source = join_skewed(logins, per_account, "object_guid", "inner")
    source = source.join(_select_location_keys(locations), "old_location_id", "left")
    return merge_update(employees, source, "employee_id", ["location_id"], "holders")


def merge_locations(
    database: Database,
    staged: DataFrame,
    locations: DataFrame,
    all_or_nothing: bool = False,
) -> None:
    """Merge locations into the stored employee table.

    Employees without exactly one match keep their current location and are recorded in
    ``LOCATION_EXCEPTIONS``. With ``all_or_nothing``, any conflict leaves the whole table unchanged.
    """
    merged = with_locations(
        database.read(EMPLOYEE), staged, database.read(USER_ACCOUNT), locations
    )
    outcome = col("outcome")
    if all_or_nothing:
        merged = checkpoint(merged)
    if not all_or_nothing or merged.filter(outcome == CONFLICT).isEmpty():
        merged = database.replace(EMPLOYEE.plus(outcome="string"), merged, tag=_LOCATED)
    database.replace(LOCATION_EXCEPTIONS, merged.filter(outcome != UPDATED))


def load_with_locations(
    database: Database, employees: DataFrame, staged: DataFrame, locations: DataFrame
) -> None:
    """Load ``employees`` and apply the equivalent of ``merge_locations`` in one table write."""
    merged = with_locations(employees, staged, database.read(USER_ACCOUNT), locations)
    validated = validate_rows(checkpoint(merged), EMPLOYEE)
    is_valid = isnull("reject_reason")
    rows_to_load = validated.withColumn(
        "location_id", when(is_valid, col("location_id"))
    )
    exceptions = validated.filter(is_valid & (col("outcome") != UPDATED))
    writes = [
        partial(database.load, EMPLOYEE, rows_to_load, tag=_LOCATED),
        partial(database.replace, LOCATION_EXCEPTIONS, exceptions),
    ]
    run_concurrently(database.spark, writes)


def locations_are_merged(database: Database) -> bool:
    """Return whether locations have been merged into the stored employee table."""
    return database.has_tag(EMPLOYEE, _LOCATED) and database.exists(LOCATION_EXCEPTIONS)


def _select_location_keys(locations: DataFrame) -> DataFrame:
    return locations.select("old_location_id", "location_id")
