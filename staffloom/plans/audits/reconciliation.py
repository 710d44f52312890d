"""Validate a migration by reconciling each loaded employee with its legacy source row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    equal_null,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from staffloom.functions.phones import parse_phone
from staffloom.functions.text import fold
from staffloom.operators.joins import join_skewed
from staffloom.plans.directory.profiles import with_phone_columns
from staffloom.schemas import staff
from staffloom.schemas.legacy import LEGACY_PHONE_COLUMNS
from staffloom.schemas.staging import STAGED_EMPLOYEE, STAGED_LOCATION
from staffloom.sources.database import Database

# Maps each reconciled legacy column to a normalizer. Cleaning must preserve the normalized value.
RECONCILED_COLUMNS = {
    **dict.fromkeys(("first_name", "last_name", "alias", "title"), fold),
    **dict.fromkeys(LEGACY_PHONE_COLUMNS.values(), parse_phone),
    **dict.fromkeys(("anniversary", "manager_id", "loc_id"), col),
}


def reconcile_migration(employees: DataFrame, database: Database) -> DataFrame:
    """Return the loaded employee count and lowest legacy id per legacy column and outcome.

    Outcomes are 'absent' (null on both sides), 'kept' (identical), 'cleaned' (equal after
    normalization), 'lost' and 'changed'. A blank or zero phone counts as absent, and a manager or
    location as lost if its row isn't stored. Right after a migration, 'changed' indicates a bug.
    """
    phones_without_placeholders = {
        name: when(~parse_phone(name).eqNullSafe(0), col(name))
        for name in LEGACY_PHONE_COLUMNS.values()
    }
    legacy_df = employees.withColumns(phones_without_placeholders).selectExpr(
        "id", *(f"{name} as legacy_{name}" for name in RECONCILED_COLUMNS)
    )
    outcomes = (
        _classify_outcome(name, normalize)
        for name, normalize in RECONCILED_COLUMNS.items()
    )
    return (
        _reconstruct_legacy_rows(database)
        .join(legacy_df, "id")
        .select("id", inline(array(*outcomes)))
        .groupBy("column_name", "outcome")
        .agg(count("*").alias("employees"), F.min("id").alias("first_old_id"))
    )


def _classify_outcome(column: str, normalize: Callable[[str], Column]) -> Column:
    legacy_column = f"legacy_{column}"
    outcome = (
        when(isnull(column), when(isnull(legacy_column), "absent").otherwise("lost"))
        .when(equal_null(column, legacy_column), "kept")
        .when(normalize(column) == normalize(legacy_column), "cleaned")
        .otherwise("changed")
    )
    return struct(lit(column).alias("column_name"), outcome.alias("outcome"))


def _reconstruct_legacy_rows(database: Database) -> DataFrame:
    """Rebuild the legacy columns from the target tables, using staging only for legacy ids."""
    employees = database.read(staff.EMPLOYEE)
    id_mapping = database.read(STAGED_EMPLOYEE).selectExpr(
        "employee_id", "old_id as id"
    )
    hire_entries = database.read(staff.ENTRY).filter(
        col("entry_type") == staff.HIRE_ENTRY_TYPE
    )
    phone_renames = dict(
        zip(staff.PROFILE_PHONE_COLUMNS.values(), LEGACY_PHONE_COLUMNS.values())
    )
    df = (
        with_phone_columns(employees, database.read(staff.CONTACT))
        .withColumnsRenamed({"manager_id": "manager_key", **phone_renames})
        .join(id_mapping, "employee_id")
        .join(database.read(staff.ALIAS), "employee_id", "left")
        .join(
            hire_entries.withColumnRenamed("entry_date", "anniversary"),
            "employee_id",
            "left",
        )
    )
    managers = id_mapping.join(employees, "employee_id", "left_semi").toDF(
        "manager_key", "manager_id"
    )
    locations = (
        database.read(STAGED_LOCATION)
        .join(database.read(staff.LOCATION), "location_id", "left_semi")
        .selectExpr("location_id", "old_location_id as loc_id")
    )
    df = join_skewed(df, managers, "manager_key")
    df = join_skewed(df, locations, "location_id")
    return df.join(database.read(staff.TITLE), "title_id", "left")
