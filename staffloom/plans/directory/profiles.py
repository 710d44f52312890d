"""Build the employee directory and search it by phone number."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    explode,
    isnotnull,
    lit,
    rtrim,
    when,
)

from staffloom.functions.text import display_name
from staffloom.operators.joins import hot_keys, join_children, semi_join
from staffloom.operators.pruning import key_range_predicate
from staffloom.operators.reshape import pivot_typed
from staffloom.parallel import run_concurrently
from staffloom.schemas.staff import (
    ALIAS,
    CONTACT,
    DEPARTMENT,
    EMPLOYEE,
    ENTRY,
    HIRE_ENTRY_TYPE,
    LOCATION,
    PROFILE_PHONE_COLUMNS,
    TITLE,
    USER_ACCOUNT,
)
from staffloom.scratch import materialize
from staffloom.sources.database import Database

PROFILE_COLUMNS = (
    "employee_id",
    "direct_report_count",
    "alias",
    "first_name",
    "last_name",
    "mail",
    "organization_id",
    "organization",
    "title_id",
    "title",
    "department_id",
    "department_number",
    "department_name",
    *PROFILE_PHONE_COLUMNS.values(),
    "username",
    "object_guid",
    "manager_id",
    "manager_name",
    "has_qa",
    "hire_date",
    "city",
    "location_name",
)


def with_phone_columns(employees: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add one column per contact type. Repeated types produce one row per combination."""
    return employees.join(_pivot_contacts_by_type(contacts), "employee_id", "left")


def employee_directory(
    database: Database, organizations: DataFrame, wide_answers: DataFrame
) -> DataFrame:
    """Return the full profile of every employee with a matching title and department.

    ``has_qa`` indicates whether the employee has a row in ``wide_answers``. A profile appears once
    per such row and once per combination of repeated contact types. The manager columns are null
    unless the manager exists in the employee table.
    """

    def read_all_employees() -> DataFrame:
        return with_phone_columns(
            _read_employees_with_managers(database), database.read(CONTACT)
        )

    return _build_profiles(
        database, read_all_employees, organizations, wide_answers, lit(True)
    )


def find_by_phone(
    database: Database,
    organizations: DataFrame,
    wide_answers: DataFrame,
    phones: str | DataFrame,
) -> DataFrame:
    """Return directory rows matching on any phone column, with the match in ``searched_phone``.

    ``phones`` is a single number or a DataFrame with a ``phone`` column; trailing spaces are
    ignored. Employees are filtered before their profiles are built, but managers and direct report
    counts still come from the full employee table.
    """

    def filter_by_phone(df: DataFrame, requested: str | DataFrame) -> DataFrame:
        if isinstance(requested, str):
            return df.filter(col("searched_phone") == requested.rstrip(" "))
        numbers = requested.select(rtrim("phone").alias("searched_phone"))
        return semi_join(df, numbers, "searched_phone")

    contacts = database.read(CONTACT)
    matches = filter_by_phone(
        contacts.withColumn("searched_phone", rtrim("contact")), phones
    )
    owners = materialize(matches.selectExpr("employee_id", "searched_phone as phone"))
    in_key_range = key_range_predicate(owners, "employee_id")

    def read_phone_owners() -> DataFrame:
        owner_contacts = materialize(
            contacts.filter(in_key_range).join(owners, "employee_id", "left_semi")
        )
        return (
            _read_employees_with_managers(database)
            .filter(in_key_range)
            .join(_pivot_contacts_by_type(owner_contacts), "employee_id")
        )

    profiles = _build_profiles(
        database, read_phone_owners, organizations, wide_answers, in_key_range
    )
    profile_phones = array_distinct(array(*map(rtrim, PROFILE_PHONE_COLUMNS.values())))
    phone = explode(array_compact(profile_phones))
    # ``owners`` already has every matched number, so reuse it to avoid rereading the requests.
    search_phones = phones if isinstance(phones, str) else owners
    return filter_by_phone(
        profiles.select(phone.alias("searched_phone"), "*"), search_phones
    )


def _read_employees_with_managers(database: Database) -> DataFrame:
    """Read employees and add ``manager_name``. Set ``manager_id`` to null if it has no match."""
    employees = database.read(EMPLOYEE)
    managers = employees.select(
        col("employee_id").alias("manager_id"), display_name().alias("manager_name")
    )
    return employees.join(managers, "manager_id", "left").withColumn(
        "manager_id", when(isnotnull("manager_name"), col("manager_id"))
    )


def _build_profiles(
    database: Database,
    read_employees: Callable[[], DataFrame],
    organizations: DataFrame,
    wide_answers: DataFrame,
    in_key_range: Column,
) -> DataFrame:
    """Build profiles from ``read_employees``. Each ``employee_id`` must pass ``in_key_range``."""
    answers = wide_answers.filter(in_key_range).select(
        "employee_id", "employee_answer_id"
    )
    answers = answers.withColumn("has_qa", lit(1))
    tables = (ALIAS, USER_ACCOUNT, ENTRY, TITLE, DEPARTMENT, LOCATION)
    read_tasks = (partial(database.read, table) for table in tables)
    employees, skewed_keys, aliases, users, entries, titles, departments, locations = (
        run_concurrently(
            database.spark,
            [read_employees, partial(hot_keys, "employee_id", answers), *read_tasks],
        )
    )

    # All joins on employee_id share one shuffle. These inputs have at most one row per employee.
    reports = database.read(EMPLOYEE).groupBy(col("manager_id").alias("employee_id"))
    reports = reports.agg(count("*").alias("direct_report_count"))
    hires = entries.filter(col("entry_type") == HIRE_ENTRY_TYPE)
    for details in (reports, aliases, users, hires):
        employees = employees.join(details.filter(in_key_range), "employee_id", "left")

    return (
        join_children(employees, [answers], "employee_id", skewed_keys)
        .join(titles, "title_id")
        .join(departments, "department_id")
        .join(locations, "location_id", "left")
        .join(organizations, "organization_id", "left")
        .withColumnRenamed("entry_date", "hire_date")
        .select(*PROFILE_COLUMNS)
        .fillna({"direct_report_count": 0, "has_qa": 0})
    )


def _pivot_contacts_by_type(contacts: DataFrame) -> DataFrame:
    return pivot_typed(
        contacts, "employee_id", PROFILE_PHONE_COLUMNS, "contact_type_id", "contact"
    )
