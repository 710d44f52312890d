"""Three joins of employees and their contacts, which differ in the unmatched rows they keep.

``employee_ids`` is either a single employee id or a DataFrame with an ``employee_id`` column.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staffloom.operators.joins import join_children, join_skewed, anti_join
from staffloom.schemas.staff import CONTACT, CONTACT_TYPE, EMPLOYEE
from staffloom.sources.database import Database

RequestedIds = int | DataFrame

_EMPLOYEE_FIELDS = [name for name in EMPLOYEE.columns if name != "location_id"]
_EMPLOYEE_COLUMNS = [f"emp_{name}" for name in _EMPLOYEE_FIELDS]
_CONTACT_COLUMNS = [
    *(f"cnt_{name}" for name in CONTACT.columns),
    *(f"ctp_{name}" for name in CONTACT_TYPE.columns),
]


def get_contact_lists(database: Database, employee_ids: RequestedIds) -> DataFrame:
    """Return each requested employee's contacts with type names, or one null-padded row if none."""
    employees = database.read(EMPLOYEE).select("employee_id")
    joined_df = _join_requested_contacts(
        employees, database.read(CONTACT), employee_ids
    )
    return join_skewed(
        joined_df, database.read(CONTACT_TYPE), "contact_type_id"
    ).select("contact_id", "employee_id", "contact_type_id", "contact_type", "contact")


def full_join_contacts(
    database: Database, employee_ids: RequestedIds | None = None
) -> DataFrame:
    """Return the full outer join of employees and contacts.

    Columns are prefixed ``emp_``, ``cnt_`` and ``ctp_`` for employee, contact and contact type.
    Passing ``employee_ids`` excludes orphaned contacts. Spark can't split a skewed key in a full
    outer join, so this is implemented as a left join unioned with the unmatched employees.
    """
    employees, contacts = _read_prefixed_tables(database, "left")
    if employee_ids is None:
        joined_df = join_skewed(contacts, employees, "employee_id").unionByName(
            anti_join(employees, contacts, "employee_id"), allowMissingColumns=True
        )
    else:
        joined_df = _join_requested_contacts(employees, contacts, employee_ids)
    return joined_df.select(*_EMPLOYEE_COLUMNS, *_CONTACT_COLUMNS)


def get_typed_contacts(database: Database, employee_ids: RequestedIds) -> DataFrame:
    """Left join the requested employees to their contacts of a known type.

    Columns are prefixed as in ``full_join_contacts``.
    """
    joined_df = _join_requested_contacts(
        *_read_prefixed_tables(database, "inner"), employee_ids
    )
    return joined_df.select(*_CONTACT_COLUMNS, *_EMPLOYEE_COLUMNS)


def _join_requested_contacts(
    employees: DataFrame, contacts: DataFrame, employee_ids: RequestedIds
) -> DataFrame:
    """Left join the requested employees to their contacts."""
    if isinstance(employee_ids, DataFrame):
        distinct_ids = employee_ids.select("employee_id").distinct()
        employees = employees.join(distinct_ids, "employee_id", "left_semi")
    else:
        is_requested = col("employee_id") == employee_ids
        employees = employees.filter(is_requested)
        contacts = contacts.filter(is_requested)
    return join_children(employees, [contacts], "employee_id")


def _read_prefixed_tables(
    database: Database, join_type: str
) -> tuple[DataFrame, DataFrame]:
    """Read employees and contacts (joined to their types) with prefixed column names.

    Both DataFrames keep an unprefixed ``employee_id`` as the join key.
    """

    def prefix_columns(df: DataFrame, prefix: str, *join_keys: str) -> DataFrame:
        return df.selectExpr(
            *join_keys, *(f"{name} as {prefix}_{name}" for name in df.columns)
        )

    employees = prefix_columns(
        database.read(EMPLOYEE).select(*_EMPLOYEE_FIELDS), "emp", "employee_id"
    )
    contacts = prefix_columns(
        database.read(CONTACT), "cnt", "employee_id", "contact_type_id"
    )
    contact_types = prefix_columns(
        database.read(CONTACT_TYPE), "ctp", "contact_type_id"
    )
    return employees, join_skewed(contacts, contact_types, "contact_type_id", join_type)
