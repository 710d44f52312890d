"""Filters that select the employees, phone numbers and directory accounts to migrate."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, contains, expr, isnotnull, lit, lower

from staffloom.functions import ColumnOrName
from staffloom.functions.ldap import format_guid, is_direct_child_of, is_enabled_user
from staffloom.functions.phones import is_valid_number, parse_phone
from staffloom.functions.text import fold
from staffloom.operators.ordering import number_rows
from staffloom.operators.reshape import unpivot_typed
from staffloom.schemas.legacy import LEGACY_PHONE_COLUMNS

ACTIVE_STATUS = "A"
CONTRACTOR_KEYWORD = "Contractor"
STAFF_SEARCH_BASE = "OU=Staff,DC=example,DC=org"


@dataclass(frozen=True)
class MigrationRules:
    """Deployment-specific migration configuration.

    ``search_base`` is the LDAP organizational unit that holds staff accounts. ``organization_id``
    is assigned to every employee. HR text comparisons ignore case and trailing spaces, unless
    ``exact_text`` enables byte-for-byte comparison.
    """

    search_base: str = STAFF_SEARCH_BASE
    organization_id: int = 1
    exact_text: bool = False

    def comparable(self, text: ColumnOrName) -> Column:
        """Normalize HR text for comparison, unless ``exact_text`` is set."""
        if self.exact_text:
            return col(text) if isinstance(text, str) else text
        return fold(text)


DEFAULT_RULES = MigrationRules()


def is_active(rules: MigrationRules = DEFAULT_RULES) -> Column:
    """Check whether a legacy employee is active; false if the status is null."""
    return rules.comparable("status").eqNullSafe(rules.comparable(lit(ACTIVE_STATUS)))


def is_contractor(rules: MigrationRules = DEFAULT_RULES) -> Column:
    """Check whether a legacy title contains the contractor keyword; null if the title is null."""
    return contains(
        rules.comparable("title"), rules.comparable(lit(CONTRACTOR_KEYWORD))
    )


def is_staff(rules: MigrationRules = DEFAULT_RULES) -> Column:
    """Check staging eligibility: an active non-contractor with a payroll ID and a title."""
    has_required_fields = isnotnull("payroll_id") & isnotnull("title")
    return is_active(rules) & has_required_fields & ~is_contractor(rules)


def assign_employee_ids(
    employees: DataFrame, rules: MigrationRules = DEFAULT_RULES
) -> DataFrame:
    """Filter to legacy rows eligible for staging and add the ``employee_id`` surrogate key."""
    return number_rows(employees.filter(is_staff(rules)), "employee_id", ["id"])


def extract_valid_phones(employees: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot to one row per valid phone, with ``contact_type_id``, ``number`` and ``keep_cols``.

    ``is_first_use`` is false where the employee has the same number in an earlier column.
    """
    phone_cols = LEGACY_PHONE_COLUMNS.values()
    parsed_df = employees.withColumns({name: parse_phone(name) for name in phone_cols})
    parsed_df = parsed_df.withColumn("numbers", array(*phone_cols))
    phones = unpivot_typed(
        parsed_df,
        [*keep_cols, "numbers"],
        LEGACY_PHONE_COLUMNS,
        "contact_type_id",
        "number",
    )
    return (
        phones.filter(is_valid_number("number"))
        .withColumn(
            "is_first_use", expr("array_position(numbers, number) = contact_type_id")
        )
        .drop("numbers")
    )


def with_payroll_key(df: DataFrame) -> DataFrame:
    """Add ``payroll_key``, the join key between HR rows and directory accounts."""
    return df.withColumn("payroll_key", fold("payroll_id"))


def is_staff_account(search_base: str = STAFF_SEARCH_BASE) -> Column:
    """Check whether a directory entry is an enabled user account directly under ``search_base``."""
    return is_enabled_user() & is_direct_child_of("dn", search_base)


def select_staff_accounts(
    export: DataFrame, search_base: str = STAFF_SEARCH_BASE
) -> DataFrame:
    """Select the staff accounts from the directory export.

    ``raw_guid`` is the stored GUID in hex, which identifies an entry even if its GUID is malformed;
    ``object_guid`` is the canonical string form. Username and email are lowercased.
    """
    return export.filter(is_staff_account(search_base)).select(
        F.hex("object_guid").alias("raw_guid"),
        format_guid("object_guid").alias("object_guid"),
        "payroll_id",
        lower("account_name").alias("username"),
        lower("mail").alias("mail"),
        "given_name",
        "surname",
        "telephone",
    )
