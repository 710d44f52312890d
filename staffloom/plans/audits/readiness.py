"""Validate sources and feeds against the constraints of their target tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    xxhash64,
)

from staffloom.functions.phones import parse_phone, classify_phone
from staffloom.functions.text import fold
from staffloom.operators.constraints import (
    count_missing,
    count_too_wide,
    find_key_violations,
)
from staffloom.operators.joins import join_skewed
from staffloom.operators.ordering import number_rows_within_groups
from staffloom.operators.reshape import union_tagged, unpivot_typed
from staffloom.plans.edits.changes import INSERT
from staffloom.plans.migration.selection import is_staff
from staffloom.schemas import staff
from staffloom.schemas.feeds import ANSWER_CHANGES, CONTACT_CHANGES
from staffloom.schemas.legacy import (
    DIRECTORY_EXPORT,
    LEGACY_DEPARTMENT,
    LEGACY_EMPLOYEE,
    LEGACY_LOCATION,
    LEGACY_PHONE_COLUMNS,
)
from staffloom.schemas.table import Table
from staffloom.scratch import checkpoint

Reader = Callable[[Table], DataFrame]

# Join keys that the migration or edit jobs assume are unique.
CANDIDATE_KEYS = (
    (LEGACY_EMPLOYEE, "payroll_id"),
    (LEGACY_DEPARTMENT, "dept_number"),
    (DIRECTORY_EXPORT, "payroll_id"),
    (DIRECTORY_EXPORT, "account_name"),
    (staff.ANSWER_WIDE, "employee_id"),
    (CONTACT_CHANGES, "contact_id"),
)

# Source columns that map to required target columns.
REQUIRED_COLUMNS = (
    (LEGACY_LOCATION, [name for name in LEGACY_LOCATION.columns if name != "id"]),
    (LEGACY_EMPLOYEE, ["title", "dept_id"]),
    (CONTACT_CHANGES, [*staff.CONTACT.key, *staff.CONTACT.required]),
    (ANSWER_CHANGES, staff.ANSWER_LONG.required),
)

# Free-text source columns and the maximum widths of their target columns.
TARGET_WIDTHS = (
    (
        LEGACY_EMPLOYEE,
        {
            "first_name": staff.EMPLOYEE.widths["first_name"],
            "last_name": staff.EMPLOYEE.widths["last_name"],
            "title": staff.TITLE.widths["title"],
            "alias": staff.ALIAS.widths["alias"],
        },
    ),
    (
        DIRECTORY_EXPORT,
        {
            "account_name": staff.USER_ACCOUNT.widths["username"],
            "mail": staff.EMPLOYEE.widths["mail"],
        },
    ),
    (
        LEGACY_LOCATION,
        {
            "facility": staff.LOCATION.widths["location_name"],
            "address1": staff.LOCATION.widths["address1"],
        },
    ),
    (CONTACT_CHANGES, staff.CONTACT.widths),
    (ANSWER_CHANGES, staff.ANSWER_LONG.widths),
)


def check_candidate_keys(read_table: Reader) -> DataFrame:
    """Find nulls and duplicates in ``CANDIDATE_KEYS``, checking only inserts in the change feed."""

    def check_key(table: Table, column: str) -> DataFrame:
        df = read_table(table)
        if table == CONTACT_CHANGES:
            df = (
                df.filter(col("change_kind") == INSERT)
                .select("change_id", column)
                .distinct()
            )
        key_values = df.select(fold(col(column).cast("string")).alias("key_value"))
        return find_key_violations(key_values, ["key_value"])

    violations = {
        f"{table.name}.{name}": check_key(table, name) for table, name in CANDIDATE_KEYS
    }
    return union_tagged(violations, "checked_column")


def check_required_columns(read_table: Reader) -> DataFrame:
    """Count null and blank values in ``REQUIRED_COLUMNS``. Only nulls fail the check."""
    counts_by_table = {
        table.name: count_missing(read_table(table), columns)
        for table, columns in REQUIRED_COLUMNS
    }
    return union_tagged(counts_by_table, "table_name").withColumn(
        "passes", col("null_count") == 0
    )


def check_column_widths(read_table: Reader) -> DataFrame:
    """Count values that exceed the limits in ``TARGET_WIDTHS``."""
    counts_by_table = {
        table.name: count_too_wide(read_table(table), widths)
        for table, widths in TARGET_WIDTHS
    }
    return union_tagged(counts_by_table, "table_name")


def phone_cleaning_outcomes(employees: DataFrame) -> DataFrame:
    """Parse and classify every non-null legacy phone value."""
    raw_phones = unpivot_typed(
        employees, ["id"], LEGACY_PHONE_COLUMNS, "contact_type_id", "raw_value"
    )
    parsed_phones = raw_phones.withColumn("parsed_number", parse_phone("raw_value"))
    return parsed_phones.withColumn(
        "outcome", classify_phone("raw_value", col("parsed_number"))
    )


def department_number_conflicts(
    employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Find departments whose number has multiple names and count the staff affected on load."""
    headcounts = employees.filter(is_staff()).groupBy("dept_id").count()
    departments_with_counts = (
        departments.filter("dept_number is not null")
        .withColumnsRenamed({"id": "dept_id", "name": "department_name"})
        .join(headcounts, "dept_id", "left")
        .withColumns(
            {"number": fold("dept_number"), "staff": coalesce("count", lit(0))}
        )
    )
    name_count = count_distinct(struct(fold("department_name")))
    conflicts = (
        departments_with_counts.groupBy("number")
        .agg(name_count.alias("name_count"), F.sum("staff").alias("affected_employees"))
        .filter("name_count > 1")
    )
    return join_skewed(
        departments_with_counts, conflicts, "number", "inner"
    ).selectExpr(
        "dept_id",
        "dept_number",
        "department_name",
        "name_count",
        "staff as staged_employees",
        "affected_employees",
    )


def sample_for_review(
    employees: DataFrame, one_in_n: int = 50, seed: int = 0
) -> DataFrame:
    """Sample one in ``one_in_n`` staged employees, stratified by department and rounded up.

    Rows with the lowest hash of ``seed`` and id are selected, so each seed is reproducible.
    """
    staged_df = checkpoint(
        employees.filter(is_staff()).select(
            "id", "dept_id", xxhash64(lit(seed), "id").alias("lot")
        )
    )
    strata = staged_df.groupBy(struct("dept_id").alias("stratum")).agg(
        count("*").alias("stratum_size"),
        ceil(count("*") / one_in_n).alias("sample_size"),
    )
    ranked_df = number_rows_within_groups(staged_df, "rank", ["dept_id"], ["lot", "id"])
    # Wrap the join key in a struct so that rows with a null department also match their stratum.
    return (
        join_skewed(
            ranked_df.withColumn("stratum", struct("dept_id")),
            strata,
            "stratum",
            "inner",
        )
        .filter("rank <= sample_size")
        .selectExpr("id as old_id", "dept_id", "stratum_size", "sample_size")
    )
