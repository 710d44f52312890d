"""Clean the source data and assign surrogate keys.

Keys are assigned in an explicit sort order, so they are deterministic regardless of how the input
is ordered or partitioned.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    grouping,
    inline,
    isnotnull,
    lit,
    stack,
    struct,
    substring,
    when,
)

from staffloom.functions.ldap import format_guid
from staffloom.functions.phones import count_valid_numbers, is_valid_number, parse_phone
from staffloom.functions.text import capitalize_first
from staffloom.operators.dimensions import extract_dimension
from staffloom.operators.joins import semi_join
from staffloom.operators.ordering import (
    RowNumberer,
    with_global_child_counts,
    number_rows,
    with_running_child_counts,
)
from staffloom.operators.ranges import RANGE
from staffloom.parallel import run_concurrently
from staffloom.plans.migration.selection import (
    DEFAULT_RULES,
    MigrationRules,
    is_active,
    is_staff,
    is_staff_account,
)
from staffloom.schemas.legacy import LEGACY_PHONE_COLUMNS
from staffloom.schemas.staff import (
    ALIAS,
    CONTACT,
    CONTACT_TYPE,
    CONTACT_TYPE_NAMES,
    ENTRY,
    HIRE_ENTRY_TYPE,
    USER_ACCOUNT,
)
from staffloom.schemas.staging import (
    STAGED_LOCATION,
    STAGED_PHONE_COLUMNS,
    STAGED_EMPLOYEE_WITH_COUNTS,
)
from staffloom.scratch import COMPRESSION_CODEC, checkpoint, materialize
from staffloom.sources.literals import create_literal_df

# Tables in which each row and its key derive from a single staged employee.
CHILD_TABLES = (USER_ACCOUNT, ALIAS, ENTRY, CONTACT)


class StaffSummary(NamedTuple):
    """Pre-aggregated inputs for ``stage_titles``, ``stage_departments`` and ``with_child_keys``."""

    titles: DataFrame
    departments: DataFrame
    totals: DataFrame


class _ChildSlot(NamedTuple):
    """Presence flag and key of a potential child row, evaluated on ``with_child_keys`` output."""

    is_filled: Column
    key: Column


def employee_numbering(staff: DataFrame) -> RowNumberer:
    """Build a ``RowNumberer`` that assigns keys in legacy ID order, reading only that column."""
    return RowNumberer(staff.select("id"))


def clean_staff(
    staff: DataFrame, numberer: RowNumberer, details: DataFrame | None = None
) -> DataFrame:
    """Return cleaned legacy rows in ``employee_id`` order, joined to ``details`` if provided."""
    phone_renames = {
        LEGACY_PHONE_COLUMNS[type_id]: name
        for type_id, name in STAGED_PHONE_COLUMNS.items()
    }
    key_renames = {
        "id": "old_id",
        "loc_id": "old_location_id",
        "manager_id": "old_manager_id",
    }
    name_exprs = {
        name: capitalize_first(name) for name in ("first_name", "last_name", "alias")
    }
    return (
        numberer.apply(staff, "employee_id", details=details)
        .withColumns(name_exprs | {name: parse_phone(name) for name in phone_renames})
        .withColumnsRenamed(key_renames | phone_renames)
    )


def with_running_counts(staff: DataFrame) -> DataFrame:
    """Add a running count to ``clean_staff`` output for each child table whose columns are present.

    This lets a single sort determine the employee, contact, alias and user account keys.
    """
    child_counts = {}
    if "phone" in staff.columns:
        child_counts["contact_tally"] = count_valid_numbers(
            STAGED_PHONE_COLUMNS.values()
        )
    if "alias" in staff.columns:
        child_counts["alias_tally"] = expr("int(alias is not null)")
    if "username" in staff.columns:
        child_counts["user_tally"] = expr("int(username is not null)")
    return with_running_child_counts(staff, ["old_id"], child_counts)


def with_child_keys(staged_df: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Convert each persisted employee's running counts to their last key in each child table."""
    count_cols = _running_count_columns(staged_df)
    return (
        with_global_child_counts(staged_df, count_cols, totals)
        if count_cols
        else staged_df
    )


def summarize_staff(staged_df: DataFrame) -> StaffSummary:
    """Compute distinct titles, distinct departments and child row counts per range in one scan."""
    groups = (
        ["title"],
        ["department_number", "department_name", "object_guid"],
        [RANGE],
    )
    # Departments only need GUID presence; grouping by its value would create one group per row.
    df = staged_df.withColumn("object_guid", when(isnotnull("object_guid"), True))
    summary = checkpoint(
        df.groupingSets(groups, *(name for group in groups for name in group)).agg(
            *(F.max(name).alias(name) for name in _running_count_columns(staged_df)),
            *((grouping(group[0]) == 0).alias(f"by_{group[0]}") for group in groups),
        )
    )
    return StaffSummary(*(summary.filter(f"by_{group[0]}") for group in groups))


def select_child_keys(staged_df: DataFrame) -> DataFrame:
    """Select the ``key`` of every child row in one scan; ``child`` indexes ``CHILD_TABLES``."""
    slots = _child_slots()
    child_structs = [
        struct(
            lit(i).alias("child"),
            slot.is_filled.alias("is_filled"),
            slot.key.alias("key"),
        )
        for i, table in enumerate(CHILD_TABLES)
        for slot in slots[table.name]
    ]
    wide_df = staged_df.select(
        *(child.alias(f"slot{i}") for i, child in enumerate(child_structs))
    )
    return (
        wide_df.select(inline(array(*wide_df.columns)))
        .filter("is_filled")
        .drop("is_filled")
    )


def stage_employees(
    employees: DataFrame,
    departments: DataFrame,
    export: DataFrame,
    rules: MigrationRules = DEFAULT_RULES,
    key_mapping: DataFrame | None = None,
) -> DataFrame:
    """Clean eligible employees, assign keys and join their departments and directory accounts.

    If a payroll ID matches multiple accounts, the account columns are left null to avoid
    duplicating the employee. ``account_matches`` distinguishes ambiguous from missing matches.

    If ``key_mapping`` (``old_id`` to ``employee_id``) is provided, only the employees it lists are
    staged, using the mapped keys.
    """
    department_lookup = departments.selectExpr(
        "id as dept_id", "dept_number as department_number", "name as department_name"
    )
    staff = employees.filter(is_staff(rules))
    tasks = [
        partial(_aggregate_accounts_by_payroll_key, export, rules),
        partial(employee_numbering, staff),
    ]
    accounts, numberer = run_concurrently(staff.sparkSession, tasks)
    details = staff.select("id", "payroll_id")
    if key_mapping is not None:
        mapped_ids = (
            key_mapping.groupBy("old_id")
            .agg(collect_list("employee_id"))
            .toDF("id", "known")
        )
        details = details.join(mapped_ids, "id")
    details = details.join(
        accounts, rules.comparable("payroll_id") == col("payroll_key"), "left"
    )
    keyed_df = with_running_counts(
        clean_staff(staff, numberer, details.drop("payroll_key"))
    )
    if key_mapping is not None:
        keyed_df = keyed_df.withColumn("employee_id", explode("known"))
    # Join departments and format GUIDs after the shuffles to keep the shuffled rows narrow.
    df = keyed_df.join(department_lookup, "dept_id", "left").withColumn(
        "object_guid", format_guid("object_guid")
    )
    return STAGED_EMPLOYEE_WITH_COUNTS.conform(df.fillna({"account_matches": 0}))


def stage_locations(
    employees: DataFrame, locations: DataFrame, rules: MigrationRules = DEFAULT_RULES
) -> DataFrame:
    """Stage locations with active employees or contractors, truncating ZIPs to five characters."""
    active_location_ids = employees.filter(is_active(rules)).selectExpr("loc_id as id")
    active_df = semi_join(locations, active_location_ids, "id").withColumnsRenamed(
        {"id": "old_location_id", "facility": "location_name", "st_abbr": "state"}
    )
    active_df = checkpoint(active_df.withColumn("postal_code", substring("zip", 1, 5)))
    return STAGED_LOCATION.conform(
        number_rows(active_df, "location_id", ["old_location_id"])
    )


def stage_titles(staff: DataFrame, rules: MigrationRules = DEFAULT_RULES) -> DataFrame:
    """Build the title dimension from the distinct titles of all staged employees."""
    return extract_dimension(staff, ["title"], "title_id", rules.comparable)


def stage_departments(
    staged_df: DataFrame, rules: MigrationRules = DEFAULT_RULES
) -> DataFrame:
    """Build the department dimension from staged employees who have a directory GUID."""
    return extract_dimension(
        staged_df.filter("object_guid is not null"),
        ["department_number", "department_name"],
        "department_id",
        rules.comparable,
    )


def stage_contacts(staged_df: DataFrame) -> DataFrame:
    """Unpivot ``with_child_keys`` output to one row per valid phone, keyed by employee and type."""
    stack_args, key_exprs = [], {}
    for (type_id, name), slot in zip(
        STAGED_PHONE_COLUMNS.items(), _child_slots()[CONTACT.name]
    ):
        key_exprs[f"{name}_key"] = slot.key
        stack_args += [expr(f"{type_id}L"), col(name), col(f"{name}_key")]
    stack_expr = stack(lit(len(STAGED_PHONE_COLUMNS)), *stack_args)
    return (
        staged_df.withColumns(key_exprs)
        .select(
            "employee_id", stack_expr.alias("contact_type_id", "contact", "contact_id")
        )
        .filter(is_valid_number("contact"))
        .select(*CONTACT.columns)
    )


def stage_contact_types(spark: SparkSession) -> DataFrame:
    """Build the lookup table of the five contact types."""
    return create_literal_df(spark, CONTACT_TYPE.columns, CONTACT_TYPE_NAMES.items())


def stage_aliases(staged_df: DataFrame) -> DataFrame:
    """Select non-null aliases, including empty strings, from ``with_child_keys`` output."""
    (slot,) = _child_slots()[ALIAS.name]
    aliases = staged_df.filter(slot.is_filled)
    return aliases.select(slot.key.alias("alias_id"), "employee_id", "alias", "old_id")


def stage_users(staged_df: DataFrame) -> DataFrame:
    """Select user accounts with a non-null username from ``with_child_keys`` output."""
    (slot,) = _child_slots()[USER_ACCOUNT.name]
    users = staged_df.filter(slot.is_filled)
    return users.select(
        slot.key.alias("user_id"), "employee_id", "username", "object_guid"
    )


def stage_entries(staff: DataFrame) -> DataFrame:
    """Build exactly one hire entry per staged employee, reusing ``employee_id`` as its key."""
    return staff.selectExpr(
        "employee_id as entry_id",
        "employee_id",
        "anniversary as entry_date",
        f"{HIRE_ENTRY_TYPE} as entry_type",
    )


def stage_managers(staff: DataFrame) -> DataFrame:
    """Return the surrogate and legacy keys of staged employees with a staged direct report."""
    manager_ids = staff.selectExpr("old_manager_id as old_id")
    return semi_join(staff.select("employee_id", "old_id"), manager_ids, "old_id")


def _running_count_columns(staged_df: DataFrame) -> list[str]:
    return [name for name in staged_df.columns if name.endswith("_tally")]


def _child_slots() -> dict[str, list[_ChildSlot]]:
    """Map each of ``CHILD_TABLES`` to an employee's potential rows; contacts are in type order."""
    phone_cols = list(STAGED_PHONE_COLUMNS.values())
    return {
        USER_ACCOUNT.name: [_ChildSlot(isnotnull("username"), col("user_tally"))],
        ALIAS.name: [_ChildSlot(isnotnull("alias"), col("alias_tally"))],
        ENTRY.name: [_ChildSlot(lit(True), col("employee_id"))],
        CONTACT.name: [
            _ChildSlot(
                is_valid_number(name),
                col("contact_tally") - count_valid_numbers(phone_cols[i:]),
            )
            for i, name in enumerate(phone_cols, 1)
        ],
    }


def _aggregate_accounts_by_payroll_key(
    export: DataFrame, rules: MigrationRules
) -> DataFrame:
    """Count staff accounts per ``payroll_key``, keeping account details only for unique matches."""
    return materialize(
        export.filter(is_staff_account(rules.search_base) & isnotnull("payroll_id"))
        .groupBy(rules.comparable("payroll_id").alias("payroll_key"))
        .agg(
            count("*").alias("account_matches"),
            expr("if(count(*) = 1, lower(first(account_name)), null) as username"),
            expr("if(count(*) = 1, lower(first(mail)), null) as mail"),
            expr("if(count(*) = 1, first(object_guid), null) as object_guid"),
        ),
        COMPRESSION_CODEC,
    )
