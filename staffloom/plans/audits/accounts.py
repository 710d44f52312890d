"""Audit HR records against directory accounts for unmatched records and attribute drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from staffloom.functions.ldap import is_enabled_user, parent_dn, dn_and_ancestors
from staffloom.functions.phones import last_digits
from staffloom.functions.text import fold
from staffloom.operators import bloom
from staffloom.operators.joins import hot_keys, join_many_to_many, join_skewed
from staffloom.parallel import run_concurrently
from staffloom.plans.migration.selection import is_active, is_staff, with_payroll_key
from staffloom.schemas.table import Table
from staffloom.scratch import materialize

PAYROLL_FILTER = Table("payroll_filter", bloom.FILTER_COLUMNS)

# Maps each HR attribute to its directory column and the normalizer applied before comparison.
MIRRORED_ATTRIBUTES = {
    "first_name": ("given_name", fold),
    "last_name": ("surname", fold),
    "business_phone": ("telephone", last_digits),
}


def join_hr_to_directory(employees: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left join staged employees to all directory accounts with the same payroll id."""
    account_columns = ("raw_guid", "object_guid", "username", "mail")
    accounts = with_payroll_key(accounts).select("payroll_key", *account_columns)
    staff = with_payroll_key(employees.filter(is_staff()).select("id", "payroll_id"))
    # Few payroll ids have multiple accounts, so joining only their counts rarely needs a shuffle.
    duplicate_keys = accounts.groupBy("payroll_key").count().filter("count > 1")
    duplicate_counts, hot_key_sizes = run_concurrently(
        staff.sparkSession,
        [
            lambda: materialize(duplicate_keys),
            lambda: hot_keys("payroll_key", staff, accounts),
        ],
    )
    accounts_with_counts = join_skewed(
        accounts, duplicate_counts, "payroll_key"
    ).fillna({"count": 1})
    return join_many_to_many(
        staff, accounts_with_counts, "payroll_key", sizes=hot_key_sizes
    ).selectExpr(
        "id as old_id",
        "payroll_id",
        *account_columns,
        "coalesce(count, 0) as account_matches"
    )


def find_stale_accounts(employees: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return accounts that match no active employee or contractor, with the reason."""
    hr_summary = employees.groupBy(fold("payroll_id").alias("payroll_key")).agg(
        count("*").alias("hr_rows"),
        F.max("id").alias("last_old_id"),
        bool_or(is_active()).alias("is_active"),
    )
    reason = (
        when(isnull("payroll_id"), "no_payroll_id")
        .when(isnull("hr_rows"), "unknown_payroll_id")
        .otherwise("not_active")
    )
    return (
        join_skewed(with_payroll_key(accounts), hr_summary, "payroll_key")
        .filter("is_active is not true")
        .withColumn("reason", reason)
        .select(
            "raw_guid", "username", "payroll_id", "hr_rows", "last_old_id", "reason"
        )
        .fillna({"hr_rows": 0})
    )


def find_attribute_drift(employees: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per mismatched attribute for each staged employee and matching account."""

    def compare_attribute(attribute: str) -> Column:
        directory_column, normalize = MIRRORED_ATTRIBUTES[attribute]
        hr_normalized = normalize(coalesce(attribute, lit("")))
        directory_normalized = normalize(coalesce(directory_column, lit("")))
        return struct(
            lit(attribute).alias("attribute"),
            col(attribute).alias("hr_value"),
            col(directory_column).alias("directory_value"),
            (hr_normalized != directory_normalized).alias("differs"),
        )

    staff = with_payroll_key(employees.filter(is_staff()))
    directory_columns = (
        directory_column for directory_column, _ in MIRRORED_ATTRIBUTES.values()
    )
    matched_df = join_many_to_many(
        staff.selectExpr("payroll_key", "id as old_id", *MIRRORED_ATTRIBUTES),
        with_payroll_key(accounts).select(
            "payroll_key", "raw_guid", *directory_columns
        ),
        "payroll_key",
        "inner",
    )
    comparisons = inline(array(*map(compare_attribute, MIRRORED_ATTRIBUTES)))
    return (
        matched_df.select("old_id", "raw_guid", comparisons)
        .filter("differs")
        .drop("differs")
    )


def count_entries_by_unit(directory_export: DataFrame) -> DataFrame:
    """Count entries and enabled users per directory unit, for direct children and the subtree."""
    direct_counts = directory_export.groupBy(fold(parent_dn("dn")).alias("unit")).agg(
        count("*").alias("entries"), count_if(is_enabled_user()).alias("users")
    )
    return (
        direct_counts.select(
            "*", posexplode(dn_and_ancestors("unit")).alias("levels_up", "unit_dn")
        )
        .groupBy("unit_dn")
        .agg(
            expr("sum(if(levels_up = 0, entries, 0)) as direct_entries"),
            F.sum("entries").alias("all_entries"),
            expr("sum(if(levels_up = 0, users, 0)) as direct_users"),
            F.sum("users").alias("all_users"),
        )
    )


def build_payroll_filter(accounts: DataFrame) -> DataFrame:
    """Build a Bloom filter of account payroll ids to share with HR instead of the directory."""
    return bloom.build_filter(accounts, fold("payroll_id"))


def screen_payroll_ids(employees: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Flag HR payroll ids that may have an account (rare false positives, no false negatives)."""
    payroll_ids = employees.select("id", "payroll_id").filter("payroll_id is not null")
    return bloom.flag_possible_matches(
        payroll_ids, fold("payroll_id"), bloom_filter, "maybe_has_account"
    )
