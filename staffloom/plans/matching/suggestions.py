"""Suggest accounts by fuzzy name matching for employees with no payroll id match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, lower, struct, trim

from staffloom.functions.text import null_if_empty
from staffloom.operators.joins import join_skewed, anti_join
from staffloom.operators.similarity import pairs_within_two_edits
from staffloom.parallel import run_concurrently
from staffloom.plans.migration.selection import is_staff, with_payroll_key
from staffloom.scratch import checkpoint


def suggest_accounts(employees: DataFrame, accounts: DataFrame) -> DataFrame:
    """Suggest the unmatched account with the closest name for each unmatched staged employee.

    The maximum edit distance is two. Ties are broken by the smallest GUID and counted in
    ``tied_candidates``. Names are deduplicated first, so each is searched only once.
    """
    employees = with_payroll_key(employees)
    accounts = with_payroll_key(accounts)
    unmatched_staff = anti_join(
        employees.filter(is_staff()), accounts, "payroll_key"
    ).select(
        col("id").alias("old_id"), _full_name("first_name", "last_name").alias("left")
    )
    unmatched_accounts = (
        anti_join(accounts, employees, "payroll_key")
        .groupBy(_full_name("given_name", "surname").alias("right"))
        .agg(F.min("raw_guid").alias("raw_guid"), count("*").alias("bearers"))
    )
    unmatched_staff, unmatched_accounts = run_concurrently(
        employees.sparkSession,
        [lambda: checkpoint(unmatched_staff), lambda: checkpoint(unmatched_accounts)],
    )

    staff_names = unmatched_staff.select("left").dropna().distinct()
    account_names = unmatched_accounts.select("right").dropna()
    exact_matches = account_names.selectExpr("right as left", "right", "0 as distance")
    fuzzy_matches = pairs_within_two_edits(
        staff_names.join(exact_matches, "left", "left_anti"), account_names
    )
    best_matches = (
        join_skewed(
            exact_matches.union(fuzzy_matches), unmatched_accounts, "right", "inner"
        )
        .groupBy("left", "distance")
        .agg(
            F.min("raw_guid").alias("raw_guid"),
            F.sum("bearers").alias("tied_candidates"),
        )
        .groupBy("left")
        .agg(F.min(struct("distance", "raw_guid", "tied_candidates")).alias("best"))
    )
    return join_skewed(unmatched_staff, best_matches, "left", "inner").select(
        "old_id", "best.raw_guid", "best.distance", "best.tied_candidates"
    )


def _full_name(first_name_column: str, last_name_column: str) -> Column:
    """Return the trimmed, lowercase full name, or null if either part is null or blank."""
    first_name, last_name = (
        null_if_empty(lower(trim(column)))
        for column in (first_name_column, last_name_column)
    )
    return concat(first_name, lit(" "), last_name)
