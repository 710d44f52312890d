"""Headcounts, hiring history and rosters."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    get,
    grouping,
    grouping_id,
    isnotnull,
    lit,
    percentile_approx,
    to_date,
    year,
)

from staffloom.functions.text import fold
from staffloom.operators.ordering import number_rows, number_rows_within_groups
from staffloom.plans.migration.selection import is_active, is_contractor, is_staff
from staffloom.scratch import checkpoint

TENURE_QUANTILES = {"p10_days": 0.1, "p50_days": 0.5, "p90_days": 0.9}

# The rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY of its group's rows.
QUANTILE_ACCURACY = 1000

# Rollup grains, indexed by how many of state, site and department are aggregated over.
_GRAINS = ("department", "site", "state", "total")


def headcount_rollup(employees: DataFrame, locations: DataFrame) -> DataFrame:
    """Count active staff by state, site and department, with subtotals and a grand total.

    ``grain`` distinguishes subtotal nulls from nulls in the data. Distinct counts are exact.
    """
    states = locations.selectExpr("id as loc_id", "upper(rtrim(st_abbr)) as state")
    active_employees = employees.filter(is_active()).select(
        "loc_id",
        "dept_id",
        "manager_id",
        fold("title").alias("title"),
        is_contractor().alias("is_contractor"),
        is_staff().alias("is_staff"),
    )
    # Pre-aggregate by title and by manager, so that only those groups are rolled up.
    by_title, by_manager = (
        ["loc_id", "dept_id", name] for name in ("title", "manager_id")
    )
    is_title_group = grouping("manager_id")
    groups = active_employees.groupingSets(
        [by_title, by_manager], *by_title, "manager_id"
    ).agg(
        (is_title_group * count("*")).alias("headcount"),
        (is_title_group * count_if("is_contractor")).alias("contractors"),
        (is_title_group * count_if("is_staff")).alias("staged"),
    )
    sums = {name: F.sum(name) for name in ("headcount", "contractors", "staged")}
    distinct_counts = {
        "distinct_titles": count("title"),
        "distinct_managers": count("manager_id"),
    }
    metrics = sums | distinct_counts
    keys = ["state", "loc_id", "dept_id"]
    distinct_columns = ["title", "manager_id"]
    grain = get(lit(list(_GRAINS)), bit_count(grouping_id())).alias("grain")
    rollup = (
        groups.join(states, "loc_id", "left")
        .groupingSets(
            [keys[:depth] + distinct_columns for depth in range(len(_GRAINS))],
            *keys,
            *distinct_columns,
        )
        .agg(grain, *(total.alias(name) for name, total in sums.items()))
        .groupBy("grain", *keys)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    # A rollup of empty input has no grand total, so union in a total row of zeros.
    zero_total = employees.sparkSession.range(1, numPartitions=1).selectExpr(
        "'total' as grain", *(f"0L as {name}" for name in metrics)
    )
    return (
        rollup.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("grain", *keys)
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def hires_by_year(employees: DataFrame) -> DataFrame:
    """Count staged employees by department and hire year, with running totals and yearly change."""
    yearly_hires = (
        employees.filter(is_staff() & isnotnull("anniversary"))
        .groupBy("dept_id", year("anniversary").alias("hire_year"))
        .agg(count("*").alias("hires"))
    )
    dept_window = Window.partitionBy("dept_id")
    cumulative_hires = F.sum("hires").over(dept_window.orderBy("hire_year"))
    prior_year_hires = F.sum("hires").over(
        dept_window.orderBy("hire_year").rangeBetween(-1, -1)
    )
    return yearly_hires.select(
        "*",
        cumulative_hires.alias("cumulative_hires"),
        (col("hires") - coalesce(prior_year_hires, lit(0))).alias(
            "change_from_last_year"
        ),
        (cumulative_hires / F.sum("hires").over(dept_window)).alias("cumulative_share"),
    )


def estimate_tenure_quantiles(employees: DataFrame, as_of: date) -> DataFrame:
    """Estimate tenure quantiles in days per department, for staff hired on or before ``as_of``."""
    tenures = (
        employees.filter(is_staff())
        .select("dept_id", datediff(lit(as_of), to_date("anniversary")).alias("days"))
        .filter("days >= 0")
    )
    quantiles = percentile_approx(
        "days", list(TENURE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return tenures.groupBy("dept_id").agg(
        count("*").alias("employees"),
        *(quantiles[index].alias(name) for index, name in enumerate(TENURE_QUANTILES)),
    )


def assign_roster_numbers(employees: DataFrame) -> DataFrame:
    """Assign row numbers to all employees in name order, overall and per manager."""
    sort_columns = ["last_name", "first_name", "id"]
    normalized = employees.withColumns(
        {name: fold(name) for name in ("last_name", "first_name")}
    )
    roster = number_rows(normalized, "roster_number", sort_columns).select(
        "id", "manager_id", "roster_number"
    )
    return number_rows_within_groups(
        checkpoint(roster), "team_number", ["manager_id"], ["roster_number"]
    )
