"""Reports on shared phone numbers, escalation coverage, distinct counts and frequent lookups."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
)

from staffloom.functions.phones import is_valid_number, parse_phone
from staffloom.operators.joins import join_skewed
from staffloom.operators.reshape import union_tagged
from staffloom.plans.migration.selection import is_staff, extract_valid_phones
from staffloom.schemas.legacy import LEGACY_PHONE_COLUMNS
from staffloom.schemas.table import Table
from staffloom.scratch import checkpoint

# Contact types in calling priority order: the escalation numbers, mobile, then desk.
ESCALATION_TYPES = (3, 4, 5)
CALLING_ORDER = (*ESCALATION_TYPES, 2, 1)

PHONE_SKETCHES = Table(
    "phone_sketches", {"loc_id": "bigint", "phone_values": "bigint", "sketch": "binary"}
)

# 2^14 HyperLogLog registers per site give a standard error of 0.8%.
_SKETCH_LG_CONFIG_K = 14

# Pre-aggregate the per-partition sketches into this many groups so no single task merges them all.
_SKETCH_MERGE_GROUPS = 256


def find_shared_numbers(employees: DataFrame) -> DataFrame:
    """Return numbers shared by multiple staged employees, such as help desk and on-call lines."""
    site_counts = (
        extract_valid_phones(employees.filter(is_staff()), "id", "loc_id")
        .groupBy("number", "loc_id")
        .agg(
            count_if("is_first_use").alias("employee_count"),
            count("*").alias("use_count"),
            count_if(col("contact_type_id").isin(*ESCALATION_TYPES)).alias(
                "escalation_uses"
            ),
            F.min("id").alias("first_old_id"),
        )
    )
    sum_columns = ("employee_count", "use_count", "escalation_uses")
    return (
        site_counts.groupBy(col("number").cast("string").alias("contact"))
        .agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            count("loc_id").alias("location_count"),
            F.min("first_old_id").alias("first_old_id"),
        )
        .filter("employee_count > 1")
    )


def escalation_coverage(employees: DataFrame) -> DataFrame:
    """Return each staged employee's highest-priority number, falling back to their manager's."""
    parsed = employees.filter(is_staff()).withColumns(
        {name: parse_phone(name) for name in LEGACY_PHONE_COLUMNS.values()}
    )

    def valid_contact_or_null(contact_type: int) -> Column:
        column = LEGACY_PHONE_COLUMNS[contact_type]
        contact = struct(
            col("id").alias("owner_old_id"),
            col(column).cast("string").alias("contact"),
            lit(contact_type).cast("bigint").alias("contact_type_id"),
        )
        return when(is_valid_number(column), contact)

    preferred_contact = coalesce(*map(valid_contact_or_null, CALLING_ORDER))
    staff = checkpoint(
        parsed.select("id", "manager_id", preferred_contact.alias("best"))
    )
    direct_contacts = staff.filter("best is not null")
    fallback_contacts = join_skewed(
        staff.filter("best is null").drop("best"),
        direct_contacts.selectExpr("id as manager_id", "best"),
        "manager_id",
    )
    return direct_contacts.selectExpr(
        "id as old_id", "'self' as reached_via", "best.*"
    ).union(
        fallback_contacts.selectExpr(
            "id", "if(best is null, 'none', 'manager')", "best.*"
        )
    )


def build_site_phone_sketches(employees: DataFrame) -> DataFrame:
    """Return each site's valid phone count and a mergeable HLL sketch of its distinct numbers."""
    return (
        extract_valid_phones(employees, "loc_id")
        .groupBy("loc_id")
        .agg(
            count("*").alias("phone_values"),
            hll_sketch_agg("number", _SKETCH_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_distinct_phones(sketches: DataFrame) -> DataFrame:
    """Estimate distinct phone counts per site and company-wide, using only the sketches."""
    total = sketches.agg(
        lit(None).cast("bigint").alias("loc_id"),
        coalesce(F.sum("phone_values"), lit(0)).alias("phone_values"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return union_tagged({"site": sketches, "total": total}, "grain").select(
        "grain",
        "loc_id",
        "phone_values",
        hll_sketch_estimate("sketch").alias("approx_numbers"),
    )


def find_frequent_lookups(requests: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return numbers that make up at least ``min_share`` of phone searches, with estimated counts.

    Uses a frequent items sketch sized to keep its error below 20% of ``min_share``. A threshold of
    75% of ``min_share`` therefore includes every number that reaches ``min_share`` and excludes
    any below half of it.
    """
    max_items_tracked = math.ceil(20 / min_share)
    k = math.ceil(2 / min_share)
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {k})"
    )
    return (
        requests.filter("phone is not null")
        .groupBy(spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .agg(
            expr(
                f"approx_top_k_accumulate(rtrim(phone), {max_items_tracked}) as sketch"
            ),
            count("*").alias("searches"),
        )
        # Group by a constant so empty input yields no rows; a global aggregate would fail on it.
        .groupBy(lit("all"))
        .agg(expr(top_k_expr).alias("top"), F.sum("searches").alias("searches"))
        .select("searches", inline("top").alias("phone", "approx_requests"))
        .filter(col("approx_requests") >= 0.75 * min_share * col("searches"))
        .drop("searches")
    )
