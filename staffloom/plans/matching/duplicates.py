"""Identify legacy records that belong to the same person, such as rehires and duplicate entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if

from staffloom.functions.phones import parse_phone, valid_number_or_null
from staffloom.functions.text import fold, null_if_empty
from staffloom.operators.components import connected_components
from staffloom.operators.joins import join_skewed
from staffloom.plans.migration.selection import is_active
from staffloom.scratch import checkpoint, materialize

# Records belong to the same person if they match on every column of any one of these keys.
IDENTIFYING_COLUMNS = (("payroll_id",), ("first_name", "mobile"))


def cluster_duplicate_employees(employees: DataFrame) -> DataFrame:
    """Assign each row a ``person_id``: the minimum id transitively linked by shared identifiers."""
    identifiers = checkpoint(
        employees.withColumn("mobile", parse_phone("mobile")).select(
            "id",
            null_if_empty(fold("payroll_id")).alias("payroll_id"),
            null_if_empty(fold("first_name")).alias("first_name"),
            valid_number_or_null("mobile").alias("mobile"),
        )
    )
    payroll_edges, mobile_edges = (
        _build_star_edges(identifiers, key) for key in IDENTIFYING_COLUMNS
    )
    components = connected_components(payroll_edges.union(mobile_edges))

    clustered = materialize(
        employees.join(components, "id", "left").select(
            "id",
            coalesce("component", "id").alias("person_id"),
            is_active().alias("active"),
        )
    )
    # Only multi-row clusters need their counts joined back; singletons use the defaults below.
    duplicate_counts = (
        clustered.groupBy("person_id")
        .agg(count("*").alias("row_count"), count_if("active").alias("active_rows"))
        .filter("row_count > 1")
    )
    return join_skewed(clustered, duplicate_counts, "person_id").selectExpr(
        "id",
        "person_id",
        "coalesce(row_count, 1) as row_count",
        "coalesce(active_rows, bigint(active)) as active_rows",
    )


def _build_star_edges(identifiers: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Link each row to the minimum id sharing its ``key``, avoiding an edge for every pair."""
    keyed_rows = identifiers.select("id", *key).dropna()
    id_bounds = keyed_rows.groupBy(*key).agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    return join_skewed(
        keyed_rows, id_bounds.filter("first < last"), key, "inner"
    ).select("id", "first")
