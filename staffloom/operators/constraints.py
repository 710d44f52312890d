"""Primary key, NOT NULL and column width checks, which Parquet does not enforce."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    shiftright,
    struct,
    when,
)

from staffloom.functions.text import width
from staffloom.operators.joins import flag_matched
from staffloom.schemas.table import Table

DUPLICATE_KEY = "repeated_key"
NULL_VALUE = "null_value"
TOO_WIDE = "too_wide"


class ConstraintViolation(ValueError):
    """Raised when a write would violate a table constraint."""


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def violation_reason(required_cols: Iterable[str], widths: Mapping[str, int]) -> Column:
    """Return the reject reason for a NOT NULL or width violation, or null if there is none."""
    has_null = _any_of(isnull(name) for name in required_cols)
    exceeds_width = _any_of(width(name) > limit for name, limit in widths.items())
    return when(has_null, NULL_VALUE).when(exceeds_width, TOO_WIDE)


def validate_rows(
    df: DataFrame, table: Table, key_validated: bool = False
) -> DataFrame:
    """Add ``reject_reason``: the first ``table`` constraint that each row violates, or null.

    All rows with a duplicate key are rejected, and existing reject reasons are preserved. Keys are
    checked eagerly using only the key columns, so full rows are shuffled only if that check fails.
    Set ``key_validated`` to skip the check when the keys have already passed it.
    """
    reasons = ["reject_reason"] if "reject_reason" in df.columns else []
    if not (key_validated or _is_key_valid(df, table)):
        df = flag_matched(
            df, find_key_violations(df, table.key), table.key, "_repeated"
        )
        reasons.append(when(col("_repeated"), DUPLICATE_KEY))
    reasons.append(violation_reason([*table.key, *table.required], table.widths))
    return df.withColumn("reject_reason", coalesce(*reasons)).drop("_repeated")


def find_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return null or duplicate keys, with their ``problem`` and ``row_count``."""
    has_null = _any_of(isnull(name) for name in key_cols)
    counts = df.groupBy(*key_cols).agg(count("*").alias("row_count"))
    return counts.filter(has_null | (col("row_count") > 1)).select(
        *key_cols,
        when(has_null, "null").otherwise("repeated").alias("problem"),
        "row_count",
    )


def is_integer_key_valid(df: DataFrame, key_col: str, *group_cols: str) -> bool:
    """Return whether ``key_col`` is non-null and unique within each ``group_cols`` group.

    Keys are aggregated into 64-bit bitmaps, so consecutive keys shuffle only one row per 64 keys.
    """
    distinct_count_sql = (
        f"bit_count(coalesce(bit_or(shiftleft(1L, int(`{key_col}` & 63))), 0L))"
    )
    buckets = df.groupBy(*group_cols, shiftright(key_col, 6))
    return (
        buckets.agg(expr(f"count(*) > {distinct_count_sql} as is_flawed"))
        .filter("is_flawed")
        .isEmpty()
    )


def require_unique_key(df: DataFrame, table: Table) -> None:
    """Raise ``ConstraintViolation`` if ``df`` has a null or duplicate primary key."""
    if not _is_key_valid(df, table):
        raise ConstraintViolation(
            f"{table.name}: {find_key_violations(df, table.key).first().asDict()}"
        )


def require_valid_values(df: DataFrame, table: Table) -> None:
    """Raise ``ConstraintViolation`` if any row violates a NOT NULL or width constraint."""
    reasons = df.select(
        *table.key, violation_reason(table.required, table.widths).alias("problem")
    )
    if invalid_row := reasons.filter("problem is not null").first():
        raise ConstraintViolation(f"{table.name}: {invalid_row.asDict()}")


def count_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count``, ``null_count`` and ``blank_count`` per column in a single scan."""
    dtypes = dict(df.dtypes)

    def summarize_column(name: str) -> Column:
        is_blank = width(name) == 0 if dtypes[name] == "string" else lit(False)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            count_if(is_blank).alias("blank_count"),
        )

    return _aggregate_to_rows(df, map(summarize_column, columns))


def count_too_wide(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Report ``allowed_width``, ``too_wide_count`` and ``max_width`` per column in a single scan."""

    def summarize_column(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            lit(widths[name]).alias("allowed_width"),
            count_if(width(name) > widths[name]).alias("too_wide_count"),
            F.max(width(name)).alias("max_width"),
        )

    return _aggregate_to_rows(df, map(summarize_column, widths))


def _aggregate_to_rows(df: DataFrame, summaries: Iterable[Column]) -> DataFrame:
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def _is_key_valid(df: DataFrame, table: Table) -> bool:
    """Return whether the primary key is non-null and unique."""
    if [table.columns[name] for name in table.key] != ["bigint"]:
        return find_key_violations(df, table.key).isEmpty()
    return is_integer_key_valid(df, *table.key)
