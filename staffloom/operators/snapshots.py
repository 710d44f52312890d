"""Compare two full snapshots of a keyed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, lit, struct, try_sum, when

from staffloom.functions.text import fold
from staffloom.schemas.table import Table


def diff_table_for(table: Table) -> Table:
    """Return the table definition for the output of ``diff_snapshots`` on ``table``."""
    value_fields = (
        f"{name}: {dtype}"
        for name, dtype in table.columns.items()
        if name not in table.key
    )
    struct_type = f"struct<{', '.join(value_fields)}>"
    columns = {
        "change_kind": "string",
        "changed_columns": "array<string>",
        "cosmetic": "boolean",
    }
    key_columns = table.only(*table.key).columns
    columns = {**key_columns, **columns, "earlier": struct_type, "later": struct_type}
    return Table(f"{table.name}_changes", columns, table.key)


def diff_snapshots(
    table: Table, earlier_df: DataFrame, later_df: DataFrame
) -> DataFrame:
    """Return one row per 'added', 'removed' or 'changed' key, with its before and after values.

    The comparison is exact and null-safe. A change is ``cosmetic`` if the values differ only in
    case or trailing spaces.
    """
    value_columns = [name for name in table.columns if name not in table.key]

    def pack_values(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select(*table.key, struct(*value_columns).alias(struct_name))

    def normalize_struct(struct_name: str):
        fields = (
            (col(struct_name)[name], table.columns[name]) for name in value_columns
        )
        return struct(
            *(fold(value) if dtype == "string" else value for value, dtype in fields)
        )

    before, after = col("earlier"), col("later")
    in_both = before.isNotNull() & after.isNotNull()
    changed_columns = (
        when(in_both & ~before[name].eqNullSafe(after[name]), name)
        for name in value_columns
    )
    change_kind = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        pack_values(earlier_df, "earlier")
        .join(pack_values(later_df, "later"), list(table.key), "full")
        .filter(~before.eqNullSafe(after))
        .select(
            *table.key,
            change_kind.alias("change_kind"),
            array_compact(array(*changed_columns)).alias("changed_columns"),
            (
                in_both & (normalize_struct("earlier") == normalize_struct("later"))
            ).alias("cosmetic"),
            before,
            after,
        )
    )


def have_same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Return whether two DataFrames with the same columns have equal rows, counting duplicates.

    A checksum mismatch proves they differ, so the full shuffle runs only to confirm equality.
    """
    signed_df = left_df.withColumn("_sign", lit(1)).unionByName(
        right_df.withColumn("_sign", lit(-1))
    )
    checksum = F.hash(*left_df.columns).cast("bigint") * col("_sign")
    if signed_df.agg(try_sum(checksum)).first()[0]:
        return False
    count_diffs = signed_df.groupBy(*left_df.columns).agg(
        F.sum("_sign").alias("_surplus")
    )
    return count_diffs.filter("_surplus <> 0").isEmpty()
