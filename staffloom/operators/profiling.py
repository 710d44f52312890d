"""Exact column-level statistics for data profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    pmod,
    posexplode,
    struct,
    when,
)

from staffloom.functions.text import fold
from staffloom.sources.literals import create_literal_df

CELLS_PER_TASK = 2_000_000


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's row, null, distinct, folded distinct and most frequent value counts.

    Values are pre-aggregated within chunks of rows, then by value, by folded value and by column.
    The task count grows with the table, so each task holds at most about ``CELLS_PER_TASK`` values.
    """
    column_names = create_literal_df(
        rows.sparkSession,
        {"position": "int", "column_name": "string"},
        enumerate(rows.columns),
    )
    min_tasks = rows.count() * len(rows.columns) // CELLS_PER_TASK + 1
    num_tasks = max(min_tasks, rows.sparkSession.sparkContext.defaultParallelism)
    string_cols = [expr(f"string(row.`{name}`)") for name in rows.columns]
    by_folded_value = (
        rows.select(struct("*").alias("row"))
        .withColumn("chunk", pmod(F.hash(*string_cols), num_tasks))
        .repartitionById(num_tasks, "chunk")
        .select("chunk", posexplode(array(*string_cols)).alias("position", "value"))
        .groupBy("chunk", "position", "value")
        .count()
        .select(
            "position",
            "value",
            "count",
            F.hash("position", fold("value")).alias("part"),
        )
        .withColumn("part", pmod("part", num_tasks))
        .repartitionById(num_tasks, "part")
        .groupBy("part", "position", "value")
        .agg(F.sum("count").alias("count"))
        .groupBy("part", "position", fold("value").alias("folded"))
        .agg(
            F.sum("count").alias("rows"),
            count("value").alias("spellings"),
            F.max("count").alias("top"),
        )
    )
    column_stats = by_folded_value.groupBy("position").agg(
        F.sum("rows").alias("row_count"),
        F.sum(when(isnull("folded"), col("rows"))).alias("null_count"),
        F.sum("spellings").alias("distinct_count"),
        count("folded").alias("folded_distinct_count"),
        F.max(when(isnotnull("folded"), col("top"))).alias("top_count"),
    )
    return (
        column_names.join(column_stats, "position", "left").drop("position").fillna(0)
    )
