"""Helpers for unioning DataFrames and for pivoting and unpivoting by type code."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode_outer,
    isnotnull,
    lit,
    struct,
    when,
)

from staffloom.operators.joins import hot_keys, join_children
from staffloom.scratch import materialize
from staffloom.sources.literals import create_literal_df


def with_expressions(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions, all evaluated against the input columns."""
    return rows.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_tagged(dfs: Mapping[object, DataFrame], tag: str) -> DataFrame:
    """Union ``dfs``, adding a leading ``tag`` column that identifies each row's source."""
    return union_all(df.select(lit(value).alias(tag), "*") for value, df in dfs.items())


def tabulate_counts(
    cells: Mapping[str, Mapping[str, DataFrame]], label_col: str
) -> DataFrame:
    """Build a crosstab of the row count of each ``cells[row][column]`` DataFrame in one job.

    Row labels go in ``label_col``, and missing cells are null. Cells in the same row that hold
    equivalent DataFrames share a scan.
    """
    dfs = {(row, column): df for row in cells for column, df in cells[row].items()}
    columns = dict.fromkeys((column for _, column in dfs), "int")
    zero_counts = create_literal_df(
        next(iter(dfs.values())).sparkSession,
        {label_col: "string", **columns},
        [
            (row, *(0 if column in cells[row] else None for column in columns))
            for row in cells
        ],
    )
    indicator_dfs = []
    for (row, column), df in dfs.items():
        equivalent_cols = [
            name for name, other in cells[row].items() if other.sameSemantics(df)
        ]
        if column == equivalent_cols[0]:
            indicators = (1 if name in equivalent_cols else None for name in columns)
            indicator_dfs.append(df.select(*map(lit, (row, *indicators))))
    totals = (F.sum(column).alias(column) for column in columns)
    return (
        reduce(DataFrame.union, indicator_dfs, zero_counts)
        .groupBy(label_col)
        .agg(*totals)
    )


def unpivot_typed(
    rows: DataFrame,
    ids: Sequence[str],
    columns: Mapping[int, str],
    code: str,
    value: str,
) -> DataFrame:
    """Unpivot ``columns`` in one scan to a row per non-null value, with its type ``code``."""
    pairs = ", ".join(f"{type_code}L, `{name}`" for type_code, name in columns.items())
    stacked = rows.selectExpr(
        *ids, f"stack({len(columns)}, {pairs}) as (`{code}`, `{value}`)"
    )
    return stacked.filter(isnotnull(value))


def pivot_typed(
    rows: DataFrame, key: str, columns: Mapping[int, str], code: str, value: str
) -> DataFrame:
    """Pivot ``value`` by ``key`` into one column per type in ``columns``, ignoring other types.

    If a type repeats, the key gets a row for every combination, so no value is lost. Keys with few
    rows are collected in one aggregation, while hot keys are joined one type at a time.
    """
    rows = rows.filter(isnotnull(key) & col(code).isin(list(columns)))
    hot_key_values = list(hot_keys(key, rows))
    is_hot = col(key).isin(hot_key_values)

    # Wrap values in a struct so that collect_list doesn't drop nulls.
    value_lists = (
        collect_list(when(col(code) == type_code, struct(value)))[value].alias(name)
        for type_code, name in columns.items()
    )
    pivoted = rows.filter(~is_hot).groupBy(key).agg(*value_lists)
    for name in columns.values():
        pivoted = pivoted.withColumn(name, explode_outer(name))
    if not hot_key_values:
        return pivoted

    hot_rows = materialize(rows.filter(is_hot).select(key, code, value))
    dfs_by_type = [
        hot_rows.filter(col(code) == type_code).select(key, col(value).alias(name))
        for type_code, name in columns.items()
    ]
    return pivoted.unionByName(
        join_children(hot_rows.select(key).distinct(), dfs_by_type, key)
    )
