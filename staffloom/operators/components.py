"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from staffloom.operators.joins import join_skewed
from staffloom.operators.pointer_jumping import find_terminal_nodes
from staffloom.scratch import materialize
from staffloom.sources.literals import create_empty_df


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest ID in its component, given a two-column edge list.

    Returns ``id`` and ``component``. The smallest node of each component is omitted.

    Each iteration links nodes to their smallest neighbour, contracts the resulting trees to their
    roots and keeps only edges between different trees. Two iterations at least halve the node count.
    """
    labels = create_empty_df(
        edges.sparkSession, {"id": "bigint", "component": "bigint"}
    )
    edges = _canonicalize_edges(edges)
    while not edges.isEmpty():
        parents = edges.groupBy(col("high").alias("id")).agg(
            F.min("low").alias("parent")
        )
        roots = find_terminal_nodes(parents).select("id", "end")
        labels = _relabel(labels, "component", roots).union(roots)
        edges = _canonicalize_edges(
            _relabel(_relabel(edges, "low", roots), "high", roots)
        )
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoint_cols = edges.columns
    ordered_edges = edges.select(
        least(*endpoint_cols).alias("low"), greatest(*endpoint_cols).alias("high")
    )
    return materialize(ordered_edges.filter("low < high").distinct())


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined_df = join_skewed(df, roots.toDF(column, "root"), column)
    return joined_df.withColumn(column, coalesce("root", column)).drop("root")
