"""Traversal of parent pointers to any depth, with cycle detection.

Everything here uses pointer jumping: each pass multiplies the jump length by ``HOPS_PER_PASS``, so
a chain of a million edges takes ten passes. Each pass is written to shared storage to truncate the
lineage, and an ancestor shared by many nodes is handled like any other hot join key.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact

from staffloom.operators.joins import join_skewed
from staffloom.operators.reshape import union_all, with_expressions
from staffloom.scratch import materialize

HOPS_PER_PASS = 4


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Follow ``edges`` (``id``, ``parent``; one per id) to a node with no outgoing edge.

    Returns each id's terminal node ``end``, its ``distance`` and the preceding node ``before_end``.
    If the path enters a cycle, ``loop_id`` is the cycle's smallest id and ``end`` is some node in
    it; every node in a cycle is the ``end`` of at least one path.
    """
    paths = edges.selectExpr(
        "id",
        "parent as end",
        "false as ended",
        "1L as distance",
        "id as before_end",
        "parent as lowest",
        "parent as lowest_of_last_jump",
        "false as circling",
    )
    # If two successive jumps have the same minimum node id, the path has covered a full cycle.
    paths = _run_pointer_jumping(
        paths,
        restart={"lowest_of_last_jump": "lowest"},
        absorb={
            "ended": "onward is null or onward.ended",
            "distance": "distance + coalesce(onward.distance, 0)",
            "before_end": "coalesce(onward.before_end, before_end)",
            "lowest": "least(lowest, onward.lowest)",
            "lowest_of_last_jump": "onward.lowest",
            "circling": "lowest_of_last_jump = onward.lowest",
        },
        settled="circling",
    )
    return paths.selectExpr(
        "id",
        "end",
        "distance",
        "before_end",
        "if(ended, null, lowest_of_last_jump) as loop_id",
    )


def list_paths(edges: DataFrame) -> DataFrame:
    """Return each id's ``path``: the distinct nodes reachable from it, nearest first.

    Every edge has a ``mark`` attribute, and ``marks`` lists these in path order.
    """
    paths = edges.selectExpr(
        "id",
        "parent as end",
        "false as ended",
        "array(parent) as path",
        "array(mark) as marks",
    )
    extended = "concat(path, coalesce(onward.path, array()))"
    deduplicated = f"array_distinct({extended})"
    merge_exprs = {
        "ended": f"onward is null or onward.ended or size({deduplicated}) < size({extended})",
        "path": deduplicated,
        "marks": f"slice(concat(marks, coalesce(onward.marks, array())), 1, size({deduplicated}))",
    }
    return _run_pointer_jumping(paths, merge_exprs).select("id", "path", "marks")


def build_jump_tables(edges: DataFrame) -> list[tuple[int, DataFrame]]:
    """Build jump tables over acyclic ``edges``, with strides that are powers of ``HOPS_PER_PASS``.

    In each, ``above`` lists any ancestors 1 to ``HOPS_PER_PASS`` strides up from ``id``.
    """
    tables: list[tuple[int, DataFrame]] = []
    edges = materialize(edges)
    while not edges.isEmpty():
        jumps = edges.toDF("id", "up1")
        for hop in range(1, HOPS_PER_PASS):
            jumps = join_skewed(
                jumps, edges.toDF(f"up{hop}", f"up{hop + 1}"), f"up{hop}"
            )
        jumps = materialize(jumps)
        ancestors = array_compact(array(*jumps.columns[1:]))
        tables.append(
            (HOPS_PER_PASS ** len(tables), jumps.select("id", ancestors.alias("above")))
        )
        edges = jumps.select("id", f"up{HOPS_PER_PASS}").dropna()
    return tables


def compute_depths(
    nodes: DataFrame, jump_tables: list[tuple[int, DataFrame]]
) -> DataFrame:
    """Compute each node's ``depth``, given the ``build_jump_tables`` result in reverse order."""
    depths = nodes.selectExpr("id as start", "id", "0L as depth")
    for stride, jump_table in jump_tables:
        depths = join_skewed(depths, jump_table, "id").selectExpr(
            "start",
            "coalesce(try_element_at(above, -1), id) as id",
            f"depth + coalesce(array_size(above), 0) * {stride}L as depth",
        )
    return depths.selectExpr("start as id", "depth")


def _run_pointer_jumping(
    paths: DataFrame,
    absorb: Mapping[str, str],
    restart: Mapping[str, str] | None = None,
    settled: str = "false",
) -> DataFrame:
    """Extend ``paths`` (``id``, ``end``, ``ended``, ...) until each ends or satisfies ``settled``.

    In each pass, a path is repeatedly merged with the path that starts at its end. ``absorb`` maps
    columns to SQL expressions over the current path and that ``onward`` path, which is null if
    there is none. ``restart`` holds expressions that reset columns before each pass.
    """
    paths = materialize(paths)
    completed: list[DataFrame] = []
    while not paths.filter(f"not {settled}").isEmpty():
        next_paths = union_all([paths, *completed]).selectExpr(
            "id as end", "struct(*) as onward"
        )
        paths = with_expressions(paths, **(restart or {}))
        for _ in range(HOPS_PER_PASS - 1):
            joined = join_skewed(paths, next_paths, "end")
            paths = with_expressions(joined, end="coalesce(onward.end, end)", **absorb)
            paths = paths.drop("onward")
        paths = materialize(paths)
        completed.append(paths.filter("ended"))
        paths = paths.filter("not ended")
    return union_all([paths, *completed])
