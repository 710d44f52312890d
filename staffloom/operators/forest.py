"""Depths, cycles, subtree aggregates and lowest common ancestors in a parent-child table."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr

from staffloom.operators.joins import flag_matched, join_skewed, semi_join
from staffloom.operators.ordering import SkewAwareWindow
from staffloom.operators.pointer_jumping import (
    HOPS_PER_PASS,
    compute_depths,
    find_terminal_nodes,
    build_jump_tables,
    list_paths,
)
from staffloom.operators.reshape import with_expressions
from staffloom.parallel import run_concurrently
from staffloom.scratch import checkpoint, materialize


class Forest:
    """A hierarchy of nodes, each with a unique ``id`` and a ``parent``.

    A parent may be null, unknown or part of a cycle (a ``loop`` in column and method names). A
    *root* is a node that has no known parent or is in a cycle. Most nodes are leaves, so the
    iterative passes run over *internal* nodes only and a final join adds the leaves.

    ``weights`` names the integer columns that ``descendant_totals`` sums.
    """

    def __init__(self, nodes: DataFrame, weights: Sequence[str] = ()):
        self._nodes = nodes
        self._weight_sums = {name: f"{name}_below" for name in weights}
        child_stats = nodes.groupBy(col("parent").alias("id")).agg(
            count("*").alias("children"),
            *(F.sum(name).alias(total) for name, total in self._weight_sums.items()),
        )
        self._inner = materialize(nodes.join(child_stats, "id"))
        self._links = self._links_of(self._inner)

    def lines(self) -> DataFrame:
        """Return each node's ``root``, ``depth``, ``root_kind`` and ``below_root``.

        ``below_root`` is the root's child on the path to the node. ``root_kind`` is 'top' for a
        null parent, 'dangling' for an unknown parent and 'loop' for a cycle.
        """
        cyclic_paths = self._walks.filter("loop_id is not null")
        tail_edges = self._without_loops(
            self._links.join(cyclic_paths, "id", "left_semi")
        )
        paths = self._walks.filter("loop_id is null").unionByName(
            find_terminal_nodes(tail_edges)
        )
        kind_expr = "if(on_loop, 'loop', if(parent is null, 'top', 'dangling'))"

        kinds = self._flag_loops(self._inner).selectExpr(
            "id as root", f"{kind_expr} as root_kind"
        )
        parents = self._inner.join(paths, "id", "left").selectExpr(
            "id as parent", "coalesce(end, id) as root", "distance", "before_end"
        )
        parents = materialize(join_skewed(parents, kinds, "root"))
        joined = join_skewed(self._flag_loops(self._nodes), parents, "parent")
        return joined.withColumn("is_root", expr("on_loop or root is null")).selectExpr(
            "id",
            "if(is_root, id, root) as root",
            "if(is_root, 0, coalesce(distance, 0) + 1) as depth",
            f"if(is_root, {kind_expr}, root_kind) as root_kind",
            "if(is_root, null, coalesce(before_end, id)) as below_root",
        )

    def loops(self) -> DataFrame:
        """Return cycle nodes with their cycle's ``loop_id``, ``loop_length`` and ``nodes_below``."""
        lengths = self._loop_members.groupBy("loop_id").agg(
            count("*").alias("loop_length")
        )
        sizes = (
            self._inner.join(self._walks.filter("loop_id is not null"), "id")
            .groupBy("loop_id")
            .agg(F.sum("children").alias("size"))
        )
        members = self._inner.join(self._loop_members, "id")
        return join_skewed(
            members, lengths.join(sizes, "loop_id"), "loop_id"
        ).selectExpr(
            "id",
            "parent",
            "loop_id",
            "loop_length",
            "size - loop_length as nodes_below",
        )

    def ancestors(self, attribute: str) -> DataFrame:
        """Return the transitive closure (``id``, ``ancestor_id``, ``distance``) without self-pairs.

        The ancestor's ``attribute`` is included to avoid a join on the large result. Paths are
        stored as arrays, which are comparatively small: a path of length n yields n^2/2 rows.
        """
        parents = self._inner.selectExpr("id as parent", f"`{attribute}` as mark")
        paths = list_paths(join_skewed(self._inner, parents, "parent", "inner"))
        ancestry = parents.join(
            paths.withColumnRenamed("id", "parent"), "parent", "left"
        ).selectExpr(
            "parent",
            "array_union(array(parent), coalesce(path, array())) as path",
            "concat(array(mark), coalesce(marks, array())) as marks",
        )
        return (
            join_skewed(self._nodes.select("id", "parent"), ancestry, "parent", "inner")
            .selectExpr("id", "marks", "posexplode(path) as (step, ancestor_id)")
            .filter("id <> ancestor_id")
            .selectExpr(
                "id",
                "ancestor_id",
                "step + 1 as distance",
                f"marks[step] as {attribute}",
            )
        )

    def descendant_totals(self) -> DataFrame:
        """Return ``children``, ``descendants``, ``height`` and weight totals for each ancestor.

        No node counts as its own descendant. Totals propagate upward in increasing strides, so
        ancestor-descendant pairs are never materialized.
        """
        tree_edges = self._without_loops(self._links)
        totals, positions = run_concurrently(
            self._nodes.sparkSession,
            [lambda: self._tree_totals(tree_edges), self._loop_positions],
        )
        columns = [
            "id",
            "children",
            "height",
            "descendants",
            *self._weight_sums.values(),
        ]
        return (
            self._without_loops(totals)
            .select(*columns)
            .union(self._around_loops(totals, positions).select(*columns))
            .filter("descendants > 0")
            .withColumnsRenamed(
                {total: name for name, total in self._weight_sums.items()}
            )
        )

    def common_ancestors(self, pairs: DataFrame) -> DataFrame:
        """Add the lowest common ancestor of ``left`` and ``right``, which must both be node ids.

        The ancestor may be either node itself. ``common``, ``left_steps`` and ``right_steps`` are
        null if the nodes have different roots.
        """
        node_ids = pairs.select(explode(array("left", "right")).alias("id")).distinct()
        edges = self._links.union(
            self._links_of(semi_join(self._nodes, node_ids, "id"))
        )
        jump_tables = build_jump_tables(self._without_loops(edges.distinct()))[::-1]
        depths = materialize(compute_depths(node_ids, jump_tables))

        rows = pairs
        for side in ("left", "right"):
            rows = join_skewed(rows, depths.toDF(side, f"{side}_depth"), side)
        rows = with_expressions(
            rows,
            low="if(left_depth > right_depth, left, right)",
            high="if(left_depth > right_depth, right, left)",
            gap="abs(left_depth - right_depth)",
            depth="least(left_depth, right_depth)",
        )
        # Lift the deeper node to the depth of the shallower one.
        for stride, jump_table in jump_tables:
            lift_expr = f"coalesce(get(above, int(gap div {stride}) - 1), low)"
            rows = join_skewed(rows, jump_table.toDF("low", "above"), "low")
            rows = with_expressions(rows, low=lift_expr, gap=f"gap % {stride}").drop(
                "above"
            )

        # Lift both nodes while their ancestors differ; the next node up is the common ancestor.
        rows = with_expressions(rows, common="if(low = high, low, null)")
        for stride, jump_table in jump_tables:
            for side in ("low", "high"):
                rows = join_skewed(rows, jump_table.toDF(side, f"above_{side}"), side)
            jump_count_expr = (
                "coalesce(array_size(array_except(above_low, above_high)), 0)"
            )
            rows = with_expressions(
                with_expressions(rows, apart=jump_count_expr),
                common="if(low = high, low, get(above_low, apart))",
                low="coalesce(get(above_low, apart - 1), low)",
                high="coalesce(get(above_high, apart - 1), high)",
                depth=f"depth - apart * {stride}L",
            ).drop("above_low", "above_high")

        common_depth = "if(common is null, null, if(low = high, depth, depth - 1))"
        return rows.selectExpr(
            *pairs.columns,
            "common",
            f"left_depth - {common_depth} as left_steps",
            f"right_depth - {common_depth} as right_steps",
        )

    @cached_property
    def _walks(self) -> DataFrame:
        return find_terminal_nodes(self._links)

    @cached_property
    def _loop_members(self) -> DataFrame:
        cyclic_paths = self._walks.filter("loop_id is not null")
        return checkpoint(cyclic_paths.selectExpr("end as id", "loop_id").distinct())

    def _links_of(self, nodes: DataFrame) -> DataFrame:
        known_parents = self._inner.selectExpr("id as parent")
        return join_skewed(
            nodes.select("id", "parent"), known_parents, "parent", "left_semi"
        )

    def _without_loops(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._loop_members, "id", "left_anti")

    def _flag_loops(self, rows: DataFrame) -> DataFrame:
        return flag_matched(rows, self._loop_members, "id", "on_loop")

    def _loop_positions(self) -> DataFrame:
        """Return the distance to each cycle's smallest id from every other node in that cycle."""
        cycle_edges = self._links.join(self._loop_members, "id").filter("id <> loop_id")
        return find_terminal_nodes(cycle_edges).selectExpr("id", "distance as position")

    def _tree_totals(self, edges: DataFrame) -> DataFrame:
        """Roll up child counts, weights and heights along ``edges`` for each internal node."""
        sum_cols = ["descendants", *self._weight_sums.values()]
        totals = with_expressions(self._inner, descendants="children", height="1L")
        for stride, jump_table in build_jump_tables(edges):
            targets = f"array_prepend(slice(coalesce(above, array()), 1, {HOPS_PER_PASS - 1}), id)"
            totals = (
                totals.join(jump_table, "id", "left")
                .selectExpr(*sum_cols, "height", f"posexplode({targets}) as (hops, id)")
                .groupBy("id")
                .agg(
                    *(F.sum(name).alias(name) for name in sum_cols),
                    F.max(expr(f"height + hops * {stride}L")).alias("height"),
                )
            )
        node_values = self._inner.select("id", "children", *self._weight_sums)
        return checkpoint(
            node_values.join(totals.select("id", "height", *sum_cols), "id")
        )

    def _around_loops(self, totals: DataFrame, positions: DataFrame) -> DataFrame:
        """Combine the subtree totals of a cycle's members into totals over the whole cycle."""
        members = totals.join(self._loop_members, "id").join(positions, "id", "left")
        # ``reach`` is the distance from a member's deepest subtree node to the cycle's smallest id.
        # Each member's totals include its predecessor in the cycle, which isn't in its subtree.
        members = checkpoint(
            with_expressions(
                members.fillna({"position": 0}),
                reach="if(descendants = 1, 0, height) + position",
            )
        )
        cycle_totals = members.groupBy("loop_id").agg(
            count("*").alias("length"),
            F.sum("descendants").alias("size"),
            F.max("reach").alias("farthest"),
            *(
                F.sum(total).alias(f"all_{total}")
                for total in self._weight_sums.values()
            ),
        )
        # Members closer to the smallest id must wrap around the cycle to reach the current one.
        window_values = {"farthest_ahead": col("reach")}
        cycle_window = SkewAwareWindow(members, ["loop_id"], ["position"])
        members = cycle_window.running(members, window_values, F.max, "before")
        return with_expressions(
            join_skewed(members, cycle_totals, "loop_id"),
            children="children - int(length = 1)",
            descendants="size - 1",
            height="greatest(farthest, farthest_ahead + length) - position",
            **{
                total: f"`all_{total}` - `{name}`"
                for name, total in self._weight_sums.items()
            },
        )
