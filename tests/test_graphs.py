"""Compare the graph operators with naive traversals in plain Python."""

import random
from collections import defaultdict

import pytest

from staffloom.operators.components import connected_components
from staffloom.operators.forest import Forest
from staffloom.operators.pointer_jumping import find_terminal_nodes
from staffloom.schemas.table import Table
from tests.builders import to_multiset, create_df

NODES = Table("nodes", {"id": "bigint", "parent": "bigint", "weight": "int"})
PAIRS = Table("pairs", {"left": "bigint", "right": "bigint"})


def _generate_parent_map():
    """Generate long chains and subtrees under a root, a missing parent and cycles of varying length."""
    rng = random.Random(3)
    ids = iter(rng.sample(range(-500, 500), 1000))
    parents = {next(ids): None, next(ids): 10**12}
    for length in (1, 2, 4, 37):
        cycle = [next(ids) for _ in range(length)]
        parents.update(zip(cycle, cycle[1:] + cycle[:1]))
    for start, length in ((0, 64), (1, 17), (2, 5), (20, 70), (30, 45)):
        chain = [list(parents)[start], *(next(ids) for _ in range(length))]
        parents.update(zip(chain[1:], chain))
    for _ in range(150):
        parents[next(ids)] = rng.choice(list(parents))
    self_loop_node = next(ids)
    return {**parents, next(ids): None, self_loop_node: self_loop_node}


PARENTS = _generate_parent_map()


def reached(node):
    """Return the node followed by its ancestors, visiting each node once."""
    path = [node]
    while PARENTS[path[-1]] in PARENTS and PARENTS[path[-1]] not in path:
        path.append(PARENTS[path[-1]])
    return path


CYCLE_NODES = {node for node in PARENTS if PARENTS[reached(node)[-1]] == node}


def get_path_until_cycle(node):
    """Return the node and its ancestors, up to and including the first cycle node, if any."""
    path = reached(node)
    return path[
        : next(
            (n for n, path_node in enumerate(path, 1) if path_node in CYCLE_NODES), None
        )
    ]


@pytest.fixture(scope="module")
def forest(spark):
    rows = [(node, parent, node % 5) for node, parent in PARENTS.items()]
    return Forest(create_df(spark, NODES, rows), weights=["weight"])


def test_ancestor_paths_end_at_first_root(forest):
    def build_expected_row(node):
        *non_root_nodes, root = get_path_until_cycle(node)
        root_type = (
            "loop"
            if root in CYCLE_NODES
            else "top" if PARENTS[root] is None else "dangling"
        )
        return (
            node,
            root,
            len(non_root_nodes),
            root_type,
            non_root_nodes[-1] if non_root_nodes else None,
        )

    assert to_multiset(forest.lines()) == to_multiset(
        [build_expected_row(node) for node in PARENTS]
    )


def test_detects_cycles_of_any_length(forest):
    def build_expected_row(node):
        cycle = reached(node)
        descendant_count = sum(
            get_path_until_cycle(other)[-1] in cycle for other in PARENTS
        ) - len(cycle)
        return node, PARENTS[node], min(cycle), len(cycle), descendant_count

    assert to_multiset(forest.loops()) == to_multiset(
        [build_expected_row(node) for node in CYCLE_NODES]
    )


def test_ancestors_have_no_duplicates(forest):
    expected = [
        (node, ancestor, distance, ancestor % 5)
        for node in PARENTS
        for distance, ancestor in enumerate(reached(node)[1:], 1)
    ]
    assert to_multiset(forest.ancestors("weight")) == to_multiset(expected)


def test_descendant_totals_traverse_cycles(forest):
    descendants_by_node = defaultdict(dict)
    for node in PARENTS:
        for distance, ancestor in enumerate(reached(node)[1:], 1):
            descendants_by_node[ancestor][node] = distance
    expected = []
    for node, descendants in descendants_by_node.items():
        distances = list(descendants.values())
        weight = sum(id % 5 for id in descendants)
        expected.append(
            (node, distances.count(1), max(distances), len(distances), weight)
        )
    assert to_multiset(forest.descendant_totals()) == to_multiset(expected)


def test_finds_lowest_common_ancestors(spark, forest):
    rng = random.Random(4)
    nodes = list(PARENTS)
    pairs = [(node, other) for node in nodes for other in (node, *rng.sample(nodes, 3))]

    def build_expected_row(left, right):
        left_path = get_path_until_cycle(left)
        right_path = get_path_until_cycle(right)
        common_ancestors = (
            (node, n, right_path.index(node))
            for n, node in enumerate(left_path)
            if node in right_path
        )
        return left, right, *next(common_ancestors, (None, None, None))

    actual_df = forest.common_ancestors(create_df(spark, PAIRS, pairs))
    assert to_multiset(actual_df) == to_multiset(
        [build_expected_row(*pair) for pair in pairs]
    )


def test_find_terminal_nodes_has_no_depth_limit(spark):
    paths_df = find_terminal_nodes(
        spark.range(1, 5000).selectExpr("id", "id - 1 as parent")
    )
    assert (
        paths_df.filter("end = 0 and distance = id and before_end = 1").count() == 4999
    )


def test_connected_components_handles_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path_nodes = rng.sample(range(1000), 120)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((9999, leaf) for leaf in range(2000, 2100)),
        *((rng.randrange(3000, 3100), rng.randrange(3000, 3100)) for _ in range(60)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert to_multiset(
        connected_components(create_df(spark, PAIRS, edges))
    ) == to_multiset(expected)
