"""Burkhard-Keller trees over 64-bit fingerprints under Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

_UINT64_MASK = 2**64 - 1


def hamming_distance(left: int, right: int) -> int:
    """Count the bits that differ between two signed or unsigned 64-bit fingerprints."""
    return ((left ^ right) & _UINT64_MASK).bit_count()


class BkTree:
    """A BK-tree stored as distinct ``values`` (root first) and the index of each node's parent.

    A node has at most one child per distance, and all values in that child's subtree are at the
    same distance from the node.
    """

    def __init__(self, values: Sequence[int], parents: Sequence[int]):
        self.values: list[int] = []
        self.parents: list[int] = []
        self._children: list[dict[int, int]] = []
        for value, parent in zip(values, parents):
            self._attach(value, parent)

    @classmethod
    def of(cls, values: Sequence[int]) -> BkTree:
        """Build a tree by inserting one or more distinct values in order."""
        tree = cls(values[:1], [-1])
        for value in values[1:]:
            node = 0
            while child := tree._children[node].get(
                hamming_distance(value, tree.values[node])
            ):
                node = child
            tree._attach(value, node)
        return tree

    def within(self, query: int, radius: int) -> Iterator[int]:
        """Yield the values whose Hamming distance from ``query`` is at most ``radius``.

        By the triangle inequality, a subtree can contain a match only if its edge distance is
        within ``radius`` of the distance between the query and the parent node.
        """
        stack = [0]
        while stack:
            node = stack.pop()
            distance = hamming_distance(query, self.values[node])
            if distance <= radius:
                yield self.values[node]
            for edge_distance, child in self._children[node].items():
                if -radius <= edge_distance - distance <= radius:
                    stack.append(child)

    def _attach(self, value: int, parent: int) -> None:
        if parent >= 0:
            self._children[parent][hamming_distance(value, self.values[parent])] = len(
                self.values
            )
        self.values.append(value)
        self.parents.append(parent)
        self._children.append({})
