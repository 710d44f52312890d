"""LSH Forest for cosine similarity search (Bawa, Condie and Ganesan 2005).

In each tree, a vector's label is a bit string recording which side of each random hyperplane it
falls on. A tree is stored as a sorted array of labels, so labels with a common prefix are
contiguous.
"""

import math
from functools import lru_cache

import numpy as np

NUM_TREES = 128
LABEL_BITS = 48

_VECTORS_PER_BATCH = 512
# Approximate cosines are float32, so two within this per-dimension tolerance may be misordered.
_ROUNDING_TOLERANCE = 4 * float(np.finfo(np.float32).eps)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, avoiding overflow and underflow. Rows must be nonzero."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def rerank_top_k(
    ids: np.ndarray,
    unit_vectors: np.ndarray,
    query: np.ndarray,
    approx_cosines: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and cosine similarities of the ``k`` nearest candidates.

    ``approx_cosines`` is ``-inf`` for non-candidates. The top candidates are rescored row by row,
    so identical vectors tie exactly and the tie is broken by the smaller id.
    """
    rows = np.flatnonzero(approx_cosines > -np.inf)
    if len(rows) > k:
        rows = rows[
            approx_cosines[rows]
            >= np.partition(approx_cosines[rows], -k)[-k]
            - _ROUNDING_TOLERANCE * len(query)
        ]
    cosines = np.clip((unit_vectors[rows] * query).sum(axis=1), -1, 1)
    order = np.lexsort((ids[rows], -cosines))[:k]
    return ids[rows][order], cosines[order]


def node_ids_at_depth(
    unit_vectors: np.ndarray, trees: int, tree_indices: range, depth: int
) -> np.ndarray:
    """Return each vector's node id per selected tree: the tree index, then ``depth`` label bits."""
    planes = _random_hyperplanes(unit_vectors.shape[1], trees).reshape(
        -1, trees, LABEL_BITS
    )[:, tree_indices, :depth]
    sign_bits = np.tensordot(unit_vectors, planes, 1) > 0
    return np.array(tree_indices) << depth | sign_bits @ (1 << np.arange(depth)[::-1])


def cosine_threshold_for_recall(depth: int, trees: int, recall: float) -> float:
    """Return the cosine at which two vectors share a node at ``depth`` with probability ``recall``."""
    bit_collision_prob = (1 - (1 - recall) ** (1 / trees)) ** (1 / depth)
    return math.cos(math.pi * (1 - bit_collision_prob))


class PrefixForest:
    """LSH Forest index over unit vectors, with all trees concatenated into one sorted array."""

    def __init__(
        self, ids: np.ndarray, unit_vectors: np.ndarray, trees: int = NUM_TREES
    ):
        self._ids = ids
        self._units = unit_vectors.astype(np.float32)
        self._trees = trees
        labels = self.labels(unit_vectors).T
        rows = np.argsort(labels, axis=1)
        self._labels = np.take_along_axis(labels, rows, axis=1).ravel()
        self._rows = rows.astype(np.int32).ravel()

    def labels(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute each vector's label in each tree, with the tree index in the high bits."""
        planes = _random_hyperplanes(unit_vectors.shape[1], self._trees)
        packed = np.zeros((len(unit_vectors), self._trees, 8), np.uint8)
        for start in range(0, len(unit_vectors), _VECTORS_PER_BATCH):
            batch = slice(start, start + _VECTORS_PER_BATCH)
            sign_bits = np.packbits(unit_vectors[batch].astype(np.float32) @ planes > 0)
            packed[batch, :, -LABEL_BITS // 8 :] = sign_bits.reshape(
                -1, self._trees, LABEL_BITS // 8
            )
        return (
            packed.view(">u8")[..., 0]
            | np.arange(self._trees, dtype=np.uint64) << LABEL_BITS
        )

    def search(
        self,
        query: np.ndarray,
        labels: np.ndarray,
        k: int,
        recall: float,
        exclude_id: int,
    ) -> np.ndarray:
        """Return the approximate cosine of ``query`` with each candidate, and ``-inf`` elsewhere.

        Starting at the longest matching prefix in any tree, all trees ascend synchronously to the
        next longest match, and every row in the visited subtrees becomes a candidate. The search
        stops at the root, or once a row as close as the current ``k``-th best would have been found
        with probability ``recall``.
        """
        cosines = np.full(len(self._ids), -np.inf)
        unvisited = self._ids != exclude_id
        top_cosines = np.empty(0)
        query = query.astype(np.float32)
        lows = highs = np.searchsorted(self._labels, labels)
        depth = self._longest_match(labels, lows, highs)
        while depth >= 0:
            suffix_mask = np.uint64(2 ** (LABEL_BITS - depth) - 1)
            next_lows = np.searchsorted(self._labels, labels & ~suffix_mask)
            next_highs = np.searchsorted(
                self._labels, labels | suffix_mask, side="right"
            )
            is_candidate = np.zeros(len(unvisited), bool)
            new_positions = _ranges(
                np.append(next_lows, highs), np.append(lows, next_highs)
            )
            is_candidate[self._rows.take(new_positions)] = True
            lows, highs = next_lows, next_highs

            rows = np.flatnonzero(is_candidate & unvisited)
            unvisited[rows] = False
            cosines[rows] = new_cosines = self._units.take(rows, axis=0) @ query
            top_cosines = np.append(top_cosines, new_cosines)
            depth = min(depth - 1, self._longest_match(labels, lows, highs))
            if len(top_cosines) >= k:
                top_cosines = np.partition(top_cosines, -k)[-k:]
                if depth >= 0 and min(top_cosines[0], 1) > cosine_threshold_for_recall(
                    depth + 1, self._trees, recall
                ):
                    break
        return cosines

    def _longest_match(
        self, labels: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> int:
        """Return the length of the longest prefix match outside the given ranges.

        The array is sorted, so only the labels adjacent to each range need checking.
        """
        adjacent_labels = self._labels.take([lows - 1, highs], mode="clip")
        return LABEL_BITS - int((adjacent_labels ^ labels).min()).bit_length()


@lru_cache(maxsize=2)
def _random_hyperplanes(dimensions: int, trees: int) -> np.ndarray:
    return np.random.default_rng(0).standard_normal(
        (dimensions, trees * LABEL_BITS), np.float32
    )


def _ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    sizes = stops - starts
    return np.arange(sizes.sum()) + np.repeat(stops - np.cumsum(sizes), sizes)
