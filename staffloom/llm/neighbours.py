"""Nearest-neighbour search by cosine similarity, for a set of queries against a table of any size.

Each task matches one *shard* of vectors with one *block* of queries. Both are hash-partitioned by
id, so duplicate vectors cannot cause skew. The trees are traversed bottom-up in one of two ways:

- Distributed, while there are more blocks than trees. Vectors and queries are shuffled to their
  node in each tree and compared only there, so a vector is replicated per tree and not per block.
- Locally, for the remaining queries. Each task indexes its shard in all trees, and every block is
  searched against every shard.

Both tables have ``vec_id`` and ``embedding``. A row is excluded if its id is null or its vector
is null, zero, or has a null or non-finite component. Rows are deduplicated by id, keeping the
smallest vector, and only vectors of the same dimension are compared.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from staffloom.llm.prefix_forest import (
    NUM_TREES,
    PrefixForest,
    rerank_top_k,
    node_ids_at_depth,
    cosine_threshold_for_recall,
    l2_normalize,
)
from staffloom.llm.runtime import batch_udf, prepare_workers, settle
from staffloom.operators.joins import join_skewed
from staffloom.operators.reshape import union_all

TARGET_RECALL = 0.97
SHARD_ROWS = 16_384
BLOCK_ROWS = 2_048

# Each search pass covers this many trees or blocks, which bounds shuffle disk usage.
_REPLICAS_PER_PASS = 2
_PREFIX_STEP_BITS = 2

_NODE_KEY = ["dimensions", "node"]
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

Vectors = tuple[np.ndarray, np.ndarray]
Scorer = Callable[[Vectors, Vectors], Iterator[np.ndarray]]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = TARGET_RECALL,
    trees: int = NUM_TREES,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find each query's approximate ``k`` nearest neighbours using a prefix forest.

    Self-matches are excluded. If there are fewer than ``k`` other vectors, all are returned.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact cosine similarity.
    Ties go to the smaller id. Each true neighbour is found with a probability of at least
    ``recall`` on any data: when neighbours are poorly separated, more candidates are scored.
    """
    search = _KnnSearch(_prepare_vectors(vectors), k, shard_rows, block_rows)
    results, unresolved = search.ascend(_prepare_vectors(queries), recall, trees)
    results += search.in_all_shards(
        unresolved, partial(_score_with_forest, k, recall, trees)
    )
    return union_all(results)


def exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Find exact neighbours by brute force, with the same schema as ``nearest_neighbours``."""
    search = _KnnSearch(_prepare_vectors(vectors), k, shard_rows, BLOCK_ROWS)
    return union_all(
        search.in_all_shards(_prepare_vectors(queries), _score_brute_force)
    )


def measure_recall(
    results: DataFrame, vectors: DataFrame, queries: DataFrame, k: int
) -> float:
    """Return the fraction of true neighbours present in ``results``, or 1 if none exist."""
    hits = results.select("query_id", "vec_id", lit(1).alias("hit"))
    ground_truth = exact_neighbours(vectors, queries, k).join(
        hits, ["query_id", "vec_id"], "left"
    )
    num_hits, num_expected = ground_truth.agg(count("hit"), count("*")).first()
    return num_hits / num_expected if num_expected else 1.0


@dataclass(frozen=True)
class _KnnSearch:
    """A ``k``-nearest-neighbour search over validated, deduplicated ``vectors``."""

    vectors: DataFrame
    k: int
    shard_rows: int
    block_rows: int

    def ascend(
        self, queries: DataFrame, recall: float, trees: int
    ) -> tuple[list[DataFrame], DataFrame]:
        """Run the distributed bottom-up traversal for as long as it reduces replication.

        Returns the results and the unresolved queries. A query is resolved once a vector as close
        as its ``k``-th best would have been found with a probability of ``recall``. All trees are
        searched at one depth before moving up to the next.
        """
        results, pending_matches = [], []
        for depth, tree_ids in self._passes(trees):
            if queries.count() <= trees * self.block_rows:
                break
            nodes = batch_udf(partial(_nodes, trees, tree_ids, depth), "array<long>")(
                "embedding"
            )
            candidates = union_all(
                [
                    self._matches(queries, explode(nodes), _score_brute_force),
                    *pending_matches,
                ]
            )
            top_k = self._nearest(candidates.dropDuplicates(["query_id", "vec_id"]))
            meets_recall = col("score") > cosine_threshold_for_recall(
                depth, tree_ids.stop, recall
            )
            resolved_ids = top_k.filter((col("rank") == self.k) & meets_recall).select(
                "query_id"
            )
            results.append(settle(top_k.join(resolved_ids, "query_id", "left_semi")))
            pending_matches = [
                top_k.join(resolved_ids, "query_id", "left_anti").drop("rank")
            ]
            queries = settle(
                queries.join(resolved_ids.toDF("vec_id"), "vec_id", "left_anti")
            )
        return results, queries

    def in_all_shards(self, queries: DataFrame, scorer: Scorer) -> list[DataFrame]:
        """Search every shard for every query, returning one DataFrame per pass."""
        num_passes = queries.count() // (_REPLICAS_PER_PASS * self.block_rows) + 1
        batches = (
            queries.filter(pmod(F.hash("vec_id"), num_passes) == i)
            for i in range(num_passes)
        )
        return [
            self._nearest(self._matches(batch, lit(0), scorer)) for batch in batches
        ]

    def _passes(self, trees: int) -> Iterator[tuple[int, range]]:
        """Yield (depth, tree range) pairs, from nodes smaller than a shard to unselective ones."""
        max_depth = (self.vectors.count() // self.shard_rows).bit_length() + 1
        for depth in range(max_depth, trees.bit_length() - 1, -_PREFIX_STEP_BITS):
            for start in range(0, trees, _REPLICAS_PER_PASS):
                yield depth, range(start, min(start + _REPLICAS_PER_PASS, trees))

    def _matches(self, queries: DataFrame, node: Column, scorer: Scorer) -> DataFrame:
        """Return each query's top ``k`` matches per shard of the vectors in the same ``node``."""
        prepare_workers(queries.sparkSession)
        vectors, queries = (
            df.withColumn("node", node) for df in (self.vectors, queries)
        )
        k = self.k

        def count_partitions(df: DataFrame, name: str, target_rows: int) -> DataFrame:
            return df.groupBy(*_NODE_KEY).agg(
                ceil(count("*") / target_rows).alias(f"{name}s")
            )

        shard_counts = count_partitions(vectors, "shard", self.shard_rows)
        grid_sizes = settle(
            shard_counts.join(
                count_partitions(queries, "block", self.block_rows), _NODE_KEY
            )
        )

        def group_by_cell(df: DataFrame, hash_col: str, replica_col: str):
            return (
                join_skewed(df, grid_sizes, _NODE_KEY, "inner")
                .withColumn(hash_col, pmod(xxhash64("vec_id"), f"{hash_col}s"))
                .withColumn(
                    replica_col, explode(sequence(lit(0), col(f"{replica_col}s") - 1))
                )
                .drop("shards", "blocks")
                .groupBy(*_NODE_KEY, "shard", "block")
            )

        def search_cell(vector_table, query_table):
            matches = []
            if len(vector_table) and len(query_table):
                shard = _to_vectors(vector_table)
                block = _to_vectors(query_table)
                for query_id, query, approx_scores in zip(*block, scorer(shard, block)):
                    ids, cosines = rerank_top_k(*shard, query, approx_scores, k)
                    columns = [np.full(len(ids), query_id), ids, cosines]
                    matches.append(pa.record_batch(columns, _MATCH_SCHEMA))
            return pa.Table.from_batches(matches, _MATCH_SCHEMA).combine_chunks()

        cells = group_by_cell(vectors, "shard", "block").cogroup(
            group_by_cell(queries, "block", "shard")
        )
        return cells.applyInArrow(
            search_cell, "query_id long, vec_id long, score double"
        )

    def _nearest(self, matches: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window).alias("rank")
        ranked = matches.select("query_id", rank, "vec_id", "score")
        return settle(ranked.filter(col("rank") <= self.k))


def _score_with_forest(
    k: int, recall: float, trees: int, shard: Vectors, block: Vectors
) -> Iterator[np.ndarray]:
    forest = PrefixForest(*shard, trees)
    for query_id, query, labels in zip(*block, forest.labels(block[1])):
        yield forest.search(query, labels, k, recall, query_id)


def _score_brute_force(shard: Vectors, block: Vectors) -> Iterator[np.ndarray]:
    ids, unit_vectors = shard
    for query_id, query in zip(*block):
        yield np.where(ids == query_id, -np.inf, unit_vectors @ query)


def _nodes(
    trees: int, chosen: range, depth: int, embeddings: pa.ListArray
) -> pa.ListArray:
    """Return each vector's node id in each ``chosen`` tree. Vector dimensions may differ."""
    dimensions = embeddings.value_lengths().to_numpy()
    nodes = np.empty((len(dimensions), len(chosen)), np.int64)
    for dimension in np.unique(dimensions):
        mask = dimensions == dimension
        nodes[mask] = node_ids_at_depth(
            _to_unit_vectors(embeddings.filter(mask)), trees, chosen, depth
        )
    return pa.ListArray.from_arrays(
        np.arange(len(nodes) + 1) * len(chosen), nodes.ravel()
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    # Spark sorts NaN above infinity, and a null component makes the whole predicate null.
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return settle(
        df.filter(
            isnotnull("vec_id") & is_finite & exists(vector, lambda value: value != 0)
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimensions", size("embedding"))
    )


def _to_vectors(table: pa.Table) -> Vectors:
    return table["vec_id"].to_numpy(), _to_unit_vectors(
        table["embedding"].combine_chunks()
    )


def _to_unit_vectors(embeddings: pa.ListArray) -> np.ndarray:
    values = embeddings.flatten().cast(pa.float64()).to_numpy()
    return l2_normalize(values.reshape(len(embeddings), -1))
