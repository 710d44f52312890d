import numpy as np
import pyarrow as pa
import pytest

from staffloom.llm import neighbours
from staffloom.llm.neighbours import (
    exact_neighbours,
    measure_recall,
    nearest_neighbours,
)
from staffloom.llm.prefix_forest import (
    LABEL_BITS,
    PrefixForest,
    node_ids_at_depth,
    cosine_threshold_for_recall,
    l2_normalize,
)
from tests.builders import to_multiset
from tests.llm.corpus import with_conflicting_columns


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    records = [dict(zip(schema.names, row)) for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, schema))
    )


def test_recall_on_random_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(3000, 32))
    similarities = l2_normalize(vectors) @ l2_normalize(vectors).T
    np.fill_diagonal(similarities, -2)
    nearest_ids = np.argsort(-similarities, axis=1)[:, :5]
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 20)
        for vec_id in nearest_ids[query_id]
    }

    vectors_df = embeddings(spark, enumerate(vectors))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result_df = nearest_neighbours(
        vectors_df, queries_df, 5, shard_rows=2000, block_rows=60
    )
    rows = result_df.collect()
    recall = len(expected & {(row.query_id, row.vec_id) for row in rows}) / len(
        expected
    )
    assert len(rows) == len(expected) and recall >= 0.95
    assert [row.score for row in rows] == pytest.approx(
        [similarities[row[0], row[2]] for row in rows]
    )
    assert measure_recall(result_df, vectors_df, queries_df, 5) == recall


def test_finds_clustered_neighbours_with_few_candidates():
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(400, 32)).repeat(10, axis=0)
    unit_vectors = l2_normalize(centres + rng.normal(0, 0.2, centres.shape))
    forest = PrefixForest(np.arange(4000), unit_vectors)
    for query_id, labels in enumerate(forest.labels(unit_vectors[:30])):
        similarities = forest.search(unit_vectors[query_id], labels, 5, 0.97, query_id)
        assert np.isfinite(similarities).sum() < 40
        assert set(np.argsort(-similarities)[:5] // 10) == {query_id // 10}


def test_large_batch_searches_all_shards_only_for_low_confidence_queries(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(100, 16)).repeat(10, axis=0)
    outliers = rng.normal(size=(20, 16))
    duplicates = np.ones((510, 16))
    vectors = np.vstack(
        [outliers, centres + rng.normal(0, 0.02, centres.shape), duplicates]
    )
    vectors_df = embeddings(
        spark, [*enumerate(vectors), (2000, [1, 2]), (2001, [2, 1])]
    )
    queries_df = vectors_df.filter("vec_id % 5 = 0")

    fallback_ids = set()
    original_in_all_shards = neighbours._KnnSearch.in_all_shards

    def spy_in_all_shards(search, remaining_df, scorer):
        fallback_ids.update(row.vec_id for row in remaining_df.collect())
        return original_in_all_shards(search, remaining_df, scorer)

    with monkeypatch.context() as patch:
        patch.setattr(neighbours._KnnSearch, "in_all_shards", spy_in_all_shards)
        result_df = nearest_neighbours(
            vectors_df, queries_df, 3, trees=6, shard_rows=200, block_rows=3
        )
    assert {0, 5, 10, 15, 2000} <= fallback_ids and len(fallback_ids) <= 18

    actual = result_df.collect()
    expected = exact_neighbours(vectors_df, queries_df, 3).collect()
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert len(set(actual) & set(expected)) >= 0.97 * len(expected)
    assert {row for row in expected if row.query_id >= 1020} <= set(actual)


def test_distributed_node_ids_match_local_forest_label_prefixes():
    unit_vectors = l2_normalize(np.random.default_rng(0).normal(size=(50, 8)))
    labels = PrefixForest(np.arange(50), unit_vectors, trees=6).labels(unit_vectors)
    assert (
        node_ids_at_depth(unit_vectors, 6, range(2, 5), 11)
        == labels[:, 2:5] >> LABEL_BITS - 11
    ).all()


def test_collision_rate_at_cosine_threshold_matches_target_recall():
    rng = np.random.default_rng(0)
    vectors = l2_normalize(rng.normal(size=(4000, 256)))
    orthogonal = rng.normal(size=(4000, 256))
    orthogonal = l2_normalize(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    cosine = cosine_threshold_for_recall(depth=8, trees=10, recall=0.9)
    rotated = cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal
    collisions = node_ids_at_depth(vectors, 10, range(10), 8) == node_ids_at_depth(
        rotated, 10, range(10), 8
    )
    assert collisions.any(axis=1).mean() == pytest.approx(0.9, abs=0.02)


@pytest.mark.parametrize("search", [nearest_neighbours, exact_neighbours])
def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark, search):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, np.nan], [np.inf, 1]]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1, 0]),
        (10, [1, 0]),
        (10, [1, 0]),
        (11, [-1e-300, 0]),
    ]
    rows += [
        (12, [1, 2, 3]),
        (13, [3, 2, 1]),
        (14, [5]),
        *((n, [1e300, 0]) for n in range(20, 60)),
    ]
    vectors_df = embeddings(spark, rows)
    result_df = search(
        vectors_df, vectors_df.filter("vec_id < 20 or vec_id is null"), 2, shard_rows=10
    )
    assert to_multiset(
        result_df.selectExpr("query_id", "rank", "vec_id", "round(score, 6)")
    ) == to_multiset(
        [
            (10, 1, 20, 1),
            (10, 2, 21, 1),
            (11, 1, 10, -1),
            (11, 2, 20, -1),
            (12, 1, 13, 0.714286),
            (13, 1, 12, 0.714286),
        ]
    )


def test_empty_inputs_return_no_neighbours(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    assert nearest_neighbours(empty_df, single_row_df, 5).collect() == []
    assert nearest_neighbours(single_row_df, empty_df, 5).collect() == []
