import random

import pytest
from xxhash import xxh64_intdigest

from staffloom.llm import simhash
from staffloom.llm.bk_tree import BkTree, hamming_distance
from staffloom.llm.simhash import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_near_duplicate_edges,
)
from staffloom.sources.literals import create_literal_df
from tests.builders import to_multiset
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    lower_ascii,
    generate_text,
    split_words,
    with_conflicting_columns,
)


def fingerprint_by_brute_force(text):
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components


def find_near_pairs(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and hamming_distance(a, b) <= radius
    ]


def generate_clustered_fingerprints(count):
    """Generate distinct fingerprints, most within a few bits of one of two cluster centres."""
    rng = random.Random(4)
    fingerprints = set()
    while len(fingerprints) < count:
        fingerprint = rng.choice([0x0123456789ABCDEF, 2**64 - 5])
        for bit in rng.sample(range(64), rng.choice([2, 3, 3, 30])):
            fingerprint ^= 1 << bit
        fingerprints.add(fingerprint - 2**63)
    return sorted(fingerprints)


@pytest.fixture(scope="module")
def rows():
    base_words = generate_text(0, 400).split()
    edited_rows = [
        (n, " ".join(base_words[:n] + ["x"] * (n // 8) + base_words[n:]))
        for n in range(10, 100, 5)
    ]
    other_rows = [(n, generate_text(n, 30)) for n in range(100, 120)] + [
        (120, generate_text(100, 30).upper())
    ]
    return [*edited_rows, *other_rows, *EDGE_CASE_ROWS]


def components_by_brute_force(rows):
    fingerprints = [fingerprint_by_brute_force(row[1]) for row in rows]
    components = find_connected_components(
        fingerprints, find_near_pairs(set(fingerprints), 2)
    )
    for row, fingerprint in zip(rows, fingerprints):
        doc_ids = {
            other_row[0]
            for other_row, other_fingerprint in zip(rows, fingerprints)
            if other_fingerprint in components[fingerprint]
        }
        yield row[0], fingerprint, min(doc_ids - {None}, default=None), components[
            fingerprint
        ]


def test_clusters_match_brute_force(spark, rows):
    actual = cluster_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    expected = list(components_by_brute_force(rows))
    assert to_multiset(
        [
            (doc_id, fingerprint % 2**64, cluster_id)
            for doc_id, fingerprint, cluster_id in actual
        ]
    ) == to_multiset([row[:3] for row in expected])
    assert max(len(cluster) for *_, cluster in expected) > 2


def test_keeps_one_row_per_cluster_and_shuffles_texts_once(spark, rows, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduped_df = drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert (
        get_physical_plan(deduped_df).partition("1, Partial")[0].count("Exchange") == 1
    )
    actual = deduped_df.collect()
    min_id_by_cluster = {
        cluster: (min_id,) for _, _, min_id, cluster in components_by_brute_force(rows)
    }
    assert to_multiset([(row.doc_id,) for row in actual]) == to_multiset(
        list(min_id_by_cluster.values())
    )
    assert_conflicting_columns_preserved(actual)


def test_fingerprint_uses_all_shingles_of_long_text():
    text = generate_text(1, 66_000) + " one two three" * 500
    assert simhash.fingerprint(text.encode()) % 2**64 == fingerprint_by_brute_force(
        text
    )


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = generate_clustered_fingerprints(300)
    tree = BkTree(fingerprints[::2], BkTree.of(fingerprints[::2]).parents)
    for query in fingerprints:
        expected = [
            candidate
            for candidate in fingerprints[::2]
            if hamming_distance(query, candidate) <= radius
        ]
        assert sorted(tree.within(query, radius)) == expected


@pytest.mark.parametrize(
    "radius, shard_size, broadcast", [(2, 2_048, 10**6), (3, 40, 0)]
)
def test_split_or_shuffled_shards_preserve_connected_components(
    spark, radius, shard_size, broadcast
):
    fingerprints = generate_clustered_fingerprints(1200)
    fingerprints_df = create_literal_df(
        spark, {"fingerprint": "bigint"}, [(value,) for value in fingerprints * 2]
    )
    edges = find_near_duplicate_edges(
        fingerprints_df, radius, shard_size, broadcast
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_pairs(fingerprints, radius)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
