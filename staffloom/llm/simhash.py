"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

Fingerprints are deduplicated first, so exact duplicates add no search cost. The distinct values
are split into bounded-size shards such that every near-duplicate pair shares a shard. Each shard
is indexed as a BK-tree and probed with its own members, and the resulting edges are clustered into
connected components.
"""

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    isnull,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from staffloom.llm.bk_tree import BkTree
from staffloom.llm.columns import row_key, unique_column_name, text_bytes
from staffloom.llm.runtime import row_udf, settle
from staffloom.operators.components import connected_components
from staffloom.operators.joins import join_skewed
from staffloom.operators.reshape import union_all

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

MAX_SHARD_SIZE = 2_048
# This many nodes take about 100 MB in the worst case, where every tree has only two nodes.
MAX_BROADCAST_NODES = 1_000_000

_PROBES_PER_SEARCH = 256
_SHINGLES_PER_BATCH = 65_536
_SHARD_KEY = ["mask", "bits"]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased, and every occurrence of a shingle counts. Text shorter than ``shingle_words`` is
    treated as a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    ``component_id`` is the smallest ID reachable through edges with a Hamming distance of at most
    ``max_distance``. Null and empty texts are duplicates of each other. Rows with a null ID are
    clustered normally, but ``component_id`` is null only if every ID in the component is null.
    """
    clustered_df = _assign_clusters(docs, shingle_words, max_distance)
    return clustered_df.select(
        "row.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with the smallest ID, per ``cluster_near_duplicates`` cluster."""
    key_col = unique_column_name(docs, "row")
    row_number_col = unique_column_name(docs, "copy")
    clustered_df = _assign_clusters(docs, shingle_words, max_distance)
    canonical_keys = clustered_df.filter(col("row") == col("first")).select(
        col("row").alias(key_col)
    )
    tiebreak_cols = [f"`{name}`" for name in docs.columns if name != "text"]
    dedup_window = Window.partitionBy(key_col).orderBy(
        struct(*tiebreak_cols).cast("string")
    )
    return (
        docs.withColumn(key_col, row_key())
        .withColumn(row_number_col, row_number().over(dedup_window))
        .filter(col(row_number_col) == 1)
        .join(canonical_keys.distinct(), key_col, "left_semi")
        .drop(key_col, row_number_col)
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_shard_size: int = MAX_SHARD_SIZE,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return ``fingerprint`` edges that yield the same components as all near-duplicate pairs.

    The BK-trees are broadcast if they total at most ``max_broadcast_nodes`` nodes; otherwise they
    are shuffle-joined to their probes. Single-member shards are not indexed.
    """
    shard_members = _shard_fingerprints(fingerprints, max_distance, max_shard_size)
    sorted_fingerprints = sort_array(collect_list("fingerprint"))
    parents = row_udf(lambda nodes: BkTree.of(nodes).parents, "array<int>")("nodes")
    trees = (
        shard_members.groupBy(*_SHARD_KEY)
        .agg(sorted_fingerprints.alias("nodes"))
        .withColumn("parents", parents)
    )
    trees = settle(trees)
    if shard_members.count() <= max_broadcast_nodes:
        trees = broadcast(trees)

    salt = pmod(xxhash64("fingerprint"), ceil(col("count") / _PROBES_PER_SEARCH))
    probes = shard_members.groupBy(*_SHARD_KEY, salt).agg(
        sorted_fingerprints.alias("probes")
    )
    search_udf = row_udf(
        partial(_find_spanning_edges, max_distance), "array<struct<a: long, b: long>>"
    )
    return probes.join(trees, _SHARD_KEY).select(
        inline(search_udf("nodes", "parents", "probes"))
    )


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's ``row`` key, ``fingerprint`` and canonical row key (``first``)."""
    fingerprint_expr = row_udf(
        partial(fingerprint, shingle_words=shingle_words), "long"
    )(text_bytes())
    fingerprints = settle(
        docs.select(row_key().alias("row"), fingerprint_expr.alias("fingerprint"))
    )
    labels = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "group")
    labelled_df = join_skewed(fingerprints, labels, "fingerprint")
    labelled_df = labelled_df.withColumn("group", coalesce("group", "fingerprint"))
    canonical_key = F.min(struct(isnull("row.doc_id"), "row"))["row"].alias("first")
    return join_skewed(
        labelled_df, labelled_df.groupBy("group").agg(canonical_key), "group"
    )


def _shard_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_shard_size: int
) -> DataFrame:
    """Shard the distinct fingerprints, returning ``mask``, ``bits`` and ``count`` per member.

    A shard holds fingerprints whose masked bits are equal; single-member shards are dropped. If
    the remaining bits are split into ``max_distance + 1`` bands, near-duplicates must match on at
    least one band, so an oversized shard can be replaced by one set of shards per band. Splitting
    terminates because the number of unmasked bits bounds the shard size.
    """
    if max_shard_size < 2**max_distance:
        raise ValueError(
            f"shards must hold {2**max_distance} fingerprints at this distance"
        )
    pending_df = fingerprints.select(
        "fingerprint", lit(0).cast("long").alias("mask")
    ).distinct()
    masks, completed_dfs = [0], []
    while masks:
        refined_masks = when(lit(False), None)
        for mask in masks:
            refined_masks = refined_masks.when(
                col("mask") == mask, lit(_refine_mask(mask, max_distance + 1))
            )
        shard_members = pending_df.select(
            "fingerprint", explode(refined_masks.cast("array<long>")).alias("mask")
        )
        shard_members = shard_members.withColumn(
            "bits", col("fingerprint").bitwiseAND(col("mask"))
        )
        if len(masks) > 1:
            shard_members = shard_members.distinct()
        shard_sizes = shard_members.groupBy(*_SHARD_KEY).count().filter("count > 1")
        shard_members = settle(
            join_skewed(shard_members, shard_sizes, _SHARD_KEY, "inner")
        )
        completed_dfs.append(shard_members.filter(col("count") <= max_shard_size))
        pending_df = shard_members.filter(col("count") > max_shard_size)
        masks = pending_df.agg(collect_set("mask")).first()[0]
    return union_all(completed_dfs)


def _refine_mask(mask: int, n_bands: int) -> list[int]:
    """Split the unset bits evenly into bands and return ``mask`` plus each, as signed integers."""
    unset_bits = [
        1 << bit if bit < 63 else -(1 << 63) for bit in range(64) if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[band::n_bands]) for band in range(n_bands)]


def _find_spanning_edges(
    max_distance: int, nodes: list[int], parents: list[int], probes: list[int]
) -> list[tuple[int, int]]:
    """Probe one BK-tree, merging matches with union-find to emit at most one edge per node."""
    tree = BkTree(nodes, parents)
    union_find: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := union_find.get(node, node)) != node:
            union_find[node] = union_find.get(parent, parent)
            node = parent
        return node

    for probe in probes:
        for match in tree.within(probe, max_distance):
            low, high = sorted((find_root(probe), find_root(match)))
            if low != high:
                union_find[high] = low
    return [(find_root(node), node) for node in list(union_find)]
