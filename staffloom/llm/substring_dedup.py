"""Substring deduplication: remove passages that already appear in an earlier document.

A window can be a duplicate only if all of its sub-windows are. The search therefore starts with
short windows and doubles the length (13, 25, then 50 words) only where they match another
document, until no candidates remain. The first level prunes most of the corpus.

Each level looks up only the sub-window with the smallest hash in each full window, called its
*anchor* (a minimizer). Identical windows have the same anchor, so no duplicates are missed.
Adjacent windows usually share an anchor, so a *run* of about 20 windows is shuffled as one row.

Word sequences are compared by 64-bit hashes.
"""

import re
from collections.abc import Sequence
from functools import partial
from itertools import compress, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    inline,
    isnotnull,
    lit,
    struct,
)

from staffloom.llm.columns import apply_revisions, row_key, text_bytes
from staffloom.llm.hashing import extend_window_hashes, is_run_start, hash_words
from staffloom.llm.runtime import row_udf, settle
from staffloom.operators.joins import join_skewed
from staffloom.operators.reshape import union_all

WINDOW = 50
# Shorter windows repeat by chance in a large corpus, so they would not prune any candidates.
SHORTEST = 10

_WORD_AND_GAP = re.compile(rb"\S+\s*")
_RUNS = "struct<anchor: array<long>, content: array<long>, start: array<int>, stop: array<int>>"
_PASSAGES = "array<struct<start: int, text: binary>>"
_REMAINDER = "struct<text: binary, n_words: long, n_removed: long>"


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, shortest: int = SHORTEST
) -> DataFrame:
    """Remove ``find_duplicate_spans`` matches from ``text`` and add ``n_words`` and ``n_removed``.

    Retained words keep their trailing whitespace. Text with no duplicate spans, including null, is
    unchanged. Fully duplicated text becomes an empty string.
    """
    spans_df = (
        find_duplicate_spans(docs, window, shortest)
        .groupBy("row")
        .agg(_collect_spans())
    )

    def build_revision(spans: Column) -> Column:
        # Mark as nondeterministic so Spark doesn't inline the UDF into filters and run it twice.
        remove_spans_udf = row_udf(_remove_spans, _REMAINDER).asNondeterministic()
        return remove_spans_udf(
            col("text").cast("binary"), spans["start"], spans["stop"]
        )

    return apply_revisions(docs, spans_df, build_revision).withColumn(
        "text", col("text").cast("string")
    )


def find_duplicate_spans(
    docs: DataFrame, window: int = WINDOW, shortest: int = SHORTEST
) -> DataFrame:
    """Return the duplicate word spans ``[start, stop)`` of each ``row``. Spans may overlap.

    A span is covered by sequences of ``window`` words that also appear in a document with a
    smaller ID. Repeats within the same ID and rows with a null ID are ignored.
    """
    passages = docs.filter(isnotnull("doc_id")).select(
        row_key().alias("row"), lit(0).alias("offset"), text_bytes().alias("text")
    )
    duplicate_dfs = []
    for length in _doubling_lengths(window):
        if length < min(shortest, window):
            continue
        runs = _repeated_runs(passages, length, window)
        duplicate_dfs.append(
            runs.filter(col("decided") & (col("row.doc_id") > col("first_doc_id")))
        )
        candidates = runs.filter(~col("decided"))
        if candidates.isEmpty():
            break
        passages = _trim_to_candidates(passages, candidates)
    return union_all(duplicate_dfs).selectExpr(
        "row", "offset + start as start", "offset + stop as stop"
    )


def _doubling_lengths(window: int) -> list[int]:
    """Return lengths from 1 to ``window``, where each length n is followed by 2n or 2n - 1."""
    return [1] if window == 1 else [*_doubling_lengths((window + 1) // 2), window]


def _repeated_runs(passages: DataFrame, length: int, window: int) -> DataFrame:
    """Return the runs whose anchor of ``length`` words appears in multiple documents.

    ``decided`` is true when all runs of an anchor contain the same full windows, which always
    holds at the last level. Decided runs in documents after ``first_doc_id`` are duplicates.
    Undecided runs must be rechecked with a longer anchor.
    """
    run_arrays = row_udf(partial(_extract_runs, length, window), _RUNS)("text")
    runs = passages.select("row", "offset", run_arrays.alias("runs")).select(
        "row", "offset", "runs.*"
    )
    runs = settle(runs.select("row", "offset", inline(arrays_zip(*runs.columns[2:]))))
    anchor_stats = runs.groupBy("anchor").agg(
        F.min("row.doc_id").alias("first_doc_id"),
        F.max("row.doc_id").alias("last_doc_id"),
        (F.min("content") == F.max("content")).alias("decided"),
    )
    repeated_anchors = anchor_stats.filter("first_doc_id < last_doc_id").drop(
        "last_doc_id"
    )
    return settle(
        join_skewed(runs.drop("content"), repeated_anchors, "anchor", "inner").drop(
            "anchor"
        )
    )


def _trim_to_candidates(passages: DataFrame, candidates: DataFrame) -> DataFrame:
    """Trim ``passages`` to the candidate spans, so the next level scans only those."""
    spans_df = candidates.groupBy("row", "offset").agg(_collect_spans().alias("spans"))
    covered_passages = row_udf(_extract_covered_passages, _PASSAGES)(
        "text", "spans.start", "spans.stop"
    )
    return settle(
        join_skewed(passages, spans_df, ["row", "offset"], "inner")
        .select("row", "offset", inline(covered_passages))
        .selectExpr("row", "offset + start as offset", "text")
    )


def _collect_spans() -> Column:
    return collect_set(struct("start", "stop"))


def _extract_runs(length: int, window: int, text: bytes) -> tuple[Sequence[int], ...]:
    """Return each run's anchor, digest of its full windows, and start and stop word offsets."""
    window_hashes = anchors = hash_words(text)
    if len(window_hashes) < window:
        return [], [], [], []
    for prev_length, next_length in pairwise(_doubling_lengths(window)):
        window_hashes = extend_window_hashes(window_hashes, next_length - prev_length)
        if next_length == length:
            anchors = window_hashes
    # Anchors are a sliding minimum over the sub-window hashes, also computed by doubling.
    for prev_size, next_size in pairwise(_doubling_lengths(window - length + 1)):
        anchors = np.minimum(
            anchors[: prev_size - next_size], anchors[next_size - prev_size :]
        )
    starts = np.flatnonzero(is_run_start(anchors)).astype(np.int32)
    stops = np.append(starts[1:], np.int32(len(window_hashes))) + (window - 1)
    digests = np.add.reduceat(window_hashes ^ anchors, starts)
    return anchors[starts].view(np.int64), digests.view(np.int64), starts, stops


def _coverage_mask(n_words: int, starts: list[int], stops: list[int]) -> np.ndarray:
    deltas = np.bincount(starts, minlength=n_words + 1) - np.bincount(
        stops, minlength=n_words + 1
    )
    return np.cumsum(deltas[:n_words]) > 0


def _extract_covered_passages(
    text: bytes, starts: list[int], stops: list[int]
) -> list[tuple[int, bytes]]:
    words = text.split()
    bounds = np.flatnonzero(
        np.diff(_coverage_mask(len(words), starts, stops), prepend=0, append=0)
    )
    return [
        (start, b" ".join(words[start:stop]))
        for start, stop in bounds.reshape(-1, 2).tolist()
    ]


def _remove_spans(
    text: bytes | None, starts: list[int] | None, stops: list[int] | None
) -> tuple[bytes | None, int, int]:
    """Return the text with the spans removed, the original word count and the removed count."""
    if not starts:
        return text, len((text or b"").split()), 0
    words = _WORD_AND_GAP.findall(text)
    is_removed = _coverage_mask(len(words), starts, stops)
    return (
        b"".join(compress(words, (~is_removed).tolist())).rstrip(),
        len(words),
        int(is_removed.sum()),
    )
