"""Exact token counts and a baseline unigram language model with additive smoothing.

Text is split into words, with ASCII letters lowercased, followed by an end token. Tokens are
compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
)
from xxhash import xxh3_64_intdigest

from staffloom.llm.columns import unique_column_name, text_bytes, with_struct_fields
from staffloom.llm.hashing import hash_words
from staffloom.llm.runtime import batch_udf, sizes_to_offsets, prepare_workers, settle
from staffloom.operators.joins import join_skewed

PSEUDO_COUNT = 0.1
MAX_BROADCAST_TOKENS = 1_000_000

# Words never contain whitespace, so a newline is safe to use as the end token.
END_TOKEN = np.array([xxh3_64_intdigest(b"\n")], np.uint64)

_PARTIAL_SCORE_SCHEMA = (
    "struct<n_tokens: long, n_known: long, log_sum: double, rare: array<long>>"
)


def tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes for ``texts`` and the offsets that delimit each text."""
    token_arrays = [
        np.append(hash_words(text.lower()), END_TOKEN) for text in texts.to_pylist()
    ]
    return np.concatenate([END_TOKEN[:0], *token_arrays]), sizes_to_offsets(
        [len(tokens) for tokens in token_arrays]
    )


@dataclass(frozen=True)
class UnigramModel:
    """Per-token ``counts``, ``total`` token count and vocabulary size (``distinct``) of a corpus."""

    counts: DataFrame
    total: int
    distinct: int

    @classmethod
    def count(cls, docs: DataFrame) -> UnigramModel:
        """Build the model by counting all tokens in ``docs``."""
        prepare_workers(docs.sparkSession)
        partial_counts = docs.select(text_bytes()).mapInArrow(
            _tally, "token long, count long"
        )
        counts = settle(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        total, vocab_size = counts.agg(F.sum("count"), F.count("*")).first()
        return cls(counts, total or 0, vocab_size)

    @property
    def smoothed_total(self) -> float:
        """Total count plus one pseudo-count per distinct token and one for all unknown tokens."""
        return self.total + PSEUDO_COUNT * (self.distinct + 1)

    def score(
        self, docs: DataFrame, max_broadcast_tokens: int = MAX_BROADCAST_TOKENS
    ) -> DataFrame:
        """Replace ``text`` with ``n_tokens``, ``n_known`` and ``base_score`` (log10 probability).

        Counts for the ``max_broadcast_tokens`` most frequent tokens are broadcast, at 16 bytes
        each. The rest are looked up with a join, so the limit does not affect the result.
        """
        id_col, common_col, rare_col = (
            unique_column_name(docs, name) for name in ("row", "head", "tail")
        )
        partial_scores = docs.withColumn(
            common_col, self._sum_common(max_broadcast_tokens)(text_bytes())
        )
        partial_scores = settle(
            partial_scores.drop("text").withColumn(
                id_col, monotonically_increasing_id()
            )
        )

        # Rare tokens were scored as unknown, so add a correction for those in the vocabulary.
        rare_tokens = partial_scores.select(
            id_col, explode(f"{common_col}.rare").alias("token")
        )
        correction = F.sum(log10(1 + col("count") / PSEUDO_COUNT)).alias("log_sum")
        corrections_df = (
            join_skewed(rare_tokens, self.counts, "token", "inner")
            .groupBy(id_col)
            .agg(struct(F.count("*").alias("n_known"), correction).alias(rare_col))
        )
        n_tokens = col(common_col)["n_tokens"]
        n_known, log_sum = (
            col(common_col)[name] + coalesce(col(rare_col)[name], lit(0))
            for name in ("n_known", "log_sum")
        )
        scores = struct(
            n_tokens.alias("n_tokens"),
            n_known.alias("n_known"),
            (log_sum - n_tokens * float(np.log10(self.smoothed_total))).alias(
                "base_score"
            ),
        )
        partial_scores = partial_scores.withColumn(
            common_col, col(common_col).dropFields("rare")
        )
        return with_struct_fields(
            partial_scores.join(corrections_df, id_col, "left"), scores
        ).drop(id_col, common_col, rare_col)

    def _sum_common(self, limit: int):
        top_tokens = self.counts.orderBy(desc("count"), "token").limit(limit)
        top_tokens = top_tokens.toArrow().sort_by("token")
        # Append a zero-count sentinel to keep binary search results in bounds.
        tokens = np.append(top_tokens["token"].to_numpy(), np.iinfo(np.int64).max)
        counts = np.append(top_tokens["count"].to_numpy(), 0)
        broadcast_vocab = self.counts.sparkSession.sparkContext.broadcast(
            (tokens, counts)
        )

        def score_common_tokens(texts):
            vocab, vocab_counts = broadcast_vocab.value
            tokens, offsets = tokenise(texts)
            tokens = tokens.view(np.int64)
            unique_tokens, inverse = np.unique(tokens, return_inverse=True)
            positions = np.searchsorted(vocab, unique_tokens)
            counts = np.where(
                vocab[positions] == unique_tokens, vocab_counts[positions], 0
            )[inverse]
            rare_offsets = sizes_to_offsets(counts == 0)[offsets]
            fields = {
                "n_tokens": np.diff(offsets),
                "n_known": np.diff(offsets - rare_offsets),
                "log_sum": np.add.reduceat(
                    np.log10(counts + PSEUDO_COUNT), offsets[:-1]
                ),
                "rare": pa.ListArray.from_arrays(rare_offsets, tokens[counts == 0]),
            }
            return pa.StructArray.from_arrays(fields.values(), list(fields))

        return batch_udf(score_common_tokens, _PARTIAL_SCORE_SCHEMA)


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, counts = np.unique(tokenise(batch[0])[0], return_counts=True)
        yield pa.record_batch([tokens.view(np.int64), counts], ["token", "count"])
