"""Text scoring with an n-gram model whose counts are stored in a log-frequency Bloom filter."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from staffloom.llm.columns import text_bytes
from staffloom.llm.count_filter import CountFilter, LogQuantizer, group_by_shard
from staffloom.llm.hashing import ngram_hashes, is_run_start
from staffloom.llm.runtime import batch_udf, settle
from staffloom.llm.unigrams import END_TOKEN, PSEUDO_COUNT, UnigramModel, tokenise
from staffloom.operators.reshape import union_all

ORDER = 2
MAX_BROADCAST_BYTES = 256 * 2**20

# The maximum interpolation weight of a context, and the context count that yields half of it.
MAX_TRUST = 0.5
HALF_TRUST_COUNT = 100.0

CHUNK_BYTES = 4 * 2**20

# Chunks and their n-grams are several times larger than the stored corpus, so shuffle in passes.
_PASSES = 4
_TEXTS_PER_STEP = 512
_REQUESTS = "chunk long, shard long, keys array<long>"

# Rough size estimates, used only to choose the number of tasks.
_BYTES_PER_ROW = 64
_BYTES_PER_TOKEN = 8


@dataclass(frozen=True)
class Smoothing:
    """Interpolated n-gram probabilities from any source of quantised counts.

    Unigrams use additive smoothing. Each higher order interpolates its relative frequency, with a
    weight that grows with the context count. The end token is the context of a text's first word.
    """

    order: int
    scale: LogQuantizer
    smoothed_total: float

    def log_probabilities(
        self, texts: pa.Array, lookup_levels: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return each text's log10 probability. ``lookup_levels`` maps sorted keys to levels."""

        def lookup_counts(keys: np.ndarray) -> np.ndarray:
            distinct, inverse = np.unique(keys, return_inverse=True)
            return self.scale.counts(lookup_levels(distinct))[inverse]

        tokens, offsets = tokenise(texts)
        counts = lookup_counts(tokens)
        probabilities = (counts + PSEUDO_COUNT) / self.smoothed_total
        for keys, is_complete in _ngrams_by_end_token(tokens, offsets, self.order)[1:]:
            context_counts = np.roll(counts, 1) * is_complete
            # An n-gram is never more frequent than its prefix or suffix, so capping its count
            # removes most false positives.
            counts = np.minimum(lookup_counts(keys), np.minimum(counts, context_counts))
            weight = MAX_TRUST / (context_counts + HALF_TRUST_COUNT)
            probabilities = (
                weight * counts + (1 - weight * context_counts) * probabilities
            )
        return np.add.reduceat(np.log10(np.minimum(probabilities, 1)), offsets[:-1])


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram language model made up of quantised ``counts`` and their ``smoothing``."""

    counts: CountFilter
    smoothing: Smoothing

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        unigrams: UnigramModel,
        order: int = ORDER,
        quantizer: LogQuantizer = LogQuantizer(),
    ) -> LanguageModel:
        """Count every n-gram of up to ``order`` tokens in ``docs``, given their ``unigrams`` model.

        Nothing is pruned: the filter grows with the corpus, by under two bytes per distinct n-gram.
        """
        texts = docs.select(text_bytes())
        total_keys = order * unigrams.total
        counts = CountFilter.build(
            texts, lambda batch: ngram_keys(batch[0], order), total_keys, quantizer
        )
        return cls(counts, Smoothing(order, quantizer, unigrams.smoothed_total))

    def score(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Add ``score``, the log10 probability of the whole text including its end token.

        A filter of up to ``max_broadcast_bytes`` is broadcast and probed during the scan. For a
        larger one the n-grams are shuffled to its shards instead, which gives the same scores.
        """
        if self.counts.size > max_broadcast_bytes:
            return self._score_by_shuffle(docs)
        broadcast_filter = docs.sparkSession.sparkContext.broadcast(self.counts.load())
        smoothing = self.smoothing

        def score(texts):
            scores = np.empty(len(texts))
            for start in range(0, len(texts), _TEXTS_PER_STEP):
                batch = slice(start, start + _TEXTS_PER_STEP)
                scores[batch] = smoothing.log_probabilities(
                    texts[batch], broadcast_filter.value.levels
                )
            return pa.array(scores)

        return docs.withColumn("score", batch_udf(score, "double")(text_bytes()))

    def _score_by_shuffle(self, docs: DataFrame) -> DataFrame:
        """Score texts in hash-partitioned chunks, looking up each n-gram once per chunk."""
        smoothing = self.smoothing
        shard_count = self.counts.shard_count
        total_bytes = (
            docs.agg(F.sum(length(text_bytes()) + _BYTES_PER_ROW)).first()[0] or 0
        )
        num_chunks = total_bytes // CHUNK_BYTES + 1
        num_passes = min(num_chunks, _PASSES)
        keys_per_pass = smoothing.order * total_bytes // (_BYTES_PER_TOKEN * num_passes)
        chunk_id = pmod(xxhash64(monotonically_increasing_id()), num_chunks)
        chunked_df = settle(
            docs.select(chunk_id.alias("chunk"), struct("*").alias("doc"))
        )

        def extract_texts_and_keys(table: pa.Table) -> tuple[pa.Array, np.ndarray]:
            texts = (
                table["doc"]
                .combine_chunks()
                .field("text")
                .cast(pa.binary())
                .fill_null(b"")
            )
            keys = np.sort(ngram_keys(texts, smoothing.order))
            return texts, keys[is_run_start(keys)]

        def build_requests(table):
            cols = group_by_shard(extract_texts_and_keys(table)[1], shard_count)
            return pa.table(
                {"chunk": pa.repeat(table["chunk"][0], len(cols["shard"])), **cols}
            )

        def score_chunk(table, responses):
            texts, keys = extract_texts_and_keys(table)
            level_bytes = b"".join(responses.sort_by("shard")["levels"].to_pylist())
            levels = np.frombuffer(level_bytes, np.uint8)
            scores = smoothing.log_probabilities(
                texts, lambda hashes: levels[keys.searchsorted(hashes)]
            )
            return pa.table({"doc": table["doc"], "score": scores})

        def run_pass(pass_index: int) -> DataFrame:
            chunks = chunked_df.filter(col("chunk") % num_passes == pass_index).groupBy(
                "chunk"
            )
            responses = self.counts.probe(
                chunks.applyInArrow(build_requests, _REQUESTS), keys_per_pass
            )
            schema = chunked_df.select(
                "doc", lit(None).cast("double").alias("score")
            ).schema
            scored_df = chunks.cogroup(responses.groupBy("chunk")).applyInArrow(
                score_chunk, schema
            )
            doc_with_score = col("doc").withField("score", col("score"))
            return settle(scored_df.select(doc_with_score.alias("doc")).select("doc.*"))

        return union_all(map(run_pass, range(num_passes)))


def ngram_keys(texts: pa.Array, order: int) -> np.ndarray:
    """Return the hash of each occurrence of an n-gram of 1 to ``order`` tokens."""
    ngrams = _ngrams_by_end_token(*tokenise(texts), order)
    return np.concatenate([keys[is_complete] for keys, is_complete in ngrams])


def _ngrams_by_end_token(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each n, return the n-gram ending at each token and whether it fits within that text."""
    positions = np.arange(len(tokens)) - np.repeat(offsets[:-1], np.diff(offsets))
    ngrams = ngram_hashes(np.append(END_TOKEN.repeat(order), tokens), order)
    return [(keys[order - n :], positions >= n - 1) for n, keys in enumerate(ngrams)]
