import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from staffloom.llm import count_filter, language_model
from staffloom.llm.count_filter import FilterBits, LogQuantizer
from staffloom.llm.language_model import (
    HALF_TRUST_COUNT,
    MAX_TRUST,
    LanguageModel,
    Smoothing,
    ngram_keys,
)
from staffloom.llm.unigrams import UnigramModel
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    lower_ascii,
    generate_text,
    split_words,
    with_conflicting_columns,
)


def tokenize(text):
    return [*split_words(lower_ascii(text)), None]


def generate_predictable_text(seed):
    """Generate text in which each word mostly determines the next."""
    rng = random.Random(seed)
    return " ".join(generate_text(rng.randrange(12), 5) for _ in range(10))


def score_by_brute_force(train_texts, texts, order):
    counts = Counter()
    for text in train_texts:
        tokens = [None, *tokenize(text)]
        for end in range(2, len(tokens) + 1):
            counts.update(
                tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)
            )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)

    def quantized_count(ngram):
        low = 2 ** counts[tuple(ngram)].bit_length() // 2
        return math.sqrt(low * (2 * low - 1))

    for text in texts:
        tokens, log_prob = [None, *tokenize(text)], 0.0
        for end in range(2, len(tokens) + 1):
            prob = (quantized_count(tokens[end - 1 : end]) + 0.1) / smoothed_total
            for n in range(2, min(order, end) + 1):
                context_count = quantized_count(tokens[end - n : end - 1])
                weight = MAX_TRUST * context_count / (context_count + HALF_TRUST_COUNT)
                prob += weight * (
                    quantized_count(tokens[end - n : end]) / max(context_count, 1)
                    - prob
                )
            log_prob += math.log10(prob)
        yield log_prob


@pytest.mark.parametrize("order", [1, 2, 3])
def test_smoothing_with_exact_levels_matches_brute_force(order):
    train_texts = [generate_predictable_text(n) for n in range(30)] + [""]
    texts = [
        generate_predictable_text(99),
        "",
        "Never SEEN",
        generate_predictable_text(0),
    ]
    key_counts = Counter(ngram_keys(pa.array(train_texts, pa.binary()), order).tolist())
    tokens = [token for text in train_texts for token in tokenize(text)]
    smoothing = Smoothing(
        order, LogQuantizer(), len(tokens) + 0.1 * (len(set(tokens)) + 1)
    )
    scores = smoothing.log_probabilities(
        pa.array(texts, pa.binary()),
        lambda keys: LogQuantizer().levels([key_counts[key] for key in keys.tolist()]),
    )
    assert scores == pytest.approx(
        list(score_by_brute_force(train_texts, texts, order))
    )


def test_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = np.minimum(rng.zipf(2.0, len(keys)), 10**9)
    levels = LogQuantizer().levels(counts)
    assert np.all(np.abs(np.log2(LogQuantizer().counts(levels) / counts)) <= 0.5)
    bits = FilterBits.holding(keys, levels)
    assert np.all(bits.levels(keys) >= levels)
    assert (
        np.mean(bits.levels(keys) > levels) < 0.012
        and np.mean(bits.levels(absent_keys) > 0) < 0.012
    )


def test_broadcast_and_shuffled_filters_match_and_outperform_baseline(
    spark, monkeypatch
):
    monkeypatch.setattr(count_filter, "KEYS_PER_SHARD", 2_000)
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 100_000)
    train_texts = [generate_predictable_text(n) for n in range(200)]
    train_df = documents(spark, enumerate(train_texts))
    rows = [
        (500, generate_predictable_text(500)),
        (501, " ".join(sorted(generate_predictable_text(500).split()))),
        *EDGE_CASE_ROWS,
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (502, generate_text(1, 100_000))])
    )
    unigrams = UnigramModel.count(train_df)
    model = LanguageModel.fit(train_df, unigrams)

    broadcast_rows = model.score(docs).collect()
    shuffled_rows = model.score(docs, max_broadcast_bytes=0).collect()
    assert sorted(row.score for row in broadcast_rows) == pytest.approx(
        sorted(row.score for row in shuffled_rows)
    )
    assert_conflicting_columns_preserved(
        broadcast_rows + shuffled_rows, replaced=["score"]
    )
    scored = {row.doc_id: row for row in unigrams.score(model.score(docs)).collect()}
    assert scored[500].score > scored[500].base_score > scored[501].score
    (expected_score,) = score_by_brute_force(
        train_texts, [generate_predictable_text(500)], 2
    )
    assert scored[500].score == pytest.approx(expected_score, rel=0.05)


@pytest.mark.parametrize("max_broadcast_tokens", [0, 20, 10**6])
def test_unigram_baseline_is_exact_for_any_broadcast_limit(spark, max_broadcast_tokens):
    train_rows = [
        (n, generate_text(n, 40).title()) for n in range(20)
    ] + EDGE_CASE_ROWS[::2]
    rows = [(n, generate_text(n, 40)) for n in range(15, 25)] + EDGE_CASE_ROWS
    counts = Counter(token for row in train_rows for token in tokenize(row[1]))
    unigrams = UnigramModel.count(documents(spark, train_rows))
    assert (unigrams.total, unigrams.distinct) == (counts.total(), len(counts))

    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "text as original"
    )
    scored = unigrams.score(docs, max_broadcast_tokens).collect()
    assert len(scored) == len(rows)
    assert_conflicting_columns_preserved(scored)
    for row in scored:
        token_counts = [counts[token] for token in tokenize(row.original)]
        probs = [
            (count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
            for count in token_counts
        ]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(np.log10(probs).sum(), rel=1e-12)


@pytest.mark.parametrize("max_broadcast_bytes", [-1, 10**6])
def test_empty_training_set_treats_all_tokens_as_unknown(spark, max_broadcast_bytes):
    empty_df = documents(spark, [])
    unigrams = UnigramModel.count(empty_df)
    model = LanguageModel.fit(empty_df, unigrams)
    scored = unigrams.score(
        model.score(documents(spark, EDGE_CASE_ROWS), max_broadcast_bytes)
    ).collect()
    assert {(row.n_known, row.base_score, row.score) for row in scored} == {(0, 0, 0)}
    assert unigrams.score(model.score(empty_df, max_broadcast_bytes)).collect() == []
