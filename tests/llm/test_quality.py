import random
import re
from collections import Counter

import numpy as np
import pytest

from staffloom.llm.decision_list import learn_rules
from staffloom.llm.quality_classifier import fit_quality_model, score_quality
from staffloom.llm.quality_rules import apply_quality_rules, fit_quality_rules
from staffloom.llm.sampling import limit_to_budget, sample_labelled_docs
from staffloom.llm.svm import (
    dual_coordinate_descent,
    fit_sigmoid,
    log_count_ratios,
    sigmoid,
)
from staffloom.sources.literals import create_literal_df
from tests.builders import to_multiset
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    split_words,
    with_conflicting_columns,
)

# Synthetic corruptions used to generate low-quality text for these tests.
TEXT_CORRUPTIONS = (
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " ".join(words).upper(),
    lambda words: " ".join(words[:3] * 30),
)


def is_high_quality(doc_id):
    return doc_id % 4 != 0


def generate_doc_text(doc_id):
    text = generate_text(doc_id, 60 + doc_id % 50)
    return (
        text if is_high_quality(doc_id) else TEXT_CORRUPTIONS[doc_id % 3](text.split())
    )


def create_labels_df(spark, rows):
    return create_literal_df(spark, {"doc_id": "bigint", "quality": "int"}, rows)


@pytest.fixture(scope="module")
def corpus(spark):
    """Return 400 documents plus edge cases, with labels for only the first 300."""
    rows = [(n, generate_doc_text(n)) for n in range(400)] + [
        *EDGE_CASE_ROWS,
        (999, generate_text(0, 100_000)),
    ]
    labels = [(n, int(is_high_quality(n))) for n in range(300)]
    labels += [(5, 1), (None, 0), (301, None), (5000, 0)]
    return with_conflicting_columns(documents(spark, rows)), create_labels_df(
        spark, labels
    )


def test_classifier_generalizes_to_held_out_texts(corpus):
    docs, labels = corpus
    scored = score_quality(docs, fit_quality_model(docs, labels)).collect()
    assert len(scored) == 401 + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored
    )
    regular_rows = [row for row in scored if row.doc_id in range(400)]
    assert all((row.score > 0.5) == is_high_quality(row.doc_id) for row in regular_rows)
    assert len({row.score for row in scored if not row.text}) == 1
    assert_conflicting_columns_preserved(scored, replaced=["score"])


def test_learned_rules_generalize_to_held_out_texts_and_avoid_python_udfs(corpus):
    docs, labels = corpus
    rules = fit_quality_rules(docs, labels)
    assert {rule.conditions[0].feature for rule in rules} == {
        "symbols_per_word",
        "capital_share",
    }
    classified_df = apply_quality_rules(docs, rules)
    rows = classified_df.collect()
    assert all(
        row.kept == is_high_quality(row.doc_id)
        for row in rows
        if row.doc_id in range(400)
    )
    assert {row.rule for row in rows} == {None, *map(str, rules)}
    assert_conflicting_columns_preserved(rows)
    assert "Python" not in get_physical_plan(classified_df)


def statistics_by_brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(3)
    fragments = ["a ", "b ", "c\n", "\n", " \n", "😀<", "ab\t", "a b ", "c\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(150)]
    texts += [
        "a a a",
        "a a a a",
        generate_text(1, 50),
        generate_text(1, 49),
        generate_text(2, 60_000),
        "go " * 60_000,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = to_multiset(
        apply_quality_rules(documents(spark, rows), []), "doc_id", *columns
    )
    assert actual == to_multiset(
        [(row[0], *statistics_by_brute_force(row[1])) for row in rows]
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0)], 1 / 3)]
)
def test_single_class_or_empty_labels_fall_back_to_prior(spark, labels, score):
    docs, labels = documents(
        spark, [(n, generate_text(n, 80)) for n in range(4)]
    ), create_labels_df(spark, labels)
    scores = [
        row.score
        for row in score_quality(docs, fit_quality_model(docs, labels)).collect()
    ]
    assert scores == pytest.approx([score] * 4, abs=0.01)
    assert fit_quality_rules(docs, labels) == []


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    labels = create_labels_df(spark, [(1, 1)])
    assert score_quality(docs, fit_quality_model(docs, labels)).collect() == []
    assert apply_quality_rules(docs, fit_quality_rules(docs, labels)).collect() == []


def test_sampling_is_bounded_deterministic_and_supports_class_balancing(spark):
    rows = [(n, "text", "rare" if n % 10 == 0 else "common") for n in range(1000)] * 2
    first_sample, second_sample = (
        to_multiset(
            sample_labelled_docs(
                docs, docs.select("doc_id", "lang"), 100, balanced=True
            ),
            "doc_id",
        )
        for docs in (documents(spark, rows, 1), documents(spark, rows[::-1], 7))
    )
    assert (
        first_sample == second_sample
        and len(first_sample) == first_sample.total() == 100
    )
    assert 35 < sum(doc_id % 10 == 0 for (doc_id,) in first_sample) < 65


def test_limits_sample_to_size_budget(spark):
    sample_df = spark.range(10).selectExpr("double(id) as draw", "id as size")
    assert [
        limit_to_budget(sample_df, sample_df["size"], n).count() for n in (0, 9, 45)
    ] == [1, 4, 10]


def test_sequential_covering_learns_conjunctions_and_prunes_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(4000) for name in "abcd"}
    labels = (features["a"] > 0.7) & (features["b"] <= 0.5) | (features["c"] <= 0.1)
    rules = learn_rules(features, labels ^ (rng.random(4000) < 0.03))
    predictions = np.any([rule.holds(features) for rule in rules], axis=0)
    assert (predictions == labels).mean() > 0.99
    assert sum(len(rule.conditions) for rule in rules) <= 6


def test_dual_coordinate_descent_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(80, 5))
    labels = np.sign(features[:, 0] + rng.normal(size=80))
    fitted_params = dual_coordinate_descent(
        [np.arange(5)] * 80, features, labels, 5, 1.0, 1e-7, 20_000
    )

    def objective(params):
        return (
            params @ params / 2
            + np.maximum(0, 1 - labels * (features @ params[:5] + params[5])).sum()
        )

    optimum = np.append(*fitted_params)
    assert all(
        objective(optimum) < objective(optimum + delta)
        for delta in rng.normal(0, 0.01, (200, 6))
    )


def test_log_count_ratios_favour_class_with_higher_feature_frequency():
    examples = [np.array([0, 1])] * 30 + [np.array([0, 2])] * 4 + [np.array([0, 2, 3])]
    common_ratio, positive_ratio, negative_ratio, rare_ratio = log_count_ratios(
        examples, np.arange(35) < 30, 4
    )
    assert common_ratio == rare_ratio == 0 and negative_ratio < 0 < positive_ratio


def test_calibration_recovers_sigmoid_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    fitted_params = fit_sigmoid(margins, rng.random(20_000) < sigmoid(2 * margins + 1))
    assert fitted_params == pytest.approx((2, 1), abs=0.1)
