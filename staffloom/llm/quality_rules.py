"""Interpretable quality filter: two fixed checks followed by rules learned from labels.

Only fitting collects data to the driver: a few numeric features for a bounded sample of documents.
The rules compile to a conditional expression, so filtering is one scan with built-in functions.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnull, lit, when

from staffloom.llm.decision_list import Rule, first_matching_rule, learn_rules
from staffloom.llm.sampling import sample_labelled_docs
from staffloom.llm.text_statistics import with_text_statistics

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_TRAINING_ROWS = 10_000


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> list[Rule]:
    """Learn rejection rules from at most ``max_training_rows`` labelled documents.

    ``labels`` has two columns: ``doc_id`` and a label (1 for high quality, 0 for low). Documents
    that fail the fixed checks are excluded from training. No rules are returned unless both classes
    are present.
    """
    features = _feature_columns()
    sample = with_text_statistics(
        sample_labelled_docs(docs, labels, max_training_rows)
    ).select(
        "draw",
        _fails_fixed_checks().alias("failed"),
        (col("label").cast("int") == 0).alias("bad"),
        *(column.alias(name) for name, column in features.items()),
    )
    rows = sorted(row for row in sample.collect() if not row.failed)
    feature_values = {
        name: np.array([row[name] for row in rows], float) for name in features
    }
    return learn_rules(feature_values, np.array([row.bad for row in rows], bool))


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add text statistics, ``base_failed``, the first matching ``rule`` (if any) and ``kept``.

    A document fails the fixed checks if it has fewer than 50 words (including null and empty texts)
    or if more than half of its words are in repeated windows. The learned rejection rules apply
    only to documents that pass.
    """
    matched_rule = when(
        ~col("base_failed"), first_matching_rule(rules, _feature_columns())
    )
    return (
        with_text_statistics(docs)
        .withColumn("base_failed", _fails_fixed_checks())
        .withColumn("rule", matched_rule)
        .withColumn("kept", ~col("base_failed") & isnull("rule"))
    )


def _fails_fixed_checks() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )


def _feature_columns() -> dict[str, Column]:
    return {
        "symbols_per_word": _ratio("n_symbols", "n_words"),
        "repeated_word_share": _ratio("n_repeat_words", "n_words"),
        "duplicate_line_share": _ratio("n_dup_lines", "n_lines"),
        "capital_share": _ratio("n_capitals", "word_chars"),
        "mean_word_length": _ratio("word_chars", "n_words"),
        "words_per_line": _ratio("n_words", "n_lines"),
        "n_words": col("n_words"),
    }


def _ratio(numerator: str, denominator: str) -> Column:
    return col(numerator) / greatest(denominator, lit(1))
