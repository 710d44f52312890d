"""Document quality classifier: a linear SVM on binary n-gram features with naive Bayes scaling."""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from staffloom.llm.columns import text_bytes
from staffloom.llm.hashing import (
    extend_window_hashes,
    ngram_hashes,
    occupied_buckets,
    is_run_start,
    hash_words,
)
from staffloom.llm.runtime import row_udf, settle
from staffloom.llm.sampling import limit_to_budget, sample_labelled_docs
from staffloom.llm.svm import NaiveBayesSvm, fit_sigmoid, sigmoid

FEATURE_BITS = 20
MAX_TRAINING_ROWS = 6_000
MAX_TRAINING_BYTES = 64 * 2**20
CALIBRATION_FOLDS = 3

# Character shape features collapse each run of lowercase, uppercase or digits into one symbol.
_CHAR_CLASSES = {
    b"a": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    b"A": string.ascii_uppercase.encode(),
    b"0": string.digits.encode(),
}
_CHAR_SHAPE_TABLE = bytes.maketrans(
    b"".join(_CHAR_CLASSES.values()),
    b"".join(symbol * len(chars) for symbol, chars in _CHAR_CLASSES.items()),
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted SVM with the Platt scaling parameters that convert its margins to log odds."""

    svm: NaiveBayesSvm
    slope: float
    intercept: float

    def score(self, text: bytes) -> float:
        """Return the probability that ``text`` would be labelled high quality."""
        return float(
            sigmoid(
                self.slope * self.svm.margin(extract_ngram_features(text))
                + self.intercept
            )
        )


def extract_ngram_features(text: bytes) -> np.ndarray:
    """Extract three groups of hashed n-gram features from the full text.

    The groups are word unigrams and bigrams; character shape 4-grams, which capture case and
    punctuation; and 8-grams of repeated-bigram flags, which capture repetition. The last two
    generalise to words not seen in training.
    """
    unigrams, bigrams = ngram_hashes(hash_words(text.lower()), 2)
    char_shapes = np.frombuffer(text.translate(_CHAR_SHAPE_TABLE), np.uint8)
    char_shapes = char_shapes[is_run_start(char_shapes)].astype(np.uint64)
    repeat_flags = np.full(len(bigrams), 256, np.uint64)
    repeat_flags[np.unique(bigrams, return_index=True)[1]] += 1
    shape_ngrams = extend_window_hashes(extend_window_hashes(char_shapes, 1), 2)
    repeat_ngrams = extend_window_hashes(
        extend_window_hashes(extend_window_hashes(repeat_flags, 1), 2), 4
    )
    return occupied_buckets(
        [unigrams, bigrams, shape_ngrams, repeat_ngrams], FEATURE_BITS
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_bytes: int = MAX_TRAINING_BYTES,
) -> QualityModel:
    """Fit the model on a sample of labelled documents, capped by row count and feature bytes.

    ``labels`` has two columns: ``doc_id`` and a label (1 for high quality, 0 for low).
    Probabilities are calibrated on out-of-fold margins. With only one class every text gets the
    same score, and with no labels that score is 0.5.
    """
    features = row_udf(lambda text: extract_ngram_features(text).tobytes(), "binary")(
        text_bytes()
    )
    sample = sample_labelled_docs(docs, labels, max_training_rows)
    is_high_quality = (col("label").cast("int") != 0).alias("good")
    sample = settle(sample.select("draw", is_high_quality, features.alias("features")))
    rows = sorted(
        limit_to_budget(sample, length("features"), max_training_bytes).collect()
    )
    examples = [np.frombuffer(feature_bytes, np.int32) for _, _, feature_bytes in rows]
    targets = np.array([label for _, label, _ in rows], bool)

    margins = np.zeros(len(rows))
    folds = np.argsort(np.argsort(targets, kind="stable")) % CALIBRATION_FOLDS
    for held_out_fold in range(CALIBRATION_FOLDS):
        train_mask = folds != held_out_fold
        svm = NaiveBayesSvm.fit(
            list(compress(examples, train_mask)), targets[train_mask], 2**FEATURE_BITS
        )
        margins[~train_mask] = [
            svm.margin(example) for example in compress(examples, ~train_mask)
        ]
    svm = NaiveBayesSvm.fit(examples, targets, 2**FEATURE_BITS)
    return QualityModel(svm, *fit_sigmoid(margins, targets))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 in a single scan. Null and empty texts use only the bias term.

    The broadcast model holds two floats per feature bucket: 8 MB regardless of the training data.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = row_udf(lambda text: broadcast_model.value.score(text), "double")
    return docs.withColumn("score", score_udf(text_bytes()))
