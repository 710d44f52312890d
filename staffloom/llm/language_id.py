"""Language identification by one-versus-rest kernel ridge regression on a string kernel.

The regression is restricted to the span of a few landmark texts (the Nyström method). The normal
equations are summed per partition of the training texts, so only the landmarks' n-grams and one
small matrix per partition are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set

from staffloom.llm.columns import valid_utf8_text, with_struct_fields
from staffloom.llm.runtime import batch_udf, row_udf, settle
from staffloom.llm.sampling import sample_labelled_docs
from staffloom.llm.string_kernel import Landmarks, NgramIndex, spectrum

UNDETERMINED = "und"
MIN_SCORE = 0.5

LANDMARKS = 256
MAX_TRAINING_ROWS = 4_000
RIDGE = 0.01
MAX_MODEL_BYTES = 256 * 2**20

# Inverse softmax temperature. Regression targets are 1 for a text's language and 0 for the others,
# so at this scale a margin of 0.2 makes one language about ten times as likely as another.
_SCORE_SCALE = 12.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with one column of n-gram ``weights`` for each of its ``languages``."""

    languages: Sequence[str]
    ngrams: NgramIndex
    weights: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Return each text's most likely language and its softmax probability.

        The softmax includes an implicit "no language" class with a logit of 0.
        """
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        logits = _SCORE_SCALE * self.ngrams.product(texts, self.weights)
        scores = np.exp(
            logits.max(axis=1) - np.logaddexp.reduce(logits, axis=1, initial=0)
        )
        has_letters = [any(map(str.isalpha, text)) for text in texts]
        labels = np.where(
            has_letters, np.take(self.languages, logits.argmax(axis=1)), UNDETERMINED
        )
        return labels.tolist(), scores * has_letters


def fit_language_identifier(
    docs: DataFrame,
    landmarks: int = LANDMARKS,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> LanguageIdentifier:
    """Fit a model that predicts ``lang`` from ``text``.

    Trains on at most ``max_training_rows`` rows, balanced by language. Rows with a null id, a null
    language or no letters are ignored.
    """
    sample = sample_labelled_docs(
        docs, docs.select("doc_id", "lang"), max_training_rows, balanced=True
    )
    sample = sample.select(
        "draw", col("label").cast("string"), valid_utf8_text().alias("text")
    )
    sample = settle(sample.filter(col("text").rlike(r"\p{L}")))
    languages = sorted(sample.agg(collect_set("label")).first()[0])
    if not languages:
        return LanguageIdentifier([], NgramIndex.of([]), np.zeros((1, 0), np.float32))

    ngrams = row_udf(lambda text: spectrum(text).tobytes(), "binary")("text")
    landmark_rows = sorted(
        sample.orderBy("draw").limit(landmarks).select("draw", ngrams).collect()
    )
    spectra = [np.frombuffer(packed, np.int32) for _, packed in landmark_rows]
    basis = Landmarks(spectra)
    if 4 * basis.ngrams.width * len(languages) > MAX_MODEL_BYTES:
        raise ValueError(
            f"{len(languages)} languages need too large a model; use fewer landmarks"
        )
    gram, moments = np.hsplit(
        _normal_equations(sample, spectra, languages), [len(spectra)]
    )
    # Use least squares because duplicate landmarks make the system singular.
    coefficients = np.linalg.lstsq(
        gram + RIDGE * basis.own_kernel(), moments, rcond=1e-10
    )[0]
    return LanguageIdentifier(languages, basis.ngrams, basis.fold(coefficients))


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, in a single scan of the full texts.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model is empty.
    """
    return with_struct_fields(docs, _predict_language(docs, model))


def filter_identified(
    docs: DataFrame, model: LanguageIdentifier, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep documents that score above ``min_score`` for a known language, adding no columns."""
    return docs.filter(_predict_language(docs, model)["score"] > min_score)


def _predict_language(docs: DataFrame, model: LanguageIdentifier) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts):
        fields = broadcast_model.value.predict(texts.to_pylist())
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    return batch_udf(predict, "struct<lang_pred: string, score: double>")(
        valid_utf8_text()
    )


def _normal_equations(
    sample: DataFrame, spectra: list[np.ndarray], languages: list[str]
) -> np.ndarray:
    """Return [K'K | K'Y], where K is the text-landmark kernel matrix and Y the one-hot targets."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        basis = Landmarks(spectra)
        sums = np.zeros((len(spectra), len(spectra) + len(languages)))
        for batch in batches:
            kernel = basis.kernel(batch["text"].to_pylist())
            targets = np.equal.outer(batch["label"].to_pylist(), languages)
            sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch([[sums.tobytes()]], ["sums"])

    partial_sums = sample.mapInArrow(sum_partition, "sums binary").collect()
    return sum(np.frombuffer(row.sums) for row in sorted(partial_sums)).reshape(
        len(spectra), -1
    )
