"""Blended-spectrum presence kernel, evaluated against a small set of landmark texts.

The similarity of two texts is the number of distinct character n-grams (lengths 1 to 4) they
share, divided by the geometric mean of their distinct n-gram counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from staffloom.llm.hashing import ngram_hashes, occupied_buckets, mix64

LONGEST_NGRAM = 4
FEATURE_BITS = 20

_CELLS_PER_BLOCK = 2**22


def spectrum(text: str) -> np.ndarray:
    """Return the hashed n-grams of the full text, lowercased with one space around each word."""
    normalized = f" {' '.join(text.lower().split())} "
    code_points = np.frombuffer(normalized.encode("utf-32-le"), "<u4").astype(np.uint64)
    return occupied_buckets(
        ngram_hashes(mix64(code_points), LONGEST_NGRAM), FEATURE_BITS
    )


@dataclass(frozen=True)
class NgramIndex:
    """Mapping of n-grams to 1-based columns. Unknown n-grams map to column 0, which is ignored."""

    columns: np.ndarray
    width: int

    @classmethod
    def of(cls, spectra: Sequence[np.ndarray]) -> NgramIndex:
        """Build an index of every n-gram in ``spectra``."""
        is_present = np.zeros(2**FEATURE_BITS, bool)
        for ngrams in spectra:
            is_present[ngrams] = True
        return cls(
            np.cumsum(is_present, dtype=np.int32) * is_present,
            int(is_present.sum()) + 1,
        )

    def product(self, texts: Sequence[str], matrix: np.ndarray) -> np.ndarray:
        """Multiply the texts' L2-normalized presence vectors by a matrix with ``width`` rows."""
        result = np.zeros((len(texts), matrix.shape[1]))
        texts_per_block = max(_CELLS_PER_BLOCK // self.width, 1)
        rows_per_block = _CELLS_PER_BLOCK // max(matrix.shape[1], 1)
        for text_start in range(0, len(texts), texts_per_block):
            block = texts[text_start : text_start + texts_per_block]
            presence = np.zeros((len(block), self.width), np.float32)
            for row, ngrams in zip(presence, map(spectrum, block)):
                row[self.columns[ngrams]] = len(ngrams) ** -0.5
            for feature_start in range(1, self.width, rows_per_block):
                feature_slice = slice(feature_start, feature_start + rows_per_block)
                submatrix = matrix[feature_slice].astype(np.float32, copy=False)
                result[text_start : text_start + len(block)] += (
                    presence[:, feature_slice] @ submatrix
                )
        return result


class Landmarks:
    """Landmark texts, given as spectra, for the Nyström approximation of the kernel."""

    def __init__(self, spectra: Sequence[np.ndarray]):
        self.ngrams = NgramIndex.of(spectra)
        self._columns = [self.ngrams.columns[ngrams] for ngrams in spectra]
        self._scales = np.array([len(ngrams) ** -0.5 for ngrams in spectra])
        self._presence = np.zeros((self.ngrams.width, len(spectra)), np.uint8)
        for landmark, columns in enumerate(self._columns):
            self._presence[columns, landmark] = 1

    def kernel(self, texts: Sequence[str]) -> np.ndarray:
        """Compute the kernel between each text and each landmark."""
        return self.ngrams.product(texts, self._presence) * self._scales

    def own_kernel(self) -> np.ndarray:
        """Compute the Gram matrix of the landmarks."""
        overlap_counts = np.array(
            [self._presence[columns].sum(axis=0) for columns in self._columns]
        )
        return overlap_counts * np.outer(self._scales, self._scales)

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Return primal weights whose ``product`` with texts is ``kernel(texts) @ coefficients``."""
        weights = np.zeros((self.ngrams.width, coefficients.shape[1]), np.float32)
        for columns, scale, row in zip(self._columns, self._scales, coefficients):
            weights[columns] += scale * row
        return weights
