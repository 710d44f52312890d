"""64-bit hashing of words and word sequences."""

import numpy as np
from xxhash import xxh3_64_intdigest

# Constants from the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def hash_words(text: bytes) -> np.ndarray:
    """Hash each whitespace-separated word, preserving order."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def extend_window_hashes(window_hashes: np.ndarray, step: int) -> np.ndarray:
    """Combine sliding-window hashes into the hashes of windows that are ``step`` items longer.

    Each longer window is hashed from its first and last subwindows, which must together cover it,
    so ``step`` must be between 1 and the input window length.
    """
    return mix64(window_hashes[:-step] * _GOLDEN_GAMMA + window_hashes[step:])


def ngram_hashes(items: np.ndarray, max_order: int) -> list[np.ndarray]:
    """Return the n-gram hashes of ``items``, in sequence, for each n from 1 to ``max_order``."""
    ngrams = [items]
    while len(ngrams) < max_order:
        ngrams.append(extend_window_hashes(ngrams[-1], 1))
    return ngrams


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def occupied_buckets(hashes: list[np.ndarray], bits: int) -> np.ndarray:
    """Map the hashes to ``2 ** bits`` buckets and return the sorted, distinct bucket ids."""
    buckets = np.sort((np.concatenate(hashes) >> (64 - bits)).astype(np.int32))
    return buckets[is_run_start(buckets)]
