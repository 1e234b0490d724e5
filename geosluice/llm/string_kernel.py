"""Gap-weighted subsequence kernel for words, and support vector machines (SVMs) that use it.

Words are similar when they share character subsequences, contiguous or not, with a decay penalty
for each skipped character (Lodhi et al., 2002). The kernel is the cosine similarity of the words'
subsequence vectors. Training uses a Nystrom approximation with a few hundred dimensions, and the
trained SVM is converted back to one weight per subsequence for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from geosluice.llm.arrays import run_offsets, mix64
from geosluice.llm.texts import code_points

SUBSEQUENCE, MAX_SKIPPED, DECAY = 3, 3, 0.7

_FEATURE_BITS = 22
_WORDS_PER_BATCH = 1024
_SUBSEQUENCE_OFFSETS = [
    (0, *rest)
    for rest in combinations(range(1, SUBSEQUENCE + MAX_SKIPPED), SUBSEQUENCE - 1)
]


class WordSvm(NamedTuple):
    """A trained SVM with one weight per landmark subsequence and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return each word's decision value, clipped to a minimum of -1 (confidently negative)."""
        weight_table = np.zeros(1 << _FEATURE_BITS, np.float32)
        weight_table[self.features] = self.weights
        margins = np.full(len(words), -1, np.float32)
        for rows, features, gaps in _hash_subsequences(words):
            decays = (DECAY**gaps).astype(np.float32)
            dot_products = (weight_table.take(features) * decays[:, None]).sum(axis=0)
            # These lower and upper bounds on the norm rule out most words without computing it exactly.
            norm_bounds = np.where(
                dot_products > 0, np.linalg.norm(decays), decays.sum()
            )
            needs_norm = dot_products / norm_bounds + self.bias > -1
            margins[rows[needs_norm]] = (
                dot_products[needs_norm] / _vector_norms(features[:, needs_norm], gaps)
                + self.bias
            )
        return np.maximum(margins, -1)

    def may_be_positive(self, words: pa.Array) -> np.ndarray:
        """Flag every word with a positive margin, with few false positives. Much cheaper than ``margins``."""
        weight_table = np.zeros(1 << _FEATURE_BITS, np.float32)
        weight_table[self.features] = self.weights
        codes, offsets = code_points(words)
        alphabet = np.arange(codes.max(initial=1) + 1, dtype=np.uint64)
        hash_tables = [
            _letter_hashes(alphabet, position).astype(np.intp)
            for position in range(SUBSEQUENCE)
        ]
        lengths = np.diff(offsets)
        is_candidate = np.full(len(words), self.bias >= 0)
        for length in np.flatnonzero(np.bincount(lengths)):
            word_idx = np.flatnonzero(lengths == length)
            for rows in np.split(
                word_idx, range(_WORDS_PER_BATCH, len(word_idx), _WORDS_PER_BATCH)
            ):
                letters = np.ones((length + 2, len(rows)), np.intp)
                letters[1:-1] = codes.take(offsets[rows] + np.arange(length)[:, None])
                position_hashes, dot_products, min_sq_norm = (
                    [table.take(letters) for table in hash_tables],
                    0,
                    0,
                )
                for pattern in _SUBSEQUENCE_OFFSETS:
                    count, decay = max(length + 2 - pattern[-1], 0), DECAY ** (
                        pattern[-1] + 1 - SUBSEQUENCE
                    )
                    features = reduce(
                        xor,
                        (
                            hashes[i : i + count]
                            for hashes, i in zip(position_hashes, pattern)
                        ),
                    )
                    dot_products += decay * weight_table.take(features).sum(axis=0)
                    min_sq_norm += count * decay**2
                # The norm is smallest when no subsequence repeats; the tolerance covers rounding error.
                is_candidate[rows] |= (
                    dot_products >= (-self.bias - 1e-3) * min_sq_norm**0.5
                )
        return is_candidate


class NystromApproximation:
    """Nystrom approximation of the kernel from a small set of landmark words."""

    def __init__(self, words: pa.Array) -> None:
        batches = list(_hash_subsequences(words))
        self._features = np.unique(
            np.concatenate([features.ravel() for _, features, _ in batches])
        )
        self._places = np.full(1 << _FEATURE_BITS, len(self._features), np.int32)
        self._places[self._features] = np.arange(len(self._features))
        self._vectors = np.zeros((len(self._features) + 1, len(words)), np.float32)
        for rows, features, gaps in batches:
            values = DECAY ** gaps[:, None] / _vector_norms(features, gaps)
            np.add.at(self._vectors, (self._places[features], rows), values)
        eigvals, eigvecs = np.linalg.eigh(self.kernel(words).astype(np.float64))
        self._whitening = (
            eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
        ).astype(np.float32)

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and the landmarks."""
        values = np.zeros((len(words), self._vectors.shape[1]), np.float32)
        for rows, features, gaps in _hash_subsequences(words):
            feature_idx = self._places[features]
            dot_products = sum(
                DECAY ** int(gap) * self._vectors[idx]
                for gap, idx in zip(gaps, feature_idx)
            )
            values[rows] = dot_products / _vector_norms(features, gaps)[:, None]
        return values

    def coordinates(self, words: pa.Array) -> np.ndarray:
        """Map words to vectors whose inner products approximate the kernel (exactly for landmarks)."""
        return self.kernel(words) @ self._whitening

    def fit(
        self, words: pa.Array, signs: np.ndarray, sample_weights: np.ndarray
    ) -> WordSvm:
        """Fit an SVM by minimizing the squared hinge loss with Newton steps on the current support vectors."""
        design = np.column_stack(
            [self.coordinates(words), np.ones(len(words), np.float32)]
        )
        design *= (signs * np.sqrt(sample_weights))[:, None]
        targets = np.sqrt(sample_weights).astype(np.float32)
        support = np.ones(len(words), bool)
        for _ in range(20):
            active = design[support]
            solution = np.linalg.solve(
                active.T @ active + np.eye(design.shape[1]), targets[support] @ active
            )
            solution = solution.astype(np.float32)
            prev_support = support
            if ((support := design @ solution < targets) == prev_support).all():
                break
        weights = self._vectors[:-1] @ (self._whitening @ solution[:-1])
        return WordSvm(self._features, weights, float(solution[-1]))


def _hash_subsequences(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, a (subsequence, word) hash matrix and gap counts per batch of equal-length words.

    Each word is padded with a boundary marker at both ends, which counts as a character.
    """
    codes, offsets = code_points(words)
    lengths = np.diff(offsets)
    for length in np.unique(lengths[lengths + 2 >= SUBSEQUENCE]):
        subseq_idx = (
            np.arange(length + 2)[:, None, None] + _SUBSEQUENCE_OFFSETS
        ).reshape(-1, SUBSEQUENCE)
        subseq_idx = subseq_idx[subseq_idx[:, -1] < length + 2]
        word_idx = np.flatnonzero(lengths == length)
        for rows in np.split(
            word_idx, range(_WORDS_PER_BATCH, len(word_idx), _WORDS_PER_BATCH)
        ):
            letters = np.ones((length + 2, len(rows)), np.uint64)
            letters[1:-1] = codes[offsets[rows] + np.arange(length)[:, None]]
            hashes = np.zeros((len(subseq_idx), len(rows)), np.uint32)
            for position, letter_idx in enumerate(subseq_idx.T):
                hashes ^= _letter_hashes(letters, position)[letter_idx]
            yield rows, hashes, subseq_idx[:, -1] - subseq_idx[:, 0] + 1 - SUBSEQUENCE


def _letter_hashes(letters: np.ndarray, position: int) -> np.ndarray:
    return (mix64(letters * SUBSEQUENCE + position) >> (64 - _FEATURE_BITS)).astype(
        np.uint32
    )


def _vector_norms(features: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """Compute the L2 norm of each word's vector, summing repeated occurrences of a subsequence first."""
    gap_bits = MAX_SKIPPED.bit_length()
    num_words = features.shape[1]
    packed = np.sort((features << gap_bits | gaps[:, None].astype(np.uint32)).T, axis=1)
    run_starts = run_offsets(
        (np.arange(num_words)[:, None] << _FEATURE_BITS | packed >> gap_bits).ravel()
    )[:-1]
    values = np.add.reduceat(
        (DECAY ** np.arange(1 << gap_bits)).take(packed.ravel() % (1 << gap_bits)),
        run_starts,
    )
    return np.sqrt(np.bincount(run_starts // len(gaps), values**2, num_words))
