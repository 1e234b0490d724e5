"""Toxicity scoring using a support vector machine (SVM) with a subsequence string kernel.

As in multiple-instance learning, a sentence is scored by its highest-scoring word (the witness).
Sentence labels derive from document labels: all sentences in a clean document are clean, and the
highest-scoring ones in a toxic document are toxic. A labelled sentence is a one-sentence document.
Training alternates between selecting witnesses and fitting the SVM to them. No word list is used.

Obfuscation is handled in three ways: non-letters inside a word are stripped, adjacent words are also
scored as one regardless of the whitespace and punctuation between them, and the kernel tolerates
any remaining inserted or missing letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from geosluice.llm.arrays import blocks, parent_indices, run_offsets
from geosluice.llm.string_kernel import MAX_SKIPPED, NystromApproximation, WordSvm
from geosluice.llm.texts import map_texts, utf8_buffers
from geosluice.llm.training import (
    SampleLimits,
    collect_binary_examples,
    fit_logistic,
    predict_logistic,
)

_BLOCK_BYTES = 8 << 20
# Word n-grams use many times the memory of their text, and fitting runs in the submitting process.
_CALIBRATION_BLOCK_BYTES = 512 << 10
_MAX_WORD_LENGTH = 32
_SPACED_LETTERS_PATTERN = re.compile(r"(?<!\w)(?:\w ){3,}\w(?!\w)")
_LONG_TOKEN_PATTERN = re.compile(rf"\S{{{_MAX_WORD_LENGTH + 1},}}")
_STEM_LENGTHS = (4, 5, 6, 7, _MAX_WORD_LENGTH)
_TRAINING_PASSES, _NEW_CLEAN_WORDS = 5, 1500
_TOXIC_WORDS = 4000
_TOXIC_LANDMARKS = 256
_NEW_CLEAN_LANDMARKS = 64
_SVM_COST = 2.0
_EMPTY_SVM = WordSvm(np.zeros(0, int), np.zeros(0), -1.0)


class TokenizedTexts(NamedTuple):
    """Texts encoded as indices (``uses``) into a ``vocabulary``, with text and sentence offsets."""

    vocabulary: pa.Array
    uses: np.ndarray
    texts: np.ndarray
    sentences: np.ndarray


class ToxicityModel(NamedTuple):
    """A word-level SVM and the calibration that maps a text's top word margins to a probability.

    ``reach`` is the length of the longest learned toxic word plus the number of letters the kernel can skip.
    """

    machine: WordSvm
    calibration: np.ndarray
    reach: int

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text is toxic, using all of its words and no other features.

        A null or empty text gets the same score as any text with no suspicious words.
        """
        return map_texts(text, self._probabilities, "double", _BLOCK_BYTES)

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            predict_logistic(
                _calibration_features(texts, self.machine, self.reach), self.calibration
            ).round(5)
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(rows=6_000, text_bytes=12 << 20),
) -> ToxicityModel:
    """Train on a sample, capped by ``limits``, of the texts labelled 0 or 1 in ``labels`` (doc_id, label).

    Texts are deduplicated and other columns are ignored. Unless both classes are present, the
    model returns a constant score of at most 0.5 (exactly 0.5 for empty input).
    """
    model = _fit_model(*collect_binary_examples(docs, labels, limits))
    pa.default_memory_pool().release_unused()
    return model


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on whitespace, lowercase and strip non-letters. Overlong tokens become overlapping chunks."""
    tokens, offsets = _split_tokens(texts)
    lengths = pc.utf8_length(tokens.dictionary).to_numpy()[tokens.indices.to_numpy()]
    is_irregular = lengths > _MAX_WORD_LENGTH
    is_single_char = lengths == 1
    is_irregular[1:] |= is_single_char[1:] & is_single_char[:-1]
    irregular_rows = np.unique(
        np.searchsorted(offsets, np.flatnonzero(is_irregular), "right") - 1
    )
    if len(irregular_rows):
        normalized = pa.array(
            map(_normalize_word_breaks, texts.take(irregular_rows).to_pylist()),
            texts.type,
        )
        if not normalized.equals(texts.take(irregular_rows)):
            tokens, offsets = _split_tokens(
                pc.replace_with_mask(
                    texts, np.isin(np.arange(len(texts)), irregular_rows), normalized
                )
            )
    words = pc.replace_substring_regex(
        pc.utf8_lower(tokens.dictionary), r"[^\pL\pM]+", ""
    ).dictionary_encode()
    token_ids = tokens.indices.to_numpy()
    ends_sentence = pc.is_in(
        pc.utf8_slice_codeunits(tokens.dictionary, -1), pa.array(list(".!?"))
    )
    sentence_offsets = np.union1d(
        offsets,
        np.flatnonzero(ends_sentence.to_numpy(zero_copy_only=False)[token_ids]) + 1,
    )
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy()[token_ids], offsets, sentence_offsets
    )


def _split_tokens(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    tokens = pc.utf8_split_whitespace(texts)
    return tokens.flatten().dictionary_encode(), tokens.offsets.to_numpy().astype(
        np.int64
    )


def _normalize_word_breaks(text: str) -> str:
    def split_long_token(match: re.Match) -> str:
        starts = range(
            match.start(), match.end() - _MAX_WORD_LENGTH // 2, _MAX_WORD_LENGTH // 2
        )
        return " ".join(
            match.string[start : min(start + _MAX_WORD_LENGTH, match.end())]
            for start in starts
        )

    return _LONG_TOKEN_PATTERN.sub(
        split_long_token,
        _SPACED_LETTERS_PATTERN.sub(lambda match: match[0].replace(" ", ""), text),
    )


def _joined_word_ngrams(
    words: TokenizedTexts, max_length: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each text's concatenated word n-grams of at most ``max_length`` letters, for n = 2, 3, ...

    Each item holds the distinct n-grams and, per occurrence, the n-gram id and its first and last word positions.
    """
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.uses]
    positions = np.flatnonzero(word_lengths)
    # Length of the next word, or max_length at the end of a text so that n-grams never span texts.
    next_lengths = np.append(
        np.where(
            np.diff(parent_indices(words.texts)[positions]),
            max_length,
            word_lengths[positions[1:]],
        ),
        max_length,
    )
    first = last = np.arange(len(positions))
    ngrams = words.vocabulary
    ngram_ids = words.uses[positions]
    ngram_lengths = word_lengths[positions]
    while (fits := ngram_lengths + next_lengths[last] <= max_length).any():
        first, last, ngram_lengths = (
            first[fits],
            last[fits] + 1,
            (ngram_lengths + next_lengths[last])[fits],
        )
        pairs = pa.array(
            ngram_ids[fits].astype(np.int64) << 32 | words.uses[positions[last]]
        ).dictionary_encode()
        prefix_ids, suffix_ids = np.divmod(pairs.dictionary.to_numpy(), 1 << 32)
        join_args = (
            ngrams.take(prefix_ids),
            words.vocabulary.take(suffix_ids),
            pa.scalar("", ngrams.type),
        )
        ngrams = pc.binary_join_element_wise(*join_args)
        ngram_ids = pairs.indices.to_numpy()
        yield ngrams, ngram_ids, positions[first], positions[last]


def _merged_word_margins(
    words: TokenizedTexts, svm: WordSvm, max_length: int
) -> np.ndarray:
    """Return the SVM margin per word position. A toxic n-gram that outscores all its words counts as one word."""
    margins = svm.margins(words.vocabulary)[words.uses]
    toxic_spans = []
    for ngrams, ngram_ids, first, last in _joined_word_ngrams(words, max_length):
        is_candidate = svm.may_be_positive(ngrams)
        ngram_margins = np.zeros(len(ngrams), np.float32)
        ngram_margins[is_candidate] = svm.margins(ngrams.filter(is_candidate))
        is_toxic = (ngram_margins > 0)[ngram_ids]
        toxic_spans += zip(
            ngram_margins[ngram_ids[is_toxic]], first[is_toxic], last[is_toxic] + 1
        )
    is_merged = np.zeros(len(margins), bool)
    for margin, start, stop in sorted(toxic_spans, reverse=True):
        if margin > margins[start:stop].max() and not is_merged[start:stop].any():
            is_merged[start:stop], margins[start:stop] = True, -1
            margins[start] = margin
    return margins


def _calibration_features(texts: pa.Array, svm: WordSvm, max_length: int) -> np.ndarray:
    """Return each text's highest, second-highest and top-k mean word scores, all in [0, 2].

    k grows with the square root of the word count, since longer texts have more chances of a false positive.
    """
    words = split_words(texts)
    margins = _merged_word_margins(words, svm, max_length)
    positions = np.flatnonzero(margins > -1)
    text_ids, scores = (
        np.searchsorted(words.texts, positions, "right") - 1,
        np.minimum(margins[positions], 1) + 1,
    )
    scores = scores[np.lexsort((-scores, text_ids))] ** 2 / 2
    rank = np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)
    top_k = 2 + np.sqrt(np.diff(words.texts)) // 8
    feature_weights = rank == 0, rank == 1, (rank < top_k[text_ids]) / top_k[text_ids]
    return np.column_stack(
        [
            np.bincount(text_ids, scores * weights, len(top_k))
            for weights in feature_weights
        ]
    )


def _fit_model(
    texts: pa.Array, is_toxic: np.ndarray, weights: np.ndarray
) -> ToxicityModel:
    words = split_words(texts)
    pa.default_memory_pool().release_unused()
    svm = _train_svm(words, is_toxic)
    toxic_word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[
        svm.margins(words.vocabulary) > 0
    ]
    max_length = int(toxic_word_lengths.max(initial=0)) + MAX_SKIPPED
    batches = [
        texts[rows] for rows in blocks(utf8_buffers(texts)[1], _CALIBRATION_BLOCK_BYTES)
    ] or [texts]
    features = np.vstack(
        [_calibration_features(batch, svm, max_length) for batch in batches]
    )
    calibration = fit_logistic(features, is_toxic, weights, ridge=0.3)
    # Cap the intercept so a text with all-zero features never scores above 0.5, whatever the class balance.
    calibration[-1] = min(calibration[-1], 0)
    return ToxicityModel(svm, calibration, max_length)


def _train_svm(words: TokenizedTexts, is_toxic: np.ndarray) -> WordSvm:
    vocabulary = words.vocabulary
    text_ids = parent_indices(words.texts)
    has_letters = (pc.utf8_length(vocabulary).to_numpy() > 0)[words.uses]
    in_toxic = has_letters & is_toxic[text_ids]
    in_clean = has_letters & ~is_toxic[text_ids]
    if not (in_toxic.any() and in_clean.any()):
        return _EMPTY_SVM

    def count_docs_per_word(mask: np.ndarray) -> np.ndarray:
        return _document_frequencies(words.uses[mask], text_ids[mask], len(vocabulary))

    clean_doc_freq = count_docs_per_word(in_clean)
    scores = (
        _initial_toxicity_scores(words, text_ids, is_toxic)[words.uses] * has_letters
    )
    toxic_doc_freq = count_docs_per_word(
        in_toxic
        & _is_near_max(scores, words.sentences)
        & _is_near_max(scores, words.texts, 0.5)
    )
    priority = clean_doc_freq.astype(float)
    clean_words = np.zeros(0, int)
    clean_landmarks = np.zeros(0, int)
    for _ in range(_TRAINING_PASSES):
        priority[clean_words] = 0
        toxic_words = _top_positive_indices(toxic_doc_freq, _TOXIC_WORDS)
        new_negatives = _top_positive_indices(priority, _NEW_CLEAN_WORDS)
        clean_words = np.concatenate([clean_words, new_negatives])
        clean_landmarks = np.concatenate(
            [clean_landmarks, new_negatives[:_NEW_CLEAN_LANDMARKS]]
        )
        svm = NystromApproximation(
            vocabulary.take(np.union1d(toxic_words[:_TOXIC_LANDMARKS], clean_landmarks))
        ).fit(
            vocabulary.take(np.concatenate([toxic_words, clean_words])),
            np.repeat([1, -1], [len(toxic_words), len(clean_words)]),
            _SVM_COST
            * np.concatenate(
                [toxic_doc_freq[toxic_words], np.sqrt(clean_doc_freq[clean_words])]
            ),
        )
        margins = svm.margins(vocabulary)
        scores = margins[words.uses]
        is_witness = _is_near_max(scores, words.sentences) & (scores > -1)
        priority = (margins + 1) ** 2 * np.sqrt(
            count_docs_per_word(in_clean & is_witness)
        )
        toxic_doc_freq = count_docs_per_word(
            in_toxic & is_witness & ((scores > 0) | _is_near_max(scores, words.texts))
        )
    return svm


def _initial_toxicity_scores(
    words: TokenizedTexts, text: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Score each word by the highest smoothed toxic-to-clean document frequency ratio of the word or its stems."""
    scores = np.zeros(len(words.vocabulary), np.float32)
    class_ratio = is_toxic.sum() / (~is_toxic).sum()
    for length in _STEM_LENGTHS:
        stem_ids = (
            pc.utf8_slice_codeunits(words.vocabulary, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        toxic_doc_freq, clean_doc_freq = (
            _document_frequencies(stem_ids[words.uses[mask]], text[mask], len(stem_ids))
            for mask in (is_toxic[text], ~is_toxic[text])
        )
        np.maximum(
            scores,
            ((toxic_doc_freq - 0.5) / (class_ratio * clean_doc_freq + 1))[stem_ids],
            out=scores,
        )
    return scores


def _document_frequencies(
    term_ids: np.ndarray, text: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Count the distinct texts containing each term; ``text`` is the text index of each occurrence."""
    pairs = np.sort(text * vocab_size + term_ids)
    return np.bincount(
        pairs[run_offsets(pairs)[:-1]] % vocab_size, minlength=vocab_size
    )


def _is_near_max(
    scores: np.ndarray, offsets: np.ndarray, fraction: float = 1.0
) -> np.ndarray:
    """Return a mask of the scores that are at least ``fraction`` of their segment's maximum."""
    offsets = np.unique(offsets)
    return scores >= np.repeat(
        fraction * np.maximum.reduceat(scores, offsets[:-1]), np.diff(offsets)
    )


def _top_positive_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest positive values, largest first."""
    indices = np.flatnonzero(values > 0)
    return indices[np.argsort(-values[indices], kind="stable")[:k]]
