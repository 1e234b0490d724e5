"""An inverted index over one shard of documents, searched with block-max WAND.

As in Ding and Suel (2011), a document is a *pivot*, and is fully scored, only if the sum of the
query terms' block maxima reaches the current k-th best score. Queries can be entire documents, so
this check is vectorized over all documents in the shard instead of advancing one cursor per term.
Long posting lists store one maximum per block of documents. Short lists rarely have two postings
in the same block, so each posting is treated as its own block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from geosluice.llm.arrays import (
    search_sorted,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from geosluice.llm.texts import word_hashes

SCORE_DECIMALS = 6

_BLOCK = 4
_LONG_LISTS, _LONG_FROM_SHARE = 1024, 1 / 8
_SCORE_TOLERANCE = 10.0**-SCORE_DECIMALS


class Bm25Params(NamedTuple):
    """BM25 parameters for term frequency saturation (``k1``) and document length normalization (``b``)."""

    k1: float = 1.2
    b: float = 0.75


class TermCounts(NamedTuple):
    """Per-document ``lengths`` in words and ``distinct`` term counts, plus the flattened terms and frequencies."""

    lengths: np.ndarray
    distinct: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TermCounts:
        """Count the terms in each text. A term is the hash of a lowercased alphanumeric token."""
        hashes, offsets = word_hashes(texts, str.isalnum)
        encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
        doc_term_pairs = np.sort(
            parent_indices(offsets) << 32 | encoded.indices.to_numpy()
        )
        runs = run_offsets(doc_term_pairs)
        terms = encoded.dictionary.to_numpy()[doc_term_pairs[runs[:-1]] & 0xFFFFFFFF]
        return cls(
            np.diff(offsets),
            np.diff(np.searchsorted(runs, offsets)),
            terms,
            np.diff(runs).astype(np.int32),
        )

    @classmethod
    def joined(cls, parts: Sequence[TermCounts]) -> TermCounts:
        """Concatenate term counts, preserving document order."""
        return cls(*map(np.concatenate, zip(*parts)))


class ShardIndex:
    """Posting lists keyed by term. Scoring uses corpus-wide statistics, so shard results merge exactly."""

    def __init__(
        self,
        doc_ids: np.ndarray,
        documents: TermCounts,
        average_length: float,
        bm25: Bm25Params,
    ) -> None:
        term_order = np.argsort(documents.terms)
        doc_idx = np.arange(len(doc_ids), dtype=np.int32).repeat(documents.distinct)[
            term_order
        ]
        counts = documents.counts[term_order]
        terms = documents.terms[term_order]
        self._starts = run_offsets(terms)
        self._terms, sizes = terms[self._starts[:-1]], np.diff(self._starts)
        del term_order, terms

        # Also store long posting lists as dense columns for constant-time lookup by document.
        long_lists = np.argsort(-sizes)[
            : min(_LONG_LISTS, (sizes >= _LONG_FROM_SHARE * len(doc_ids)).sum())
        ]
        self._column = np.full(len(sizes), -1)
        self._column[long_lists] = np.arange(len(long_lists))
        postings = concat_ranges(self._starts[long_lists], sizes[long_lists])
        tf_matrix = np.zeros(
            (len(doc_ids), len(long_lists) + 1), np.min_scalar_type(counts.max())
        )
        tf_matrix[
            doc_idx[postings], np.arange(len(long_lists)).repeat(sizes[long_lists])
        ] = counts[postings]

        # Sort documents by their most frequent long-list term, then by length, to tighten the block maxima.
        doc_order = np.lexsort((documents.lengths, tf_matrix.argmax(axis=1)))
        self._doc_ids = doc_ids[doc_order]
        self._table = tf_matrix[doc_order]
        self._docs = np.argsort(doc_order)[doc_idx]
        relative_lengths = documents.lengths[doc_order] / average_length
        self._damping = np.maximum(
            bm25.k1 * (1 - bm25.b + bm25.b * relative_lengths), 1e-300
        )
        self._impacts = counts / (counts + self._damping[self._docs])
        all_columns = np.arange(len(long_lists) + 1)
        blocks = np.split(np.arange(len(doc_ids)), range(_BLOCK, len(doc_ids), _BLOCK))
        self._block_maxima = np.column_stack(
            [self._long_impacts(block, all_columns).max(axis=0) for block in blocks]
        )
        self.scored_in_full = 0

    def search(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        thresholds: np.ndarray,
        k: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each weighted query, yield the ids and scores of the top ``k`` documents that meet its threshold."""
        term_idx, present = search_sorted(self._terms, terms)
        term_idx = term_idx[present]
        weights = weights[present]
        offsets = lengths_to_offsets(present)[offsets]
        for start, stop, threshold in zip(offsets, offsets[1:], thresholds):
            yield self._best(term_idx[start:stop], weights[start:stop], threshold, k)

    def _best(
        self, term_idx: np.ndarray, weights: np.ndarray, threshold: float, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        is_long = self._column[term_idx] >= 0
        columns = self._column[term_idx[is_long]]
        short_lists = term_idx[~is_long]
        sizes = self._starts[short_lists + 1] - self._starts[short_lists]
        postings = concat_ranges(self._starts[short_lists], sizes)
        posting_scores = self._impacts.take(postings) * weights[~is_long].repeat(sizes)
        short_scores = np.bincount(
            self._docs.take(postings), posting_scores, len(self._doc_ids)
        )
        upper_bounds = (
            short_scores
            + (weights[is_long] @ self._block_maxima[columns]).repeat(_BLOCK)[
                : len(short_scores)
            ]
        )

        pivots = np.flatnonzero(upper_bounds > max(threshold - _SCORE_TOLERANCE, 0))
        pivots = pivots[np.argsort(-upper_bounds[pivots])]
        batch_size = 4 * k
        ids, scores = self._doc_ids[:0], np.zeros(0)
        while len(pivots):
            doc_idx = pivots[:batch_size]
            pivots = pivots[batch_size:]
            exact_scores = (
                short_scores[doc_idx]
                + self._long_impacts(doc_idx, columns) @ weights[is_long]
            )
            self.scored_in_full += len(doc_idx)
            is_hit = (exact_scores > 0) & (
                exact_scores.round(SCORE_DECIMALS) >= threshold
            )
            ids = np.concatenate([ids, self._doc_ids[doc_idx[is_hit]]])
            scores = np.concatenate(
                [scores, exact_scores[is_hit].round(SCORE_DECIMALS)]
            )
            top_k = np.lexsort((ids, -scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            batch_size = 2 * batch_size
            if len(top_k) == k:
                threshold = scores[-1]
                pivots = pivots[upper_bounds[pivots] > threshold - _SCORE_TOLERANCE]
        return ids, scores

    def _long_impacts(self, doc_idx: np.ndarray, columns: np.ndarray) -> np.ndarray:
        counts = self._table.take(doc_idx, axis=0).take(columns, axis=1)
        return counts / (counts + self._damping[doc_idx, None])
