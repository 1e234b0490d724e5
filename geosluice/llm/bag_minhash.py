"""Multisets of word shingles and their BagMinHash signatures (Ertl, 2018).

Each occurrence of a shingle has a unit-rate Poisson process whose points are assigned to random
signature slots, and each slot stores its minimum arrival time. The probability that two bags
match in a slot is then exactly their weighted Jaccard similarity. Occurrences are grouped into
levels of doubling width with one process each, so the cost is logarithmic in the count. A process
stops as soon as it exceeds the largest slot value in its bag's signature.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from geosluice.llm.arrays import (
    GOLDEN,
    blocks,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    mix64,
)
from geosluice.llm.texts import BLOCK_BYTES, utf8_buffers, word_hashes

# The remaining high bits hold the text index within a block, the level, or the shingle's occurrence index.
_SHINGLE_BITS = 44


class ShingleBags(NamedTuple):
    """The distinct ``shingles`` of each text and their ``counts``."""

    shingles: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleBags:
        """Build bags from lowercased, whitespace-separated words. A text with too few words yields one shingle."""
        padded_offsets = utf8_buffers(texts)[1] + np.arange(len(texts) + 1)
        block_results = [
            _count_shingles(texts[rows], shingle_size)
            for rows in blocks(padded_offsets, BLOCK_BYTES)
        ]
        shingles, counts, sizes = map(np.concatenate, zip(*block_results))
        return cls(shingles, counts, lengths_to_offsets(sizes))

    def units(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a hash per shingle occurrence and the bag offsets, reducing multiset overlap to set overlap."""
        occurrence = concat_ranges(np.zeros(len(self.counts), int), self.counts).astype(
            np.uint64
        )
        return (
            self.shingles.repeat(self.counts) + occurrence * GOLDEN,
            lengths_to_offsets(self.counts)[self.offsets],
        )

    def signatures(self, num_slots: int) -> np.ndarray:
        """Compute one signature row per bag, holding the minimum arrival time in each slot."""
        num_levels = np.frexp(self.counts - 1)[1] + 1
        level = concat_ranges(np.zeros(len(num_levels), int), num_levels)
        first_slot = (parent_indices(self.offsets) * num_slots).repeat(num_levels)
        state = mix64(
            self.shingles.repeat(num_levels) | level.astype(np.uint64) << _SHINGLE_BITS
        )
        level_start = (1 << level) >> 1
        rate = np.maximum(level_start, 1)
        # Each point belongs to one occurrence in its level and is accepted only if the bag contains that occurrence.
        accept_threshold = (self.counts.repeat(num_levels) - level_start) / rate * 2**16
        min_times = np.full((len(self.offsets) - 1, num_slots), np.inf)
        elapsed, steps = np.zeros(len(state)), 1
        while len(state):
            states = state + GOLDEN * np.arange(1, steps + 1, dtype=np.uint64)[:, None]
            random_bits = mix64(states).view(np.int64)
            intervals = np.log(((random_bits & 0xFFFFFFFF) + 0.5) * 2.0**-32) / -rate
            intervals[0] += elapsed
            arrival_times = np.cumsum(intervals, axis=0)
            slot = first_slot + ((random_bits >> 32 & 0xFFFF) * num_slots >> 16)
            accepted_times = np.where(
                random_bits >> 48 & 0xFFFF < accept_threshold, arrival_times, np.inf
            )
            np.minimum.at(min_times.ravel(), slot.ravel(), accepted_times.ravel())
            active = np.flatnonzero(
                arrival_times[-1] < min_times.max(axis=1)[first_slot // num_slots]
            )
            state = states[-1, active]
            elapsed = arrival_times[-1, active]
            steps = 2 * steps
            first_slot = first_slot[active]
            rate = rate[active]
            accept_threshold = accept_threshold[active]
        return min_times


def _count_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, offsets = word_hashes(texts, lambda char: not char.isspace())
    padded = np.insert(words, offsets[1:].repeat(shingle_size), 0)
    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for step in range(shingle_size):
        hashes = hashes * GOLDEN + padded[step : step + len(hashes)]
    sizes = np.maximum(np.diff(offsets) - shingle_size + 1, 1)
    text_ids = np.arange(len(texts))
    shingles = mix64(
        hashes[concat_ranges(offsets[:-1] + shingle_size * text_ids, sizes)]
    ) >> (64 - _SHINGLE_BITS)
    keys = np.sort(shingles | text_ids.astype(np.uint64).repeat(sizes) << _SHINGLE_BITS)
    runs = run_offsets(keys)
    distinct_counts = np.diff(np.searchsorted(runs, lengths_to_offsets(sizes)))
    return keys[runs[:-1]] & ((1 << _SHINGLE_BITS) - 1), np.diff(runs), distinct_counts
