"""Locality-sensitive text fingerprints based on quartiles of bucket counts.

The method follows Oliver, Cheng and Chen, "TLSH: A Locality Sensitive Hash" (2013), but uses a
multiplicative hash, so the digests are not compatible with other implementations. A digest is
134 hex digits: one byte for the log-scaled length, two for the quartile ratios, and then the
high and low bits of each bucket's quartile code.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from geosluice.functions.sql import identifier, let
from geosluice.llm.arrays import parent_indices, mix64
from geosluice.llm.texts import to_binary_array, map_texts, utf8_buffers

BUCKETS, WINDOW = 256, 5
# Distances are capped at the expected bucket distance between two unrelated digests.
MAX_DISTANCE = BUCKETS * 13 // 8

_HEADER_BYTES = 3
_LENGTH_STEP, _RATIO_STEPS = 1.2, 16
_HEADER_PENALTY = 12
_HASH_MULTIPLIERS = (
    mix64(np.arange(1, WINDOW + 2, dtype=np.uint64)).astype(np.uint32) | 1
)


def fingerprint(text: Column | str) -> Column:
    """Compute a hex digest that depends only on the full text. Null and empty texts yield all zeros."""
    return F.lower(
        F.hex(map_texts(text, _compute_digests, "binary", block_bytes=1 << 16))
    )


def fingerprint_distance(left: str, right: str) -> Column:
    """Return the distance between two digest columns, from 0 to ``MAX_DISTANCE``, or null if either is null.

    Each bucket adds the difference between its two quartile codes, doubled for opposite extremes.
    Each header byte adds 1 for a difference of one and a larger penalty for each further step.
    """

    def parse_hex_exprs(start: str, num_digits: int) -> list[str]:
        return [
            f"bigint(conv(substr(digests[{side}], {start}, {num_digits}), 16, 10))"
            for side in (0, 1)
        ]

    byte_diff = f"abs({' - '.join(parse_hex_exprs('1 + 2 * i', 2))})"
    header_cost = let(
        "steps", byte_diff, f"if(steps <= 1, steps, (steps - 1) * {_HEADER_PENALTY})"
    )
    high_bits = parse_hex_exprs(f"{1 + 2 * _HEADER_BYTES} + 8 * i", 8)
    low_bits = parse_hex_exprs(f"{1 + 2 * _HEADER_BYTES + BUCKETS // 4} + 8 * i", 8)
    # Bitmasks over 32 buckets at a time, marking where the digests fall on opposite sides of each quartile.
    q1_mask = "((b[0] | b[2]) ^ (b[1] | b[3]))"
    q2_mask = "(b[0] ^ b[1])"
    q3_mask = "((b[0] & b[2]) ^ (b[1] & b[3]))"
    bucket_cost = let(
        "b",
        f"array({', '.join(high_bits + low_bits)})",
        f"bit_count({q1_mask}) + bit_count({q2_mask}) + bit_count({q3_mask}) + 3 * bit_count({q1_mask} & {q3_mask})",
    )
    total = " + ".join(
        f"aggregate(sequence(0, {count - 1}), 0L, (total, i) -> total + {cost})"
        for count, cost in ((_HEADER_BYTES, header_cost), (BUCKETS // 32, bucket_cost))
    )
    capped_total = let(
        "total", total, f"if(total > {MAX_DISTANCE}, {MAX_DISTANCE}, total)"
    )
    return F.expr(
        let("digests", f"array({identifier(left)}, {identifier(right)})", capped_total)
    )


def fingerprint_similarity(left: str, right: str) -> Column:
    """Convert :func:`fingerprint_distance` to a similarity score from 0 (unrelated) to 1 (identical digests)."""
    return 1 - fingerprint_distance(left, right) / MAX_DISTANCE


def _compute_digests(texts: pa.Array) -> pa.Array:
    data, offsets = utf8_buffers(texts)
    counts = _bucket_counts(data, offsets)
    quartiles = np.sort(counts, axis=1)[:, BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    codes = (counts[:, None, :] > quartiles[:, :, None]).sum(axis=1, dtype=np.uint8)
    log_length = np.log1p(np.diff(offsets)) / np.log(_LENGTH_STEP)
    ratios = _RATIO_STEPS * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    digests = np.column_stack(
        [
            log_length,
            ratios,
            np.packbits(codes >> 1, axis=1),
            np.packbits(codes & 1, axis=1),
        ]
    )
    return to_binary_array(
        digests.astype(np.uint8).ravel(), np.arange(len(offsets)) * digests.shape[1]
    )


def _bucket_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a per-text histogram of hashed triplets, each made of a byte and two of the four preceding bytes."""
    num_texts, max_lag = len(offsets) - 1, WINDOW - 1
    rows = parent_indices(offsets)
    positions = np.arange(len(data)) - offsets[rows]
    padded = np.concatenate([np.zeros(max_lag, np.uint32), data + np.uint32(1)])
    terms = [
        padded[max_lag - lag : len(padded) - lag]
        * (positions >= lag)
        * _HASH_MULTIPLIERS[lag]
        for lag in range(WINDOW)
    ]
    counts = np.zeros(num_texts * BUCKETS, np.int64)
    rows *= BUCKETS
    for term_a, term_b in combinations(terms[1:], 2):
        hashes = terms[0] + term_a + term_b
        hashes ^= hashes >> 15
        hashes *= _HASH_MULTIPLIERS[-1]
        counts += np.bincount(rows + (hashes >> 24), minlength=len(counts))
    return counts.reshape(num_texts, BUCKETS)
