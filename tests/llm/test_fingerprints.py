import re

import numpy as np

from geosluice.llm.fingerprints import (
    MAX_DISTANCE,
    fingerprint_distance,
    fingerprint,
    fingerprint_similarity,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, values


def parts(digest):
    data = np.frombuffer(bytes.fromhex(digest), np.uint8)
    high_bits, low_bits = np.unpackbits(data[3:]).astype(int).reshape(2, -1)
    return data[:3].astype(int), 2 * high_bits + low_bits


def reference_difference(left, right):
    header_diffs, bucket_diffs = (abs(a - b) for a, b in zip(parts(left), parts(right)))
    total = sum(diff if diff < 2 else 12 * (diff - 1) for diff in header_diffs) + sum(
        [0, 1, 2, 6][n] for n in bucket_diffs
    )
    return min(total, MAX_DISTANCE)


def test_fingerprint_depends_only_on_input_text(spark):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(20))]
    digests = values(spark, texts + texts[::-1], fingerprint("text"))
    assert digests == digests[::-1] and all(
        re.fullmatch("[0-9a-f]{134}", digest) for digest in digests
    )
    assert digests[0] == digests[1] == "0" * 134 and len(set(digests)) == len(texts) - 1
    assert values(spark, [], fingerprint("text")) == []


def test_buckets_are_evenly_distributed_across_quartiles(spark):
    (digest,) = values(spark, [prose(1, 20_000)], fingerprint("text"))
    assert np.allclose(np.bincount(parts(digest)[1]), 64, atol=2)


def test_similarity_decreases_with_suffix_edit_size(spark):
    text, other_text = prose(1, 400), prose(2, 500)
    texts = [
        text[:prefix_len] + other_text[: len(text) - prefix_len]
        for prefix_len in (len(text), len(text) - 40, 1_500, 0)
    ]
    digests = values(spark, [*texts, "", "short"], fingerprint("text"))
    pairs_df = spark.createDataFrame(
        [(digests[0], digest) for digest in [*digests, None]], "b string, total string"
    )
    *rows, null_row = pairs_df.select(
        fingerprint_distance("b", "total"),
        fingerprint_distance("total", "b"),
        fingerprint_similarity("b", "total"),
    ).collect()
    assert [row[:2] for row in rows] == [
        (reference_difference(digests[0], digest),) * 2 for digest in digests
    ]
    scores = [row[2] for row in rows]
    assert (
        1 == scores[0] > scores[1] > scores[2] > scores[3] > scores[4] == 0
        and null_row == (None,) * 3
    )
