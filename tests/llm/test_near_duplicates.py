import random
from collections import Counter
from functools import reduce
from itertools import combinations
from operator import or_

import numpy as np
import pyarrow as pa
import pytest

from geosluice.llm.bag_minhash import ShingleBags
from geosluice.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from geosluice.llm.shared_shingles import cross_cluster_overlap
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)


def bag(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def jaccard_similarity(left, right):
    return (left & right).total() / (left | right).total()


def brute_force_clusters(texts):
    bags, cluster_ids = [bag(text) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            cluster_ids[a] != cluster_ids[b]
            and jaccard_similarity(bags[a], bags[b]) >= 0.8
        ):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return list(enumerate(cluster_ids))


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    "left, right",
    [
        (prose(1, 400), apply_random_edits(prose(1, 400), 12, 0)),
        ("a b c d e " * 40, "a b c d e " * 100),
        ("a " * 7, "a " * 9),
        ("a " * 1_000 + prose(2), "a " * 300 + prose(2)),
        (prose(3), prose(4)),
    ],
    ids=["edits", "cycles", "small counts", "one heavy shingle", "unrelated"],
)
def test_signatures_estimate_weighted_jaccard_without_bias(left, right):
    left_signature, right_signature = ShingleBags.of(
        pa.array([left, right]), 5
    ).signatures(8_192)
    assert np.mean(left_signature == right_signature) == pytest.approx(
        jaccard_similarity(bag(left), bag(right)), abs=0.02
    )


def test_signature_is_independent_of_other_texts_in_block():
    texts = [prose(5, 900), "", "two words", prose(6)]
    block_signatures = ShingleBags.of(pa.array(texts), 5).signatures(64)
    assert np.array_equal(
        block_signatures,
        np.vstack(
            [ShingleBags.of(pa.array([text]), 5).signatures(64) for text in texts]
        ),
    )


@pytest.mark.parametrize(
    "nearness",
    [NearDuplicateConfig(), NearDuplicateConfig(block_texts=3)],
    ids=["whole cells", "cut cells"],
)
def test_clusters_match_brute_force(spark, nearness):
    chain = [prose(7, 200)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], 3, step))
    texts = [
        *chain,
        *(apply_random_edits(prose(8, 150), 1 + seed % 5, seed) for seed in range(60)),
        *(f"{prose(9, 120)} {prose(100 + seed, 30)}" for seed in range(30)),
        *[prose(10)] * 40,
        prose(10).upper().replace(" ", "\n "),
        "spam and eggs and more " * 10,
        "spam and eggs and more " * 30,
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    assert sorted(
        cluster_near_duplicates(
            with_conflicting_columns(documents(spark, texts)), nearness
        ).collect()
    ) == brute_force_clusters(texts)


def test_finds_near_duplicates_across_blocks_of_same_bucket(spark):
    # A frequent shingle dominates the single MinHash slot of most texts, so pairs collide only in one split LSH bucket.
    texts = [
        "x " * 500 + prose(pair, 90) + suffix
        for pair in range(20)
        for suffix in ("", " end")
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), NearDuplicateConfig(bands=1, rows=1, block_texts=4)
    )
    assert (
        sorted(clusters_df.collect())
        == brute_force_clusters(texts)
        == [(n, n - n % 2) for n in range(40)]
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(14)]
    texts = [" ".join(words), " ".join(words[:12]), " ".join(words[3:])]
    assert sorted(cluster_near_duplicates(documents(spark, texts)).collect()) == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    rows = [
        (5, prose(1)),
        (5, prose(1)),
        (9, prose(1)),
        (None, prose(1)),
        (7, None),
        (8, ""),
        (-3, prose(2)),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [5, None, 7, -3]
    )


def test_empty_table_has_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_cross_cluster_overlap_matches_brute_force(spark):
    rows = [
        (
            n,
            f"{prose(n % 3, 40)} {prose(n % 7 + 10, 30)} {'ha ' * n} {prose(n + 50, 20)}",
            n % 6,
        )
        for n in range(30)
    ]
    expected = {}
    for doc_id, text, cluster_id in rows:
        other_shingles = reduce(
            or_,
            (
                bag(other_text)
                for _, other_text, other_cluster_id in rows
                if other_cluster_id != cluster_id
            ),
        )
        expected[doc_id] = (bag(text) & other_shingles).total() / bag(text).total()
    overlap_df = cross_cluster_overlap(
        spark.createDataFrame(rows, f"{DOCUMENT_SCHEMA}, known bigint"),
        shingle_words=5,
        batches=4,
    )
    assert dict(overlap_df.collect()) == pytest.approx(expected)
