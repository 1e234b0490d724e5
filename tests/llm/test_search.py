import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from geosluice.llm.search import search_top_k
from geosluice.llm.shard_index import Bm25Params, ShardIndex, TermCounts
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    vocabulary,
    with_conflicting_columns,
)
from tests.support import assert_rows

QUERY_SCHEMA = "query_id bigint, text string"
LARGE_VOCABULARY = vocabulary("ka ne ri ba fe gu ha ze wa ye ven bar", size=5_000)


def brute_force_bm25(docs, queries, k):
    def count_terms(text):
        return Counter(re.findall(r"[^\W_]+", (text or "").lower()))

    bags = [(doc_id, count_terms(text)) for doc_id, text in docs]
    doc_freqs = Counter(term for _, bag in bags for term in bag)
    idf = {
        term: math.log(1 + (len(bags) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    avg_doc_length = sum(bag.total() for _, bag in bags) / len(bags)
    for query_id, text in queries:
        query_terms, scored = count_terms(text), []
        for doc_id, bag in bags:
            length_norm = 1.2 * (0.25 + 0.75 * bag.total() / avg_doc_length)
            if score := sum(
                idf[term] * 2.2 * n / (n + length_norm)
                for term, n in bag.items()
                if term in query_terms
            ):
                scored.append((-round(score, 6), doc_id))
        yield from (
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)
        )


@pytest.mark.parametrize(("k", "partitions"), [(1, 7), (10, 2)])
def test_results_match_brute_force_bm25(spark, k, partitions):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(n, 5 + n % 90, LARGE_VOCABULARY) for n in range(900)),
        *[prose(3, 30)] * 400,
    ]
    docs = [*enumerate(texts), (20, texts[20])]
    queries = [
        *docs[:9],
        *docs[20::100],
        (-1, "unheard of"),
        (-2, LARGE_VOCABULARY[0].upper()),
    ]
    docs_df = spark.createDataFrame(
        [*docs, (None, texts[20])], DOCUMENT_SCHEMA
    ).repartition(partitions)
    queries_df = spark.createDataFrame(
        [*queries, queries[9], (None, texts[20])], QUERY_SCHEMA
    )
    assert_rows(
        search_top_k(
            with_conflicting_columns(docs_df), with_conflicting_columns(queries_df), k
        ),
        brute_force_bm25(docs, queries, k),
    )


def test_strong_matches_prune_most_documents_before_full_scoring():
    texts = [
        f"{prose(n % 200, 40, LARGE_VOCABULARY)} {prose(1_000 + n, 60, LARGE_VOCABULARY)}"
        for n in range(3_000)
    ]
    counts = TermCounts.of(pa.array(texts))
    index = ShardIndex(np.arange(3_000), counts, 100, Bm25Params())
    query_terms = counts.terms[: counts.distinct[0]]
    weights = np.array(
        [math.log(3_001 / (counts.terms == term).sum()) for term in query_terms]
    )
    ((ids, _),) = index.search(
        query_terms, weights, np.array([0, len(query_terms)]), np.zeros(1), 10
    )
    assert len(ids) == 10 and not any(ids % 200) and index.scored_in_full < 600


def test_empty_tables_and_documents_without_terms_return_no_rows(spark):
    single_query_df = spark.createDataFrame([(1, "word")], QUERY_SCHEMA)
    empty_df = spark.createDataFrame([], QUERY_SCHEMA)
    for texts, queries_df in (
        ([], single_query_df),
        ([None, "?"], single_query_df),
        (["word"], empty_df),
    ):
        assert search_top_k(documents(spark, texts), queries_df).collect() == []
