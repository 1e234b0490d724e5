"""Exact top-k BM25 search for a batch of queries over a full corpus.

Documents are indexed in place: each task builds size-limited shards and, for each shard, streams
the weighted queries from shared storage in batches. The first pass searches a 1/16 sample of the
corpus. Its k-th best scores are lower bounds on the final ones, so the remaining shards use them
as initial pruning thresholds and together return about ``16 * k`` rows per query at any corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosluice.functions.sql import literal
from geosluice.llm.arrays import lengths_to_offsets
from geosluice.llm.shard_index import Bm25Params, ShardIndex, TermCounts
from geosluice.llm.texts import select_id_and_text, map_texts, text_blocks
from geosluice.operators.relational import skew_aware_join, summarize
from geosluice.storage import StagingArea, make_location_resolver

_INITIAL_BATCH_SIZE = 16
_SHARD_POSTINGS = 1_500_000
_SHARD_DOCUMENTS = 16_384
_QUERIES_PER_BLOCK = 512


def search_top_k(
    docs: DataFrame, queries: DataFrame, k: int = 10, bm25: Bm25Params = Bm25Params()
) -> DataFrame:
    """Return the top ``k`` hits for each of ``queries`` (query_id, text) as ``(query_id, rank, doc_id, score)``.

    Terms are lowercased alphanumeric tokens. Each distinct query term counts once, weighted by the
    IDF ``ln(1 + (N - df + 0.5) / (df + 0.5))``. Scores are rounded to six decimals, and ties go to
    the smaller ``doc_id``. A hit must share a term with the query, so null or empty queries return
    no rows, and null or empty documents only contribute to the corpus statistics.

    Duplicate document rows count as separate documents, while query rows with the same id are
    merged. Rows with a null id and extra columns are ignored, and empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = docs.sparkSession
    corpus = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    with StagingArea(spark) as staging:
        term_stats = staging.stage(
            corpus.mapInArrow(
                _count_terms, "term bigint, documents bigint, words bigint"
            )
        )
        num_docs, num_words = (
            term_stats.filter("term IS NULL")
            .selectExpr("sum(documents)", "sum(words)")
            .first()
        )
        weighted_queries = _weight_query_terms(
            queries, term_stats.filter("term IS NOT NULL"), num_docs or 0, bm25
        )

        def search(df: DataFrame, query_dir: str) -> DataFrame:
            resolve_location = make_location_resolver(spark, query_dir)

            def search_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for doc_ids, term_counts in _iter_shards(batches):
                    if len(term_counts.terms):
                        yield from _search_shard(
                            ShardIndex(
                                doc_ids, term_counts, num_words / num_docs, bm25
                            ),
                            *resolve_location(),
                            k,
                        )

            return df.mapInArrow(
                search_partition, "query_id bigint, doc_id bigint, score double"
            )

        in_sample = F.expr(f"pmod(xxhash64(doc_id), {_INITIAL_BATCH_SIZE}) = 0")
        num_partitions = (
            int(spark.conf.get("spark.sql.shuffle.partitions")) // _INITIAL_BATCH_SIZE
        )
        sample_docs = corpus.filter(in_sample).repartition(
            max(num_partitions, spark.sparkContext.defaultParallelism)
        )
        initial_query_dir = staging.write(
            weighted_queries.selectExpr("*", "0D AS floor")
        )
        sample_hits = staging.stage(
            _rank_hits(search(sample_docs, initial_query_dir), k)
        )

        thresholds = sample_hits.filter(f"rank = {k}").selectExpr(
            "query_id", "score AS floor"
        )
        bounded_queries = (
            spark.read.schema(weighted_queries.schema)
            .parquet(initial_query_dir)
            .join(thresholds, "query_id", "left")
        )
        remaining_hits = search(
            corpus.filter(~in_sample),
            staging.write(bounded_queries.fillna({"floor": 0.0})),
        )
        return staging.keep(
            _rank_hits(remaining_hits.unionByName(sample_hits.drop("rank")), k)
        )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS rank"
    )
    return hits.selectExpr("query_id", rank_expr, "doc_id", "score").filter(
        f"rank <= {k}"
    )


def _weight_query_terms(
    queries: DataFrame, term_stats: DataFrame, corpus_size: int, bm25: Bm25Params
) -> DataFrame:
    def extract_terms(texts: pa.Array) -> pa.Array:
        counts = TermCounts.of(texts)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts.distinct), counts.terms
        )

    valid_queries = select_id_and_text(queries, "query_id").filter(
        "query_id IS NOT NULL"
    )
    query_terms = valid_queries.select(
        "query_id",
        F.explode(map_texts("text", extract_terms, "array<bigint>")).alias("term"),
    )
    idf_expr = (
        f"ln(1 + ({corpus_size} - sum(documents) + 0.5D) / (sum(documents) + 0.5D))"
    )
    weights = summarize(
        term_stats, ["term"], f"{literal(bm25.k1 + 1.0)} * {idf_expr} AS weight"
    )
    terms_by_query = summarize(
        skew_aware_join(query_terms, weights, ["term"], "inner"),
        ["query_id"],
        "sort_array(collect_set(struct(term, weight))) AS terms",
    )
    return terms_by_query.selectExpr(
        "query_id", "terms.term AS terms", "terms.weight AS weights"
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, TermCounts]]:
    ids, parts, num_postings, num_docs = [], [], 0, 0
    for block in text_blocks(batches):
        ids.append(block["doc_id"].to_numpy().copy())
        parts.append(TermCounts.of(block["text"]))
        num_postings = num_postings + len(parts[-1].terms)
        num_docs = num_docs + len(block)
        if num_postings >= _SHARD_POSTINGS or num_docs >= _SHARD_DOCUMENTS:
            shard = np.concatenate(ids), TermCounts.joined(parts)
            ids, parts, num_postings, num_docs = [], [], 0, 0
            yield shard
    if parts:
        yield np.concatenate(ids), TermCounts.joined(parts)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each shard's document frequencies, plus a null-term row with its document and word totals."""
    for doc_ids, term_counts in _iter_shards(batches):
        terms, doc_freqs = np.unique(term_counts.terms, return_counts=True)
        yield pa.record_batch(
            {
                "term": terms,
                "documents": doc_freqs,
                "words": pa.nulls(len(terms), pa.int64()),
            }
        )
        totals = {"documents": [len(doc_ids)], "words": [term_counts.lengths.sum()]}
        yield pa.record_batch({"term": pa.nulls(1, pa.int64()), **totals})


def _search_shard(
    index: ShardIndex, filesystem: fs.FileSystem, query_dir: str, k: int
) -> Iterator[pa.RecordBatch]:
    for file_info in filesystem.get_file_info(fs.FileSelector(query_dir)):
        if file_info.extension != "parquet":
            continue
        with pq.ParquetFile(file_info.path, filesystem=filesystem) as parquet_file:
            for batch in parquet_file.iter_batches(
                _QUERIES_PER_BLOCK, use_threads=False
            ):
                terms, weights = (
                    batch[name].flatten().to_numpy() for name in ("terms", "weights")
                )
                offsets = lengths_to_offsets(
                    pc.list_value_length(batch["terms"]).to_numpy()
                )
                ids, scores = zip(
                    *index.search(terms, weights, offsets, batch["floor"].to_numpy(), k)
                )
                query_ids = (
                    batch["query_id"]
                    .to_numpy()
                    .repeat([len(hit_ids) for hit_ids in ids])
                )
                yield pa.record_batch(
                    {
                        "query_id": query_ids,
                        "doc_id": np.concatenate(ids),
                        "score": np.concatenate(scores),
                    }
                )
