"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Results are materialized to shared storage, so losing an executor never recomputes a completed
stage. ``sf_dir`` contains the ``documents`` and ``labels`` tables. All stages except the last
preserve their input columns, and every stage returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geosluice.llm.language import fit_language_identifier
from geosluice.llm.mixing import mix_sources
from geosluice.llm.near_duplicates import drop_near_duplicates
from geosluice.llm.queries import (
    TOXIC_FROM,
    TRAINING_MIX,
    read_corpus_table,
    encode_documents,
)
from geosluice.llm.toxicity import fit_toxicity_model
from geosluice.storage import StagingArea


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents.

    Scores depend only on the text, so duplicates get the same result. Null and empty texts are
    treated as non-toxic. If there are no labelled rows, all rows are kept.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").selectExpr(
        "doc_id", "toxic AS label"
    )
    return docs.filter(fit_toxicity_model(docs, labels).score() < TOXIC_FROM)


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches none of the corpus languages.

    Languages are learned from rows with a ``lang``; if there are none, any text with a letter is
    kept. Classification uses only the text, and ``lang`` is not modified.
    """
    identifier = fit_language_identifier(
        docs, docs.selectExpr("doc_id", "lang AS label")
    )
    return docs.filter(~identifier.identify()["rejected"])


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster, plus all rows with a null id."""
    return drop_near_duplicates(docs)


def build_training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the training mix, treating null sources as a single source."""
    packed_docs = docs.selectExpr("doc_id", "source", "text", "struct(*) AS original")
    return mix_sources(packed_docs, TRAINING_MIX).select("original.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row to ``(doc_id, ids, n_tokens, round_trip)``, keeping duplicates; null text has no ids."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("language_id", filter_known_languages),
    ("near_duplicates", deduplicate_documents),
    ("source_mixture", build_training_mix),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, then delete the intermediate tables."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with StagingArea(spark) as staging:
        for _, stage in STAGES[:-1]:
            docs = staging.stage(stage(spark, docs, sf_dir))
        return staging.keep(STAGES[-1][1](spark, docs, sf_dir))
