"""Predefined corpus jobs. Each takes a Spark session and a data directory, and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geosluice.llm.language import fit_language_identifier
from geosluice.llm.mixing import WORD_COUNT, MixTarget, mix_sources
from geosluice.llm.near_duplicates import cluster_near_duplicates
from geosluice.llm.page_text import extract_main_text
from geosluice.llm.piece_vocabulary import PieceVocabulary
from geosluice.llm.pieces import encode_and_verify
from geosluice.llm.quality import fit_quality_model
from geosluice.llm.search import search_top_k
from geosluice.llm.token_files import read_token_files, write_token_files
from geosluice.llm.toxicity import fit_toxicity_model
from geosluice.session import prepare_session
from geosluice.storage import StagingArea, new_output_folder

TOXIC_FROM, GOOD_FROM = 0.7, 0.3
TRAINING_MIX = MixTarget(entropy=0.97, max_epochs=4, budget=1.0)
END_OF_DOCUMENT = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet.

    The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
    toxic) and ``pages`` (page_id, url, html).
    """
    return prepare_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training mix that rebalances sources: which documents to read, how often and in what order."""
    token_counts = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "source", f"bigint(coalesce({WORD_COUNT}, 0)) AS n_tokens"
    )
    with StagingArea(spark) as staging:
        return staging.keep(
            mix_sources(staging.stage(token_counts), TRAINING_MIX, tokens="n_tokens")
        )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, training on the two thirds that are not ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, of=3)
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "toxic AS label")
    )
    return _predict_held_out(
        docs, held_out, fit_toxicity_model(docs, labels).score(), TOXIC_FROM
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on the four fifths that are not ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, of=5)
    identifier = fit_language_identifier(
        docs, docs.filter(~held_out).selectExpr("doc_id", "lang AS label")
    )
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), identifier.identify().alias("verdict")
    )
    return predictions.select("doc_id", "held_out", "verdict.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum."""
    output_dir = output_dir or new_output_folder(spark)
    tokenizer_file = tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_file,
        END_OF_DOCUMENT,
    )
    stored_tokens = read_token_files(spark, output_dir, packed=True)
    return stored_tokens.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a cluster of exact and near duplicates, identified by its smallest id."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, along with its length in characters."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.selectExpr("*", "bigint(length(text)) AS n_chars")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for the full text of each document whose id is divisible by 100."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return search_top_k(
        docs,
        docs.filter("doc_id % 100 = 0").selectExpr("doc_id AS query_id", "text"),
        k=10,
    )


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, training on the four fifths that are not ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, of=5)
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    return _predict_held_out(
        docs, held_out, fit_quality_model(docs, labels).score(), GOOD_FROM
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with SentencePiece and check whether the ids decode to the original text."""
    return encode_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return ``(doc_id, ids, n_tokens, round_trip)`` for each row, using the 32,000-piece vocabulary."""
    vocabulary = PieceVocabulary(tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
    encoded = docs.select(
        "doc_id", encode_and_verify("text", vocabulary).alias("pieces")
    )
    return encoded.selectExpr(
        "doc_id",
        "pieces.ids",
        "bigint(size(pieces.ids)) AS n_tokens",
        "pieces.round_trip",
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return F.expr(f"crc32(string(doc_id)) % {of} = {fold}")


def _predict_held_out(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
