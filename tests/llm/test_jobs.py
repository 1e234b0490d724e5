"""Tests for the built-in jobs and the pipeline, using sample and hand-written tables."""

import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from geosluice.llm import queries, queries_sql
from geosluice.storage import StagingArea
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    vocabulary,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_data_folder

DOCUMENT_TABLE_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABEL_TABLE_SCHEMA = "doc_id bigint, quality int, toxic int"


@pytest.fixture(scope="module")
def folder():
    return get_data_folder("sf0.01")


def joined(result_df, folder, table):
    return result_df.toPandas().merge(
        pd.read_parquet(f"{folder}/{table}.parquet"),
        on=result_df.columns[0],
        suffixes=("", "_given"),
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.similar_documents, queries_sql.SIMILAR_DOCUMENTS),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
    ],
    ids=["search", "near duplicates"],
)
def test_job_matches_reference_sql(spark, folder, job, sql):
    with duckdb.connect(config={"threads": 2}) as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
        expected = conn.sql(sql)
        actual = job(spark, folder)
        assert actual.columns == expected.columns
        assert_rows(actual, expected.fetchall())


@pytest.mark.parametrize(
    ("job", "table", "truth", "guess", "fold", "folds"),
    [
        (queries.toxicity, "labels", "toxic", "predicted", 1, 3),
        (queries.quality, "labels", "quality", "predicted", 0, 5),
        (queries.language_id, "documents", "lang", "lang_pred", 0, 5),
    ],
    ids=["toxicity", "quality", "language"],
)
def test_predictions_are_accurate_on_held_out_documents(
    spark, folder, job, table, truth, guess, fold, folds
):
    rows = joined(job(spark, folder), folder, table)
    assert list(rows.held_out) == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in rows.doc_id
    ]
    assert (
        rows.score.between(0, 1).all()
        and (rows[truth] == rows[guess])[rows.held_out].mean() > 0.97
    )


def test_token_files_report_checksum_and_offset_per_document(spark, folder):
    rows = joined(queries.token_files(spark, folder), folder, "documents").sort_values(
        "doc_id"
    )
    tokenizer = Tokenizer.from_file(queries.tokenizer_path("byte_bpe_50k.json"))
    token_ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        for text in rows.text
    ]
    assert list(rows.ids_crc32) == [zlib.crc32(ids) for ids in token_ids]
    assert list(rows.start + rows.n_tokens) == list(
        np.cumsum([len(ids) for ids in token_ids])
    )


def test_page_text_extracts_article_content(spark, folder):
    rows = joined(queries.page_text(spark, folder), folder, "pages")
    articles = (
        re.sub("<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", page)[1])
        for page in rows.html
    )
    assert list(rows.text) == [
        " ".join(html.unescape(article).split()) for article in articles
    ]
    assert list(rows.n_chars) == list(map(len, rows.text))


def test_balanced_sources_keep_each_document_once(spark, tmp_path):
    rows = [(n, prose(n, 20 + n % 7), "kn", f"source {n % 3}", 0) for n in range(100)]
    docs = spark.createDataFrame(rows, DOCUMENT_TABLE_SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for mixed_df in (
        queries.source_mixture(spark, str(tmp_path)),
        corpus_pipeline.build_training_mix(spark, docs, str(tmp_path)),
    ):
        assert sorted(row.doc_id for row in mixed_df.collect()) == list(range(100))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [(n, prose(n), "kn", "web" if n < 150 else None, None) for n in range(200)]
    # The insults are synthetic test data and do not target anyone.
    toxic = [
        (n, f"{prose(n)} idiot {prose(-n)} moron", "kn", "web", 0)
        for n in range(200, 230)
    ]
    unknown_language = [
        (300, prose(0, 80, vocabulary("qui jox dri plu czy")), None, "web", 0)
    ]
    edge_cases = [
        (400 + n, text, None, "web", 0)
        for n, text in enumerate(EDGE_CASE_TEXTS)
        if text != "a"
    ]
    duplicates = [
        (500, prose(1), "kn", "web", 0),
        (501, prose(2) + " ka", "kn", "web", 0),
        clean[3],
    ]
    valid_edge_cases = [
        (None, prose(600), "kn", "web", 0),
        (601, prose(601, 30_000), None, "books", 0),
    ]
    label_rows = [(n, None, int(n >= 200)) for n in range(100, 220)]
    spark.createDataFrame(label_rows, LABEL_TABLE_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = with_conflicting_columns(
        spark.createDataFrame(
            clean
            + toxic
            + unknown_language
            + edge_cases
            + duplicates
            + valid_edge_cases,
            DOCUMENT_TABLE_SCHEMA,
        )
    )

    input_dtypes, stage_counts = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = StagingArea(spark).stage(stage(spark, docs, str(tmp_path)))
        stage_counts.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
    for actual, not_yet_filtered in zip(
        stage_counts, (unknown_language + edge_cases + duplicates, duplicates, [])
    ):
        assert actual == Counter(
            row[0] for row in clean + valid_edge_cases + not_yet_filtered
        )
    assert (
        stage_counts[4] == stage_counts[3]
        and set(stage_counts[3]) < set(stage_counts[2])
        and stage_counts[3][199] > 1
    )
    tokenizer = SentencePieceProcessor(
        model_file=queries.tokenizer_path("piece_bpe_32k.model")
    )
    assert docs.where("doc_id = 199").first()[1:] == (
        tokenizer.encode(prose(199)),
        len(tokenizer.encode(prose(199))),
        True,
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name, schema in (
        ("documents", DOCUMENT_TABLE_SCHEMA),
        ("labels", LABEL_TABLE_SCHEMA),
    ):
        spark.createDataFrame([], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
