import io

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from geosluice.llm.queries import tokenizer_path
from geosluice.llm.seekable import CorruptFileError, FrameReader, write_frames
from geosluice.llm.text_encoder import TextEncoder
from geosluice.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [*" \n\t\x00\x1c\x85\xa0 　aAst'.1é😀", "  ", "re", "<|endoftext|>"]
TEXTS = strategies.lists(
    strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_path("byte_bpe_50k.json")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_by_distinct_words_matches_encoding_whole_texts(name):
    encoder = TextEncoder(tokenizer_path(name))
    reference = Tokenizer.from_file(tokenizer_path(name))

    @settings(max_examples=300, deadline=None)
    @given(TEXTS)
    def assert_matches_reference(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected

    assert_matches_reference()


@pytest.mark.parametrize("end_id", [2, 70_000], ids=["two bytes", "four bytes"])
def test_all_rows_round_trip_in_id_order(spark, vocabulary, tmp_path, end_id):
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *enumerate([*EDGE_CASE_TEXTS, *map(prose, range(200))]),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows[::-1], DOCUMENT_SCHEMA)
    )
    write_token_files(
        docs_df, tmp_path / "a b%20", vocabulary, end_id, frame_tokens=500
    )

    reference = Tokenizer.from_file(vocabulary)
    expected = []
    start = 0
    for doc_id, text in rows:
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, end_id]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert (
        read_token_files(spark, tmp_path / "a b%20").orderBy("start").collect()
        == expected
    )


def test_decompresses_only_frames_of_requested_documents(spark, vocabulary, tmp_path):
    write_token_files(
        documents(spark, map(prose, range(60))), tmp_path, vocabulary, 2, frame_tokens=1
    )
    rows_by_id = {
        row.doc_id: row
        for row in read_token_files(spark, tmp_path, packed=True).collect()
    }
    first_file = min(tmp_path.glob("*.zst"))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(first_file.read_bytes(), read_across_frames=True)
        .read()
    )
    assert decompressed.startswith(
        np.frombuffer(rows_by_id[0].ids + rows_by_id[1].ids, "<u4")
        .astype("<u2")
        .tobytes()
    )

    # The first frame is deliberately corrupted for the test.
    first_file.write_bytes(
        first_file.read_bytes()[:40] + b"spoiled!" + first_file.read_bytes()[48:]
    )
    requested_df = spark.createDataFrame(
        [(1,), (1,), (59,), (1_000,), (None,)], "doc_id bigint"
    )
    assert sorted(
        read_token_files(spark, tmp_path, requested_df, packed=True).collect()
    ) == [rows_by_id[1], rows_by_id[59]]
    with pytest.raises(Exception, match="frame 0"):
        read_token_files(spark, tmp_path).collect()


def test_corrupted_or_truncated_file_never_returns_wrong_data():
    frames = [prose(1, 20).encode(), b"", prose(2, 20).encode()]
    file = io.BytesIO()
    write_frames(file, frames, level=3)
    original = file.getvalue()
    for i in range(len(original)):
        for corrupted in (
            original[:i],
            original[:i] + bytes([original[i] ^ 4]) + original[i + 1 :],
        ):
            try:
                assert [
                    FrameReader(io.BytesIO(corrupted))[n] for n in range(3)
                ] == frames
            except CorruptFileError:
                continue


def test_empty_table_round_trips_and_is_not_overwritten(spark, vocabulary, tmp_path):
    write_token_files(documents(spark, []), tmp_path, vocabulary, 2)
    assert read_token_files(spark, tmp_path).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["late"]), tmp_path, vocabulary, 2)
