from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings, strategies
from sentencepiece import SentencePieceProcessor

from geosluice.llm import pieces
from geosluice.llm.piece_vocabulary import PieceVocabulary
from geosluice.llm.queries import tokenizer_path
from geosluice.llm.texts import code_points
from tests.builders import encode_message
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, values

TEXT_FRAGMENTS = [
    *" \n\t\x00\xa0▁aAst'.-=1é梦😀🦩",
    "     ",
    "re",
    "the",
    "ing",
    "--",
    "<s>",
    "<0x41>",
]
TEXTS = strategies.lists(
    strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return PieceVocabulary(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


def override_model_settings(model_file, output_dir, *fields):
    """Copy the model with extra settings appended and return its path. Later protobuf fields override earlier ones."""
    (output_dir / "changed.model").write_bytes(
        Path(model_file).read_bytes() + encode_message(*fields)
    )
    return str(output_dir / "changed.model")


@given(
    strategies.text("ab\0梦", min_size=1),
    strategies.lists(strategies.text("abc\0", min_size=1), min_size=1),
)
def test_suffix_array_ranges_contain_all_occurrences(text, patterns):
    codes, _ = code_points(pa.array([text]))
    suffixes = pieces.build_suffix_array(codes, max(map(len, patterns)))
    for pattern, start, count in zip(
        patterns,
        *pieces.occurrence_ranges(codes, suffixes, *code_points(pa.array(patterns))),
    ):
        assert sorted(suffixes[start : start + count]) == [
            i for i in range(len(text)) if text.startswith(pattern, i)
        ]


@settings(max_examples=150, deadline=None)
@given(texts=TEXTS)
@example(texts=["a" * 999, " " * 333, "thering" * 200, prose(1, 500)])
def test_encode_and_decode_match_sentencepiece(vocabulary, library, texts):
    ids = pieces.encode_texts(vocabulary, pa.array(texts))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert pieces.decode_ids(vocabulary, ids).to_pylist() == [
        text.replace("▁", " ").encode() for text in texts
    ]


def test_unigram_model_finds_highest_scoring_segmentation(model_file, tmp_path):
    unigram_file = override_model_settings(
        model_file, tmp_path, (2, encode_message((3, 1))), (3, encode_message((4, 1)))
    )
    texts = [*(prose(n, 9) for n in range(40)), "  é   the  "]
    reference = SentencePieceProcessor(model_file=unigram_file)
    for text, ids in zip(
        texts,
        pieces.encode_texts(PieceVocabulary(unigram_file), pa.array(texts)).to_pylist(),
    ):
        assert reference.decode(ids) == " ".join(text.split())
        normalized, best_scores = "".join(reference.id_to_piece(ids)), [0.0]
        for end in range(1, len(normalized) + 1):
            candidates = (
                (start, reference.piece_to_id(normalized[start:end]))
                for start in range(end)
            )
            best_scores.append(
                max(
                    best_scores[start] + reference.get_score(piece_id)
                    for start, piece_id in candidates
                    if piece_id
                )
            )
        assert (
            sum(reference.get_score(ids))
            == best_scores[-1]
            >= sum(reference.get_score(reference.encode(text)))
        )


def test_rejects_unsupported_model(model_file, tmp_path):
    with pytest.raises(ValueError):
        PieceVocabulary(
            override_model_settings(
                model_file, tmp_path, (3, encode_message((2, b"a character map")))
            )
        )


def test_edge_case_and_duplicate_texts_round_trip(spark, vocabulary, library):
    texts = [text or "" for text in EDGE_CASE_TEXTS * 2]
    assert (
        values(
            spark,
            EDGE_CASE_TEXTS * 2,
            pieces.decode(pieces.encode("text", vocabulary), vocabulary),
        )
        == texts
    )
    verified = values(
        spark,
        [*EDGE_CASE_TEXTS * 2, "a▁b"],
        pieces.encode_and_verify("text", vocabulary),
    )
    assert verified == [
        *((library.encode(text), True) for text in texts),
        (library.encode("a b"), False),
    ]
    assert values(spark, [], pieces.encode("text", vocabulary)) == []


def test_decode_handles_null_special_and_invalid_ids(spark, vocabulary, library):
    id_lists = [
        None,
        [],
        [1, *library.encode("a b"), 2],
        [0, None, -1, 32_000],
        [library.piece_to_id("<0xFF>")],
    ]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    assert [
        text for (text,) in df.select(pieces.decode("ids", vocabulary)).collect()
    ] == [
        "",
        "",
        "a b",
        " ⁇ " * 4,
        "�",
    ]
