import numpy as np
import pyarrow as pa
import pytest

from geosluice.llm import quality
from geosluice.llm.quality import (
    CHUNK,
    WIDTH,
    QualityModel,
    chunk_texts,
    fit_quality_model,
)
from geosluice.llm.training import SampleLimits, sample_labelled_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    prose,
    values,
    with_conflicting_columns,
)


def spoiled(seed):
    """Return test text deliberately corrupted in one of three ways, sometimes with a clean prefix."""
    words = prose(seed).split()
    corruptions = [
        "!! ".join(words).upper(),
        " | ".join(words),
        f"{words[0]} " * 40 + f"{words[1]} " * 40,
    ]
    return prose(-seed, 25 * (seed % 2)) + corruptions[seed % 3]


@pytest.fixture(scope="module")
def model(spark):
    texts = [*map(prose, range(150)), *map(spoiled, range(60)), prose(0), None]
    return fit_quality_model(
        with_conflicting_columns(documents(spark, texts)),
        labels(spark, [1] * 150 + [0] * 60 + [1, None]),
        steps=200,
    )


@pytest.mark.parametrize("size", [0, 3, CHUNK, CHUNK + 1, 1_000])
def test_chunks_cover_every_window_of_the_text(size):
    data = bytes(np.random.default_rng(size).integers(256, size=size, dtype=np.uint8))
    chunks, offsets = chunk_texts(pa.array([b"before", data, b"after"]))
    unpadded_chunks = [
        bytes(chunk[chunk < 256].tolist()) for chunk in chunks[offsets[1] : offsets[2]]
    ]
    assert unpadded_chunks and all(chunk in data for chunk in unpadded_chunks)
    assert all(
        any(data[i : i + WIDTH] in chunk for chunk in unpadded_chunks)
        for i in range(size)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    targets = np.array([True, False])
    network = QualityModel(
        *(rng.normal(0, 0.2, weights.shape) for weights in quality._init_model(rng))
    )
    chunks, offsets = chunk_texts(pa.array([prose(1), spoiled(1)]))

    def compute_loss(weights):
        probabilities = quality._combine(
            weights, quality._convolve(weights, chunks).max(axis=3), offsets
        )[-1]
        return -np.log(np.where(targets, probabilities, 1 - probabilities)).mean()

    for name, gradient in (
        quality._compute_gradient(network, chunks, offsets, targets)._asdict().items()
    ):
        step = rng.normal(0, 1e-7, gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + step})
        assert compute_loss(perturbed) - compute_loss(network) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_training_step_pools_over_all_chunks_of_long_texts(monkeypatch):
    chunks, offsets = chunk_texts(
        pa.array([prose(1, 1_000), prose(2, 50_000) + spoiled(2)])
    )
    rng = np.random.default_rng(0)
    original_combine = quality._combine
    pooled_chunk_counts = set()

    def combine_spy(network, pooled, batch_offsets):
        pooled_chunk_counts.update(np.diff(batch_offsets))
        return original_combine(network, pooled, batch_offsets)

    monkeypatch.setattr(quality, "_combine", combine_spy)
    quality._train(
        quality._init_model(rng), chunks, offsets, np.array([True, False]), 1, rng
    )
    assert pooled_chunk_counts == set(np.diff(offsets))


def test_gradient_is_independent_of_block_size(monkeypatch):
    rng = np.random.default_rng(0)
    targets = np.array([True, True, False])
    network = QualityModel(
        *(rng.normal(0, 0.2, weights.shape) for weights in quality._init_model(rng))
    )
    chunks, offsets = chunk_texts(
        pa.array([prose(1, 10), prose(2, 30), prose(3, 1_000)])
    )
    expected = quality._compute_gradient(network, chunks, offsets, targets)
    monkeypatch.setattr(quality, "_CHUNKS_PER_BLOCK", 5)
    assert all(
        map(
            np.allclose,
            quality._batch_gradient(
                network, chunks, offsets[:-1], np.diff(offsets), targets
            ),
            expected,
        )
    )


def test_classifies_unseen_texts_using_all_bytes(spark, model):
    good = list(map(prose, range(500, 530)))
    bad = list(map(spoiled, range(600, 630)))
    scores = values(
        spark,
        [*good, " ".join(good * 20), *bad, " ".join(good + bad * 20)],
        model.score(),
    )
    assert min(scores[:31]) > 0.7 and max(scores[31:]) < 0.3


def test_edge_case_scores_are_valid_probabilities_and_deterministic(spark, model):
    scores = values(spark, EDGE_CASE_TEXTS * 2, model.score())
    assert scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[len(EDGE_CASE_TEXTS) :], abs=1e-5
    )
    assert scores[0] == scores[1] and 0 <= min(scores) and max(scores) <= 1


def test_empty_training_set_gives_neutral_scores(spark):
    untrained_model = fit_quality_model(documents(spark, []), labels(spark, []))
    assert values(spark, [None, "text"], untrained_model.score()) == [0.5, 0.5]
    assert values(spark, [], untrained_model.score()) == []


def test_training_sample_respects_limits_and_keeps_minority_class(spark):
    docs_df = documents(spark, [f"{n:09d}" for n in range(2_000)])
    labels_df = labels(spark, [1] * 5 + [0] * 1_995)
    row_limited = sample_labelled_texts(
        docs_df, labels_df, SampleLimits(rows=50, text_bytes=10_000)
    ).collect()
    byte_limited = sample_labelled_texts(
        docs_df.repartition(5), labels_df, SampleLimits(rows=50, text_bytes=200)
    ).collect()
    assert (
        len(row_limited),
        sum(row.label for row in row_limited),
        len(byte_limited),
    ) == (50, 5, 22)
    assert set(byte_limited) < set(row_limited)
