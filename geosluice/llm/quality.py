"""Byte-level text quality classifier, implemented as a small convolutional network in NumPy.

Each text is split into overlapping chunks. Learned filters are convolved over the byte embeddings
of each chunk and max-pooled over each half. A dense layer encodes the chunk from the pooled values
and the number of them that match across the two halves, which signals repetitive text. Mean and
max pooling over all chunks then produce one probability per text, so the score reflects both the
text as a whole and its most salient passage, regardless of position.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from geosluice.llm.arrays import (
    blocks,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from geosluice.llm.texts import map_texts, utf8_buffers
from geosluice.llm.training import SampleLimits, collect_binary_examples, sigmoid

CHUNK, STRIDE, WIDTH = 127, 120, 4
EMBEDDING, FILTERS, HIDDEN = 8, 32, 16

_PADDING = 256
_CHUNKS_PER_BATCH = 32
_TEXTS_PER_STEP, _CHUNKS_PER_BLOCK = 32, 2048
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.05


class QualityModel(NamedTuple):
    """Weights of the quality classifier."""

    embedding: np.ndarray
    filters: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1, using the full text as the only input.

        Null text is treated as empty, and empty text is scored as a single chunk of padding.
        """
        return map_texts(text, self._probabilities, "double", block_bytes=1 << 20)

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        chunks, offsets = chunk_texts(texts)
        batches = (
            chunks[start : start + _CHUNKS_PER_BATCH]
            for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
        )
        pooled = np.concatenate(
            [_convolve(self, batch).max(axis=3) for batch in batches], axis=1
        )
        return pa.array(_combine(self, pooled.astype(np.float64), offsets)[-1].round(6))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(rows=6_000, text_bytes=16 << 20),
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Train on a sample, capped by ``limits``, of the documents labeled 0 or 1 in ``labels`` (doc_id, label).

    Texts are deduplicated and extra columns are ignored. If either class is missing, the model
    predicts the smoothed prior of label 1 for every text, which is 0.5 for empty tables.
    """
    texts, is_positive, weights = collect_binary_examples(docs, labels, limits)
    rng = np.random.default_rng(seed)
    model = _init_model(rng)
    if is_positive.any() and not is_positive.all():
        _train(model, *chunk_texts(texts), is_positive, steps, rng)
    # Training batches are class-balanced, so add the prior log-odds back to the bias.
    model.output_bias[:] += np.log(
        (weights[is_positive].sum() + 1) / (weights[~is_positive].sum() + 1)
    )
    return model


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into overlapping ``CHUNK``-byte rows and return them with each text's row offsets.

    The last chunk is aligned to the end of the text, so only texts shorter than one chunk are padded.
    """
    data, offsets = utf8_buffers(texts)
    lengths = np.diff(offsets)
    last_start = np.maximum(lengths - CHUNK, 0)
    chunk_offsets = lengths_to_offsets(-(-last_start // STRIDE) + 1)
    text_idx = parent_indices(chunk_offsets)
    starts = offsets[text_idx] + np.minimum(
        (np.arange(len(text_idx)) - chunk_offsets[text_idx]) * STRIDE,
        last_start[text_idx],
    )
    chunks = sliding_window_view(
        np.concatenate([data, np.zeros(CHUNK, np.uint16)]), CHUNK
    )[starts]
    chunks[np.arange(CHUNK) >= lengths[text_idx, None]] = _PADDING
    return chunks, chunk_offsets


def _init_model(rng: np.random.Generator) -> QualityModel:
    weights = (
        rng.normal(0, 1, (_PADDING + 1, EMBEDDING)),
        rng.normal(0, 0.5 * (WIDTH * EMBEDDING) ** -0.5, (FILTERS, WIDTH * EMBEDDING)),
        rng.normal(0, 0.5 * FILTERS**-0.5, (FILTERS + 1, HIDDEN)),
        np.zeros(HIDDEN),
        np.zeros(2 * HIDDEN),
        np.zeros(1),
    )
    return QualityModel(*(array.astype(np.float32) for array in weights))


def _convolve(model: QualityModel, chunks: np.ndarray) -> np.ndarray:
    """Return the convolution activations with axes (filter, chunk, half, position)."""
    embedded = model.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
    windows = sliding_window_view(embedded, WIDTH * EMBEDDING, axis=1)[:, ::EMBEDDING]
    flat_windows = np.ascontiguousarray(windows).reshape(-1, WIDTH * EMBEDDING)
    return (model.filters @ flat_windows.T).reshape(FILTERS, len(chunks), 2, -1)


def _chunk_features(pooled: np.ndarray) -> np.ndarray:
    match_counts = (abs(pooled[:, :, 0] - pooled[:, :, 1]) < 1e-4).sum(axis=0)
    return np.vstack([pooled.max(axis=2), match_counts / 2 - FILTERS / 8]).T


def _combine(
    model: QualityModel, pooled: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute per-chunk hidden states, per-text features and per-text probabilities from pooled activations."""
    hidden = np.tanh(_chunk_features(pooled) @ model.dense + model.dense_bias)
    mean = np.add.reduceat(hidden, offsets[:-1]) / np.diff(offsets)[:, None]
    text_features = np.hstack([mean, np.maximum.reduceat(hidden, offsets[:-1])])
    return (
        hidden,
        text_features,
        sigmoid(text_features @ model.output + model.output_bias),
    )


def _compute_gradient(
    model: QualityModel, chunks: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> QualityModel:
    """Compute the mean cross-entropy gradient, backpropagating only through each filter's argmax window per chunk."""
    pooled = np.empty((FILTERS, len(chunks), 2), model.filters.dtype)
    max_positions = np.empty((FILTERS, len(chunks), 1), np.uint8)
    for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
        rows = slice(start, start + _CHUNKS_PER_BATCH)
        activations = _convolve(model, chunks[rows])
        pooled[:, rows] = activations.max(axis=3)
        max_positions[:, rows, 0] = activations.reshape(
            *activations.shape[:2], -1
        ).argmax(axis=2)
    hidden, text_features, probabilities = _combine(model, pooled, offsets)

    text_idx = parent_indices(offsets)
    grad_logits = (probabilities - labels) / len(labels)
    mean_pool_term = model.output[:HIDDEN] / np.diff(offsets)[text_idx, None]
    max_pool_term = model.output[HIDDEN:] * (hidden == text_features[text_idx, HIDDEN:])
    grad_dense = (
        grad_logits[text_idx, None] * (mean_pool_term + max_pool_term) * (1 - hidden**2)
    )
    grad_pooled = model.dense[:FILTERS] @ grad_dense.T

    # Accumulate the gradient by filter, kernel position and byte value.
    bin_offsets = np.arange(FILTERS * WIDTH).reshape(FILTERS, 1, WIDTH) * (_PADDING + 1)
    grad_bytes = np.zeros(bin_offsets.size * (_PADDING + 1))
    for rows in np.split(
        np.arange(len(chunks)), range(_CHUNKS_PER_BLOCK, len(chunks), _CHUNKS_PER_BLOCK)
    ):
        window_bytes = chunks[rows[:, None], max_positions[:, rows] + np.arange(WIDTH)]
        grad_bytes += np.bincount(
            (bin_offsets + window_bytes).ravel(),
            grad_pooled[:, rows].repeat(WIDTH),
            len(grad_bytes),
        )
    grad_bytes = grad_bytes.reshape(bin_offsets.size, -1)
    return QualityModel(
        embedding=grad_bytes.T @ model.filters.reshape(bin_offsets.size, EMBEDDING),
        filters=(grad_bytes @ model.embedding).reshape(FILTERS, -1),
        dense=_chunk_features(pooled).T @ grad_dense,
        dense_bias=grad_dense.sum(axis=0),
        output=text_features.T @ grad_logits,
        output_bias=grad_logits.sum(keepdims=True),
    )


def _batch_gradient(
    model: QualityModel,
    chunks: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
) -> list[np.ndarray]:
    """Compute the gradient for a batch of full texts, accumulating block by block to limit memory use."""
    total_grads = [np.zeros(weights.shape) for weights in model]
    for block in blocks(lengths_to_offsets(sizes), _CHUNKS_PER_BLOCK):
        block_grads = _compute_gradient(
            model,
            chunks[concat_ranges(starts[block], sizes[block])],
            lengths_to_offsets(sizes[block]),
            labels[block],
        )
        for total_grad, block_grad in zip(total_grads, block_grads):
            total_grad += block_grad * len(labels[block]) / len(labels)
    return total_grads


def _train(
    model: QualityModel,
    chunks: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train the model in place with AdamW. Each step pools over all chunks of its texts, matching inference."""
    class_indices = np.flatnonzero(labels), np.flatnonzero(~labels)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = np.concatenate(
            [rng.choice(indices, _TEXTS_PER_STEP // 2) for indices in class_indices]
        )
        grads = _batch_gradient(
            model,
            chunks,
            offsets[batch],
            offsets[batch + 1] - offsets[batch],
            labels[batch],
        )
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        for weights, grad, first_moment, second_moment in zip(
            model, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-6)
            )
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
