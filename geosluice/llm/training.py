"""Size-bounded sampling of classifier training data, and logistic regression for probability calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosluice.llm.texts import select_id_and_text
from geosluice.operators.relational import skew_aware_join, summarize
from geosluice.storage import StagingArea


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text bytes of a classifier's training sample."""

    rows: int
    text_bytes: int


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Return ``(text, label, draw, class_size)`` for a deterministic sample of distinct, untruncated texts.

    ``labels`` has ``(doc_id, label)``; null labels and ids are ignored. Classes are interleaved in
    text hash (``draw``) order until a limit is reached, so rare classes stay represented. Texts
    larger than one eighth of the byte limit are excluded. ``class_size`` is the number of
    distinct eligible texts in the class. Sample selection shuffles only ids and hashes.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs).selectExpr("*", "xxhash64(text) AS draw")
    valid_labels = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "label").dropna().distinct()
    )
    labelled = skew_aware_join(
        texts.selectExpr("doc_id", "draw", "octet_length(text) AS size"),
        valid_labels,
        ["doc_id"],
        "inner",
    )
    with StagingArea(spark) as staging:
        candidates = summarize(
            labelled, ["draw", "label"], "min(doc_id) AS doc_id", "max(size) AS size"
        )
        candidates = staging.stage(
            candidates.filter(f"size <= {limits.text_bytes // 8}")
        )
        class_sizes = staging.stage(
            summarize(candidates, ["label"], "count(*) AS class_size")
        )
        ranked = skew_aware_join(
            candidates, class_sizes, ["label"], "inner"
        ).selectExpr("*", "(draw / pow(2, 64) + 0.5) * class_size AS turn")
        sample = (
            ranked.filter(f"turn <= {2 * limits.rows}")
            .orderBy("turn", "label")
            .limit(limits.rows)
            .toArrow()
        )
    sample = sample.filter(
        pa.array(np.cumsum(sample["size"].to_numpy()) <= limits.text_bytes)
    )
    sampled_texts = texts.join(
        F.broadcast(spark.createDataFrame(sample, ranked.schema)), ["doc_id", "draw"]
    )
    return sampled_texts.select("text", "label", "draw", "class_size").distinct()


def collect_binary_examples(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Collect a sample for labels 0 and 1: texts, a positive-class mask and weights that undo class balancing."""
    binary_labels = labels.selectExpr(
        "doc_id", "try_cast(label AS int) AS label"
    ).filter("label IN (0, 1)")
    sample = (
        sample_labelled_texts(docs, binary_labels, limits)
        .toArrow()
        .sort_by([("draw", "ascending"), ("label", "ascending")])
    )
    classes = sample["label"].to_numpy()
    weights = sample["class_size"].to_numpy() / np.bincount(classes)[classes]
    return (
        sample["text"].combine_chunks(),
        classes == 1,
        weights * len(weights) / max(weights.sum(), 1),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit a ridge logistic regression and return its coefficients, intercept last; all zero for empty input."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(30):
        probs = sigmoid(design_matrix @ coefficients)
        gradient = design_matrix.T @ (weights * (probs - labels)) + ridge * coefficients
        hessian = (
            design_matrix.T * (weights * probs * (1 - probs))
        ) @ design_matrix + ridge * np.eye(len(gradient))
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


def predict_logistic(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Predict probabilities using coefficients from :func:`fit_logistic`."""
    return sigmoid((features * coefficients[:-1]).sum(axis=1) + coefficients[-1])
