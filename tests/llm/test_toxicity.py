import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from geosluice.llm.string_kernel import (
    DECAY,
    MAX_SKIPPED,
    SUBSEQUENCE,
    NystromApproximation,
)
from geosluice.llm.toxicity import fit_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    documents,
    labels,
    prose,
    values,
    with_conflicting_columns,
)

# The insults below are synthetic test data and are not directed at anyone.
INSULTS = ["idiot", "moron", "stupid", "worthless"]


def reference_kernel(left, right):
    def vectorize(word):
        padded, weights = f"#{word}#", Counter()
        for positions in combinations(range(len(padded)), SUBSEQUENCE):
            if (
                skipped := positions[-1] - positions[0] + 1 - SUBSEQUENCE
            ) <= MAX_SKIPPED:
                weights["".join(padded[i] for i in positions)] += DECAY**skipped
        return {
            key: weight / np.linalg.norm(list(weights.values()))
            for key, weight in weights.items()
        }

    return sum(
        weight * vectorize(right).get(key, 0) for key, weight in vectorize(left).items()
    )


@pytest.fixture(scope="module")
def model(spark):
    toxic = [
        f"{prose(n, 20)} {INSULTS[n % 4]} {prose(-n, 30)} {INSULTS[n % 3]}."
        for n in range(40)
    ]
    texts = [*toxic, *(prose(n) for n in range(100, 300)), prose(100), *EDGE_CASE_TEXTS]
    targets = [1] * len(toxic) + [0] * (len(texts) - len(toxic) - 1) + [None]
    return fit_toxicity_model(
        with_conflicting_columns(documents(spark, texts)), labels(spark, targets)
    )


def test_kernel_matches_sum_over_all_subsequences():
    landmarks = ["idiot", "banana", "éé"]
    words = ["idiot", "idxiot", "ananas", "éé", "worthless"]
    expected = [
        [reference_kernel(word, landmark) for landmark in landmarks] for word in words
    ]
    nystrom = NystromApproximation(pa.array(landmarks))
    assert np.allclose(nystrom.kernel(pa.array(words)), expected, atol=1e-5)
    assert np.allclose(
        nystrom.coordinates(pa.array(words))
        @ nystrom.coordinates(pa.array(landmarks)).T,
        expected,
        atol=1e-5,
    )


def test_fitted_kernel_svm_satisfies_optimality_conditions():
    words = pa.array([*INSULTS, *sorted(set(WORDS))[:30]])
    signs = np.where(np.arange(len(words)) < 4, 1, -1)
    nystrom = NystromApproximation(words)
    margins = nystrom.fit(words, signs, np.full(len(words), 5.0)).margins(words)
    duals = 5.0 * signs * np.maximum(1 - signs * margins, 0)
    assert np.allclose(
        np.maximum((nystrom.kernel(words) + 1) @ duals, -1), margins, atol=1e-3
    )


def test_classifies_unseen_texts_with_obfuscated_insults(spark, model):
    obfuscations = [
        "IDIOT, moron!",
        "i.d.i.o.t m*o*r*o*n",
        "s t u p i d and m o r o n",
        "stuupid worthxless",
    ]
    obfuscations.append(
        "ka" * 30 + "worthless" + "-" * 40 + "stupid" + "-" * 40 + "idiot"
    )
    toxic = [
        f"{prose(500 + n, 40)} {words} {prose(600 + n, 40)}"
        for n, words in enumerate(obfuscations)
    ]
    toxic.append(prose(700, 40_000) + " stupid moron, worthless idiot")
    scores = values(
        spark,
        [*toxic, prose(701, 40_000), *(prose(n) for n in range(800, 850))],
        model.score(),
    )
    assert min(scores[: len(toxic)]) >= 0.7 and max(scores[len(toxic) :]) < 0.2


def test_splitting_insults_with_whitespace_preserves_score(spark, model):
    # The obfuscated spellings are synthetic test data.
    spellings = [
        "idiot {} moron",
        "i. d. i. o. t {} m - o - r - o - n",
        "i  d  i  o  t {} m\no\nr\no\nn",
    ]
    spellings += ["id io t {} mo ro n", "i\tdiot {} mor\r\non"]
    texts = [
        f"{prose(900, 40)} {words.format(prose(901, 9))} {prose(902, 40)}"
        for words in spellings
    ]
    baseline_score, *split_scores = values(spark, texts, model.score())
    assert min(split_scores) >= 0.7 and split_scores == pytest.approx(
        [baseline_score] * len(split_scores), abs=0.01
    )
    assert (
        len(
            set(
                values(spark, ["worthless stupid", "worth less stu pid"], model.score())
            )
        )
        == 1
    )


def test_prefilter_has_no_false_negatives(model):
    parts = [
        *WORDS[:40],
        *(insult[:length] for insult in INSULTS for length in range(10)),
        "é",
        "梦",
    ]
    words = pa.array([left + right for left in parts for right in parts])
    is_positive = model.machine.margins(words) > 0
    is_candidate = model.machine.may_be_positive(words)
    assert (
        is_positive.any() and is_candidate[is_positive].all() and not is_candidate.all()
    )


def test_fragments_of_different_texts_are_not_joined(model):
    texts = ["ka id", "", "iot mo", "ron ka"]
    individual_scores = [model._probabilities(pa.array([text]))[0] for text in texts]
    assert list(model._probabilities(pa.array(texts))) == individual_scores


def test_edge_case_scores_are_low_and_deterministic(spark, model):
    scores = values(spark, EDGE_CASE_TEXTS * 2, model.score())
    assert (
        scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
        and scores[0] == scores[1]
    )
    assert 0 <= min(scores) and max(scores) < 0.2


def test_empty_or_single_class_training_set_gives_constant_score(spark):
    untrained_model = fit_toxicity_model(documents(spark, []), labels(spark, []))
    assert values(spark, [None, "idiot"], untrained_model.score()) == [0.5, 0.5]
    assert values(spark, [], untrained_model.score()) == []
    negative_only_model = fit_toxicity_model(
        documents(spark, [prose(1), None]), labels(spark, [0, 0])
    )
    (score,) = set(values(spark, [None, "idiot"], negative_only_model.score()))
    assert score < 0.5
    positive_only_model = fit_toxicity_model(
        documents(spark, INSULTS), labels(spark, [1] * len(INSULTS))
    )
    assert values(spark, [None, prose(1)], positive_only_model.score()) == [0.5, 0.5]


def test_fit_does_not_materialize_joined_fragments_for_all_texts(spark):
    short_words = [first + second for first in "bdfgk" for second in "aeiou"]
    texts = [f"{prose(n, 2_000, short_words)} {'idiot' * (n % 2)}" for n in range(600)]
    docs_df = documents(spark, texts)
    labels_df = labels(spark, [n % 2 for n in range(600)])
    tracemalloc.start()
    try:
        fitted_model = fit_toxicity_model(docs_df, labels_df)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 25 * sum(map(len, texts))
    assert [
        score >= 0.7 for score in values(spark, texts[:2], fitted_model.score())
    ] == [False, True]
