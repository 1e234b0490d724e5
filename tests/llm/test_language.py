from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from geosluice.llm.language import (
    CharacterModel,
    extract_char_ngrams,
    fit_language_identifier,
    ngram_probabilities,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    documents,
    labels,
    prose,
    values,
    vocabulary,
    with_conflicting_columns,
)

LANGUAGES = {
    "kn": WORDS,
    "ol": vocabulary("ol ist um ri pé sto ka mo"),
    "ωμ": vocabulary("ωμ αλ φα το νι"),
}
UNKNOWN_LANGUAGE_WORDS = vocabulary("qui jox dri plu czy wh")


def reference_probability(counts, ngram):
    if not ngram:
        return 2.0**-16
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(n) for n in (1, 2))
    discount = min(max(n1 / max(n1 + 2 * n2, 1), 0.1), 0.9)
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def fit(spark, languages):
    doc_langs = [lang for lang in languages for _ in range(60)]
    texts = [prose(n, 10 + n % 70, LANGUAGES[lang]) for n, lang in enumerate(doc_langs)]
    labels_df = labels(spark, [*doc_langs, None, "letterless", languages[0]], "string")
    return fit_language_identifier(
        with_conflicting_columns(
            documents(spark, [*texts, prose(0, 50, UNKNOWN_LANGUAGE_WORDS), "42", None])
        ),
        labels_df,
    )


@pytest.fixture(scope="module")
def identifier(spark):
    return fit(spark, list(LANGUAGES))


def test_hashed_model_matches_reference_kneser_ney():
    text = prose(1, 200).replace(".", "")
    ngrams, ngram_indices, _ = extract_char_ngrams(
        pa.array([text.upper().replace(" ", " 7, ")]), 3
    )
    padded = f"  {text} ".replace(" ", "\0")
    counts = Counter(padded[i : i + 3] for i in range(len(padded) - 2))
    query_ngrams = [*list(counts)[:40], "kaq", "qqa", "qqq"]
    model = CharacterModel.from_counts(ngrams, np.bincount(ngram_indices))
    (actual,) = ngram_probabilities(
        [model], np.array([list(map(ord, ngram)) for ngram in query_ngrams], np.uint32)
    )
    assert actual == pytest.approx(
        [reference_probability(counts, ngram) for ngram in query_ngrams], rel=1e-5
    )
    (distribution,) = ngram_probabilities(
        [model], np.array([(107, 97, code) for code in range(2**16)], np.uint32)
    )
    assert distribution.sum() == pytest.approx(1, abs=1e-5)


def test_classifies_unseen_texts_and_rejects_unknown_languages(spark, identifier):
    expected_langs = list(LANGUAGES) * 10
    texts = [
        prose(900 + n, 12, LANGUAGES[lang]) for n, lang in enumerate(expected_langs)
    ]
    *predictions, unknown_language, unknown_script = values(
        spark,
        [*texts, prose(1, 40, UNKNOWN_LANGUAGE_WORDS), "梦 梦梦"],
        identifier.identify(),
    )
    assert [(row.lang, row.rejected) for row in predictions] == [
        (lang, False) for lang in expected_langs
    ]
    assert min(row.score for row in predictions) > 0.5
    assert (
        unknown_language.rejected
        and unknown_script.rejected
        and {unknown_language.lang, unknown_script.lang} <= set(LANGUAGES)
    )


def test_prediction_uses_full_text(spark, identifier):
    (prediction,) = values(
        spark,
        [f"{prose(1, 5_000)} {prose(2, 60_000, LANGUAGES['ol'])}"],
        identifier.identify(),
    )
    assert prediction.lang == "ol"


def test_fit_counts_each_labelled_text_once_in_large_corpus(spark):
    texts = [
        f"{chr(0x4E00 + n // 200)}{chr(0x5E00 + n % 200)} ka" for n in range(21_000)
    ]
    docs = documents(spark, [*texts, texts[0], "unlabelled"])
    fitted = fit_language_identifier(
        docs.union(docs.filter("doc_id < 9")), labels(spark, ["zh"] * 21_001, "string")
    )
    ngrams, ngram_indices, _ = extract_char_ngrams(pa.array(texts), 4)
    for actual, expected in zip(
        fitted.models["zh"],
        CharacterModel.from_counts(ngrams, np.bincount(ngram_indices)),
    ):
        assert np.array_equal(actual, expected)


def test_texts_without_letters_are_undetermined(spark, identifier):
    for text, prediction in zip(
        EDGE_CASE_TEXTS * 2, values(spark, EDGE_CASE_TEXTS * 2, identifier.identify())
    ):
        if any(map(str.isalpha, text or "")):
            assert prediction.lang in LANGUAGES and 0 <= prediction.score <= 1
        else:
            assert prediction == ("und", 0, True, None)


def test_single_language_model_rejects_unknown_language(spark):
    predictions = values(
        spark,
        [prose(999), prose(1, 80, UNKNOWN_LANGUAGE_WORDS)],
        fit(spark, ["kn"]).identify(),
    )
    assert [row.rejected for row in predictions] == [False, True]


def test_ties_are_broken_alphabetically(spark):
    tied_identifier = fit_language_identifier(
        documents(spark, ["same text"] * 2), labels(spark, ["b", "a"], "string")
    )
    assert values(spark, ["some text"], tied_identifier.identify())[0][:3] == (
        "a",
        0.25,
        False,
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_identifier = fit_language_identifier(
        documents(spark, []), labels(spark, [], "string")
    )
    assert values(spark, ["words", None], empty_identifier.identify()) == [
        ("und", 0, False, None),
        ("und", 0, True, None),
    ]
    assert values(spark, [], empty_identifier.identify()) == []
