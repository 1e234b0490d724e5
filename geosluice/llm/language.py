"""Language identification using interpolated Kneser-Ney character models, with calibrated rejection.

Text is lowercased and each run of non-letters is collapsed to one boundary marker, so digits,
punctuation and layout carry no signal. Tasks count the n-grams of all labelled texts and Spark
aggregates the counts. A model is a sorted array of n-gram hashes with two parallel weight arrays,
searched once per distinct n-gram in a block. The prediction is the language with the lowest
cross-entropy (bits per character).
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geosluice.functions.sql import is_one_of, literal
from geosluice.llm.arrays import (
    GOLDEN,
    search_sorted,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
)
from geosluice.llm.texts import (
    to_binary_array,
    lowercase_code_points,
    select_id_and_text,
    map_texts,
    text_blocks,
    utf8_buffers,
)
from geosluice.llm.training import fit_logistic, predict_logistic
from geosluice.operators.relational import (
    prefilter_by_bitmap,
    skew_aware_join,
    summarize,
)
from geosluice.storage import StagingArea

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang string, score double, rejected boolean, bits_per_char double"
_UNSEEN_CHAR_PROBABILITY = 2.0**-16
_BLOCK_BYTES = 1 << 20
_NGRAM_COUNTS_SCHEMA = "label string, held_back boolean, gram binary, uses bigint"
# Hold out a fifth of each language's texts for calibration, unless the language has too few examples.
_FOLDS, _FEWEST_TO_CALIBRATE = 5, 10


class CharacterModel(NamedTuple):
    """A character n-gram model for one language, where ``P(c | h) = share[hc] + backoff[h] * P(c | h[1:])``."""

    hashes: np.ndarray
    share: np.ndarray
    backoff: np.ndarray

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Build a smoothed model from the counts of distinct n-grams, given as rows of code points."""
        discounted_probs, backoffs = [], []
        while ngrams.shape[1]:
            singletons = (counts == 1).sum()
            doubletons = (counts == 2).sum()
            discount = np.clip(
                singletons / max(singletons + 2 * doubletons, 1), 0.1, 0.9
            )
            contexts, context_ids = np.unique(
                _hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            discounted_probs.append(
                (_hash_ngrams(ngrams), (counts - discount) / totals[context_ids])
            )
            backoffs.append((contexts, discount * np.bincount(context_ids) / totals))
            # Lower orders use continuation counts (distinct preceding characters) instead of raw frequencies.
            _, first_indices, counts = np.unique(
                _hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[first_indices, 1:]
        hashes = np.unique(
            np.concatenate([keys for keys, _ in discounted_probs + backoffs])
        )
        model = cls(
            hashes, np.zeros(len(hashes), np.float32), np.ones(len(hashes), np.float32)
        )
        for weights, entries in (
            (model.share, discounted_probs),
            (model.backoff, backoffs),
        ):
            for keys, values in entries:
                weights[np.searchsorted(hashes, keys)] = values
        return model


def ngram_probabilities(
    models: list[CharacterModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """For each model, yield the probability of each n-gram's last character given the preceding ones."""
    suffixes = [ngrams[:, start:] for start in reversed(range(ngrams.shape[1]))]
    keys = np.array(
        [[_hash_ngrams(suffix), _hash_ngrams(suffix[:, :-1])] for suffix in suffixes]
    )
    unique_keys, key_ids = np.unique(keys, return_inverse=True)
    for model in models:
        indices, found = search_sorted(model.hashes, unique_keys)
        discounted_probs = np.where(found, model.share[indices], 0)
        backoff = np.where(found, model.backoff[indices], 1)
        probs = np.full(len(ngrams), _UNSEEN_CHAR_PROBABILITY)
        for ngram_ids, context_ids in key_ids.reshape(keys.shape):
            probs = discounted_probs[ngram_ids] + backoff[context_ids] * probs
        yield probs


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models, with calibration parameters fitted on held-out texts.

    ``usual_bits`` is each language's baseline bits per character, ``familiarity`` holds the logistic
    coefficients for the excess over that baseline, and ``sharpness`` is the inverse temperature of
    the softmax over languages.
    """

    order: int
    models: dict[str, CharacterModel]
    usual_bits: np.ndarray
    familiarity: np.ndarray
    sharpness: float = 1.0

    def identify(
        self, text: Column | str = "text", min_known_prob: float = 0.1
    ) -> Column:
        """Classify the full text, returning a struct of ``lang``, ``score``, ``rejected`` and ``bits_per_char``.

        ``lang`` is the most likely language, with ties broken by name, and ``score`` is the probability
        that it is correct. A text is ``rejected`` if its probability of being in any known language is
        below ``min_known_prob``, so a mix of two known languages scores low but is not rejected.

        Null texts and texts without letters are labelled ``und``, score 0 and are rejected. If there
        are no trained models, all other texts are also labelled ``und`` but are not rejected.
        """
        return map_texts(
            text,
            partial(self._verdicts, min_known_prob),
            _PREDICTION_SCHEMA,
            _BLOCK_BYTES,
        )

    def _verdicts(self, min_known_prob: float, texts: pa.Array) -> pa.Array:
        best, (known_prob, score, bits) = np.zeros(len(texts), int), np.zeros(
            (3, len(texts))
        )
        has_letters = np.array(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        )
        scorable = has_letters & bool(self.models)
        if scorable.any():
            entropies, lengths = self._cross_entropies(texts)
            best = entropies.argmin(axis=1)
            bits = entropies.min(axis=1)
            known_prob = scorable * predict_logistic(
                _calibration_features(bits - self.usual_bits[best], lengths),
                self.familiarity,
            )
            odds = np.exp(
                (bits[:, None] - entropies)
                * self.sharpness
                * _length_confidence(lengths)[:, None]
            )
            score = known_prob / odds.sum(axis=1)
        lang = pa.array([*self.models, UNDETERMINED]).take(
            np.where(scorable, best, len(self.models))
        )
        columns = [
            lang,
            score,
            ~has_letters | scorable & (known_prob < min_known_prob),
            pa.array(bits, mask=~scorable),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang", "score", "rejected", "bits_per_char"]
        )

    def _cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bits per character for each text and language, and each text's normalised length."""
        ngrams, ngram_ids, offsets = extract_char_ngrams(texts, self.order)
        model_probs = ngram_probabilities(list(self.models.values()), ngrams)
        bits = np.column_stack(
            [
                list_sums((-np.log2(probs)).take(ngram_ids), offsets)
                for probs in model_probs
            ]
        )
        return bits / np.maximum(np.diff(offsets), 1)[:, None], np.diff(offsets)


def fit_language_identifier(
    docs: DataFrame, labels: DataFrame, *, order: int = 4
) -> LanguageIdentifier:
    """Train a language identifier on the full text of every document in ``labels`` (doc_id, label).

    N-grams are not pruned, so the models sent to tasks grow with the number of distinct n-grams.
    Null labels, texts without letters and extra columns are ignored, and texts are deduplicated
    per label. Empty inputs produce an identifier with no models.
    """
    texts = select_id_and_text(docs).selectExpr("*", "xxhash64(text) AS digest")
    valid_labels = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "string(label) AS label")
        .dropna()
        .distinct()
    )
    with StagingArea(docs.sparkSession) as staging:
        labelled = skew_aware_join(
            texts.drop("text"), valid_labels, ["doc_id"], "inner"
        )
        deduped = staging.stage(
            summarize(labelled, ["digest", "label"], "min(doc_id) AS doc_id")
        )
        eligible_labels = [
            label
            for label, count in deduped.groupBy("label").count().collect()
            if count >= _FEWEST_TO_CALIBRATE
        ]
        is_holdout = (
            f"{is_one_of('label', eligible_labels)} AND pmod(digest, {_FOLDS}) = 0"
        )

        examples = _join_texts(deduped, texts).selectExpr(
            "text", "label", f"{is_holdout} AS held_back"
        )
        partial_counts = examples.sortWithinPartitions("label", "held_back").mapInArrow(
            partial(_count_ngrams, order), _NGRAM_COUNTS_SCHEMA
        )
        agg_exprs = "sum(uses) AS uses", "sum(if(held_back, 0, uses)) AS other_uses"
        counts = summarize(partial_counts, ["gram", "label"], *agg_exprs).toArrow()

        models = _build_models(counts, "uses", order)
        # A language with letters only in held-out texts has no training-split model and is excluded from calibration.
        train_models = _build_models(counts, "other_uses", order)
        uncalibrated = LanguageIdentifier(
            order, models | train_models, np.zeros(len(models)), np.zeros(3)
        )
        holdout = _join_texts(
            deduped.filter(f"{is_holdout} AND {is_one_of('label', train_models)}"),
            texts,
        )
        return replace(_calibrate(uncalibrated, holdout, staging), models=models)


def extract_char_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams as rows, the index of the n-gram ending at each character, and the text offsets."""
    codes, offsets = lowercase_code_points(
        texts, lambda char: unicodedata.category(char)[0] in "LM"
    )
    keep_mask = codes != 0
    keep_mask[1:] |= codes[:-1] != 0
    lengths = list_sums(keep_mask, offsets, np.int64)
    offsets = lengths_to_offsets(lengths)
    padded = np.insert(codes[keep_mask], offsets.repeat(order), 0)
    windows = sliding_window_view(padded, order)
    starts = concat_ranges(offsets[:-1] + order * np.arange(len(lengths)) + 1, lengths)
    encoded = pa.array(_hash_ngrams(windows)[starts]).dictionary_encode()
    ngram_ids = encoded.indices.to_numpy().astype(np.intp)
    ngram_starts = np.zeros(len(encoded.dictionary), np.intp)
    ngram_starts[ngram_ids] = starts
    return windows[ngram_starts], ngram_ids, offsets


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.full(len(ngrams), GOLDEN)
    for characters in ngrams.T:
        hashes += characters
        hashes *= GOLDEN
    return hashes


def _join_texts(selected: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each distinct ``(doc_id, digest, label)`` to its text, prefiltering ``texts`` to minimise the shuffle."""
    joined = prefilter_by_bitmap(texts, selected, "doc_id").join(
        selected.hint("merge"), ["doc_id", "digest"]
    )
    return joined.dropDuplicates(["doc_id", "digest", "label"])


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches, _BLOCK_BYTES):
        for label, is_holdout in product(
            batch["label"].unique(), batch["held_back"].unique()
        ):
            group_mask = pc.and_(
                pc.equal(batch["label"], label),
                pc.equal(batch["held_back"], is_holdout),
            )
            if group_mask.true_count:
                ngrams, ngram_ids, _ = extract_char_ngrams(
                    batch["text"].filter(group_mask), order
                )
                packed = to_binary_array(
                    ngrams.ravel(), order * np.arange(len(ngrams) + 1)
                )
                group_cols = {
                    "label": pa.repeat(label, len(ngrams)),
                    "held_back": pa.repeat(is_holdout, len(ngrams)),
                }
                yield pa.record_batch(
                    {**group_cols, "gram": packed, "uses": np.bincount(ngram_ids)}
                )


def _build_models(
    counts: pa.Table, count_col: str, order: int
) -> dict[str, CharacterModel]:
    """Build a model for each language with positive counts in ``count_col``, sorted by language name."""
    models = {}
    counts = counts.filter(pc.field(count_col) > 0)
    for lang in sorted(counts["label"].unique().to_pylist()):
        lang_counts = counts.filter(pc.field("label") == lang)
        ngrams = (
            utf8_buffers(lang_counts["gram"].combine_chunks())[0]
            .view(np.uint32)
            .reshape(-1, order)
        )
        models[lang] = CharacterModel.from_counts(
            ngrams, lang_counts[count_col].to_numpy()
        )
    return models


def _length_confidence(lengths: np.ndarray) -> np.ndarray:
    """Return a weight that discounts short texts, whose cross-entropy is less reliable."""
    return np.sqrt(lengths / (lengths + 10))


def _calibration_features(excess_bits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [excess_bits * _length_confidence(lengths), _length_confidence(lengths)]
    )


def _calibrate(
    identifier: LanguageIdentifier, holdout: DataFrame, staging: StagingArea
) -> LanguageIdentifier:
    """Calibrate on held-out texts, using reversed texts as a proxy for unknown languages.

    Without held-out texts, the identifier stays uncalibrated and does not reject unknown languages.
    """
    languages = list(identifier.models)
    if not languages:
        return identifier

    def score_texts(texts: pa.Array) -> pa.Array:
        forward, lengths = identifier._cross_entropies(texts)
        backward, _ = identifier._cross_entropies(pc.utf8_reverse(texts))
        columns = [
            _length_confidence(lengths),
            pa.array(list(forward)),
            pa.array(list(backward)),
        ]
        return pa.StructArray.from_arrays(columns, ["trust", "forward", "backward"])

    bits = map_texts(
        "text",
        score_texts,
        "trust double, forward array<double>, backward array<double>",
        _BLOCK_BYTES,
    )
    label_index = F.expr(f"int(array_position({literal(languages)}, label)) - 1 AS own")
    scored = (
        staging.stage(holdout.select(label_index, bits.alias("bits")))
        .select("own", "bits.*")
        .filter("trust > 0")
    )
    # Round to limit the number of distinct values the median aggregate has to track.
    label_bits = scored.selectExpr("own", "round(forward[own], 4) AS bits")
    if not (medians := dict(label_bits.rollup("own").agg(F.median("bits")).collect())):
        return identifier
    baselines = [medians.get(index, medians[None]) for index in range(len(languages))]

    def excess_bits_expr(bits: str) -> str:
        return f"(array_min({bits}) - {literal(baselines)}[array_position({bits}, array_min({bits})) - 1]) * trust"

    coefficients = _fit_paired_logistic(
        scored,
        [excess_bits_expr("forward"), "trust"],
        [excess_bits_expr("backward"), "trust"],
    )
    margin = "(array_min(transform(forward, (bits, n) -> if(n = own, backward[n], bits))) - forward[own]) * trust"
    inverse_temperature, _ = _fit_paired_logistic(scored, [margin], [f"-{margin}"])
    return replace(
        identifier,
        usual_bits=np.array(baselines),
        familiarity=coefficients,
        sharpness=max(inverse_temperature, 0),
    )


def _fit_paired_logistic(
    df: DataFrame, positive: list[str], negative: list[str]
) -> np.ndarray:
    """Fit a logistic regression in which each row contributes one positive and one negative example.

    Features are rounded to two decimals and aggregated in Spark, so the size of the collected data
    depends on the feature range rather than the row count.
    """
    class_exprs = (
        ", ".join(f"round({feature}, 2)" for feature in features)
        for features in (negative, positive)
    )
    examples = df.selectExpr(
        "posexplode(array(array({}), array({}))) AS (side, features)".format(
            *class_exprs
        )
    )
    labels, features, weights = map(
        np.array, zip(*sorted(examples.groupBy("side", "features").count().collect()))
    )
    return fit_logistic(features, labels == 1, weights, ridge=1.0)
