"""Toxicity filtering with a classifier chain (Read, Pfahringer, Holmes and Frank 2011).

Categories are predicted in sequence, each by a sparse logistic regression on the text's words and on the
probabilities of all earlier categories. Later models are trained on out-of-fold probabilities, so their weights
reflect how well the earlier models perform on unseen text.

Each regression uses only its top features by chi-squared statistic. Spark counts and ranks all features, and only the
selected ones are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.llm.arrays import RaggedArray
from cardsift.llm.batches import make_text_udf
from cardsift.llm.corpus import drop_null_ids, text_or_empty
from cardsift.llm.linear import (
    FEATURES,
    Regressor,
    SampleLimits,
    SparseWeights,
    StoredSample,
    document_frequencies,
    fit_logistic,
    build_indicator_features,
    sigmoid,
    stored_sample,
)
from cardsift.llm.words import (
    hash_strings,
    hash_word_shapes,
    ngrams,
    split_words,
    translate_bytes,
)
from cardsift.operators.versions import top_k_per_group

Numbers = TypeVar("Numbers", np.ndarray, Column)

STEM_LENGTHS = (3, 4, 5, 6)
CANDIDATE_FEATURES = 1000
FREQUENT_SHARE = 0.01

# Adaptive lasso (Zou 2006): a feature's penalty is (L1_PENALTY / chi-squared statistic) ** 2. Highly predictive
# features are barely shrunk, so a text can be flagged with fewer insults than the labelled examples had.
L1_PENALTY = 10.0

# Lower-cases ASCII letters and replaces non-alphanumeric ASCII with spaces.
_NORMALIZATION_TABLE = bytes(
    ord(chr(byte).lower()) if chr(byte).isalnum() else 32 for byte in range(128)
) + bytes(range(128, 256))


def word_features(texts: pa.Array) -> RaggedArray:
    """Build presence and high-frequency indicators for each text's words, word prefixes and word-shape bigrams.

    A prefix counts once per distinct word, which distinguishes variants of a slur from one repeated harmless word.
    """
    vocabulary, words = split_words(translate_bytes(texts, _NORMALIZATION_TABLE))
    vocabulary = pc.utf8_lower(vocabulary)
    sorted_word_ids = np.sort(words.row_numbers() << 32 | words.values).astype(np.int32)
    distinct = RaggedArray(sorted_word_ids, words.offsets).squeezed()
    stems = [
        distinct.through(
            _hash_low_cardinality(pc.utf8_slice_codeunits(vocabulary, 0, length))
        )
        for length in STEM_LENGTHS
    ]
    shape_bigrams = ngrams(hash_word_shapes(texts), 2).squeezed()
    frequency_thresholds = np.maximum(distinct.lengths * FREQUENT_SHARE, 2)
    return build_indicator_features(
        shape_bigrams,
        words.through(_hash_low_cardinality(vocabulary)),
        *stems,
        frequent_from=frequency_thresholds,
    )


def _hash_low_cardinality(strings: pa.Array) -> np.ndarray:
    encoded = strings.dictionary_encode()
    return hash_strings(encoded.dictionary).take(encoded.indices.to_numpy())


class CategoryModel(NamedTuple):
    """Logistic regression for one category, with weights for text features and earlier categories' probabilities."""

    on_text: SparseWeights
    on_earlier: np.ndarray

    @classmethod
    def fit(
        cls, features: RaggedArray, previous_probs: np.ndarray, labels: np.ndarray
    ) -> CategoryModel:
        candidates, chi2_scores = _select_top_features(features, labels)
        feature_to_index = np.full(FEATURES, -1, np.int16)
        feature_to_index[candidates] = np.arange(len(candidates))
        candidate_indices = features.keep(
            (feature_to_index >= 0)[features.values]
        ).through(feature_to_index)
        rows_by_feature = RaggedArray.of_lengths(
            candidate_indices.row_numbers()[
                np.argsort(candidate_indices.values, kind="stable")
            ],
            np.bincount(candidate_indices.values, minlength=len(candidates)),
        )
        penalties = (L1_PENALTY / chi2_scores) ** 2
        regressors = [
            Regressor.dense(np.ones(len(labels))),
            *(
                Regressor.dense(probabilities, ridge=1.0)
                for probabilities in previous_probs.T
            ),
            *(
                Regressor(rows_by_feature[i], np.ones(len(rows_by_feature[i])), penalty)
                for i, penalty in enumerate(penalties)
            ),
        ]
        bias, chain_weights, text_weights = np.split(
            fit_logistic(regressors, labels), [1, 1 + previous_probs.shape[1]]
        )
        return cls(
            SparseWeights(
                candidates[text_weights != 0],
                text_weights[text_weights != 0],
                float(bias[0]),
            ),
            chain_weights,
        )

    def predict(self, features: RaggedArray, previous_probs: np.ndarray) -> np.ndarray:
        return sigmoid(
            self.on_text.margins(features) + previous_probs @ self.on_earlier
        )


def _select_top_features(
    features: RaggedArray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most correlated with label 1 and their chi-squared statistics, highest first.

    Only positively correlated features are selected, so padding a toxic text with harmless words does not hide it.
    """
    positive_freqs = document_frequencies(features, labels == 1)
    feature_ids = np.flatnonzero(positive_freqs)
    total_freqs = (
        positive_freqs[feature_ids]
        + document_frequencies(features, labels == 0)[feature_ids]
    )
    excess, statistics = _chi_squared(
        positive_freqs[feature_ids], total_freqs, labels.sum(), len(labels)
    )
    chi2_scores = np.where(excess > 0, statistics, 0)
    top_indices = np.argsort(-chi2_scores, kind="stable")[
        : min(CANDIDATE_FEATURES, np.count_nonzero(chi2_scores))
    ]
    return feature_ids[top_indices], chi2_scores[top_indices]


def _chi_squared(
    positive_freqs: Numbers, total_freqs: Numbers, num_positives: float, num_rows: int
) -> tuple[Numbers, Numbers]:
    """Return each feature's observed minus expected count in positive rows, and its chi-squared statistic."""
    rate = num_positives / max(num_rows, 1)
    excess = positive_freqs - total_freqs * rate
    return excess, excess * excess / (
        total_freqs * (1 - total_freqs / max(num_rows, 1)) * rate * (1 - rate) + 0.1
    )


def _select_candidate_features(sample: StoredSample, folds: int) -> np.ndarray:
    """Return the features that ``_select_top_features`` selects in any fit of ``fit_category_models``.

    This includes the out-of-fold fits. A feature's statistic does not depend on other features, so each fit selects
    the same features from this subset as from the full set.
    """
    labels = [F.col(name) for name in sample.label_columns]
    labels_per_fit = labels + [
        F.when(sample.fold(folds) != fold, label)
        for label in labels[:-1]
        for fold in range(folds)
    ]
    counts = [(F.count_if(label == 1), F.count(label)) for label in labels_per_fit]
    totals = sample.rows.agg(*(F.array(*pair) for pair in counts)).first()
    chi2_tests = [_chi_squared(*pair, *total) for pair, total in zip(counts, totals)]
    chi2_scores = F.array(
        *(F.when(excess > 0, statistic) for excess, statistic in chi2_tests)
    )
    by_feature = (
        sample.occurrences().groupBy("feature").agg(chi2_scores.alias("strengths"))
    )
    positive_features = by_feature.select(
        "feature", F.posexplode("strengths").alias("fit", "strength")
    ).where("strength > 0")
    top_features = top_k_per_group(
        positive_features, "fit", [F.desc("strength"), "feature"], CANDIDATE_FEATURES
    )
    return np.unique(top_features.select("feature").toArrow()["feature"].to_numpy())


def fit_category_models(
    features: RaggedArray, labels: np.ndarray, folds: np.ndarray
) -> list[CategoryModel]:
    """Fit one model per column of ``labels``. Rows missing a category's label are excluded from that model only."""
    models, previous_probs = [], np.empty((len(features), 0))

    def fit_subset(train_mask: np.ndarray, targets: np.ndarray) -> CategoryModel:
        rows = np.flatnonzero(train_mask & ~np.isnan(targets))
        return CategoryModel.fit(
            features.take(rows), previous_probs[rows], targets[rows]
        )

    for targets in labels.T:
        models.append(fit_subset(np.ones(len(targets), bool), targets))
        if len(models) < labels.shape[1]:
            out_of_fold = np.empty(len(targets))
            for fold in np.unique(folds):
                held_out = np.flatnonzero(folds == fold)
                model = fit_subset(folds != fold, targets)
                out_of_fold[held_out] = model.predict(
                    features.take(held_out), previous_probs[held_out]
                )
            previous_probs = np.column_stack([previous_probs, out_of_fold])
    return models


@dataclass(frozen=True)
class ToxicityChain:
    """A classifier chain that predicts probabilities for ``categories`` from the full, untruncated text.

    Null text is scored as empty, and identical texts get identical scores. A category with no training labels gets
    probability 0.5, which rejects nothing at the default threshold.
    """

    categories: tuple[str, ...]
    links: tuple[CategoryModel, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        folds: int = 3,
        limits: SampleLimits = SampleLimits(),
    ) -> ToxicityChain:
        """Fit the 0/1 columns ``categories`` of ``labels``, in that order, on a sample capped by ``limits``."""
        with stored_sample(docs, labels, categories, word_features, limits) as stored:
            sample = stored.narrowed(
                _select_candidate_features(stored, folds)
            ).collect()
        return cls(
            tuple(categories),
            tuple(
                fit_category_models(sample.features, sample.labels, sample.folds(folds))
            ),
        )

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per category."""
        features = word_features(texts)
        probabilities = np.empty((len(texts), 0))
        for model in self.links:
            probabilities = np.column_stack(
                [probabilities, model.predict(features, probabilities)]
            )
        return probabilities

    def score(
        self, docs: DataFrame, banned: Sequence[str], threshold: float = 0.5
    ) -> DataFrame:
        """Return doc_id, score (maximum probability over the ``banned`` categories), rejected and each p_<category>."""
        scored = drop_null_ids(docs).select(
            F.col("doc_id").cast("bigint"), self._probabilities(docs).alias("p")
        )
        score = self._highest(F.col("p"), banned)
        category_cols = [
            F.col("p")[i].alias(f"p_{name}") for i, name in enumerate(self.categories)
        ]
        return scored.select(
            "doc_id",
            score.alias("score"),
            (score > threshold).alias("rejected"),
            *category_cols,
        )

    def remove(
        self, docs: DataFrame, banned: Sequence[str], threshold: float = 0.5
    ) -> DataFrame:
        """Return the rows that ``score`` accepts, keeping all columns. Requires no shuffle."""
        return drop_null_ids(docs).where(
            self._highest(self._probabilities(docs), banned) <= threshold
        )

    def _probabilities(self, docs: DataFrame) -> Column:
        def predict(texts: pa.Array) -> pa.Array:
            rows = pa.FixedSizeListArray.from_arrays(
                self.predict(texts).ravel(), len(self.links)
            )
            return rows.cast(pa.list_(pa.float64()))

        return make_text_udf(docs.sparkSession, predict, "array<double>")(
            F.make_valid_utf8(text_or_empty())
        )

    def _highest(self, probabilities: Column, banned: Sequence[str]) -> Column:
        banned_indices = [self.categories.index(name) for name in banned]
        return F.array_max(F.filter(probabilities, lambda _, i: i.isin(banned_indices)))
