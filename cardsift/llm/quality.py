"""Text quality classifier using an SVM with naive Bayes features (NBSVM, Wang and Manning 2012).

Each n-gram indicator is scaled by its log-count ratio between good and bad texts. A linear model with hinge loss is
fitted to those features by dual coordinate descent (Hsieh et al. 2008), and its margins are calibrated to
probabilities with a sigmoid fitted to out-of-fold margins (Platt 1999).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.llm.arrays import RaggedArray, ranges, mix64
from cardsift.llm.batches import map_slices
from cardsift.llm.corpus import select_texts
from cardsift.llm.linear import (
    FEATURES,
    Regressor,
    Sample,
    SampleLimits,
    SparseWeights,
    document_frequencies,
    fit_logistic,
    build_indicator_features,
    collect_labelled_sample,
    sigmoid,
    weighted_sums,
)
from cardsift.llm.words import hash_word_shapes, hash_words, ngrams

MIN_DOCUMENT_FREQUENCY = 2
REPEATED_NGRAM_SIZE = 4


def ngram_features(texts: pa.Array) -> RaggedArray:
    """Build indicator features for word unigrams and bigrams, and for word-shape n-grams up to trigrams.

    A word shape reduces a word to its character pattern, so ``Hello!!`` becomes ``Aa!``, and is flagged if the word
    starts a repeated n-gram. Shapes distinguish menus, all-caps text and repetition from prose in any language.
    """
    words = hash_words(pc.ascii_lower(texts))
    shapes = RaggedArray(
        mix64(hash_word_shapes(texts).values + _starts_repeated_ngram(words)),
        words.offsets,
    )
    return build_indicator_features(
        words, ngrams(words, 2), shapes, ngrams(shapes, 2), ngrams(shapes, 3)
    )


def _starts_repeated_ngram(words: RaggedArray) -> np.ndarray:
    """Return a mask of the words that start an n-gram seen earlier in the same text."""
    ngram_hashes = ngrams(words, REPEATED_NGRAM_SIZE)
    positions = ranges(words.offsets[:-1], ngram_hashes.lengths)
    position_bits = len(words.values).bit_length()
    keys = np.sort(
        (ngram_hashes.values.view(np.int64) + ngram_hashes.row_numbers())
        << position_bits
        | positions
    )
    is_repeat = np.zeros(len(words.values), bool)
    is_repeat[
        keys[1:][np.diff(keys >> position_bits) == 0] & (1 << position_bits) - 1
    ] = True
    return is_repeat


def log_count_ratios(features: RaggedArray, is_good: np.ndarray) -> np.ndarray:
    """Return each feature's log ratio of smoothed occurrence rates in good versus bad texts, or 0 if it is rare."""
    good_counts = document_frequencies(features, is_good)
    bad_counts = document_frequencies(features, ~is_good)
    frequent_ids = np.flatnonzero(good_counts + bad_counts >= MIN_DOCUMENT_FREQUENCY)
    smoothing = 2 / max(len(is_good), 1)
    good_rate = good_counts[frequent_ids] / max(is_good.sum(), 1) + smoothing
    bad_rate = bad_counts[frequent_ids] / max((~is_good).sum(), 1) + smoothing
    ratios = np.zeros(FEATURES, np.float32)
    ratios[frequent_ids] = np.log(good_rate / bad_rate)
    return ratios


def fit_linear_svm(
    features: RaggedArray,
    scales: np.ndarray,
    is_good: np.ndarray,
    cost: float,
    max_sweeps: int = 40,
    tolerance: float = 0.05,
) -> SparseWeights:
    """Fit a linear SVM on indicators multiplied by ``scales``, treating the bias as a constant feature of 1.

    Each step solves the dual problem exactly for one row. Most sweeps visit only rows whose dual variable is
    strictly within its bounds. Training converges when a full sweep finds all violations below ``tolerance``.
    """
    signs = np.where(is_good, 1.0, -1.0).tolist()
    squared_scales = scales**2
    hessian_diag = (weighted_sums(features, squared_scales) + 1).tolist()
    weights = np.zeros(FEATURES, np.float32)
    bias = 0.0
    alphas = np.zeros(len(signs))
    rng = np.random.default_rng(0)
    for sweep in range(max_sweeps):
        is_full_sweep, max_violation = sweep % 8 == 0, 0.0
        active_rows = np.flatnonzero(is_full_sweep | (alphas > 0) & (alphas < cost))
        for row in rng.permutation(active_rows).tolist():
            feature_ids = features[row]
            old_alpha = float(alphas[row])
            gradient = signs[row] * (float(weights.take(feature_ids).sum()) + bias) - 1
            new_alpha = min(max(old_alpha - gradient / hessian_diag[row], 0.0), cost)
            if new_alpha != old_alpha:
                max_violation, alphas[row] = (
                    max(max_violation, abs(gradient)),
                    new_alpha,
                )
                weights[feature_ids] += (
                    (new_alpha - old_alpha)
                    * signs[row]
                    * squared_scales.take(feature_ids)
                )
                bias += (new_alpha - old_alpha) * signs[row]
        if is_full_sweep and max_violation < tolerance:
            break
    nonzero_ids = np.flatnonzero(weights).astype(np.int32)
    return SparseWeights(nonzero_ids, weights[nonzero_ids], bias)


@dataclass(frozen=True)
class QualityClassifier:
    """Predicts the probability that a document is good quality from its text alone, without truncation.

    Null text is scored as empty text, and identical texts get identical scores. With no labels every score is 0.5;
    with labels from a single class, scores are biased toward that class.
    """

    machine: SparseWeights
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str,
        cost: float = 0.01,
        folds: int = 3,
        limits: SampleLimits = SampleLimits(),
    ) -> QualityClassifier:
        """Train on the 0/1 ``label_col`` of ``labels``, sampling up to ``limits``. Null labels are skipped."""
        return cls.of_sample(
            collect_labelled_sample(docs, labels, [label_col], ngram_features, limits),
            cost,
            folds,
        )

    @classmethod
    def of_sample(cls, sample: Sample, cost: float, folds: int) -> QualityClassifier:
        is_good = sample.labels[:, 0] == 1
        fold_ids = sample.folds(folds)

        def fit_nbsvm(features: RaggedArray, labels: np.ndarray) -> SparseWeights:
            return fit_linear_svm(
                features, log_count_ratios(features, labels), labels, cost
            )

        margins = np.zeros(len(is_good))
        for fold in np.unique(fold_ids):
            holdout_rows = np.flatnonzero(fold_ids == fold)
            train_rows = np.flatnonzero(fold_ids != fold)
            model = fit_nbsvm(sample.features.take(train_rows), is_good[train_rows])
            margins[holdout_rows] = model.margins(sample.features.take(holdout_rows))
        smoothed_labels = np.where(
            is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
        )
        regressors = [
            Regressor.dense(np.ones(len(margins))),
            Regressor.dense(np.tanh(margins)),
        ]
        intercept, slope = fit_logistic(
            regressors, smoothed_labels, max_sweeps=200, tolerance=1e-4
        )
        return cls(
            fit_nbsvm(sample.features, is_good),
            max(float(slope), 0.0),
            float(intercept),
        )

    def predict(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            self.slope * np.tanh(self.machine.margins(ngram_features(texts)))
            + self.intercept
        )

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return doc_id, score and predicted (1 if score >= ``threshold``) for each row, without a shuffle."""

        def score_slice(batch: pa.RecordBatch) -> dict:
            return {"doc_id": batch["doc_id"], "score": self.predict(batch["text"])}

        scores = map_slices(
            select_texts(docs), score_slice, "doc_id bigint, score double"
        )
        return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
