"""Tests for the toxicity chain and the quality classifier. Nonsense words stand in for insults and threats."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardsift.llm import jobs, toxicity
from cardsift.llm.arrays import RaggedArray
from cardsift.llm.corpus import fold
from cardsift.llm.linear import (
    FEATURES,
    Regressor,
    SampleLimits,
    fit_logistic,
    collect_labelled_sample,
    sigmoid,
)
from cardsift.llm.quality import QualityClassifier, fit_linear_svm, log_count_ratios
from cardsift.llm.toxicity import ToxicityChain, fit_category_models, word_features
from tests.llm.corpora import make_corpus_df, edge_case_rows, random_text, write_corpus
from tests.support.frames import collect_column_by_key, read_table, collect_rows


def read_labels(data_dir, label_col):
    return {row["doc_id"]: row[label_col] for row in read_table(data_dir, "labels")}


def flagged_fraction(predictions, true_labels, label):
    return np.mean(
        [
            predictions[doc_id]
            for doc_id in predictions.keys() & true_labels.keys()
            if true_labels[doc_id] == label
        ]
    )


def test_chain_has_high_recall_and_low_false_positive_rate_on_holdout(
    spark, large_sample_dir
):
    docs, labels_df = (
        jobs.read_table(spark, large_sample_dir, name)
        for name in ("documents", "labels")
    )
    train_labels_df = labels_df.where(fold(5) != 0).withColumn(
        "spam", 1 - F.col("quality")
    )
    scores_df = ToxicityChain.fit(docs, train_labels_df, ["spam", "toxic"]).score(
        docs.where(fold(5) == 0), ["toxic"]
    )
    rejected = collect_column_by_key(scores_df, "rejected", "doc_id")
    true_labels = read_labels(large_sample_dir, "toxic")
    assert flagged_fraction(rejected, true_labels, 1) >= 0.9
    assert flagged_fraction(rejected, true_labels, 0) <= 0.01


def test_three_category_chain_handles_missing_labels_and_edge_cases(spark):
    rng = Random(2)
    category_flags = [(n, int(n % 3 == 0), int(n % 4 == 0)) for n in range(600)]
    rows = [
        (n, f"{random_text(rng, 15)} {'zorblat' * insult} {'quaffle' * threat}")
        for n, insult, threat in category_flags
    ]
    label_rows = [
        (n, insult if n % 7 else None, threat, insult * threat)
        for n, insult, threat in category_flags
    ]
    labels_df = spark.createDataFrame(
        [*label_rows, (None, 1, 1, 1)],
        "doc_id long, insult int, threat int, severe int",
    )
    chain = ToxicityChain.fit(
        make_corpus_df(spark, rows), labels_df, ["insult", "threat", "severe"]
    )

    docs = make_corpus_df(
        spark,
        [
            (1, random_text(rng, 30_000) + " zorblats"),
            (2, "quaffle, Zorblat!"),
            *edge_case_rows(10),
        ],
    )
    scores = collect_rows(chain.score(docs, ["insult", "threat"]))
    assert sorted(row["doc_id"] for row in scores) == [1, 2, 10, 11, 12, 13, 14, 15, 15]
    assert {row["doc_id"] for row in scores if row["rejected"]} == {1, 2}
    assert {row["doc_id"] for row in scores if row["p_severe"] > 0.5} == {2}
    filtered_df = chain.remove(docs, ["severe"])
    assert filtered_df.columns == docs.columns
    assert sorted(row["doc_id"] for row in collect_rows(filtered_df)) == [
        1,
        10,
        11,
        12,
        13,
        14,
        15,
        15,
    ]


def make_rare_word_corpus(spark, num_words):
    """Create documents and labels. Nearly every word is rare, so most features are uninformative and many tie."""
    rng = Random(5)
    category_flags = [(n, int(n % 3 == 0), int(n % 4 == 0)) for n in range(900)]
    rows = [
        (
            n,
            " ".join(
                [
                    *(rng.randbytes(4).hex() for _ in range(num_words)),
                    "zorblat" * insult,
                    "quaffle" * threat,
                ]
            ),
        )
        for n, insult, threat in category_flags
    ]
    label_rows = [
        (n, insult if n % 7 else None, threat if n % 11 else 1, insult * threat)
        for n, insult, threat in category_flags
    ]
    return make_corpus_df(spark, rows), spark.createDataFrame(
        label_rows, "doc_id long, insult int, threat int, severe int"
    )


def test_chain_fit_collects_small_feature_subset_to_driver(spark, monkeypatch):
    docs, labels_df = make_rare_word_corpus(spark, 300)
    full_sample = collect_labelled_sample(
        docs, labels_df, ["threat"], word_features, SampleLimits()
    )
    collected = []
    original_to_arrow = type(docs).toArrow
    monkeypatch.setattr(
        type(docs),
        "toArrow",
        lambda df: collected.append(original_to_arrow(df)) or collected[-1],
    )
    ToxicityChain.fit(docs, labels_df, ["insult", "threat"])
    assert (
        0
        < sum(table.nbytes for table in collected)
        < full_sample.features.values.nbytes / 10
    )


def test_chain_matches_chain_fitted_on_all_features(spark):
    docs, labels_df = make_rare_word_corpus(spark, 30)
    categories = ["insult", "threat", "severe"]
    full_sample = collect_labelled_sample(
        docs, labels_df, categories, word_features, SampleLimits()
    )
    expected = fit_category_models(
        full_sample.features, full_sample.labels, full_sample.folds(4)
    )
    assert all(len(model.on_text.features) for model in expected)
    np.testing.assert_equal(
        ToxicityChain.fit(docs, labels_df, categories, folds=4).links, expected
    )


def train_and_predict_toxicity(train_texts, labels, test_texts):
    models = fit_category_models(
        word_features(pa.array(train_texts)),
        labels[:, None],
        np.arange(len(train_texts)) % 3,
    )
    return (
        ToxicityChain(("insult",), tuple(models)).predict(pa.array(test_texts))[:, 0]
        > 0.5
    ).tolist()


def test_flags_text_with_fewer_insults_than_any_positive_example():
    rng = Random(3)
    insults = ["zorblat", "quaffle", "wibbix", "jolthub", "fyxnorg", "crudlip"]
    labels = (np.arange(1500) % 8 == 0).astype(float)
    train_texts = [
        " ".join([random_text(rng, 30), *rng.sample(insults, 3 * int(label))])
        for label in labels
    ]
    test_texts = [
        " ".join([random_text(rng, 30), *word_pair])
        for word_pair in [*pairwise(insults), ("quite", "harmless")]
    ]
    assert train_and_predict_toxicity(train_texts, labels, test_texts) == [True] * 5 + [
        False
    ]


def test_distinguishes_stem_variants_from_one_repeated_word():
    rng = Random(4)

    def make_text(is_varied):
        suffixes = (
            rng.sample(range(10**6), 4) if is_varied else [rng.randrange(10**6)] * 4
        )
        return " ".join(
            [random_text(rng, 30), *(f"zorblat{suffix}" for suffix in suffixes)]
        )

    labels = (np.arange(400) % 4 == 0).astype(float)
    assert train_and_predict_toxicity(
        list(map(make_text, labels)), labels, [make_text(True), make_text(False)]
    ) == [True, False]


def test_downstream_models_train_on_out_of_fold_probabilities(monkeypatch):
    """Each word occurs in one fold and can only be memorised, so out-of-fold predictions give the next model no signal."""
    word_ids = np.arange(300, dtype=np.int32) // 25
    features = RaggedArray.of_lengths(word_ids, [1] * 300)
    labels = word_ids % 2.0
    captured_probs = []
    original_fit = toxicity.CategoryModel.fit
    monkeypatch.setattr(
        toxicity.CategoryModel,
        "fit",
        lambda x, upstream_probs, y: captured_probs.append(upstream_probs)
        or original_fit(x, upstream_probs, y),
    )
    first_model, _ = fit_category_models(
        features, np.column_stack([labels, labels]), word_ids % 3
    )
    assert (
        np.corrcoef(first_model.predict(features, np.empty((300, 0))), labels)[0, 1]
        > 0.9
    )
    assert captured_probs[-1][labels == 1].mean() == pytest.approx(
        captured_probs[-1][labels == 0].mean()
    )


def test_logistic_regression_converges_to_l1_penalised_optimum():
    rng = np.random.default_rng(1)
    inputs = rng.normal(size=(400, 4))
    targets = rng.random(400) < sigmoid(inputs @ [2, -1, 0, 0])
    regressors = [
        Regressor(np.arange(400), column, lasso=15.0, ridge=0.0) for column in inputs.T
    ]
    weights = fit_logistic(regressors, targets, tolerance=1e-8)
    gradient = (sigmoid(inputs @ weights) - targets) @ inputs
    assert gradient[:2] == pytest.approx([-15, 15])
    assert not weights[2:].any() and (np.abs(gradient[2:]) <= 15).all()


def test_dual_coordinate_descent_minimises_hinge_loss_on_scaled_features():
    rng = np.random.default_rng(2)
    has_feature = rng.random((120, 6)) < 0.5
    is_positive = has_feature @ [2, 1, 0, 0, -1, -2] + rng.normal(size=120) > 0
    features = RaggedArray.of_lengths(
        np.nonzero(has_feature)[1].astype(np.int32), has_feature.sum(axis=1)
    )
    ratios = log_count_ratios(features, is_positive)
    assert ratios[0] > 0 > ratios[5]

    svm = fit_linear_svm(
        features, ratios, is_positive, cost=0.5, max_sweeps=3000, tolerance=1e-4
    )
    dense_weights = np.zeros(FEATURES)
    dense_weights[svm.features] = svm.weights
    fitted_weights = np.append(dense_weights[:6] / ratios[:6], svm.bias)
    inputs = np.column_stack([has_feature * ratios[:6], np.ones(120)])

    def loss(weights):
        return (
            weights @ weights / 2
            + 0.5
            * np.maximum(1 - np.where(is_positive, 1, -1) * (inputs @ weights), 0).sum()
        )

    assert all(
        loss(fitted_weights + rng.normal(0, 0.02, 7)) > loss(fitted_weights) - 1e-3
        for _ in range(500)
    )


def test_training_sample_respects_limits_without_truncating_texts(spark):
    texts = [f"text number {n}" for n in range(100, 200)]
    docs = make_corpus_df(spark, enumerate(texts))
    labels_df = make_corpus_df(spark, [(n, 1, 0) for n in range(100)] * 2, "labels")
    features_per_doc = word_features(pa.array(texts)).lengths.max()
    for limits, expected_count in (
        (SampleLimits(30, 10**6), 30),
        (SampleLimits(1000, 7 * features_per_doc + 1), 7),
    ):
        sample = collect_labelled_sample(
            docs, labels_df, ["quality"], word_features, limits
        )
        assert sample.features.lengths.tolist() == [features_per_doc] * expected_count


def test_predicts_holdout_quality_without_label_leakage(spark, sample_dir, tmp_path):
    scores_df = jobs.quality_scores(spark, sample_dir).cache()
    true_labels = read_labels(sample_dir, "quality")
    predictions = collect_column_by_key(
        scores_df.where("held_out"), "predicted", "doc_id"
    )
    assert flagged_fraction(predictions, true_labels, 1) >= 0.97
    assert flagged_fraction(predictions, true_labels, 0) <= 0.2

    documents = [
        (row["doc_id"], row["text"], "elsewhere")
        for row in read_table(sample_dir, "documents")
    ]
    flipped_labels = [
        (doc_id, 1 - label if doc_id in predictions else label)
        for doc_id, label in true_labels.items()
    ]
    rescored_df = jobs.quality_scores(
        spark, write_corpus(tmp_path, documents=documents, labels=flipped_labels)
    )
    assert collect_column_by_key(
        rescored_df, "score", "doc_id"
    ) == collect_column_by_key(scores_df, "score", "doc_id")


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([(n, 1) for n in range(9)], 0.7, 1.0)]
)
def test_scores_edge_case_rows_with_empty_or_single_class_labels(
    spark, labels, low, high
):
    docs = make_corpus_df(spark, edge_case_rows(0))
    classifier = QualityClassifier.fit(
        docs, make_corpus_df(spark, [*labels, (3, None)], "labels"), "quality"
    )
    scores = collect_rows(classifier.score(docs))
    assert sorted(row["doc_id"] for row in scores) == [0, 1, 2, 3, 4, 5, 5]
    assert all(low <= row["score"] <= high for row in scores)
