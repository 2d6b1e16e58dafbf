from __future__ import annotations

import math
import tracemalloc
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsift.llm import jobs, lm_scoring
from cardsift.llm.arrays import RaggedArray
from cardsift.llm.attention import BATCH_WINDOWS, AttentionModel, ModelShape, Trainer
from cardsift.llm.corpus import fold
from cardsift.llm.word_baseline import score_unigram_baseline
from tests.llm.corpora import (
    make_corpus_df,
    edge_case_rows,
    random_text,
    split_words,
    write_corpus,
)
from tests.support.frames import assert_same_rows, collect_column_by_key, collect_rows

MODEL_SHAPE = ModelShape(width=6, context=5, stride=3, classes=3)
TOKEN_COUNTS = np.array([9, 0, 40, 3, 0, 3, 17, 1, 5])
END_TOKEN_ID = len(TOKEN_COUNTS) - 1


def make_token_sequences(*rows):
    return RaggedArray.of_lengths(
        np.array([token for row in rows for token in row], int), list(map(len, rows))
    )


@pytest.fixture
def model():
    untrained = AttentionModel.from_counts(TOKEN_COUNTS, MODEL_SHAPE)
    return replace(
        untrained,
        weights=np.random.default_rng(0).normal(0, 0.7, untrained.weights.shape),
    )


def next_token_probabilities(model, history):
    """Reference implementation of the model's forward pass for a single position."""

    def softmax(logits):
        return 2.0**logits / (2.0**logits).sum()

    params = model.parts(model.weights)
    embeddings = params.embeddings[model.token_of_id[history]]
    attention = softmax(
        embeddings @ (embeddings[-1] @ params.query)
        + params.distance_bias[: len(history)][::-1]
    )
    hidden = np.append((embeddings[-1] + attention @ embeddings @ params.value)[:-1], 1)
    classes = zip(
        softmax(params.class_outputs @ hidden),
        np.split(params.token_outputs, model.class_bounds[1:-1]),
    )
    token_probs = np.concatenate(
        [class_prob * softmax(outputs @ hidden) for class_prob, outputs in classes]
    )
    return (token_probs / np.bincount(model.token_of_id))[model.token_of_id]


def test_overlapping_windows_score_each_token_once_with_causal_context(model):
    rng = Random(6)
    rows = [
        rng.choices(range(END_TOKEN_ID), k=length) for length in (0, 1, 2, 3, 5, 6, 40)
    ]
    overlap = 2
    expected = []
    for row in rows:
        padded = [END_TOKEN_ID] * (overlap + 1) + row + [END_TOKEN_ID]
        histories = [
            padded[pos - pos % MODEL_SHAPE.stride : pos + overlap + 1]
            for pos in range(len(row) + 1)
        ]
        distributions = [
            next_token_probabilities(model, history) for history in histories
        ]
        assert np.sum(distributions, axis=1) == pytest.approx(1)
        expected.append(
            sum(
                math.log10(probs[target])
                for probs, target in zip(distributions, [*row, END_TOKEN_ID])
            )
        )
    assert model.log10_probabilities(
        make_token_sequences(*rows), batch_windows=4
    ) == pytest.approx(expected)


def test_gradient_matches_finite_differences(model):
    windows = model.windows(make_token_sequences([2, 6, 0, 1, 3, 2, 7], [], [5, 5]))
    gradient = np.zeros_like(model.weights)
    model.evaluate(windows, gradient)
    for index in np.ndindex(gradient.shape):
        step = np.zeros_like(gradient)
        step[index] = 1e-6
        lower, higher = (
            replace(model, weights=model.weights + s).evaluate(windows).sum()
            for s in (-step, step)
        )
        assert gradient[index] == pytest.approx((lower - higher) / 2e-6, abs=1e-5)


def test_batched_scores_and_gradient_match_per_window_evaluation(model):
    rng = Random(9)
    windows = model.windows(
        make_token_sequences(
            *(rng.choices(range(END_TOKEN_ID), k=length) for length in range(45))
        )
    )
    batch_gradient = np.zeros_like(model.weights)
    accumulated_gradient = np.zeros_like(model.weights)
    expected = [
        model.evaluate(windows.take(slice(n, n + 1)), accumulated_gradient)[0]
        for n in range(len(windows.text))
    ]
    assert model.evaluate(windows, batch_gradient) == pytest.approx(expected)
    assert batch_gradient == pytest.approx(accumulated_gradient)


def test_scoring_peak_memory_is_bounded():
    shape = ModelShape()
    model = AttentionModel.from_counts(TOKEN_COUNTS, shape)
    windows = model.windows(
        make_token_sequences(
            Random(10).choices(range(END_TOKEN_ID), k=BATCH_WINDOWS * shape.stride - 1)
        )
    )
    all_attention_bytes = (
        BATCH_WINDOWS * shape.stride * shape.context * model.weights.itemsize
    )
    tracemalloc.start()
    try:
        model.evaluate(windows)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 3 * all_attention_bytes


def test_scores_are_finite_with_large_weights(model):
    scaled_model = replace(model, weights=(model.weights * 100).astype(np.float32))
    assert np.isfinite(
        scaled_model.log10_probabilities(make_token_sequences([2, 6, 0, 1, 3, 2, 7]))
    ).all()


def test_attention_learns_dependencies_beyond_last_token():
    """Each sequence alternates two random tokens, so only the second-to-last token predicts the next one."""
    rng = Random(7)
    sequences = make_token_sequences(
        *(rng.choices(range(4), k=2) * 30 for _ in range(1500))
    )
    trainer = Trainer(
        AttentionModel.from_counts(np.array([900, 900, 900, 900, 60])), 0.03
    )
    trainer.learn(sequences)
    assert 10 ** (-trainer.model.log10_probabilities(sequences).mean() / 61) < 1.6


def test_spark_training_beats_subword_unigram_baseline_on_held_out_text(
    spark, sample_dir
):
    docs_df = jobs.read_table(spark, sample_dir, "documents").repartition(4)
    corpus = lm_scoring.TokenizedCorpus.of(docs_df, jobs.resolve_tokenizer_path())
    training = corpus.where(fold(5) != 1)
    held_out = corpus.where(fold(5) == 1)
    trained_perplexity, untrained_perplexity = (
        lm_scoring.score(model, held_out).agg(F.median("perplexity")).first()[0]
        for model in (
            lm_scoring.train(training),
            lm_scoring.train(training, schedule=[lm_scoring.TrainingPhase(1, 0.0)]),
        )
    )
    assert trained_perplexity < 0.5 * untrained_perplexity


def test_job_beats_word_unigram_baseline_on_held_out_text(spark, large_sample_dir):
    held_out_df = jobs.language_model_scores(spark, large_sample_dir).where("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base_score


def test_lowercasing_before_tokenization_only_affects_ascii(spark):
    docs_df = make_corpus_df(spark, enumerate(["the café", "The CAFé", "THE CAFÉ"]))
    ids = collect_column_by_key(
        lm_scoring.TokenizedCorpus.of(
            docs_df, jobs.resolve_tokenizer_path(), lower_case=True
        ).rows,
        "ids",
        "doc_id",
    )
    assert ids[0] == ids[1] != ids[2]


def test_unigram_baseline_matches_python_reference(spark):
    rng = Random(8)
    rows = [
        (n, random_text(rng, rng.randrange(60)).title()) for n in range(200)
    ] + edge_case_rows(1000)
    tokenized_docs = [
        (doc_id, [*split_words(text), None])
        for doc_id, text in rows
        if doc_id is not None
    ]
    counts = Counter(
        token for doc_id, tokens in tokenized_docs if doc_id % 2 for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": counts.total(),
            "base_score": math.fsum(
                math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
            ),
        }
        for doc_id, tokens in tokenized_docs
    ]
    assert_same_rows(
        score_unigram_baseline(
            make_corpus_df(spark, rows), F.col("doc_id") % 2 == 1, block_bytes=4000
        ),
        expected,
    )


def test_scores_edge_cases_without_leaking_held_out_text_into_training(
    spark, tmp_path_factory
):
    def score_corpus(rows):
        return jobs.language_model_scores(
            spark, write_corpus(tmp_path_factory.mktemp("corpus"), documents=rows)
        )

    rows = [(n, random_text(Random(n), 20)) for n in range(30)] + edge_case_rows(100)
    scores = collect_rows(score_corpus(rows))
    assert len(scores) == len(rows) - 1
    assert all(-math.inf < row["score"] < 0 for row in scores)

    train_scores = {
        row["doc_id"]: row["score"] for row in scores if not row["held_out"]
    }
    assert 0 < len(train_scores) < len(scores) - 1
    rescored_df = score_corpus(
        [
            (doc_id, text if doc_id in train_scores else "changed")
            for doc_id, text in rows
        ]
    )
    assert collect_column_by_key(
        rescored_df.where("NOT held_out").distinct(), "score", "doc_id"
    ) == pytest.approx(train_scores, rel=1e-4)
