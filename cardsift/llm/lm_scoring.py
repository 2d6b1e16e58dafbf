"""Train the attention model on every token of a corpus and use it to score documents.

Training is one epoch of local gradient descent with parameter averaging (McDonald, Hall and Mann 2010). Documents are
split by hash into phases of increasing size. In each phase, every task trains a model replica on its partition, and
the replicas are averaged, weighted by token count. Only counts and weight deltas are shuffled, and both are bounded
by the vocabulary size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.llm.arrays import RaggedArray
from cardsift.llm.attention import AttentionModel, ModelShape, Trainer
from cardsift.llm.batches import Batches, map_partitions, map_slices, iter_slices
from cardsift.llm.corpus import replace_invalid_utf8, select_texts
from cardsift.llm.subwords import SLICE_BYTES, encoder_for
from cardsift.session import materialize


class TrainingPhase(NamedTuple):
    share: int
    learning_rate: float


TRAINING_SCHEDULE = (
    TrainingPhase(1, 0.04),
    TrainingPhase(7, 0.03),
    TrainingPhase(56, 0.015),
)


class TokenizedCorpus(NamedTuple):
    """A corpus stored as doc_id and binary-packed subword token ``ids``."""

    rows: DataFrame
    vocabulary_size: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        tokenizer_path: str,
        temp_dir: str | None = None,
        lower_case: bool = False,
    ) -> TokenizedCorpus:
        """Tokenize the documents once and materialize them to shared storage, under ``temp_dir`` if given.

        With ``lower_case``, text is ASCII-lowercased first, so texts differing only in ASCII case get the same IDs.
        """
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        vocabulary_size = encoder_for(tokenizer_json).vocabulary_size

        def tokenize(batch: pa.RecordBatch) -> dict:
            ids = encoder_for(tokenizer_json).encode(
                pc.ascii_lower(batch["text"]) if lower_case else batch["text"]
            )
            packed = RaggedArray(
                ids.values.astype(_token_id_dtype(vocabulary_size)), ids.offsets
            )
            return {"doc_id": batch["doc_id"], "ids": packed.to_binary()}

        rows = map_slices(
            replace_invalid_utf8(select_texts(docs)),
            tokenize,
            "doc_id bigint, ids binary",
            size=2 * SLICE_BYTES,
        )
        return cls(materialize(rows, temp_dir), vocabulary_size)

    def where(self, condition: Column) -> TokenizedCorpus:
        return self._replace(rows=self.rows.where(condition))


def _token_id_dtype(vocabulary_size: int) -> np.dtype:
    return np.min_scalar_type(vocabulary_size - 1).newbyteorder("<")


def train(
    corpus: TokenizedCorpus,
    shape: ModelShape = ModelShape(),
    schedule: Sequence[TrainingPhase] = TRAINING_SCHEDULE,
) -> AttentionModel:
    """Train for one epoch over all tokens. An empty corpus yields a uniform distribution over token IDs."""
    model = AttentionModel.from_counts(_count_token_ids(corpus), shape)
    phase_ends = list(accumulate(phase.share for phase in schedule))
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(phase_ends[-1]))
    for phase, end in zip(schedule, phase_ends):
        model = _train_and_average(
            model, corpus.where(bucket.between(end - phase.share, end - 1)), phase
        )
    return model


def score(model: AttentionModel, corpus: TokenizedCorpus) -> DataFrame:
    """Return doc_id, score (log10 probability of the full text including EOS), n_subwords and perplexity per row.

    Empty or null text is scored as a single EOS token. Text of any length is covered by overlapping windows, with each
    token predicted once from the preceding tokens. Duplicate rows are scored separately. No shuffle is required.
    """
    id_dtype = _token_id_dtype(corpus.vocabulary_size)

    def score_slice(batch: pa.RecordBatch) -> dict:
        ids = RaggedArray.from_binary(batch["ids"], id_dtype)
        return {
            "doc_id": batch["doc_id"],
            "score": model.log10_probabilities(ids),
            "n_subwords": ids.lengths + 1,
        }

    scores = map_slices(
        corpus.rows,
        score_slice,
        "doc_id bigint, score double, n_subwords bigint",
        "ids",
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_subwords"))
    )


def _count_token_ids(corpus: TokenizedCorpus) -> np.ndarray:
    """Return the count of each token ID, with the EOS count as the last element."""
    n_ids = corpus.vocabulary_size + 1
    id_dtype = _token_id_dtype(corpus.vocabulary_size)

    def count_tokens(batches: Batches) -> Batches:
        counts = np.zeros(n_ids, np.int64)
        for batch in iter_slices(batches, "ids"):
            counts += np.bincount(
                RaggedArray.from_binary(batch["ids"], id_dtype).values, minlength=n_ids
            )
            counts[-1] += len(batch)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        map_partitions(corpus.rows, count_tokens, "id bigint, count bigint")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(n_ids, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _train_and_average(
    model: AttentionModel, corpus: TokenizedCorpus, phase: TrainingPhase
) -> AttentionModel:
    id_dtype = _token_id_dtype(corpus.vocabulary_size)
    delta_columns = [f"change_{dim}" for dim in range(model.shape.width)]

    def train_partition(batches: Batches) -> Batches:
        trainer = Trainer(model, phase.learning_rate)
        for batch in iter_slices(batches, "ids"):
            trainer.learn(RaggedArray.from_binary(batch["ids"], id_dtype))
        if trainer.tokens_seen:
            deltas = (trainer.model.weights - model.weights).astype(
                np.float64
            ) * trainer.tokens_seen
            n_tokens = np.full(len(deltas), trainer.tokens_seen)
            yield pa.record_batch(
                {"row": np.arange(len(deltas)), "tokens": n_tokens}
                | dict(zip(delta_columns, deltas.T))
            )

    schema = ", ".join(
        ["row bigint, tokens bigint", *(f"{name} double" for name in delta_columns)]
    )
    weighted_means = [
        (F.sum(name) / F.sum("tokens")).alias(name) for name in delta_columns
    ]
    mean_deltas = (
        map_partitions(corpus.rows, train_partition, schema)
        .groupBy("row")
        .agg(*weighted_means)
        .toArrow()
    )
    weights = model.weights.copy()
    weights[mean_deltas["row"].to_numpy()] += np.column_stack(
        [mean_deltas[name].to_numpy() for name in delta_columns]
    )
    return replace(model, weights=weights)
