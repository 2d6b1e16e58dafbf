"""Shared text classifier utilities: hashed indicator features, bounded training samples and logistic regression."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.llm.arrays import RaggedArray, odd_multipliers, mix64
from cardsift.llm.batches import map_slices
from cardsift.llm.corpus import replace_invalid_utf8, drop_null_ids, select_texts
from cardsift.operators.versions import deduplicate
from cardsift.session import materialize, temporary_folder

FEATURE_BITS = 22
FEATURES = 1 << FEATURE_BITS

Featurizer = Callable[[pa.Array], RaggedArray]


def build_indicator_features(
    *families: RaggedArray, frequent_from: np.ndarray | None = None
) -> RaggedArray:
    """Return each row's distinct feature indices. Each feature family provides one row of 64-bit hashes per text.

    A feature whose count reaches the row's ``frequent_from`` threshold also sets a second, high-frequency indicator.
    """
    shift = np.uint64(64 - FEATURE_BITS)
    keys = [
        family.row_numbers() << FEATURE_BITS
        | (family.values * multiplier >> shift).view(np.int64)
        for family, multiplier in zip(families, odd_multipliers(len(families)))
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    if frequent_from is not None:
        keys = np.sort(
            np.append(keys, keys[counts >= frequent_from[keys >> FEATURE_BITS]] ^ 1),
            kind="stable",
        )
    offsets = np.searchsorted(keys, np.arange(len(families[0]) + 1) << FEATURE_BITS)
    return RaggedArray((keys & FEATURES - 1).astype(np.int32), offsets).squeezed()


def weighted_sums(rows: RaggedArray, weights: np.ndarray) -> np.ndarray:
    return np.concatenate([block.through(weights).sums() for block in rows.blocks()])


def document_frequencies(rows: RaggedArray, row_mask: np.ndarray) -> np.ndarray:
    """Count the rows that contain each feature, among those selected by ``row_mask``."""
    counts = np.zeros(FEATURES, np.int32)
    for row in np.flatnonzero(row_mask):
        counts[rows[row]] += 1
    return counts


class SparseWeights(NamedTuple):
    """A sparse linear model over indicator features."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, rows: RaggedArray) -> np.ndarray:
        dense_weights = np.zeros(FEATURES, np.float32)
        dense_weights[self.features] = self.weights
        return weighted_sums(rows, dense_weights) + self.bias


class SampleLimits(NamedTuple):
    """Upper bounds on a training sample: labelled rows, and total features across those rows (4 bytes each)."""

    rows: int = 20_000
    features: int = 12_000_000


class Sample(NamedTuple):
    """An in-memory sample of featurized, labelled texts. ``digests`` holds a hash of each row's features.

    ``labels`` has one column per label, with values 1, 0 or NaN (missing).
    """

    features: RaggedArray
    labels: np.ndarray
    digests: np.ndarray

    def folds(self, n_folds: int) -> np.ndarray:
        """Assign each row to a cross-validation fold. Duplicates share a fold to prevent data leakage."""
        return self.digests % n_folds


class StoredSample(NamedTuple):
    """A DataFrame-backed sample with a sampling key (``lot``), a digest, packed features and the ``label_columns``."""

    rows: DataFrame
    label_columns: list[str]

    def fold(self, n_folds: int) -> Column:
        """Return the fold assignment as a column expression, matching ``Sample.folds``."""
        return F.pmod("digest", F.lit(n_folds))

    def occurrences(self) -> DataFrame:
        """Explode the sample to one row per text and ``feature``, with the text's digest and labels."""
        unpacked = self._with_features(
            lambda arr: pa.ListArray.from_arrays(arr.offsets, arr.values), "array<int>"
        )
        return unpacked.select(
            F.explode("features").alias("feature"), "digest", *self.label_columns
        )

    def narrowed(self, feature_ids: np.ndarray) -> StoredSample:
        """Restrict the sample to ``feature_ids``, preserving its rows and fold assignments."""
        rows = self._with_features(
            lambda arr: arr.keep(np.isin(arr.values, feature_ids)).to_binary(), "binary"
        )
        return self._replace(rows=rows)

    def collect(self) -> Sample:
        table = self.rows.toArrow().sort_by("lot")
        pa.default_memory_pool().release_unused()
        label_matrix = np.column_stack(
            [table[name].to_numpy() for name in self.label_columns]
        )
        return Sample(
            RaggedArray.from_binary(table["features"], np.int32),
            label_matrix,
            table["digest"].to_numpy(),
        )

    def _with_features(
        self, convert: Callable[[RaggedArray], pa.Array], result_type: str
    ) -> DataFrame:
        passthrough_schema = self.rows.drop("features").schema

        def convert_batch(batch: pa.RecordBatch) -> dict:
            features = convert(RaggedArray.from_binary(batch["features"], np.int32))
            return {"features": features} | {
                name: batch[name] for name in passthrough_schema.names
            }

        return map_slices(
            self.rows,
            convert_batch,
            f"features {result_type}, {passthrough_schema.toDDL()}",
            "features",
        )


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    names: Sequence[str],
    featurize: Featurizer,
    bound: SampleLimits,
) -> Sample:
    """Collect a ``stored_sample`` to the driver, for models that train on all of its features."""
    with stored_sample(docs, labels, names, featurize, bound) as sample:
        return sample.collect()


@contextmanager
def stored_sample(
    docs: DataFrame,
    labels: DataFrame,
    names: Sequence[str],
    featurize: Featurizer,
    bound: SampleLimits,
) -> Iterator[StoredSample]:
    """Yield a deterministic random sample of labelled documents, limited by ``bound`` and featurized on the executors.

    Labels above 0 are binarized to 1. If a document has conflicting labels, the maximum is used.
    """
    label_columns = [f"label_{idx}" for idx in range(len(names))]
    label_aggs = [
        F.max((labels[name].cast("double") > 0).cast("double")) for name in names
    ]
    doc_labels = (
        drop_null_ids(labels)
        .groupBy(F.col("doc_id").cast("bigint"))
        .agg(*label_aggs)
        .toDF("doc_id", *label_columns)
    )
    sampled = (
        doc_labels.dropna("all", subset=label_columns)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(bound.rows)
    )

    def featurize_batch(batch: pa.RecordBatch) -> dict:
        features = featurize(batch["text"])
        digests = RaggedArray(
            mix64(features.values).view(np.int64), features.offsets
        ).sums()
        output = {
            "lot": batch["lot"],
            "size": features.lengths,
            "digest": digests,
            "features": features.to_binary(),
        }
        return output | {name: batch[name] for name in label_columns}

    texts = replace_invalid_utf8(
        select_texts(docs).join(F.broadcast(sampled), "doc_id")
    ).withColumn("lot", F.xxhash64("doc_id"))
    label_schema = ", ".join(f"{name} double" for name in label_columns)
    schema = f"lot bigint, size bigint, digest bigint, features binary, {label_schema}"
    with temporary_folder(docs.sparkSession, "sample") as temp_dir:
        rows = materialize(
            deduplicate(map_slices(texts, featurize_batch, schema), "lot"), temp_dir
        )
        sizes = rows.select("lot", "size").toArrow().sort_by("lot")
        excess_keys = sizes["lot"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) > bound.features
        ]
        yield StoredSample(
            (
                rows.where(F.col("lot") < int(excess_keys[0]))
                if len(excess_keys)
                else rows
            ),
            label_columns,
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


class Regressor(NamedTuple):
    """A sparse logistic regression input: its ``values`` at ``rows`` (0 elsewhere) and its L1 and L2 penalties."""

    rows: np.ndarray
    values: np.ndarray
    lasso: float = 0.0
    ridge: float = 0.01

    @classmethod
    def dense(cls, values: np.ndarray, ridge: float = 0.01) -> Regressor:
        return cls(np.arange(len(values)), values, ridge=ridge)


def fit_logistic(
    regressors: Sequence[Regressor],
    targets: np.ndarray,
    max_sweeps: int = 60,
    tolerance: float = 1e-2,
) -> np.ndarray:
    """Fit an elastic-net logistic regression by cyclic coordinate descent.

    Each Newton step is clipped so that no margin changes by more than 1.
    """
    weights = np.zeros(len(regressors))
    margins = np.zeros(len(targets))
    for sweep in range(max_sweeps):
        prev_weights = weights.copy()
        is_full_sweep = sweep % 5 == 0
        for idx in range(len(regressors)) if is_full_sweep else np.flatnonzero(weights):
            rows, values, lasso, ridge = regressors[idx]
            predicted = sigmoid(margins[rows])
            gradient = (predicted - targets[rows]) @ values + ridge * weights[idx]
            hessian = (predicted * (1 - predicted)) @ values**2 + ridge
            newton_weight = weights[idx] - gradient / hessian
            step = (
                np.sign(newton_weight) * max(abs(newton_weight) - lasso / hessian, 0.0)
                - weights[idx]
            )
            if step:
                step /= max(np.abs(step * values).max(initial=0.0), 1.0)
                weights[idx] += step
                margins[rows] += step * values
        if (
            is_full_sweep
            and np.abs(weights - prev_weights).max(initial=0.0) < tolerance
        ):
            break
    return weights
