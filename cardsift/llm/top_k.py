"""Exact top-k inner-product search by distributed histogram selection.

Queries are broadcast in fixed-size blocks; candidates and scores are never shuffled. Each pass scores all pairs and
aggregates one histogram per query. The bin containing the k-th best score becomes the next pass's range, until the
range is a single score or exactly k candidates meet its lower bound. A final pass filters on that bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.llm.batches import Batches, map_partitions
from cardsift.operators.versions import top_k_per_group
from cardsift.session import materialize, temporary_folder

SCORES_PER_BLOCK = 1 << 20
MAX_EXACT_DOUBLE_INT = 2**53
MAX_SCORE = 2**61
_HIT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"


def quantize(
    vectors: DataFrame, embedding_col: str = "embedding", scale: int = 1024
) -> DataFrame:
    """Return (vec_id, vector), with each component x quantized to floor(scale * x).

    Drops rows with a null id, and vectors that are null or contain a null, NaN or infinity.
    """

    def is_finite(component: Column) -> Column:
        return F.coalesce(F.abs(component.cast("double")) < math.inf, F.lit(False))

    valid_vectors = vectors.where(
        F.col("vec_id").isNotNull() & F.forall(embedding_col, is_finite)
    )
    vector = F.transform(
        embedding_col, lambda component: F.floor(component.cast("double") * scale)
    )
    return valid_vectors.select(F.col("vec_id").cast("bigint"), vector.alias("vector"))


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries, with bounds ``low`` and ``high`` on each query's k-th best score."""

    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def scores(
        self, batches: Batches
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (query index, vec_id, score) for pairs scoring at least ``low``, excluding self-matches."""
        step = max(SCORES_PER_BLOCK // len(self.ids), 1)
        for batch in batches:
            for start in range(0, len(batch), step):
                chunk = batch.slice(start, step)
                ids = chunk["vec_id"].to_numpy()
                vectors = _to_matrix(chunk["vector"], self.vectors.shape[1])
                scores = (self.vectors @ vectors.astype(self.vectors.dtype).T).astype(
                    np.int64
                )
                query_idx, candidate_idx = np.nonzero(
                    (scores >= self.low[:, None]) & (ids != self.ids[:, None])
                )
                yield query_idx, ids[candidate_idx], scores[query_idx, candidate_idx]


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_size: int = 4096,
    bins: int = 256,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query, as query_id, rank (1-based), vec_id and score.

    Both inputs must come from ``quantize``. Ties go to the smaller ``vec_id``, and self-matches are excluded.
    Shorter vectors are zero-padded. Queries are deduplicated by id; a duplicate candidate can be returned twice.
    Raises ``ValueError`` if a score could overflow a bigint. At most ``block_size`` queries, each with ``bins``
    histogram counts, are collected or broadcast at a time.
    """
    if k < 1 or bins < 2 or block_size < 1:
        raise ValueError("k and block_size must be at least 1, and bins at least 2.")
    spark = candidates.sparkSession
    with temporary_folder(spark, "top-k") as staging_dir, temporary_folder(
        spark, "top-k-hits"
    ) as hits_dir:
        candidates = materialize(candidates.select("vec_id", "vector"), staging_dir)
        queries = materialize(
            queries.groupBy("vec_id").agg(F.min("vector").alias("vector")), staging_dir
        )
        for block in _iter_query_blocks(queries, candidates, block_size):
            top_candidates = _filter_candidates(
                candidates, _narrow_kth_score_bounds(candidates, block, k, bins), k
            )
            ranked = top_k_per_group(
                top_candidates, "query_id", [F.desc("score"), "vec_id"], k, rank="rank"
            )
            ranked.write.parquet(hits_dir, mode="append")
        return materialize(spark.read.schema(_HIT_SCHEMA).parquet(hits_dir))


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), dim), np.int64)
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _max_dim_and_norm(vectors: DataFrame) -> tuple[int, float]:
    """Return the maximum dimension and maximum L2 norm of the vectors."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, component: acc + F.pow(component, 2)
    )
    dim, norm = vectors.agg(
        F.max(F.size("vector")), F.sqrt(F.max(squared_norm))
    ).first()
    return dim or 0, norm or 0.0


def _iter_query_blocks(
    queries: DataFrame, candidates: DataFrame, block_size: int
) -> Iterator[_QueryBlock]:
    """Yield query blocks in id order, with scores bounded by the product of the maximum norms (Cauchy-Schwarz)."""
    dims, norms = zip(_max_dim_and_norm(queries), _max_dim_and_norm(candidates))
    bound = math.ceil(math.prod(norms) * (1 + 1e-9))
    if bound >= MAX_SCORE:
        raise ValueError(
            "The vectors are too large for exact 64-bit scores; quantize them with a smaller scale."
        )
    remaining = queries
    while len(page := remaining.orderBy("vec_id").limit(block_size).toArrow()):
        ids = page["vec_id"].to_numpy()
        vectors = _to_matrix(page["vector"], max(dims)).astype(
            np.float64 if bound < MAX_EXACT_DOUBLE_INT else np.int64
        )
        yield _QueryBlock(
            ids, vectors, np.full(len(ids), -bound), np.full(len(ids), bound)
        )
        remaining = queries.where(F.col("vec_id") > int(ids.max()))


def _narrow_kth_score_bounds(
    candidates: DataFrame, block: _QueryBlock, k: int, bins: int
) -> _QueryBlock:
    """Narrow each query's bounds until only its top ``k`` candidates and their ties score at least ``low``."""
    while (block.low < block.high).any():
        bin_width = (block.high - block.low) // bins + 1
        tail_counts = np.cumsum(
            _compute_score_histograms(candidates, block, bin_width, k, bins)[:, ::-1],
            axis=1,
        )[:, ::-1]
        kth_bin = np.maximum((tail_counts >= k).sum(axis=1) - 1, 0)
        is_converged = tail_counts[np.arange(len(kth_bin)), kth_bin] <= k
        low = block.low + kth_bin * bin_width
        block = replace(
            block, low=low, high=np.where(is_converged, low, low + bin_width - 1)
        )
    return block


def _compute_score_histograms(
    candidates: DataFrame, block: _QueryBlock, bin_width: np.ndarray, k: int, bins: int
) -> np.ndarray:
    """Count scores per query and bin, exactly from the k-th best score's bin up. The top bin includes overflow."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros((len(block.ids), bins), np.int64)
        for query_idx, _, score in block.scores(batches):
            bin_idx = np.minimum(
                (score - block.low[query_idx]) // bin_width[query_idx], bins - 1
            )
            np.add.at(counts.reshape(-1), query_idx * bins + bin_idx, 1)
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        cells = np.flatnonzero((counts > 0) & (counts_above < k))
        yield pa.record_batch({"cell": cells, "count": counts.flat[cells]})

    totals = (
        map_partitions(candidates, count_partition, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    histograms = np.zeros((len(block.ids), bins), np.int64)
    histograms.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return histograms


def _filter_candidates(candidates: DataFrame, block: _QueryBlock, k: int) -> DataFrame:
    """Return pairs scoring at least ``low``. Each task emits only its top ``k`` per query, even with many ties."""

    def select_partition_top_k(batches: Batches) -> Batches:
        top_hits = np.empty((3, 0), np.int64)
        for hits in block.scores(batches):
            top_hits = np.hstack([top_hits, hits])
            top_hits = top_hits[:, np.lexsort((top_hits[1], -top_hits[2], top_hits[0]))]
            top_hits = top_hits[
                :,
                np.arange(top_hits.shape[1]) - np.searchsorted(top_hits[0], top_hits[0])
                < k,
            ]
        yield pa.record_batch(
            {
                "query_id": block.ids[top_hits[0]],
                "vec_id": top_hits[1],
                "score": top_hits[2],
            }
        )

    return map_partitions(
        candidates,
        select_partition_top_k,
        "query_id bigint, vec_id bigint, score bigint",
    )
