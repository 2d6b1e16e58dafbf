from __future__ import annotations

import math
from random import Random

import pytest
from pyspark.sql import functions as F

from cardsift.llm.top_k import quantize, top_k_search
from tests.llm.corpora import make_corpus_df
from tests.support.frames import assert_same_rows


def brute_force_top_k(rows, k):
    valid_vectors = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    hits = []
    for query_id, query in {
        vec_id: vector for vec_id, vector in valid_vectors if vec_id % 10 == 0
    }.items():
        scores = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in valid_vectors
            if vec_id != query_id
        )
        hits += [
            {
                "query_id": query_id,
                "rank": rank,
                "vec_id": vec_id,
                "score": -negated_score,
            }
            for rank, (negated_score, vec_id) in enumerate(scores[:k], 1)
        ]
    return hits


def run_top_k_search(spark, rows, k, **options):
    vectors_df = quantize(make_corpus_df(spark, rows, "embeddings"))
    return top_k_search(
        vectors_df.where(F.col("vec_id") % 10 == 0), vectors_df, k, **options
    )


def test_matches_brute_force_with_many_ties_and_edge_case_vectors(spark):
    rng = Random(5)
    components = [step / 2048 for step in range(-2048, 2049)]
    rows = [
        (n, rng.choices(components, k=3) if n % 3 else [1.0] * 3)
        for n in range(-20, 150)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 3,
        [0.5],
        [1.0, None, 1.0],
        [math.nan] * 3,
        [math.inf, 0.0, 0.0],
        [0.25] * 5,
    ]
    rows += [
        *zip(range(200, 400, 10), edge_cases),
        rows[20],
        rows[23],
        (None, [9.0] * 3),
    ]
    assert_same_rows(
        run_top_k_search(spark, rows, 7, block_size=12, bins=64),
        brute_force_top_k(rows, 7),
    )


def test_handles_fewer_than_k_candidates_and_scores_beyond_double_precision(spark):
    rows = [
        (0, [2.0**19, 2.0**-10]),
        (1, [2.0**19, 2.0**-10]),
        (2, [2.0**19, 2.0**-9]),
        (3, [-(2.0**19), 0.0]),
    ]
    assert_same_rows(run_top_k_search(spark, rows, 10), brute_force_top_k(rows, 10))


def test_raises_when_scores_may_overflow(spark):
    with pytest.raises(ValueError, match="too large"):
        run_top_k_search(spark, [(0, [2.0**30]), (1, [2.0**30])], 1)
