from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest

from cardsift.llm.arrays import RaggedArray, mix64
from cardsift.llm.hamming_join import (
    SYMBOL_DTYPE,
    MultiIndex,
    find_cross_group_pairs,
    find_shared_buckets,
)
from cardsift.llm.near_dedup import minhash, find_near_duplicates
from tests.llm.corpora import make_corpus_df, edge_case_rows, random_text, split_words
from tests.support.frames import assert_same_rows, collect_rows


def brute_force_near_dedup(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        if doc_id is not None:
            words = split_words(text)
            shingles[doc_id] = {
                tuple(words[n : n + shingle_size])
                for n in range(max(len(words) - shingle_size + 1, bool(words)))
            }
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingles.items(), 2
    ):
        intersection_size = len(left_shingles & right_shingles)
        if intersection_size and 100 * intersection_size >= 80 * (
            len(left_shingles) + len(right_shingles) - intersection_size
        ):
            low, high = sorted((component_ids[left_id], component_ids[right_id]))
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": label,
            "kept": label == doc_id,
        }
        for doc_id, label in component_ids.items()
    ]


def test_matches_brute_force(spark):
    rng = Random(9)
    unique_words = [f"w{n}" for n in range(400)]
    original = random_text(rng, 150).split()
    variants = [
        " ".join(f"edit{n}" if rng.random() < n / 3000 else word for word in original)
        for n in range(150)
    ]
    transitive_chain = [
        " ".join(unique_words[start : start + 100]) for start in range(0, 300, 9)
    ]
    at_and_below_threshold = [
        "a b c d e f g h i",
        "A b c d e f g\th",
        "p q r s t u v w",
        "p q r s t u v",
    ]
    texts = [
        *variants,
        *transitive_chain,
        *at_and_below_threshold,
        "two words",
        "TWO  words\n",
        "words two",
        "É x",
        "é x",
    ]
    rows = [
        *zip(rng.sample(range(-500, 500), len(texts)), texts),
        *edge_case_rows(1000),
    ]
    assert_same_rows(
        find_near_duplicates(
            make_corpus_df(spark, rows), index=MultiIndex(block_rows=16)
        ),
        brute_force_near_dedup(rows, 5),
    )


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_hamming_join_finds_each_cross_group_pair_within_max_distance_once(
    spark, errors
):
    index = MultiIndex(chunks=3, chunk_symbols=4, errors=errors, block_rows=8)
    signatures = (
        np.random.default_rng(errors)
        .integers(0, 2 + errors, (120, index.symbols))
        .astype(SYMBOL_DTYPE)
    )
    groups = [0 if n % 3 == 0 else n for n in range(120)]
    signatures_df = spark.createDataFrame(
        [(n, groups[n], signature.tobytes()) for n, signature in enumerate(signatures)],
        "doc_id long, group long, signature binary",
    )
    actual = collect_rows(
        find_cross_group_pairs(
            find_shared_buckets(signatures_df, index), signatures_df, index
        )
    )
    assert sorted(
        (row["doc_id"], partner) for row in actual for partner in row["partners"]
    ) == [
        (left_id, right_id)
        for left_id, right_id in combinations(range(120), 2)
        if groups[left_id] != groups[right_id]
        and (signatures[left_id] != signatures[right_id]).sum() <= index.max_distance
    ]


def test_minhash_symbols_differ_independently_with_probability_equal_to_jaccard_distance():
    starts = np.repeat(np.arange(2000) * 1000, 2) + np.tile([0, 10], 2000)
    shingle_hashes = RaggedArray.of_lengths(
        mix64((starts[:, None] + np.arange(90)).ravel()), [90] * 4000
    )
    signatures = minhash(shingle_hashes, 120)
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert (distances.mean(), distances.var()) == pytest.approx(
        (120 * 0.2, 120 * 0.2 * 0.8), rel=0.1
    )
