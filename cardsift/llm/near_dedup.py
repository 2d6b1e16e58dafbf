"""Near-duplicate detection: b-bit MinHash signatures (Li and König 2010), a Hamming join and exact verification.

1. Documents are deduplicated by shingle set, so exact duplicates add no cost to later steps.
2. Each signature is compared with its bucket leaders, which links a large cluster of near-duplicates in linear time.
3. The Hamming join then finds all remaining candidate pairs that are not yet in the same connected component.
4. A candidate pair becomes an edge only if the Jaccard similarity of its full shingle sets meets the threshold.

With the default index, two documents with similarity 0.8 exceed the maximum signature distance with probability 3e-7.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cardsift.llm.arrays import RaggedArray, odd_multipliers, run_bounds
from cardsift.llm.batches import Batches, map_partitions, map_slices, rebatch_by_group
from cardsift.llm.corpus import settle, repartition_fixed, select_texts
from cardsift.llm.hamming_join import (
    SYMBOL_DTYPE,
    MultiIndex,
    find_cross_group_pairs,
    find_leader_pairs,
    find_shared_buckets,
)
from cardsift.llm.words import shingle_sets
from cardsift.operators.graph import connected_components
from cardsift.operators.joins import lookup, semi_join
from cardsift.operators.versions import deduplicate
from cardsift.session import materialize, temporary_folder


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    index: MultiIndex = MultiIndex(),
) -> DataFrame:
    """Cluster documents that are linked, directly or transitively, by a Jaccard similarity of at least ``threshold``.

    Each document is ASCII-lowercased and represented as a set of 64-bit hashed shingles of ``shingle_words`` words.
    A shorter document forms a single shingle. Null, empty or blank text has no shingles and never matches.
    Duplicate rows count as one document, and other columns are ignored. For thresholds below 0.8, use an ``index``
    with shorter chunks.

    Returns one row per document: doc_id, n_shingles, component_id (the smallest doc_id in the component) and kept.
    """

    def compute_sketches(batch: pa.RecordBatch) -> dict:
        shingles = shingle_sets(batch["text"], shingle_words)
        signatures = RaggedArray(
            minhash(shingles, index.symbols).ravel(),
            np.arange(len(shingles) + 1) * index.symbols,
        )
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": shingles.lengths,
            "digest": [xxh3_128_digest(shingles[row]) for row in range(len(shingles))],
            "signature": signatures.to_binary(),
        }

    texts = select_texts(docs)
    with temporary_folder(docs.sparkSession, "near-dedup") as temp_dir:
        schema = "doc_id bigint, n_shingles bigint, digest binary, signature binary"
        sketches = materialize(map_slices(texts, compute_sketches, schema), temp_dir)
        by_digest = sketches.where(F.col("n_shingles") > 0).groupBy("digest")
        representatives = by_digest.agg(
            F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")
        )
        distinct = materialize(representatives, temp_dir)
        components = _cluster_documents(
            texts,
            distinct.drop("digest"),
            shingle_words,
            Fraction(str(threshold)),
            index,
            temp_dir,
        )

        digest_components = _assign_groups(distinct, components).select(
            "digest", "group"
        )
        documents = lookup(
            sketches.select("doc_id", "n_shingles", "digest").distinct(),
            digest_components,
            "digest",
        )
        component_id = F.coalesce("group", "doc_id")
        is_canonical = (component_id == F.col("doc_id")).alias("kept")
        return materialize(
            documents.select(
                "doc_id", "n_shingles", component_id.alias("component_id"), is_canonical
            )
        )


def minhash(sets: RaggedArray, n_hashes: int) -> np.ndarray:
    """Return each set's 16-bit MinHash values under ``n_hashes`` hash functions. Empty sets get all zeros."""
    multipliers = odd_multipliers(n_hashes).astype(np.uint32)
    minima = []
    for block in sets.blocks():
        shingles, row_starts = (
            block.values.astype(np.uint32) | 1,
            block.offsets[np.flatnonzero(block.lengths)],
        )
        minima.append(
            [
                np.minimum.reduceat(shingles * multiplier, row_starts)
                for multiplier in multipliers
            ]
        )
    signatures = np.zeros((len(sets), n_hashes), SYMBOL_DTYPE)
    signatures[sets.lengths > 0] = np.hstack(minima).T >> 1
    return signatures


def _cluster_documents(
    texts: DataFrame,
    signatures: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    index: MultiIndex,
    temp_dir: str,
) -> DataFrame:
    """Return (doc_id, group) for each candidate document, where group is the smallest doc_id in its component."""

    def compute_shingles(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "shingles": shingle_sets(batch["text"], shingle_words).to_binary(),
        }

    buckets = settle(find_shared_buckets(signatures, index), temp_dir)
    candidates = materialize(semi_join(signatures, buckets.select("doc_id")), temp_dir)
    candidate_texts = deduplicate(texts, "doc_id").join(
        candidates, "doc_id", "left_semi"
    )
    doc_shingles = settle(
        map_slices(candidate_texts, compute_shingles, "doc_id bigint, shingles binary"),
        temp_dir,
    )

    leader_edges = settle(
        _verify_candidate_pairs(
            find_leader_pairs(buckets, candidates, index), doc_shingles, threshold
        ),
        temp_dir,
    )
    groups = materialize(
        _assign_groups(candidates, _find_components(leader_edges)), temp_dir
    )
    cross_edges = settle(
        _verify_candidate_pairs(
            find_cross_group_pairs(buckets, groups, index), doc_shingles, threshold
        ),
        temp_dir,
    )
    merged = lookup(
        groups, _find_components(cross_edges).toDF("group", "merged"), "group"
    )
    return merged.select("doc_id", F.coalesce("merged", "group").alias("group"))


def _assign_groups(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "group", F.coalesce("group", "doc_id")
    )


def _find_components(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        F.explode(F.array("root", "member")).alias("node"), F.col("root").alias("link")
    )
    components = connected_components(endpoints)
    min_nodes = components.groupBy("component").agg(F.min("node").alias("group"))
    return lookup(components, min_nodes, "component").select(
        F.col("node").alias("doc_id"), "group"
    )


def _verify_candidate_pairs(
    candidate_pairs: DataFrame, doc_shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity and return (root, member) edges between groups.

    Each shingle set is shuffled once per tile, and each tile emits a spanning forest.
    """

    def verify_partition(batches: Batches) -> Batches:
        for table in rebatch_by_group(batches, "tile"):
            doc_ids, groups = table["doc_id"].to_numpy(), table["group"].to_numpy()
            shingles, neighbor_lists = (
                RaggedArray.from_binary(table["shingles"], np.uint64),
                table["partners"].combine_chunks(),
            )
            neighbors = RaggedArray.of_lengths(
                neighbor_lists.flatten().to_numpy(),
                neighbor_lists.value_lengths().to_numpy(),
            )
            roots = np.concatenate(
                [
                    _merge_groups(
                        doc_ids[a:b],
                        groups[a:b],
                        neighbors.between(a, b),
                        shingles.between(a, b),
                        threshold,
                    )
                    for a, b in pairwise(run_bounds(table["tile"].to_numpy()))
                ]
            )
            yield pa.record_batch(
                {"root": roots[roots != groups], "member": groups[roots != groups]}
            )

    partitioned = repartition_fixed(
        lookup(candidate_pairs, doc_shingles, "doc_id", "inner"), "tile"
    ).sortWithinPartitions("tile", "doc_id")
    return map_partitions(partitioned, verify_partition, "root bigint, member bigint")


def _merge_groups(
    doc_ids: np.ndarray,
    groups: np.ndarray,
    neighbors: RaggedArray,
    shingles: RaggedArray,
    threshold: Fraction,
) -> np.ndarray:
    """Return the smallest group ID reachable via verified edges for each document in a tile.

    Pairs that are already connected are skipped.
    """
    codes, uniques = pd.factorize(shingles.values)
    shingles = RaggedArray(codes, shingles.offsets)
    in_current_set = np.zeros(len(uniques), bool)
    roots = groups.copy()
    for row in np.flatnonzero(neighbors.lengths):
        candidate_rows = np.searchsorted(doc_ids, neighbors[row])
        candidate_rows = candidate_rows[roots[candidate_rows] != roots[row]]
        candidate_shingles = shingles.take(candidate_rows)
        in_current_set[shingles[row]] = True
        intersection_sizes = candidate_shingles.through(in_current_set).sums()
        in_current_set[shingles[row]] = False
        union_sizes = (
            len(shingles[row]) + candidate_shingles.lengths - intersection_sizes
        )
        matched_rows = candidate_rows[
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        ]
        if len(matched_rows):
            roots_to_merge = roots[np.append(matched_rows, row)]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return roots
