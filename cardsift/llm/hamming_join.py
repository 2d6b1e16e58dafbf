"""Find all signature pairs within a Hamming distance using multi-index hashing (Norouzi, Punjani and Fleet 2012).

Each signature is split into ``chunks``. By the pigeonhole principle, two signatures that differ in fewer than
``chunks * (errors + 1)`` symbols differ in at most ``errors`` symbols of some chunk. A probe selects one chunk, masks
``errors`` of its positions and hashes the remaining symbols into a key. Every matching pair therefore shares a key,
so there are no false negatives. Buckets of any size are compared in bounded tiles, which emit only matching pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.llm.arrays import RaggedArray, mix64
from cardsift.llm.batches import Batches, map_partitions, map_slices
from cardsift.llm.corpus import repartition_fixed
from cardsift.operators.joins import lookup

SYMBOL_DTYPE = np.dtype("<u2")
PAIRS_PER_BATCH = 100_000
_PAIR_SCHEMA = pa.schema(
    {
        "tile": pa.int64(),
        "doc_id": pa.int64(),
        "group": pa.int64(),
        "partners": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class MultiIndex:
    """Index layout for signatures of 16-bit symbols. Each side of a tile has about ``block_rows`` rows."""

    chunks: int = 24
    chunk_symbols: int = 5
    errors: int = 1
    block_rows: int = 256

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.errors + 1) - 1

    @cached_property
    def probes(self) -> np.ndarray:
        """The symbol positions that must match for each probe."""
        chunks = np.arange(self.symbols).reshape(self.chunks, -1)
        return np.array(
            [
                probe
                for chunk in chunks
                for probe in combinations(chunk, self.chunk_symbols - self.errors)
            ]
        )

    def matrix(self, signatures: pa.Array) -> np.ndarray:
        return RaggedArray.from_binary(signatures, SYMBOL_DTYPE).values.reshape(
            -1, self.symbols
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute a hash key for each signature and probe. The key modulo the number of probes is the probe index."""
        hashes = np.zeros((len(signatures), len(self.probes)), np.uint64)
        for positions in self.probes.T:
            hashes = mix64(hashes + signatures[:, positions] + np.uint64(1))
        hashes = (hashes >> np.uint64(2)).view(np.int64)
        return hashes - hashes % len(self.probes) + np.arange(len(self.probes))

    def close_pairs(
        self, left: np.ndarray, right: np.ndarray, probe: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of pairs within ``max_distance``, excluding those found by an earlier probe."""
        mismatches = left.T.copy()[:, :, None] != right.T.copy()[:, None, :]
        chunk_distances = mismatches.reshape(
            self.chunks, -1, len(left), len(right)
        ).sum(axis=1, dtype=np.uint8)
        mask = chunk_distances.sum(axis=0, dtype=np.uint16) <= self.max_distance
        if mask.any():
            chunk, probe_offset = divmod(probe, len(self.probes) // self.chunks)
            mask &= (chunk_distances[:chunk] > self.errors).all(axis=0)
            mask &= (
                mismatches[self.probes[probe - probe_offset : probe]]
                .any(axis=1)
                .all(axis=0)
            )
        return np.nonzero(mask)


def find_shared_buckets(signatures: DataFrame, index: MultiIndex) -> DataFrame:
    """Return (key, doc_id, leader) for each key shared by two or more (doc_id, signature) rows.

    The leader is the lowest ``doc_id`` in the bucket.
    """

    def explode_keys(batch: pa.RecordBatch) -> dict:
        keys = index.keys(index.matrix(batch["signature"]))
        return {
            "key": keys.ravel(),
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), keys.shape[1]),
        }

    doc_keys = map_slices(
        repartition_fixed(signatures, "doc_id"),
        explode_keys,
        "key bigint, doc_id bigint",
        "signature",
        1 << 18,
    )
    buckets = doc_keys.groupBy("key").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("size")
    )
    return lookup(
        doc_keys, buckets.where(F.col("size") > 1).drop("size"), "key", "inner"
    )


def find_leader_pairs(
    buckets: DataFrame, signatures: DataFrame, index: MultiIndex
) -> DataFrame:
    """Find matches between each document and the leaders of its buckets.

    The number of pairs is linear in the number of rows. See ``_compare_tiles`` for the output schema.
    """
    pairs = (
        buckets.where(F.col("doc_id") != F.col("leader"))
        .select("doc_id", "leader")
        .distinct()
    )
    blocks = signatures.select(
        "doc_id",
        F.array(F.struct("doc_id", F.col("doc_id").alias("group"), "signature")),
    )
    tiles = lookup(
        lookup(pairs, blocks.toDF("doc_id", "left"), "doc_id"),
        blocks.toDF("leader", "right"),
        "leader",
    )
    return _compare_tiles(
        tiles.select(F.xxhash64("doc_id", "leader"), F.lit(0), "left", "right"), index
    )


def find_cross_group_pairs(
    buckets: DataFrame, signatures: DataFrame, index: MultiIndex
) -> DataFrame:
    """Find each matching pair of (doc_id, group, signature) rows from different groups exactly once.

    If every row is its own group, this is the full self-join. Large buckets are split into blocks, and a bucket's
    largest group gets dedicated blocks that are never compared with each other. A known cluster therefore costs one
    pass per block of other rows. See ``_compare_tiles`` for the output schema.
    """
    members = lookup(
        buckets.select("key", "doc_id"), signatures.select("doc_id", "group"), "doc_id"
    )
    bucket_stats = (
        members.groupBy("key", "group")
        .count()
        .groupBy("key")
        .agg(
            F.sum("count").alias("size"),
            F.max(F.struct("count", "group")).alias("biggest"),
        )
    )
    isolated_count = F.when(
        F.col("size") > index.block_rows, F.col("biggest.count")
    ).otherwise(0)
    layouts = bucket_stats.where(F.col("biggest.count") < F.col("size")).select(
        "key",
        F.when(isolated_count > 0, F.col("biggest.group")).alias("crowd"),
        F.ceil(isolated_count / index.block_rows).alias("crowd_blocks"),
        F.ceil((F.col("size") - isolated_count) / index.block_rows).alias(
            "mixed_blocks"
        ),
    )

    salt = F.xxhash64("doc_id")
    num_mixed = F.col("mixed_blocks")
    num_dedicated = F.col("crowd_blocks")
    block_expr = F.when(
        F.col("group") == F.col("crowd"), num_mixed + F.pmod(salt, num_dedicated)
    ).otherwise(F.pmod(salt, num_mixed))
    candidates = lookup(
        lookup(members, layouts, "key", "inner"),
        signatures.select("doc_id", "signature"),
        "doc_id",
    )
    blocks = candidates.groupBy(
        "key", "mixed_blocks", "crowd_blocks", block_expr.alias("block")
    ).agg(F.collect_list(F.struct("doc_id", "group", "signature")).alias("rows"))

    block_id = F.col("block")
    partner_id = F.explode(
        F.sequence(
            F.lit(0),
            F.when(block_id < num_mixed, num_mixed + num_dedicated).otherwise(num_mixed)
            - 1,
        )
    )
    block_pairs = blocks.select("key", "block", "rows", partner_id.alias("partner"))
    tiles = block_pairs.groupBy(
        "key",
        F.least(block_id, "partner").alias("low"),
        F.greatest(block_id, "partner").alias("high"),
    ).agg(
        F.flatten(
            F.collect_list(F.when(block_id <= F.col("partner"), F.col("rows")))
        ).alias("left"),
        F.flatten(
            F.collect_list(F.when(block_id > F.col("partner"), F.col("rows")))
        ).alias("right"),
    )
    probe = F.col("key") % len(index.probes)
    return _compare_tiles(
        tiles.select(F.xxhash64("key", "low", "high"), probe, "left", "right"), index
    )


def _compare_tiles(tiles: DataFrame, index: MultiIndex) -> DataFrame:
    """Compare each tile's left rows with its right rows, or with each other if the right side is empty.

    Returns one (tile, doc_id, group, partners) row per matched document in each tile. ``partners`` lists the
    document's matches that have a higher id.
    """

    def unpack_side(column: pa.ListArray) -> list[RaggedArray]:
        rows = column.flatten()
        lengths = column.value_lengths().to_numpy()
        fields = (
            rows.field("doc_id").to_numpy(),
            rows.field("group").to_numpy(),
            index.matrix(rows.field("signature")),
        )
        return [RaggedArray.of_lengths(values, lengths) for values in fields]

    def compare_partition(batches: Batches) -> Batches:
        output_rows, num_pairs = [], 0
        for batch in batches:
            left, right = unpack_side(batch["left"]), unpack_side(batch["right"])
            for row, (tile, probe) in enumerate(
                zip(batch["tile"].to_pylist(), batch["probe"].to_pylist())
            ):
                is_two_sided = len(right[0][row]) > 0
                left_ids, left_groups, left_signatures = (field[row] for field in left)
                right_ids, right_groups, right_signatures = (
                    field[row] for field in (right if is_two_sided else left)
                )
                left_idx, right_idx = index.close_pairs(
                    left_signatures, right_signatures, probe
                )
                mask = (left_groups[left_idx] != right_groups[right_idx]) & (
                    is_two_sided | (left_idx < right_idx)
                )
                if mask.any():
                    doc_groups = dict(
                        zip(
                            np.append(left_ids, right_ids).tolist(),
                            np.append(left_groups, right_groups).tolist(),
                        )
                    )
                    output_rows += _group_pairs_by_document(
                        tile,
                        left_ids[left_idx[mask]],
                        right_ids[right_idx[mask]],
                        doc_groups,
                    )
                    num_pairs += mask.sum()
                if num_pairs >= PAIRS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(output_rows, _PAIR_SCHEMA)
                    output_rows, num_pairs = [], 0
        yield pa.RecordBatch.from_pylist(output_rows, _PAIR_SCHEMA)

    schema = "tile bigint, doc_id bigint, group bigint, partners array<bigint>"
    return map_partitions(
        tiles.toDF("tile", "probe", "left", "right"), compare_partition, schema
    )


def _group_pairs_by_document(
    tile: int, left_ids: np.ndarray, right_ids: np.ndarray, doc_groups: dict[int, int]
) -> list[dict]:
    lower_ids = np.minimum(left_ids, right_ids)
    higher_ids = np.maximum(left_ids, right_ids)
    order = np.argsort(lower_ids)
    doc_ids = np.union1d(lower_ids, higher_ids)
    partners = np.split(
        higher_ids[order], np.searchsorted(lower_ids[order], doc_ids[1:])
    )
    return [
        {
            "tile": tile,
            "doc_id": doc_id,
            "group": doc_groups[doc_id],
            "partners": partner_ids,
        }
        for doc_id, partner_ids in zip(doc_ids.tolist(), partners)
    ]
