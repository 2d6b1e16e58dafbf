"""Pack tokenized documents into fixed-length training sequences with almost no padding.

Documents are tokenized and split into pieces. A packing plan is built from the histogram of piece lengths (see
``packing_plan``), pieces are numbered within each length, and the n-th piece is assigned to the plan's n-th slot of
that length. This packs the corpus globally while each task processes only its own partition.
"""

from __future__ import annotations

from collections import Counter
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsift.llm.arrays import RaggedArray, ranges
from cardsift.llm.batches import map_slices
from cardsift.llm.corpus import replace_invalid_utf8, select_texts
from cardsift.llm.packing_plan import SequenceLayout, plan_layouts
from cardsift.llm.subwords import SLICE_BYTES, encoder_for
from cardsift.session import materialize

# Pieces of each length are sharded. The target shard size is capped at PIECES_PER_SHARD and 1/MIN_SHARDS of the total.
PIECES_PER_SHARD = 100_000
MIN_SHARDS = 1024

_SLOT_COLUMNS = (
    "length",
    "first_number",
    "end_number",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result only if it exceeds ``capacity``.

    Every piece of a document except the first has exactly ``capacity`` tokens. A null or empty text yields a single
    piece containing only ``end_id``. Duplicate rows yield duplicate pieces. Other columns are ignored.

    Returns doc_id, piece (zero-based), start (token offset in the document), length and ids, encoded as
    little-endian unsigned 32-bit integers.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        tokens = encoder_for(definition).encode(batch["text"])
        token_counts = tokens.lengths + 1
        piece_counts = -(-token_counts // capacity)
        piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
        ends = (
            np.repeat(token_counts - (piece_counts - 1) * capacity, piece_counts)
            + piece_indices * capacity
        )
        lengths = np.minimum(ends, capacity)
        return {
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), piece_counts),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": RaggedArray.of_lengths(
                np.insert(tokens.values, tokens.offsets[1:], end_id), lengths
            ).to_binary(),
        }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_slices(
        replace_invalid_utf8(select_texts(docs)),
        tokenize_batch,
        schema,
        size=SLICE_BYTES,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_size: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. Pieces in a sequence are contiguous from offset 0.

    ``pieces`` must have doc_id, piece and a length from 1 to ``capacity``. Other columns pass through, but existing
    ``sequence_id`` and ``offset`` columns are overwritten. Every row, including duplicates, gets its own slot.
    A full-length piece is already a complete sequence, so it gets a negative id and skips the shuffle. The plan has
    only a few layouts per length, regardless of corpus size.
    """
    # Materialize the generated serial so that task retries cannot change it.
    nested = pieces.drop("sequence_id", "offset").select(
        F.col("length").cast("bigint"), F.struct("*").alias("row")
    )
    materialized = materialize(
        nested.withColumn("serial", F.monotonically_increasing_id())
    )
    length = F.col("length")
    histogram = dict(
        materialized.groupBy(F.when(length.between(1, capacity), length))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    histogram.pop(capacity, None)

    slots = _slots(pieces.sparkSession, plan_layouts(histogram, capacity))
    numbered = _number_within_length(
        materialized.where(length < capacity), histogram, shard_size
    )
    in_slot = (F.col("number") >= F.col("first_number")) & (
        F.col("number") < F.col("end_number")
    )
    assigned = numbered.join(F.broadcast(slots), "length").where(in_slot)
    partial_pieces = assigned.select(
        "row.*",
        F.expr("first_sequence + (number - first_number) div per_sequence").alias(
            "sequence_id"
        ),
        F.expr("first_offset + (number - first_number) % per_sequence * length").alias(
            "offset"
        ),
    )
    full_pieces = materialized.where(length == capacity).select(
        "row.*", -1 - F.col("serial"), F.lit(0)
    )
    return partial_pieces.union(full_pieces)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: sequence_id, the concatenated ids, and the doc_ids and offsets of its pieces."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _number_within_length(
    pieces: DataFrame, histogram: dict[int, int], shard_size: int
) -> DataFrame:
    """Number the pieces of each length consecutively from 0, sharding frequent lengths to avoid skew."""
    shard_size = min(shard_size, sum(histogram.values()) // MIN_SHARDS + 1)
    shards_by_length = F.lit(
        np.array(
            [
                histogram.get(n, 0) // shard_size + 1
                for n in range(max([0, *histogram]) + 1)
            ]
        )
    )
    num_shards = F.get(shards_by_length, F.col("length").cast("int"))
    sharded = pieces.withColumn(
        "shard", F.pmod(F.xxhash64("row.doc_id", "serial"), num_shards)
    )
    shard_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .select("length", "shard", shard_offset.alias("earlier"))
    )
    shard_window = Window.partitionBy("length", "shard").orderBy(
        F.xxhash64("row.doc_id", "row.piece"), "serial"
    )
    numbered = sharded.withColumn("place", F.row_number().over(shard_window)).join(
        offsets, ["length", "shard"]
    )
    return numbered.select(
        "length", "row", (F.col("earlier") + F.col("place") - 1).alias("number")
    )


def _slots(spark: SparkSession, layouts: list[SequenceLayout]) -> DataFrame:
    """Map piece number ranges to sequences and offsets, with one row per run of equal lengths in each layout."""
    slots, assigned, first_sequence = [], Counter(), 0
    for layout in layouts:
        offset = 0
        for length, run in groupby(layout.lengths):
            n = len(list(run))
            slots.append(
                (
                    length,
                    assigned[length],
                    assigned[length] + n * layout.times,
                    first_sequence,
                    n,
                    offset,
                )
            )
            assigned[length] += n * layout.times
            offset += n * length
        first_sequence += layout.times
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))
