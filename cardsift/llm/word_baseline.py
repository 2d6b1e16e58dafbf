"""A unigram model used as the baseline for language model scores.

The vocabulary grows with the corpus, so it is neither collected nor broadcast. Word counts are pre-aggregated per
block of documents, hash-partitioned into buckets and summed, and the totals are joined back to the blocks. Each word
is shuffled once per block regardless of its frequency, and the texts are tokenized only once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.llm.arrays import RaggedArray, run_bounds
from cardsift.llm.batches import map_slices
from cardsift.llm.corpus import group_by_bucket, settle, select_texts
from cardsift.llm.words import hash_strings, split_words
from cardsift.session import materialize, temporary_folder

SMOOTHING = 0.5
BLOCK_BYTES = 1 << 22
BLOCKS_PER_BUCKET = 4

_BLOCK_SCHEMA = """doc_ids array<bigint>, lengths array<bigint>, places binary, ends bigint,
    questions array<struct<bucket: bigint, words: string, counts: binary>>"""
_TOTALS_SCHEMA = (
    "block bigint, bucket int, totals binary, tokens bigint, distinct_tokens bigint"
)


def score_unigram_baseline(
    docs: DataFrame, is_training: Column, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score every row with a smoothed unigram model trained on the rows where ``is_training`` is true.

    Tokens are the ASCII-lower-cased words followed by one end token. A token with count c has probability
    (c + 0.5) / (N + 0.5 * (V + 1)), for N training tokens and vocabulary size V. A null or empty text has only the
    end token. Duplicate rows are counted and scored once per occurrence. Other columns are ignored.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens (N) and base_score (log10).
    """
    texts = select_texts(docs, F.coalesce(is_training, F.lit(False)).alias("trains"))
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = total_bytes // (BLOCKS_PER_BUCKET * block_bytes) + 1
    with temporary_folder(docs.sparkSession, "word-baseline") as staging_dir:
        encoded = map_slices(
            texts,
            lambda batch: _encode_block(batch, num_buckets),
            _BLOCK_SCHEMA,
            size=block_bytes,
        )
        blocks = materialize(
            encoded.withColumn("block", F.monotonically_increasing_id()), staging_dir
        )
        partial_counts = group_by_bucket(blocks.select("block", F.inline("questions")))
        bucket_totals = settle(
            partial_counts.applyInArrow(_aggregate_bucket_counts, _TOTALS_SCHEMA),
            staging_dir,
        )

        num_end_tokens = blocks.agg(F.sum("ends")).first()[0] or 0
        num_words, num_distinct_words = (
            n or 0
            for n in bucket_totals.agg(
                F.sum("tokens"), F.sum("distinct_tokens")
            ).first()
        )
        log_total = math.log10(
            num_words
            + num_end_tokens
            + SMOOTHING * (num_distinct_words + (num_end_tokens > 0) + 1)
        )

        sorted_totals = F.sort_array(F.collect_list(F.struct("bucket", "totals")))[
            "totals"
        ]
        totals = bucket_totals.groupBy("block").agg(sorted_totals.alias("totals"))
        blocks_with_totals = blocks.drop("questions").join(totals, "block", "left")
        sums = map_slices(
            blocks_with_totals,
            _score_block,
            "doc_id bigint, words bigint, known bigint, logs double",
            "places",
            1,
        )
        n_tokens = F.col("words") + 1
        scores = sums.select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (F.col("known") + int(num_end_tokens > 0)).alias("n_known"),
            F.lit(num_words + num_end_tokens).cast("bigint").alias("train_tokens"),
            (
                F.col("logs")
                + math.log10(num_end_tokens + SMOOTHING)
                - n_tokens * log_total
            ).alias("base_score"),
        )
        return settle(scores)


def _encode_block(batch: pa.RecordBatch, num_buckets: int) -> dict:
    """Encode a block as a bucketed vocabulary with training counts, and its texts as indices into that vocabulary."""
    vocabulary, words = split_words(pc.ascii_lower(batch["text"]))
    is_training = batch["trains"].to_numpy(zero_copy_only=False)
    counts = np.bincount(
        words.values[np.repeat(is_training, words.lengths)], minlength=len(vocabulary)
    ).astype(np.int32)
    bucket = (hash_strings(vocabulary) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket, kind="stable")
    bounds = run_bounds(bucket[order])
    inverse_order = np.empty(len(order), np.int32)
    inverse_order[order] = np.arange(len(order))
    partial_counts = {
        "bucket": bucket[order[bounds[:-1]]].astype(np.int64),
        "words": pc.binary_join(
            pa.ListArray.from_arrays(bounds, vocabulary.take(order).cast(pa.string())),
            " ",
        ),
        "counts": RaggedArray(counts[order], bounds).to_binary(),
    }
    return {
        "doc_ids": [batch["doc_id"].to_numpy()],
        "lengths": [words.lengths],
        "places": [zstandard.compress(inverse_order.take(words.values).tobytes(), 1)],
        "ends": [int(is_training.sum())],
        "questions": pa.ListArray.from_arrays(
            [0, len(bounds) - 1], pa.record_batch(partial_counts).to_struct_array()
        ),
    }


def _aggregate_bucket_counts(questions: pa.Table) -> pa.Table:
    """Return corpus-wide counts for each block's words in one bucket. Only the first row holds bucket-level totals."""
    counts = RaggedArray.from_binary(questions["counts"], np.int32)
    word_ids = (
        pc.split_pattern(questions["words"].combine_chunks(), " ")
        .flatten()
        .dictionary_encode()
        .indices.to_numpy()
    )
    totals = np.bincount(word_ids, counts.values).astype(np.int64)
    is_first = np.arange(len(questions)) == 0
    return pa.table(
        {
            "block": questions["block"],
            "bucket": questions["bucket"],
            "totals": RaggedArray(totals.take(word_ids), counts.offsets).to_binary(),
            "tokens": is_first * totals.sum(),
            "distinct_tokens": is_first * np.count_nonzero(totals),
        }
    )


def _score_block(block: pa.RecordBatch) -> dict:
    totals = RaggedArray.from_binary(block["totals"].flatten(), np.int64).values
    word_ids = np.frombuffer(zstandard.decompress(block["places"][0].as_py()), np.int32)
    words = RaggedArray.of_lengths(word_ids, block["lengths"].flatten().to_numpy())
    return {
        "doc_id": block["doc_ids"].flatten(),
        "words": words.lengths,
        "known": words.through(totals > 0).sums(),
        "logs": words.through(np.log10(totals + SMOOTHING)).sums(),
    }
