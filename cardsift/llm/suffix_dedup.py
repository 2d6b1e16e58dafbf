"""Deduplicate passages using a suffix array built by a distributed string merge sort.

The sort follows Bingmann, Sanders and Schimek (2020). Tasks sort the suffixes of their texts (see ``suffixes``),
partition them into one run per bucket, and shuffle the front-coded runs. Each bucket merges its runs with a loser
tree that skips known prefixes (see ``front_coding``), and finds repeats from longest common prefix (LCP) lengths.

Suffixes are bucketed by a hash of their leading bytes, since only suffixes with a common prefix can match. Buckets
have a fixed size. When the bucket count exceeds ``fan_out``, runs are routed through multiple shuffles, one per digit
of the bucket id, which keeps runs long and loser trees small. Entries are deduplicated to their earliest occurrence
before every shuffle, so the job tolerates skew such as a third of the corpus being copies of one text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.llm.arrays import RaggedArray, mix64
from cardsift.llm.batches import Batches, map_partitions, map_slices, iter_slices
from cardsift.llm.corpus import group_by_bucket, settle, select_texts
from cardsift.llm.suffixes import (
    SPAN_DTYPE,
    SuffixIndexer,
    group_indices_by_key,
    merge_spans,
)

PROBE_SAMPLE_INTERVAL = 64
_RUN_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "run": pa.binary(), "spans": pa.binary()}
)
_RUN_SCHEMA = "bucket bigint, run binary, spans binary"
_SPAN_SCHEMA = "doc_id bigint, start bigint, end bigint"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 100,
    bucket_size: int = 100_000,
    fan_out: int = 1024,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also starts earlier in the corpus.

    Earlier means a smaller ``doc_id``, or a lower offset in the same document. Occurrences may overlap but never
    cross document boundaries. Matching uses the original UTF-8 bytes. Nothing is removed from null or empty texts,
    or those shorter than ``min_bytes``. Duplicate rows are not matched against each other and all get the same
    result. Other columns are ignored. ``bucket_size`` (suffixes in memory at once) and ``fan_out`` do not affect
    the result. Pass a materialized DataFrame so that retried tasks read rows in the same order.

    Returns doc_id, n_bytes, spans (the maximal removed ranges as start and exclusive end) and kept, which is
    binary because a span boundary can fall inside a multi-byte character.
    """
    if not 2 <= min_bytes <= 4096 or fan_out < 2:
        raise ValueError("min_bytes must be from 2 to 4096, and fan_out at least 2.")
    texts = select_texts(docs)
    repeated_spans = settle(
        _find_repeated_spans(texts, _plan_sort(texts, min_bytes, bucket_size, fan_out))
    )
    spans_by_doc = repeated_spans.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end")).alias("found")
    )
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    return map_slices(texts.join(spans_by_doc, "doc_id", "left"), _remove_spans, schema)


@dataclass(frozen=True)
class _SortPlan:
    """A multi-level merge sort over ``radix ** levels`` buckets of about ``bucket_size`` entries each."""

    suffixes: SuffixIndexer
    bucket_size: int
    radix: int
    levels: int

    def first_runs(self, batches: Batches) -> Batches:
        for entries in self._bucketfuls(batches):
            source_hash = mix64(
                mix64(entries["doc_id"][:1]) + entries["at"][:1].astype(np.uint64)
            )[0]
            yield self._deal(
                entries,
                int(source_hash) % self.radix**self.levels,
                0,
                np.empty(0, SPAN_DTYPE),
            )

    def merged_runs(self, runs: pa.Table, level: int) -> pa.Table:
        entries, _, spans = self._merge(runs)
        return pa.Table.from_batches(
            [self._deal(entries, runs["bucket"][0].as_py(), level, spans)]
        )

    def found_spans(self, runs: pa.Table) -> pa.Table:
        entries, lcp_lengths, spans = self._merge(runs)
        spans = merge_spans(
            np.concatenate([spans, self.suffixes.repeats(entries, lcp_lengths)])
        )
        return pa.table({name: spans[name] for name in SPAN_DTYPE.names})

    def _bucketfuls(self, batches: Batches) -> Iterator[np.ndarray]:
        buffer, num_buffered = [], 0
        for batch in iter_slices(batches):
            for entries in self.suffixes.sample(
                batch["doc_id"].to_numpy(), RaggedArray.from_binary(batch["text"])
            ):
                buffer.append(entries.view(np.uint8))
                num_buffered += len(entries)
                if num_buffered >= self.bucket_size:
                    chunk = np.concatenate(buffer).view(self.suffixes.entry)
                    buffer = []
                    num_buffered = 0
                    yield chunk
        if num_buffered:
            yield np.concatenate(buffer).view(self.suffixes.entry)

    def _merge(self, runs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        spans = np.frombuffer(
            b"".join(runs["spans"].drop_null().to_pylist()), SPAN_DTYPE
        )
        return *self.suffixes.merge(runs["run"].drop_null().to_pylist()), spans

    def _deal(
        self, entries: np.ndarray, bucket: int, level: int, spans: np.ndarray
    ) -> pa.RecordBatch:
        """Sort, deduplicate and partition entries into one run per target bucket.

        An entry's target is ``bucket`` with this level's digit replaced by the same digit of the entry's routing
        hash. Spans found so far remain in ``bucket``.
        """
        order, duplicate_spans = self.suffixes.sort_distinct(entries)
        stride = self.radix**level
        digits = (
            self.suffixes.routes(entries)[order]
            // np.uint64(stride)
            % np.uint64(self.radix)
        )
        base_bucket = bucket - bucket // stride % self.radix * stride
        rows = [
            {
                "bucket": base_bucket + digit * stride,
                "run": self.suffixes.encode(entries.take(order[indices])),
            }
            for digit, indices in group_indices_by_key(digits)
        ]
        rows.append(
            {"bucket": bucket, "spans": spans.tobytes() + duplicate_spans.tobytes()}
        )
        return pa.RecordBatch.from_pylist(rows, _RUN_ARROW_SCHEMA)


def _plan_sort(
    texts: DataFrame, min_bytes: int, bucket_size: int, fan_out: int
) -> _SortPlan:
    """Size the buckets, and sample documents to detect skewed grams with too many contexts for one bucket.

    Sampling only affects load balancing. At most ``bucket_size`` grams are collected, by descending context count.
    """
    indexer = SuffixIndexer(min_bytes)

    def extract_gram_contexts(batches: Batches) -> Batches:
        for batch in iter_slices(batches):
            for entries in indexer.sample(
                batch["doc_id"].to_numpy(), RaggedArray.from_binary(batch["text"])
            ):
                hashes = {
                    "gram": indexer.routes(entries),
                    "context": indexer.contexts(entries),
                }
                yield pa.record_batch(
                    {name: values.view(np.int64) for name, values in hashes.items()}
                )

    sampled = texts.where(
        F.pmod(F.xxhash64("doc_id"), F.lit(PROBE_SAMPLE_INTERVAL)) == 0
    )
    grams = (
        map_partitions(sampled, extract_gram_contexts, "gram bigint, context bigint")
        .distinct()
        .groupBy("gram")
        .count()
    )
    skewed_grams = grams.where(
        F.col("count") * PROBE_SAMPLE_INTERVAL >= bucket_size
    ).orderBy(F.desc("count"), "gram")
    skewed_grams = skewed_grams.limit(bucket_size).toArrow()

    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    windows_per_entry = indexer.reach / 2 + 1
    num_entries = (
        total_bytes / windows_per_entry
        + skewed_grams["count"].to_numpy().sum()
        * PROBE_SAMPLE_INTERVAL
        * windows_per_entry
    )
    num_buckets = max(
        num_entries / bucket_size,
        min(texts.sparkSession.sparkContext.defaultParallelism, fan_out),
    )
    levels = next(levels for levels in count(1) if fan_out**levels >= num_buckets)
    indexer = SuffixIndexer(min_bytes, skewed_grams["gram"].to_numpy().view(np.uint64))
    return _SortPlan(
        indexer, bucket_size, math.ceil(num_buckets ** (1 / levels)), levels
    )


def _find_repeated_spans(texts: DataFrame, plan: _SortPlan) -> DataFrame:
    def shuffle_runs(runs: DataFrame, level: int) -> DataFrame:
        buckets = group_by_bucket(runs)
        if level == plan.levels:
            return buckets.applyInArrow(
                lambda table: plan.found_spans(table), _SPAN_SCHEMA
            )
        return shuffle_runs(
            buckets.applyInArrow(
                lambda table: plan.merged_runs(table, level), _RUN_SCHEMA
            ),
            level + 1,
        )

    return shuffle_runs(map_partitions(texts, plan.first_runs, _RUN_SCHEMA), 1)


def _remove_spans(batch: pa.RecordBatch) -> dict:
    texts = RaggedArray.from_binary(batch["text"])
    flat_spans = pc.list_flatten(batch["found"])
    spans = np.empty(len(flat_spans), SPAN_DTYPE)
    spans["doc_id"] = pc.list_parent_indices(batch["found"]).to_numpy()
    spans["start"], spans["end"] = (
        flat_spans.field("start").to_numpy(),
        flat_spans.field("end").to_numpy(),
    )
    spans = merge_spans(spans)
    row_indices = spans["doc_id"]
    bounds = np.ravel(
        [
            texts.offsets[row_indices] + spans["start"],
            texts.offsets[row_indices] + spans["end"],
        ],
        "F",
    )
    keep_mask = np.repeat(
        np.arange(len(bounds) + 1) % 2 == 0,
        np.diff(bounds, prepend=0, append=len(texts.values)),
    )
    span_offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    bytes_removed = RaggedArray(spans["end"] - spans["start"], span_offsets).sums()
    span_structs = pa.StructArray.from_arrays(
        [spans["start"], spans["end"]], ["start", "end"]
    )
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": texts.lengths,
        "spans": pa.ListArray.from_arrays(span_offsets, span_structs),
        "kept": RaggedArray.of_lengths(
            texts.values[keep_mask], texts.lengths - bytes_removed
        ).to_binary(),
    }
