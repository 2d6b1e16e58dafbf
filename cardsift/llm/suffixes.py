"""A sparse suffix array for finding every duplicate window of a given length.

Each window is anchored at the start of its lowest-hash gram (a minimizer; Grabowski and Raniszewski 2015). Identical
windows select the same anchor offset, and adjacent windows usually share an anchor, so only about one suffix in forty
needs sorting. An entry stores the bytes its windows cover from the anchor on (``suffix``) and up to it (``before``).
Two windows are equal exactly when their entries match far enough in both directions; hashes only select anchors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from cardsift.llm.arrays import RaggedArray, odd_multipliers, ranges, run_bounds, mix64
from cardsift.llm.front_coding import (
    as_strings,
    common_prefix_lengths,
    merge_runs,
    read_run,
)

WINDOW_BITS = 16
SPAN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i8"), ("end", "<i8")])
_POSITION_FIELDS = [
    ("doc_id", "<i8"),
    ("at", "<i4"),
    ("ahead", "<i2"),
    ("behind", "<i2"),
    ("is_own_anchor", "?"),
]
_HEADER_DTYPE = np.dtype([*_POSITION_FIELDS, ("shared", "<i2")])
_POSITION_FIELD_NAMES = [name for name, _ in _POSITION_FIELDS]


@dataclass(frozen=True)
class SuffixIndexer:
    """Builds, encodes, merges and searches suffix array entries for windows of ``length`` bytes.

    ``crowded`` holds the hashes of hot grams. A window whose minimizer is hot is anchored at its own start instead.
    This reduces skew by spreading the contexts of a very common phrase over all buckets. It depends only on the
    window's bytes, so results are unchanged.
    """

    length: int
    crowded: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))

    @property
    def gram(self) -> int:
        return min(max(self.length // 4, 1), 24)

    @property
    def reach(self) -> int:
        """The maximum number of bytes in a window before its anchor."""
        return self.length - self.gram

    @cached_property
    def entry(self) -> np.dtype:
        return np.dtype(
            [
                ("suffix", "u1", (self.length,)),
                ("before", "u1", (self.reach,)),
                *_POSITION_FIELDS,
            ]
        )

    @cached_property
    def _leading(self) -> np.ndarray:
        """Prefix masks: row ``n`` selects the first ``n`` bytes of a window."""
        return np.arange(self.length) < np.arange(self.length + 1)[:, None]

    def _is_before(self, left_lengths: np.ndarray) -> np.ndarray:
        return ~self._leading[:, : self.reach][self.reach - left_lengths]

    def sample(self, doc_ids: np.ndarray, texts: RaggedArray) -> Iterator[np.ndarray]:
        """Yield the entries for all windows, in chunks of bounded size regardless of text length."""
        window_counts = np.maximum(texts.lengths - self.length + 1, 0)
        is_window = np.repeat(
            np.tile([True, False], len(texts)),
            np.ravel([window_counts, texts.lengths - window_counts], "F"),
        )
        padded = np.pad(texts.values, (self.reach, self.length + 8))
        context_view = sliding_window_view(padded, self.reach + self.length)
        step = (1 << WINDOW_BITS) - self.length
        for base in range(0, len(is_window), step):
            chunk_mask = is_window[base : base + step]
            anchors = np.where(
                chunk_mask,
                self._anchors(padded[self.reach + base :], len(chunk_mask)),
                -1,
            )
            bounds = run_bounds(anchors)
            is_run = anchors[bounds[:-1]] >= 0
            first = bounds[:-1][is_run]
            count = np.diff(bounds)[is_run]
            anchor = anchors[first]

            is_hot = np.isin(
                _hash_rows(context_view[base + anchor, self.reach :][:, : self.gram]),
                self.crowded,
            )
            self_anchors = ranges(first[is_hot], count[is_hot])
            last = np.append((first + count - 1)[~is_hot], self_anchors)
            first = np.append(first[~is_hot], self_anchors)
            anchor = np.append(anchor[~is_hot], self_anchors)

            entries = np.zeros(len(anchor), self.entry)
            row = np.searchsorted(texts.offsets, base + anchor, "right") - 1
            entries["doc_id"], entries["at"] = (
                doc_ids[row],
                base + anchor - texts.offsets[row],
            )
            entries["behind"], entries["ahead"] = (
                anchor - first,
                last + self.length - anchor,
            )
            entries["is_own_anchor"][len(anchor) - len(self_anchors) :] = True
            context = context_view[base + anchor]
            entries["before"] = context[:, : self.reach] * self._is_before(
                entries["behind"]
            )
            entries["suffix"] = (
                context[:, self.reach :] * self._leading[entries["ahead"]]
            )
            yield entries

    def _anchors(self, content: np.ndarray, num_windows: int) -> np.ndarray:
        """Return the offset of the leftmost lowest-hash gram for each of the first ``num_windows`` windows."""
        num_grams = num_windows + self.reach
        words = np.ndarray(num_grams + self.gram, "<u8", content, strides=1).copy()
        hashes = np.zeros(num_grams, np.uint64)
        for offset, factor in zip(range(0, self.gram, 8), odd_multipliers(3)):
            unused_bits = np.uint64(8 * max(offset + 8 - self.gram, 0))
            hashes += words[offset : offset + num_grams] * (factor << unused_bits)
        minimizers = hashes >> np.uint64(WINDOW_BITS) << np.uint64(
            WINDOW_BITS
        ) | np.arange(num_grams, dtype=np.uint64)
        covered = 1
        while shift := min(covered, self.reach + 1 - covered):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
            covered = covered + shift
        return minimizers.view(np.int64) & (1 << WINDOW_BITS) - 1

    def routes(self, entries: np.ndarray) -> np.ndarray:
        """Return a partitioning hash per entry. Entries that share a window get the same hash."""
        hashes = _hash_rows(entries["suffix"][:, : self.gram])
        is_own_anchor = entries["is_own_anchor"]
        hashes[is_own_anchor] = _hash_rows(entries["suffix"][is_own_anchor])
        return hashes

    def contexts(self, entries: np.ndarray) -> np.ndarray:
        """Hash the full text stored in each entry."""
        return _hash_rows(self._text(entries))

    def _text(self, entries: np.ndarray) -> np.ndarray:
        return entries.view(np.uint8).reshape(-1, self.entry.itemsize)[
            :, : self.length + self.reach
        ]

    def sort_distinct(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each distinct entry's earliest occurrence, in suffix order, and the duplicate spans."""
        text = self._text(entries)
        order = np.argsort(as_strings(text), kind="stable")
        sorted_text = as_strings(text[order])
        positions = entries[_POSITION_FIELD_NAMES].astype(_POSITION_FIELDS)[order]
        is_new = np.ones(len(order), bool)
        is_new[1:] = (
            (sorted_text[1:] != sorted_text[:-1])
            | (np.diff(positions["ahead"]) != 0)
            | (np.diff(positions["behind"]) != 0)
        )
        group = np.cumsum(is_new) - 1
        ranks = _rank_positions(positions)
        earliest = np.minimum.reduceat(
            ranks * len(order) + np.arange(len(order)), np.flatnonzero(is_new)
        ) % len(order)
        duplicates = positions[ranks > ranks[earliest][group]]
        return order[earliest], _build_spans(
            duplicates, duplicates["behind"], duplicates["ahead"]
        )

    def encode(self, entries: np.ndarray) -> bytes:
        """Serialize sorted entries as one front-coded, compressed run."""
        headers = np.zeros(len(entries), _HEADER_DTYPE)
        headers[_POSITION_FIELD_NAMES], headers["shared"] = entries[
            _POSITION_FIELD_NAMES
        ], common_prefix_lengths(entries["suffix"])
        remainders = entries["suffix"][
            self._leading[headers["ahead"]] & ~self._leading[headers["shared"]]
        ]
        header_columns = headers.view(np.uint8).reshape(len(headers), -1).T
        contexts = entries["before"][self._is_before(headers["behind"])]
        parts = np.array(len(headers), "<i4"), header_columns, remainders, contexts
        return zstandard.compress(b"".join(part.tobytes() for part in parts), 1)

    def merge(self, runs: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merge encoded runs, returning the entries in suffix order and their longest common prefix (LCP) array."""
        readers = []
        headers = [np.empty(0, _HEADER_DTYPE)]
        contexts = []
        for run in map(zstandard.decompress, runs):
            count = int.from_bytes(run[:4], "little")
            columns = np.frombuffer(
                run, np.uint8, count * _HEADER_DTYPE.itemsize, 4
            ).reshape(-1, count)
            header = columns.T.copy().view(_HEADER_DTYPE).ravel()
            lengths = np.maximum(header["ahead"] - header["shared"], 0)
            start = 4 + columns.size
            stop = start + int(lengths.sum())
            readers.append(
                read_run(header["shared"].tolist(), lengths.tolist(), run[start:stop])
            )
            headers.append(header)
            contexts.append(run[stop:])
        header = np.concatenate(headers)
        merged_dtype = [("run", "i4"), ("shared", "i4"), ("suffix", f"S{self.length}")]
        merged = np.fromiter(
            merge_runs(readers, self.length), merged_dtype, len(header)
        )
        output_indices = np.argsort(merged["run"], kind="stable")
        left_context = np.zeros((len(header), self.reach), np.uint8)
        left_context[self._is_before(header["behind"])] = np.frombuffer(
            b"".join(contexts), np.uint8
        )
        entries = np.zeros(len(header), self.entry)
        entries["suffix"] = (
            merged["suffix"].copy().view(np.uint8).reshape(len(header), -1)
        )
        entries["before"][output_indices] = left_context
        for name in _POSITION_FIELD_NAMES:
            entries[name][output_indices] = header[name]
        return entries, merged["shared"].copy()

    def repeats(self, entries: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Return the spans of all windows that duplicate an earlier one. ``entries`` must be in suffix order."""
        max_lcp = _max_neighbour_lcp(lcp)
        shares_gram = max_lcp >= self.gram
        entries = entries[shares_gram]
        lcp = lcp[shares_gram]
        max_lcp = max_lcp[shares_gram]

        group = np.cumsum(lcp < self.gram).astype(">u4").view(np.uint8).reshape(-1, 4)
        left_keys = np.hstack([group, entries["before"][:, ::-1]])
        order = np.argsort(as_strings(left_keys), kind="stable")
        inverse_order = np.argsort(order)
        left_lcp = common_prefix_lengths(left_keys[order]) - 4
        max_offset = np.minimum(
            _max_neighbour_lcp(left_lcp)[inverse_order], entries["behind"]
        )
        min_offset = self.length - np.minimum(max_lcp, entries["ahead"])

        ranks = _rank_positions(entries)
        left_lengths, right_lengths = np.zeros((2, len(entries)), np.int64)
        for offset in range(self.reach + 1):
            active = np.flatnonzero((min_offset <= offset) & (offset <= max_offset))
            right_group = np.cumsum(lcp < self.length - offset)
            left_group = np.cumsum(left_lcp < offset)
            window_ids, distinct = pd.factorize(
                right_group[active] * (len(entries) + 1)
                + left_group[inverse_order[active]]
            )
            earliest = np.full(len(distinct), len(entries))
            np.minimum.at(earliest, window_ids, ranks[active])
            duplicates = active[ranks[active] > earliest[window_ids]]
            left_lengths[duplicates], right_lengths[duplicates] = offset, np.maximum(
                right_lengths[duplicates], self.length - offset
            )
        # All windows of an entry overlap, so they form a single span.
        return _build_spans(
            entries[right_lengths > 0],
            left_lengths[right_lengths > 0],
            right_lengths[right_lengths > 0],
        )


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans and return them sorted by document and start offset."""
    spans = spans[np.lexsort((spans["start"], spans["doc_id"]))]
    doc_offsets = np.zeros(len(spans), np.int64)
    doc_offsets[1:] = np.cumsum(spans["doc_id"][1:] != spans["doc_id"][:-1]) << 32
    max_end = np.maximum.accumulate(doc_offsets + spans["end"])
    is_boundary = np.ones(len(spans) + 1, bool)
    is_boundary[1:-1] = (doc_offsets + spans["start"])[1:] > max_end[:-1]
    merged = spans[is_boundary[:-1]]
    merged["end"] = (max_end - doc_offsets)[is_boundary[1:]]
    return merged


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with its indices in ascending order."""
    order = np.argsort(keys, kind="stable")
    for start, stop in pairwise(run_bounds(keys[order])):
        yield int(keys[order[start]]), order[start:stop]


def _build_spans(
    positions: np.ndarray, left_lengths: np.ndarray, right_lengths: np.ndarray
) -> np.ndarray:
    spans = np.empty(len(positions), SPAN_DTYPE)
    spans["doc_id"], spans["start"], spans["end"] = (
        positions["doc_id"],
        positions["at"] - left_lengths,
        positions["at"] + right_lengths,
    )
    return merge_spans(spans)


def _rank_positions(positions: np.ndarray) -> np.ndarray:
    """Dense-rank positions by document and offset. Duplicate rows tie, so neither counts as earlier."""
    doc_ranks = np.unique(positions["doc_id"], return_inverse=True)[1]
    return np.unique(doc_ranks << 32 | positions["at"], return_inverse=True)[1]


def _max_neighbour_lcp(lcp: np.ndarray) -> np.ndarray:
    return np.maximum(lcp, np.roll(lcp, -1))


def _hash_rows(matrix: np.ndarray) -> np.ndarray:
    words = np.pad(matrix, ((0, 0), (0, -matrix.shape[1] % 4))).view("<u4")
    return mix64(words @ odd_multipliers(words.shape[1]))
