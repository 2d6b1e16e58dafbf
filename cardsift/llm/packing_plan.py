"""Build a bin-packing plan for sequences using only the histogram of piece lengths.

Pieces of equal length are interchangeable, so a plan is a list of layouts with repeat counts. Plan size and
planning cost depend on the sequence length, not the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class SequenceLayout(NamedTuple):
    """The ordered piece ``lengths`` of a sequence, and the number of sequences (``times``) that use them."""

    lengths: tuple[int, ...]
    times: int


class SumIndex:
    """Hash index from a target sum to the single lengths, pairs and triples in ``available`` that add up to it.

    Only the longest member of a pair or triple is stored; the others are looked up by the remaining sum. Available
    counts only decrease, so a candidate that fails once is evicted permanently. The most balanced combinations are
    tried first, which reserves short pieces for gaps that nothing else can fill.
    """

    def __init__(self, available: Counter[int], max_parts: int = 3):
        self._stock = available
        self._most_parts = max_parts
        self._lengths = sorted(available)
        self._longest_members: dict[tuple[int, int], list[int]] = {}

    def complement(self, gap: int) -> tuple[int, ...] | None:
        """Return the fewest available lengths that sum to exactly ``gap``, or None if no match is found."""
        return next(
            filter(
                None,
                (
                    self._find(gap, num_parts)
                    for num_parts in range(1, self._most_parts + 1)
                ),
            ),
            None,
        )

    def longest_within(self, gap: int) -> tuple[int] | None:
        idx = bisect_right(self._lengths, gap) - 1
        while idx >= 0 and not self._stock[self._lengths[idx]]:
            del self._lengths[idx]
            idx -= 1
        return (self._lengths[idx],) if idx >= 0 else None

    def _find(self, total: int, num_parts: int) -> tuple[int, ...] | None:
        if num_parts == 1:
            return (total,) if self._stock[total] > 0 else None
        if (total, num_parts) not in self._longest_members:
            length_range = range(total - num_parts + 1, (total - 1) // num_parts, -1)
            self._longest_members[total, num_parts] = [
                length for length in length_range if self._stock[length]
            ]
        candidates = self._longest_members[total, num_parts]
        while candidates:
            rest = self._stock[candidates[-1]] and self._find(
                total - candidates[-1], num_parts - 1
            )
            if rest and self._stock[candidates[-1]] > rest.count(candidates[-1]):
                return (candidates[-1], *rest)
            candidates.pop()
        return None


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[SequenceLayout]:
    """Return layouts that use every piece once: exact fits first, then best-fit packing for the remainder.

    When short pieces are scarce, matching triples or even pairs can exhaust them too early. Plans are therefore also
    built without those combinations, and the plan with the fewest sequences is returned.
    """
    plans = []
    for max_parts in (3, 2, 1):
        exact_layouts, remainder = _fill_exactly(
            Counter(histogram), capacity, max_parts
        )
        plans.append(exact_layouts + best_fit(remainder, capacity))
    return min(plans, key=lambda plan: sum(layout.times for layout in plan))


def _fill_exactly(
    available: Counter[int], capacity: int, max_parts: int
) -> tuple[list[SequenceLayout], Counter[int]]:
    """Return exact-fit layouts and a histogram of the remaining pieces.

    Greedily add the longest piece that fits until the gap has an exact complement, then repeat that layout as many
    times as the available counts allow.
    """
    index = SumIndex(available, max_parts)
    layouts = []
    remainder = Counter()
    while next_lengths := index.longest_within(capacity):
        lengths = ()
        while next_lengths:
            available.subtract(next_lengths)
            lengths += next_lengths
            gap = capacity - sum(lengths)
            next_lengths = index.complement(gap) or index.longest_within(gap)
        required = Counter(lengths)
        num_sequences = 1 + min(
            available[length] // count for length, count in required.items()
        )
        available.subtract(
            {length: count * (num_sequences - 1) for length, count in required.items()}
        )
        if gap:
            remainder.update(
                {length: count * num_sequences for length, count in required.items()}
            )
        else:
            layouts.append(SequenceLayout(lengths, num_sequences))
    return layouts, remainder


def best_fit(histogram: Mapping[int, int], capacity: int) -> list[SequenceLayout]:
    """Pack pieces using best-fit decreasing, filling sequences with identical layouts in bulk."""
    by_gap: list[tuple[int, SequenceLayout]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_idx = bisect_left(by_gap, (length,))
            gap, layout = (
                by_gap.pop(best_idx)
                if best_idx < len(by_gap)
                else (capacity, SequenceLayout((), remaining))
            )
            count = min(gap // length, remaining)
            num_sequences = min(layout.times, remaining // count)
            insort(
                by_gap,
                (
                    gap - count * length,
                    SequenceLayout(layout.lengths + (length,) * count, num_sequences),
                ),
            )
            if layout.lengths and num_sequences < layout.times:
                insort(
                    by_gap,
                    (gap, SequenceLayout(layout.lengths, layout.times - num_sequences)),
                )
            remaining -= count * num_sequences
    return [layout for _, layout in by_gap]
