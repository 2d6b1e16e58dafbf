"""Front coding of sorted byte strings, and a k-way merge using a longest common prefix (LCP) loser tree.

The tree follows Bingmann, Eberle and Sanders (2017). Strings are compared as if zero-padded to a fixed width.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np

EXHAUSTED = -1

FrontCoded = Iterator[tuple[int, bytes]]


def as_strings(matrix: np.ndarray) -> np.ndarray:
    """Return the rows of a byte matrix as fixed-width strings that NumPy can sort."""
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def common_prefix_lengths(matrix: np.ndarray) -> np.ndarray:
    """Return the length of each row's common prefix with the previous row, or 0 for the first row."""
    mismatches = np.ones((len(matrix), matrix.shape[1] + 1), bool)
    np.not_equal(matrix[1:], matrix[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def read_run(
    lcps: Sequence[int], suffix_lengths: Sequence[int], suffixes: bytes
) -> FrontCoded:
    """Iterate over a sorted run as (LCP length with the previous string, suffix) pairs."""
    return zip(
        lcps,
        (
            suffixes[start:stop]
            for start, stop in pairwise(accumulate(suffix_lengths, initial=0))
        ),
    )


def merge_runs(
    runs: Sequence[FrontCoded], width: int
) -> Iterator[tuple[int, int, bytes]]:
    """Merge sorted runs, yielding (run index, LCP length with the previous string, string) in sorted order.

    Each tree node stores the losing run and its LCP length with the winner. A string moving up the tree tracks its
    LCP length with the same winner. If the lengths differ, the longer LCP wins without a string comparison. If they
    are equal, the comparison starts after the prefix, so bytes in a known common prefix are never compared again.
    """
    num_runs = len(runs)
    heads = [b""] * num_runs
    losers = [0] * num_runs
    loser_lcps = [EXHAUSTED] * num_runs
    sentinel = (EXHAUSTED, b"")

    def advance(run: int) -> int:
        prefix_length, suffix = next(runs[run], sentinel)
        heads[run] = (heads[run][:prefix_length] + suffix).ljust(width, b"\0")
        return prefix_length

    def break_tie(node: int, run: int, lcp: int) -> int:
        """Compare two strings that share ``lcp`` bytes with the last output, update ``node`` and return the winner."""
        other_run = losers[node]
        head, other_head = heads[run], heads[other_run]
        if head[lcp] == other_head[lcp]:
            diff_bit_length = (
                int.from_bytes(head[lcp:]) ^ int.from_bytes(other_head[lcp:])
            ).bit_length()
            loser_lcps[node] = lcp = width - (diff_bit_length + 7) // 8
        if lcp < width and other_head[lcp] < head[lcp]:
            losers[node] = run
            return other_run
        return run

    winners = [(0, EXHAUSTED)] * num_runs + [
        (run, advance(run)) for run in range(num_runs)
    ]
    for node in reversed(range(1, num_runs)):
        (losers[node], loser_lcps[node]), (run, lcp) = sorted(
            winners[2 * node : 2 * node + 2], key=_shared_prefix_length
        )
        winners[node] = (
            break_tie(node, run, lcp) if loser_lcps[node] == 0 else run,
            lcp,
        )

    run, lcp = winners[1] if num_runs else (0, EXHAUSTED)
    while lcp != EXHAUSTED:
        yield run, lcp, heads[run]
        lcp = advance(run)
        node = (run + num_runs) >> 1
        while node:
            loser_lcp = loser_lcps[node]
            if loser_lcp > lcp:
                run, losers[node] = losers[node], run
                lcp, loser_lcps[node] = loser_lcp, lcp
            elif loser_lcp == lcp and 0 <= lcp < width:
                run = break_tie(node, run, lcp)
            node >>= 1


def _shared_prefix_length(contender: tuple[int, int]) -> int:
    return contender[1]
