"""Rows of varying length as flat NumPy arrays, so that tasks work on whole batches at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit integers. The constants are those of the SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def odd_multipliers(count: int) -> np.ndarray:
    """Fixed, random-looking odd 64-bit multipliers."""
    return mix64(np.arange(1, count + 1)) | np.uint64(1)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, one range after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins, followed by the number of values."""
    begins = np.ones(len(values) + 1, bool)
    begins[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


@dataclass(frozen=True)
class RaggedArray:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: ArrayLike) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> RaggedArray:
        """Read each string or binary value, none of them null, as packed numbers."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls.of_lengths(np.empty(0, dtype), [])
        _, bounds, content = column.buffers()
        offsets = np.frombuffer(bounds, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        buffers = map(
            pa.py_buffer,
            (self.offsets * self.values.itemsize, np.ascontiguousarray(self.values)),
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *buffers]
        ).cast(pa.binary())

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """For each value, the row that holds it."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def through(self, table: np.ndarray) -> RaggedArray:
        """Each value replaced by its entry in ``table``."""
        return RaggedArray(table.take(self.values), self.offsets)

    def between(self, start: int, stop: int) -> RaggedArray:
        offsets = self.offsets[start : stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, rows: np.ndarray) -> RaggedArray:
        taken = pa.LargeListArray.from_arrays(self.offsets, self.values).take(rows)
        return RaggedArray(taken.values.to_numpy(), taken.offsets.to_numpy())

    def blocks(self, values: int = 1 << 16) -> Iterator[RaggedArray]:
        """All rows in order, in at least one block of about so many values, which keeps temporary arrays small."""
        bounds = run_bounds(self.offsets[:-1] // values) if len(self) else (0, 0)
        return starmap(self.between, pairwise(bounds))

    def keep(self, wanted: np.ndarray) -> RaggedArray:
        """The same rows with only the values that a mask selects."""
        places = np.flatnonzero(wanted)
        return RaggedArray(self.values[places], np.searchsorted(places, self.offsets))

    def squeezed(self) -> RaggedArray:
        """Each run of equal values within a row written once."""
        begins_run = np.ones(len(self.values) + 1, bool)
        begins_run[1:-1] = self.values[1:] != self.values[:-1]
        begins_run[self.offsets] = True
        return self.keep(begins_run[:-1])

    def sums(self) -> np.ndarray:
        filled = self.lengths > 0
        totals = np.zeros(len(self), np.result_type(self.values, np.int64))
        totals[filled] = np.add.reduceat(
            self.values, self.offsets[:-1][filled], dtype=totals.dtype
        )
        return totals
