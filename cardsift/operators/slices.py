"""Range partitioning of ordered rows into numbered slices.

A row's sort key is a bigint position and a struct of tiebreak columns. Any assignment of slice ids that is
non-decreasing in the sort key is correct; the boundaries only affect how balanced the slices are.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.sources.schemas import Schema, to_ddl


class SliceBoundary(NamedTuple):
    """The lower bound of a slice. A ``None`` tiebreak sorts before every row at that position."""

    at: int
    tiebreak: tuple | None


class RangeSlicer:
    """Maps sort keys to slice ids using the boundaries in ``cuts``, each replicated at every offset in ``shifts``.

    The position alone usually determines the slice. A hot position (one with multiple boundaries) is split further
    by tiebreak, and its sort keys with a null tiebreak get a dedicated slice.
    """

    def __init__(
        self,
        cuts: Iterable[SliceBoundary],
        tiebreak_schema: Schema,
        shifts: Iterable[int] = (),
    ):
        self._types = tiebreak_schema
        cuts, shifts = list(cuts), {0, *shifts}
        boundary_counts = Counter(boundary.at for boundary in cuts)
        hot_positions = {
            pos + shift
            for pos, count in boundary_counts.items()
            if count > 1
            for shift in shifts
        }
        self._crowded = sorted({float(pos) for pos in hot_positions})
        splits = {float(pos + shift) for pos in boundary_counts for shift in shifts}
        splits |= {math.nextafter(pos, math.inf) for pos in (-math.inf, *self._crowded)}
        self._edges = [-math.inf, *sorted(splits), math.inf]
        tiebreak_boundaries = {b for b in cuts if b.at in hot_positions} | {
            SliceBoundary(pos, sentinel)
            for pos in hot_positions
            for sentinel in (None, ())
        }
        self._fine = sorted(
            tiebreak_boundaries,
            key=lambda b: (b.at, b.tiebreak is not None, b.tiebreak),
        )

    def number(
        self, df: DataFrame, sort_keys: dict[str, tuple[Column, Column]]
    ) -> DataFrame:
        """Add a slice id column for each named sort key. Slice 0 is reserved for null positions."""
        inputs = {
            f"{name}_at": F.coalesce(pos.cast("double"), F.lit(-math.inf))
            for name, (pos, _) in sort_keys.items()
        }
        bucketizer = Bucketizer(
            splitsArray=[self._edges] * len(sort_keys),
            inputCols=list(inputs),
            outputCols=list(sort_keys),
        )
        slice_ids = {
            name: self._refined(F.col(name).cast("bigint"), *sort_key)
            for name, sort_key in sort_keys.items()
        }
        return (
            bucketizer.transform(df.withColumns(inputs))
            .withColumns(slice_ids)
            .drop(*inputs)
        )

    def can_hold_rows(self, slice_id: Column) -> Column:
        """Return false for slices reserved for sort keys with a null tiebreak."""
        reserved = [
            index
            for index, boundary in enumerate(self._fine)
            if boundary.tiebreak == ()
        ]
        return ~(slice_id % (len(self._fine) + 1)).isin(reserved)

    def _refined(self, bucket: Column, position: Column, tiebreak: Column) -> Column:
        if not self._fine:
            return bucket
        boundary_records = [
            {
                "at": b.at,
                "tiebreak": (
                    None if b.tiebreak is None else dict(zip(self._types, b.tiebreak))
                ),
            }
            for b in self._fine
        ]
        sort_key_type = f"struct<at: bigint, tiebreak: struct<{to_ddl(self._types)}>>"
        boundaries = F.from_json(
            F.lit(json.dumps(boundary_records)), f"array<{sort_key_type}>"
        )
        sort_key = F.struct(position, tiebreak).cast(sort_key_type)
        strides = F.lit(
            [1 << bit for bit in reversed(range(len(self._fine).bit_length()))]
        )

        def binary_search_step(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(boundaries, index + stride - 1) <= sort_key, index + stride
            ).otherwise(index)

        slice_offset = F.aggregate(strides, F.lit(0), binary_search_step)
        return bucket * (len(self._fine) + 1) + F.when(
            position.cast("double").isin(self._crowded), slice_offset
        ).otherwise(0)
