"""Helpers for running NumPy code over a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.llm.arrays import run_bounds
from cardsift.session import ship_library

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1 << 21


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def iter_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Batches:
    """Split batches on row boundaries into slices of at most ``size`` bytes of ``column``, plus one row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        for start, stop in pairwise(run_bounds((np.cumsum(lengths) - lengths) // size)):
            yield batch.slice(start, stop - start)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    column: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns a dictionary of output columns, to each slice of ``df``."""

    def apply_to_slices(batches: Batches) -> Batches:
        return (
            pa.record_batch(func(batch)) for batch in iter_slices(batches, column, size)
        )

    return map_partitions(df, apply_to_slices, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` slice by slice, returning one value per non-null text."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        slices = [
            batch["text"] for batch in iter_slices([pa.record_batch({"text": texts})])
        ]
        return pa.concat_arrays([func(text_slice) for text_slice in slices or [texts]])

    ship_library(spark)
    return F.arrow_udf(apply_to_slices, return_type)


def rebatch_by_group(batches: Batches, key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by the integer column ``key`` so that no group is split across tables."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        last_group_start = run_bounds(table[key].to_numpy())[-2]
        if last_group_start:
            yield table.slice(0, last_group_start)
        pending = table.slice(last_group_start).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)
