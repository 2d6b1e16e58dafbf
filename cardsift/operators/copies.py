"""Collapse large groups of duplicate rows before a window operation and expand them afterwards.

Exact duplicates cannot be split by any partition key. However, a window frame of ``n`` rows gives the same
result for every duplicate from the ``n``-th onward, so the ``n``-th can represent the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MULTIPLICITY_COL = "_stands_for"
ROWS_PER_CHUNK = 10_000


def collapse_duplicates(
    df: DataFrame, is_candidate: Column, max_copies: int
) -> DataFrame:
    """Keep at most ``max_copies`` of each row matching ``is_candidate``. Callers must order copies by ``MULTIPLICITY_COL``."""
    retained_count = F.least("count", F.lit(max_copies))
    multiplicities = F.array_append(
        F.array_repeat(F.lit(1).cast("bigint"), (retained_count - 1).cast("int")),
        F.col("count") - retained_count + 1,
    )
    collapsed = (
        df.where(is_candidate)
        .groupBy(*df.columns)
        .count()
        .withColumn(MULTIPLICITY_COL, F.explode(multiplicities))
    )
    return (
        df.where(~is_candidate)
        .withColumn(MULTIPLICITY_COL, F.lit(1))
        .unionByName(collapsed.drop("count"))
    )


def expand_duplicates(df: DataFrame) -> DataFrame:
    """Replicate each row by its multiplicity, in chunks distributed across tasks."""
    remaining_count = F.explode(
        F.sequence(F.col(MULTIPLICITY_COL), F.lit(1), F.lit(-ROWS_PER_CHUNK))
    )
    # Use an explicit partition count, because AQE would coalesce these few rows into a single partition.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (
        df.where(F.col(MULTIPLICITY_COL) > 1)
        .withColumn(MULTIPLICITY_COL, remaining_count)
        .repartition(num_partitions, MULTIPLICITY_COL)
    )
    expanded = chunks.withColumn(
        MULTIPLICITY_COL,
        F.explode(
            F.sequence(F.lit(1), F.least(MULTIPLICITY_COL, F.lit(ROWS_PER_CHUNK)))
        ),
    )
    return df.where(F.col(MULTIPLICITY_COL) == 1).union(expanded).drop(MULTIPLICITY_COL)
