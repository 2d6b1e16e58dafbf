"""Deduplication and top-k selection by key.

Spark optimizes a filter on ``row_number`` into a window group limit that also runs before the shuffle, so each
map task emits at most ``k`` rows per key, regardless of how many duplicates or versions that key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.operators.joins import apply_bloom_filter


def top_k_per_group(
    df: DataFrame,
    key: str | list[str],
    order_by: list[str | Column],
    k: int,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``k`` rows per key. If ``rank`` is given, add the 1-based row number under that name."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    top_k_df = df.withColumn("_rank", row_number).where(F.col("_rank") <= k)
    return top_k_df.withColumnRenamed("_rank", rank) if rank else top_k_df.drop("_rank")


def latest_per_key(
    df: DataFrame, key: str | list[str], sequence_col: str = "load_seq"
) -> DataFrame:
    """Return the single latest record for each key."""
    return top_k_per_group(df, key, [F.desc(sequence_col)], 1)


def latest_per_mostly_unique_key(
    df: DataFrame, key: str, num_tasks: int | None = None
) -> DataFrame:
    """Like ``latest_per_key``, for mostly unique keys: rows with a unique key skip the sort and shuffle only the key.

    Counting holds all of a task's distinct keys in memory, and keys compress so well that adaptive query execution
    assigns millions to one task. On large data, set ``num_tasks`` to distribute the counting.
    """
    keys_df = df.select(key).repartition(num_tasks, key) if num_tasks else df
    duplicate_keys_df = keys_df.groupBy(key).count().where("count > 1").select(key)
    return apply_bloom_filter(df, duplicate_keys_df, "left_anti").union(
        latest_per_key(apply_bloom_filter(df, duplicate_keys_df), key)
    )


def deduplicate(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key, assuming that rows with the same key are replayed duplicates."""
    return top_k_per_group(df, key, [key], 1)
