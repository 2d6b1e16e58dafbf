"""Joins that stay eligible for adaptive query execution (AQE) skew handling, and a Bloom filter to prune their inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOOM_FILTER_WORDS = 1 << 20


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | list[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table`` on keys with matching names and types, plus an optional ``condition``.

    Spark broadcasts ``table`` if its runtime size is small enough, and shuffles otherwise. AQE splits a skewed
    partition of a shuffle join only if both sides come directly from a shuffle and no downstream operator relies
    on the join's partitioning. Aggregating ``table`` by the join key just before the join violates the first
    requirement, and aggregating by that key afterwards violates the second. Adding the key's hash to the join
    condition gives the join its own partitioning, so both requirements always hold.
    """
    join_keys = [on] if isinstance(on, str) else on
    right_aliases = {key: f"_their_{key}" for key in join_keys}
    join_conditions = [
        F.col(key) == F.col(alias) for key, alias in right_aliases.items()
    ]
    join_conditions.append(F.hash(*join_keys) == F.hash(*right_aliases.values()))
    if condition is not None:
        join_conditions.append(condition)
    return rows.join(
        table.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark a table with few rows per key as the build side of a shuffle hash join, so the other side is streamed.

    A sort-merge join would buffer all rows of a hot key in one task, and a broadcast join would hold the whole
    table in every task.
    """
    return df.hint("shuffle_hash")


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys_df`` on all of its columns."""
    return lookup(rows, keys_df.distinct(), keys_df.columns, "left_semi")


def apply_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return a superset of the ``semi_join`` result without shuffling ``rows``. Equal keys are kept or dropped together.

    Each key in ``keys_df`` sets one bit in a bitmap of at most ``BLOOM_FILTER_WORDS`` words, and only the bitmap is
    broadcast. Its size is bounded, so more keys raise the false-positive rate: about 1 in 7 at ten million keys.
    Use ``left_anti`` to get the complement.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BLOOM_FILTER_WORDS))
    bit_index = F.pmod(key_hash, F.lit(64)).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bitmap),
        (word_index == F.col("_word")) & (F.getbit("_bits", bit_index) == 1),
        how,
    )
