"""Key lookups on a large Parquet table without a full scan.

An indexed table stores its key's hash bucket in a ``slot_*`` column and is clustered by it. A filter on buckets is
pushed down to the scan, where Parquet statistics and dictionaries prune row groups and pages with no matching bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.operators.joins import semi_join

NUM_BUCKETS = 1 << 20

# A long IN list costs more to plan than it saves, so above the limit only the join filters rows. Parquet prunes pages
# for up to ten values; longer lists prune only row groups, so they pay off only on tables with many row groups.
MAX_PUSHDOWN_BUCKETS = 1 << 15
MAX_PAGE_PRUNING_BUCKETS = 10
BYTES_PER_PUSHDOWN_BUCKET = 50_000
MAX_PROBED_KEYS = 3 * MAX_PUSHDOWN_BUCKETS // 2


def bucket_column_name(key_cols: Sequence[str]) -> str:
    return "_".join(["slot", *key_cols])


def hash_bucket(key_cols: Sequence[str]) -> Column:
    return F.pmod(F.hash(*key_cols), F.lit(NUM_BUCKETS))


class LookupKeys:
    """A batch's lookup keys, formed by all columns of ``keys_df``, which should be materialized or cheap to compute."""

    def __init__(self, keys_df: DataFrame):
        self._wanted = keys_df

    def among(self, df: DataFrame) -> DataFrame:
        """Return only the rows that match a lookup key."""
        return semi_join(self.narrow(df), self._wanted)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Pre-filter by bucket, allowing false positives. No-op without the bucket column or with too many buckets."""
        bucket_col = bucket_column_name(self._wanted.columns)
        if bucket_col not in df.columns or len(self._slots) > _pushdown_bucket_limit(
            df
        ):
            return df
        return df.where(
            f"{bucket_col} IN ({','.join(map(str, self._slots))})"
            if self._slots
            else "false"
        )

    @cached_property
    def _slots(self) -> list[int]:
        """All distinct buckets, or enough to exceed the pushdown limit. Probing the first keys usually avoids a shuffle."""
        buckets_df = self._wanted.select(hash_bucket(self._wanted.columns))
        probed_rows = buckets_df.take(MAX_PROBED_KEYS)
        probed_buckets = sorted({row[0] for row in probed_rows})
        if (
            len(probed_rows) < MAX_PROBED_KEYS
            or len(probed_buckets) > MAX_PUSHDOWN_BUCKETS
        ):
            return probed_buckets
        return [row[0] for row in buckets_df.distinct().take(MAX_PUSHDOWN_BUCKETS + 1)]


def _pushdown_bucket_limit(df: DataFrame) -> int:
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return min(
        max(size_bytes // BYTES_PER_PUSHDOWN_BUCKET, MAX_PAGE_PRUNING_BUCKETS),
        MAX_PUSHDOWN_BUCKETS,
    )
