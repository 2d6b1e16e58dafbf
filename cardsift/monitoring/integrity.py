"""Checks for the primary key, foreign key, length and value constraints that schemas declare but Parquet cannot enforce."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.sources.schemas import FEEDS, Feed, Field


def breaches(tables: dict[str, DataFrame]) -> DataFrame:
    """Count constraint violations per table, column and check. ``tables`` is keyed by name; nulls pass all checks."""
    results = [counts for feed in FEEDS for counts in _run_feed_checks(feed, tables)]
    return reduce(DataFrame.union, results).where(F.col("bad_rows") > 0)


def _run_feed_checks(feed: Feed, tables: dict[str, DataFrame]) -> Iterator[DataFrame]:
    feed_df = tables[feed.table]

    def build_report(df: DataFrame, checks: list[tuple[str, str, Column]]) -> DataFrame:
        result_structs = (
            F.struct(F.lit(column), F.lit(check), violation_count.alias("bad"))
            for column, check, violation_count in checks
        )
        totals = df.agg(F.array(*result_structs).alias("lines")).select(
            F.lit(feed.table), F.inline("lines")
        )
        return totals.toDF("table_name", "column_name", "check_name", "bad_rows")

    yield build_report(
        feed_df,
        [
            (f.name, check, F.count_if(is_invalid))
            for f in feed.fields
            for check, is_invalid in _value_checks(f)
        ],
    )
    yield build_report(
        feed_df,
        [(feed.key, "duplicate_key", F.count(feed.key) - F.count_distinct(feed.key))],
    )
    for field in feed.fields:
        if field.references:
            key_counts = (
                feed_df.groupBy(field.name).count().where(F.col(field.name).isNotNull())
            )
            orphan_keys = key_counts.join(
                tables[field.references].select(field.name).distinct(),
                field.name,
                "left_anti",
            )
            yield build_report(orphan_keys, [(field.name, "orphan", F.sum("count"))])


def _value_checks(field: Field) -> Iterator[tuple[str, Column]]:
    value = F.col(field.name)
    if field.max_length:
        yield "too_long", F.length(value) > field.max_length
    if field.allowed:
        yield "bad_value", ~value.isin(*field.allowed)
    if field.bounds:
        yield "bad_value", ~value.between(*field.bounds)
