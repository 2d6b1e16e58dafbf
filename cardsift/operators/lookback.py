"""Point-in-time measures over a customer's history, for ``Timeline.measure``.

Every sliding window here is built from expanding frames. Spark re-aggregates a true sliding frame for each
row, which is quadratic on a high-volume account; these measures run in linear time regardless of the span.

Spans are in microseconds and include the bound farthest from the row. Events with the same timestamp as the row
are excluded unless ``inclusive`` is set. Events from another ``source`` use ``transaction_ts`` as their event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.functions.logic import null_to_false
from cardsift.functions.money import to_cents, from_cents
from cardsift.functions.time import (
    from_micros,
    to_micros,
    to_micros_nulls_last,
    floor_div,
)
from cardsift.operators.timeline import (
    POSITION_COL,
    Measure,
    RunningAggregate,
    Timeline,
)
from cardsift.sources.schemas import TRANSACTIONS, select_fields


def account_timeline(*then_by: str) -> Timeline:
    """Build a per-customer transaction timeline ordered by timestamp (nulls last), then id."""
    tiebreak = select_fields(TRANSACTIONS.schema, "transaction_id", *then_by)
    return Timeline("customer_id", to_micros_nulls_last("transaction_ts"), tiebreak)


def as_events(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Convert another table to an event source, dropping rows with a null customer id or timestamp."""
    return df.dropna(subset=["customer_id", timestamp_col]).withColumn(
        "transaction_ts", F.col(timestamp_col)
    )


def count_before(
    span: int | None = None,
    where: Column | None = None,
    *,
    inclusive: bool = False,
    by: tuple[str, ...] = (),
    source: DataFrame | None = None,
) -> Measure:
    """Count the events in the lookback window, or in all history if ``span`` is None."""
    return _rolling_sum(_mask_value(F.lit(1), where, by), span, inclusive, by, source)


def amount_stats_before(
    span: int | None = None,
    where: Column | None = None,
    *,
    inclusive: bool = False,
    source: DataFrame | None = None,
) -> Measure:
    """Aggregate non-null amounts into a struct of ``count``, ``total`` and ``mean`` (the last two null if empty)."""
    amount_cents = _mask_value(to_cents("amount_usd"), where, ())
    count_measure = count_before(
        span, amount_cents.isNotNull(), inclusive=inclusive, source=source
    )
    sum_measure = _rolling_sum(amount_cents, span, inclusive, (), source)

    def finalize(*results: Column) -> Column:
        count = count_measure.finish(*results[: len(count_measure.tallies)])
        total = F.when(
            count > 0, sum_measure.finish(*results[len(count_measure.tallies) :])
        )
        mean = F.try_divide(total, count * 100)
        return F.struct(
            count.alias("count"), from_cents(total).alias("total"), mean.alias("mean")
        )

    return Measure(count_measure.tallies + sum_measure.tallies, finalize)


def any_before(
    span: int | None = None,
    where: Column | None = None,
    *,
    inclusive: bool = False,
    by: tuple[str, ...] = (),
    source: DataFrame | None = None,
) -> Measure:
    """Check whether an event exists in the lookback window, or in all history if ``span`` is None."""
    latest_position = RunningAggregate(
        F.max,
        _mask_value(F.col(POSITION_COL), where, by),
        _delay(inclusive),
        by,
        source,
    )
    return Measure((latest_position,), lambda position: _within_span(position, span))


def any_after(
    span: int,
    where: Column | None = None,
    *,
    inclusive: bool = False,
    source: DataFrame | None = None,
) -> Measure:
    """Check whether an event exists within ``span`` after the current row."""
    latest_position = RunningAggregate(
        F.max, _mask_value(F.col(POSITION_COL), where, ()), -span, source=source
    )
    return Measure(
        (latest_position,),
        lambda position: null_to_false(
            position >= F.col(POSITION_COL) + _delay(inclusive)
        ),
    )


def last_before(
    columns: list[str],
    span: int | None = None,
    where: Column | None = None,
    *,
    inclusive: bool = False,
    by: tuple[str, ...] = (),
    source: DataFrame | None = None,
) -> Measure:
    """Return the latest event's ``transaction_ts`` and ``columns`` as a struct; ties go to the highest values."""
    event = F.struct(POSITION_COL, "transaction_ts", *columns)
    latest_event = RunningAggregate(
        F.max, _mask_value(event, where, by), _delay(inclusive), by, source
    )
    return Measure(
        (latest_event,),
        lambda result: F.when(_within_span(result[POSITION_COL], span), result),
    )


def first_seen(*by: str, where: Column | None = None) -> Measure:
    """Return when the customer first had these ``by`` values, including the current row; null if any value is null."""
    return Measure(
        (
            RunningAggregate(
                F.min, _mask_value(F.col("transaction_ts"), where, by), _delay(True), by
            ),
        )
    )


def previous_row(columns: list[str], where: Column | None = None) -> Measure:
    """Return the closest preceding row in (timestamp, id) order as a struct."""
    row = F.struct("transaction_ts", "transaction_id", *columns)
    return Measure((RunningAggregate(F.max, _mask_value(row, where, ()), None),))


def count_rows_before(span: int) -> Measure:
    """Count the rows in the lookback window that precede the current row in (timestamp, id) order."""
    return Measure(
        (
            RunningAggregate(F.sum, F.lit(1), None),
            RunningAggregate(F.sum, F.lit(1), span + 1),
        ),
        _difference,
    )


def min_before(
    span: int,
    value: Column,
    *,
    inclusive: bool = False,
    source: DataFrame | None = None,
) -> Measure:
    """Return the minimum non-null value in the lookback window.

    Time is divided into blocks of length ``span``, so every window is a suffix of one block followed by a prefix
    of the next (van Herk 1992, Gil and Werman 1993). Both parts are running minima.
    """
    block = floor_div(F.col(POSITION_COL), span)

    def with_priority(priority: Column) -> Column:
        return F.when(
            value.isNotNull(),
            F.struct(priority.alias("priority"), value.alias("value")),
        )

    def finalize(prefix: Column, suffix: Column) -> Column:
        current_block_min = F.when(prefix["priority"] == -block, prefix["value"])
        previous_block_min = F.when(suffix["priority"] == block - 1, suffix["value"])
        return F.least(current_block_min, previous_block_min)

    prefix_min = RunningAggregate(
        F.min, with_priority(-block), _delay(inclusive), source=source
    )
    suffix_min = RunningAggregate(
        F.min, with_priority(block), span + 1, source=source, pending=True
    )
    return Measure((prefix_min, suffix_min), finalize)


def count_distinct_before(
    df: DataFrame, span: int, values: dict[str, Column], *, inclusive: bool = False
) -> dict[str, Measure]:
    """Build an exact distinct count of non-null values in the lookback window for each named expression.

    Occurrences of a value at most ``span`` apart form a streak (gaps and islands). The value is in the window from
    the streak's first occurrence until ``span`` after its last, so the distinct count is the number of started
    streaks minus the number of expired ones. This avoids holding a set of values in memory.
    """
    boundaries_df = _streak_boundaries(df, span, list(values.values()))

    def count_active_streaks(expr_index: int) -> Measure:
        matches_expr = F.col("number") == expr_index
        started = RunningAggregate(
            F.sum,
            F.when(matches_expr & F.col("begins"), 1),
            _delay(inclusive),
            source=boundaries_df,
        )
        expired = RunningAggregate(
            F.sum,
            F.when(matches_expr & F.col("ends"), 1),
            span + 1,
            source=boundaries_df,
        )
        return Measure((started, expired), _difference)

    return {
        name: count_active_streaks(expr_index) for expr_index, name in enumerate(values)
    }


def _streak_boundaries(df: DataFrame, span: int, values: list[Column]) -> DataFrame:
    """Find each streak's first and last occurrence, pre-aggregating to one row per block of length ``span``."""
    exploded = F.posexplode(F.array(*(value.cast("string") for value in values))).alias(
        "number", "value"
    )
    blocks_df = (
        df.select("customer_id", to_micros("transaction_ts").alias("at"), exploded)
        .where(F.col("value").isNotNull())
        .groupBy("customer_id", "number", "value", floor_div(F.col("at"), span))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
    )
    window = Window.partitionBy("customer_id", "number", "value").orderBy("first")
    boundary_flags = {
        "begins": ~null_to_false(F.col("first") - F.lag("last").over(window) <= span),
        "ends": ~null_to_false(F.lead("first").over(window) - F.col("last") <= span),
    }
    boundaries_df = blocks_df.withColumns(boundary_flags).selectExpr(
        "customer_id",
        "number",
        "stack(2, first, begins, ends AND first = last, last, false, ends AND first < last) AS (at, begins, ends)",
    )
    return boundaries_df.where("begins OR ends").withColumn(
        "transaction_ts", from_micros(F.col("at"))
    )


def _rolling_sum(
    value: Column,
    span: int | None,
    inclusive: bool,
    by: tuple[str, ...],
    source: DataFrame | None,
) -> Measure:
    arrived = RunningAggregate(F.sum, value, _delay(inclusive), by, source)
    if span is None:
        return Measure((arrived,), _or_zero)
    return Measure(
        (arrived, RunningAggregate(F.sum, value, span + 1, by, source)), _difference
    )


def _mask_value(value: Column, where: Column | None, by: tuple[str, ...]) -> Column:
    """Return ``value`` for events that satisfy ``where`` and have no null ``by`` column, otherwise null."""
    for column in by:
        value = F.when(F.col(column).isNotNull(), value)
    return value if where is None else F.when(where, value)


def _within_span(position: Column, span: int | None) -> Column:
    return (
        position.isNotNull()
        if span is None
        else null_to_false(position >= F.col(POSITION_COL) - span)
    )


def _delay(inclusive: bool) -> int:
    return 0 if inclusive else 1


def _or_zero(total: Column) -> Column:
    return F.coalesce(total, F.lit(0))


def _difference(arrived: Column, expired: Column) -> Column:
    return _or_zero(arrived) - _or_zero(expired)
