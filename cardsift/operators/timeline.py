"""Skew-resistant, per-key window computations that split hot keys across tasks.

``Window.partitionBy("customer_id")`` sends a pooled business account, perhaps a third of all rows, to a
single task. A ``Timeline`` samples the data once, range-partitions only these hot keys into slices of roughly
equal size, and evaluates the windows per slice. Each slice is seeded with the state it needs from the others: one
row of totals for running aggregates, or the last few rows for a row frame. Slice boundaries affect load balance,
never results. Other keys are not split and cost one shuffle, as with a plain window.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from cardsift.functions.logic import optimizer_barrier
from cardsift.operators.slices import SliceBoundary, RangeSlicer
from cardsift.operators.versions import top_k_per_group
from cardsift.session import materialize, split_scans
from cardsift.sources.schemas import Schema

MIN_SLICE_ROWS_SETTING = "spark.cardsift.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 25_000
SLICES_PER_PARTITION = 8
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 100
HOT_KEY_FRACTION = 0.2
TASK_ROWS_SETTING = "spark.cardsift.windowTaskRows"
DEFAULT_TASK_ROWS = 250_000
# A scan task buffers its rows once and a window task once per sort, so one scan task can feed several window tasks.
TASKS_PER_SCAN = 4
# Maximum files per task with Spark's defaults: 128 MB per partition, with an open cost of 4 MB per file.
FILES_PER_SCAN = 32

# Internal columns: the position, the slice id, and whether a row is returned or only provides window context.
POSITION_COL = "_at"
_SLICE_COL = "_slice"
_IS_TARGET_ROW_COL = "_is_own"


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """For each row, computes ``combine(value)`` over the events with the same key that have *arrived*.

    An event arrives at its position plus ``delay``: 0 includes events tied with the row, 1 only strictly
    earlier ones, and a negative delay looks ahead. With ``delay=None`` the events are the rows preceding the
    current row in (position, tiebreak) order. ``pending`` aggregates the events that have not arrived instead.

    ``combine`` is ``F.sum``, ``F.min`` or ``F.max``. Events are the input rows unless ``source`` is given, which
    must have the same key and position columns. ``by`` lists additional partition columns.
    """

    combine: Callable[[str], Column]
    value: Column
    delay: int | None
    by: tuple[str, ...] = ()
    source: DataFrame | None = None
    pending: bool = False


@dataclass(frozen=True, eq=False)
class Measure:
    """A value computed by ``finish`` from the running aggregates in ``tallies`` and the current row's columns."""

    tallies: tuple[RunningAggregate, ...]
    finish: Callable[..., Column] = lambda result: result

    def then(self, transform: Callable[[Column], Column]) -> Measure:
        return Measure(self.tallies, lambda *results: transform(self.finish(*results)))

    def __getitem__(self, field: str) -> Measure:
        """Select a field from a struct-valued measure."""
        return self.then(lambda struct: struct[field])


@dataclass(frozen=True, eq=False)
class Timeline:
    """Rows partitioned by a string ``key`` and ordered by a bigint position ``at``, then the ``tiebreak`` columns.

    None of these may be null in the input rows. On large data ``fit`` also sets the number of ``tasks``, because
    adaptive query execution (AQE) sizes tasks by compressed bytes and window sorts need many times as much memory.
    """

    key: str
    at: Column
    tiebreak: Schema
    busy_keys: tuple[str, ...] = ()
    cuts: tuple[SliceBoundary, ...] = ()
    tasks: int | None = None

    def fit(self, df: DataFrame) -> Timeline:
        """Choose slice boundaries by sampling ``df``, which is read twice and need only resemble the real input.

        The sample size and the number of boundaries are bounded by ``MAX_SLICES``, regardless of data size.
        """
        row_count = df.count()
        num_tasks = _compute_num_tasks(df.sparkSession, row_count)
        rows_per_slice, hot_key_threshold = _compute_slice_thresholds(
            df.sparkSession, row_count, num_tasks
        )
        if row_count <= rows_per_slice:
            return replace(self, tasks=num_tasks)
        step = min(rows_per_slice, SAMPLES_PER_SLICE)
        fraction = step / rows_per_slice
        ordered_window = Window.partitionBy(self.key).orderBy(
            POSITION_COL, *self.tiebreak
        )
        unbounded_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_hot_key = F.count("*").over(unbounded_window) > fraction * hot_key_threshold
        sample_df = (
            df.sample(fraction, seed=0)
            .select(self.key, self.at.alias(POSITION_COL), *self.tiebreak)
            .dropna()
        )
        is_boundary = is_hot_key & (F.row_number().over(ordered_window) % step == 0)
        boundary_rows = (
            sample_df.withColumn("is_cut", is_boundary).where("is_cut").collect()
        )
        boundaries = tuple(
            SliceBoundary(row[POSITION_COL], tuple(row[name] for name in self.tiebreak))
            for row in boundary_rows
        )
        return replace(
            self,
            busy_keys=tuple(sorted({row[self.key] for row in boundary_rows})),
            cuts=boundaries,
            tasks=num_tasks,
        )

    def measure(
        self, df: DataFrame, measures: dict[str, Measure], only: Column | None = None
    ) -> DataFrame:
        """Add one column per measure. All measures share one shuffle, and each runs in linear time.

        If ``only`` is given, just the matching rows are returned. The others still count as events, but only their
        aggregate inputs are shuffled. Each set of ``by`` columns costs a sort, and events are pruned once no
        remaining aggregate needs them, so list first the measures that the most rows contribute to.
        """
        aggregates = dict.fromkeys(
            agg for measure in measures.values() for agg in measure.tallies
        )
        agg_names = {agg: f"_tally{index}" for index, agg in enumerate(aggregates)}
        events_df = self._events(df, agg_names, F.lit(True) if only is None else only)
        events_df = (
            self._spread(events_df, agg_names)
            if self.cuts
            else _prune_events(events_df, agg_names)
        )
        events_df = self._shuffled(
            self._without_cargo(events_df, df.columns, agg_names)
        )

        remaining_aggs = dict(agg_names)
        for by in dict.fromkeys(agg.by for agg in agg_names):
            current_aggs = {
                agg: remaining_aggs.pop(agg) for agg in agg_names if agg.by == by
            }
            window_exprs = {
                name: agg.combine(name).over(self._frame(agg))
                for agg, name in current_aggs.items()
            }
            events_df = _prune_events(
                events_df.withColumns(window_exprs), remaining_aggs
            )

        results = {
            name: measure.finish(*(F.col(agg_names[agg]) for agg in measure.tallies))
            for name, measure in measures.items()
        }
        return events_df.withColumns(results).select(
            *dict.fromkeys([*df.columns, *measures])
        )

    def trailing(
        self,
        df: DataFrame,
        lookback_rows: int,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        then_by: Iterable[str] = (),
    ) -> DataFrame:
        """Add the window columns from ``build_columns``, which may read up to ``lookback_rows`` preceding rows per key."""
        order_cols = list(dict.fromkeys([POSITION_COL, *self.tiebreak, *then_by]))
        positioned_df = df.withColumns(
            {POSITION_COL: self.at, _IS_TARGET_ROW_COL: F.lit(True)}
        )
        if self.cuts:
            positioned_df = RangeSlicer(self.cuts, self.tiebreak).number(
                positioned_df, {_SLICE_COL: self._arrival(None)}
            )
            positioned_df = positioned_df.unionByName(
                self._lead_in(positioned_df, lookback_rows, order_cols)
            )
        window = Window.partitionBy(*self._partition).orderBy(*order_cols)
        return (
            self._shuffled(positioned_df)
            .withColumns(build_columns(window))
            .where(_IS_TARGET_ROW_COL)
            .drop(POSITION_COL, _SLICE_COL, _IS_TARGET_ROW_COL)
        )

    def settle(self, df: DataFrame) -> DataFrame:
        """Materialize one pass's result, if needed, for the next pass, which reads it twice when hot keys are sliced.

        A map task writing to more than 200 shuffle partitions buffers all of its output. Spark sizes scans by
        compressed bytes, and the events are many times as large, so large data is read with a partition count that
        scales with its row count, and written with a low limit on records per file.
        """
        if not self.tasks:
            return materialize(df) if self.cuts else df
        rows_per_file = -(
            -TASKS_PER_SCAN * _get_rows_per_task(df.sparkSession) // FILES_PER_SCAN
        )
        with split_scans(df.sparkSession, -(-self.tasks // TASKS_PER_SCAN)):
            return materialize(df, maxRecordsPerFile=rows_per_file)

    @property
    def inseparable(self) -> list[tuple]:
        """Tiebreak values shared by more than a slice's worth of rows at one position, which no boundary can split."""
        return [
            boundary.tiebreak
            for boundary, count in Counter(self.cuts).items()
            if count > 1
        ]

    @property
    def _partition(self) -> list[str]:
        return [self.key, _SLICE_COL] if self.cuts else [self.key]

    def _shuffled(self, df: DataFrame) -> DataFrame:
        """Repartition explicitly, because a window would reuse a partitioning by key alone and defeat the slicing."""
        return (
            df.repartition(self.tasks, *self._partition)
            if self.tasks
            else df.repartition(*self._partition)
        )

    def _frame(self, agg: RunningAggregate) -> WindowSpec:
        """Build an expanding frame so that Spark aggregates each event once. Carry-over totals have a null position."""
        window = Window.partitionBy(*self._partition, *agg.by)
        if agg.delay is None:
            return window.orderBy(POSITION_COL, *self.tiebreak).rowsBetween(
                Window.unboundedPreceding, -1
            )
        if agg.pending:
            return window.orderBy(F.desc_nulls_first(POSITION_COL)).rangeBetween(
                Window.unboundedPreceding, agg.delay - 1
            )
        return window.orderBy(POSITION_COL).rangeBetween(
            Window.unboundedPreceding, -agg.delay
        )

    def _events(
        self,
        df: DataFrame,
        agg_names: dict[RunningAggregate, str],
        is_target_row: Column,
    ) -> DataFrame:
        """Union the input rows with events from other sources, adding one input column per aggregate."""
        agg_inputs = {
            name: agg.value for agg, name in agg_names.items() if agg.source is None
        }
        dfs = [
            df.withColumns(
                {POSITION_COL: self.at, _IS_TARGET_ROW_COL: is_target_row}
            ).withColumns(agg_inputs)
        ]
        for source in dict.fromkeys(
            agg.source for agg in agg_names if agg.source is not None
        ):
            source_aggs = [agg for agg in agg_names if agg.source is source]
            by_cols = dict.fromkeys(column for agg in source_aggs for column in agg.by)
            values = [agg.value.alias(agg_names[agg]) for agg in source_aggs]
            dfs.append(
                source.withColumn(POSITION_COL, self.at).select(
                    self.key, POSITION_COL, *by_cols, *values
                )
            )
        return _union_by_name(dfs)

    def _without_cargo(
        self,
        events_df: DataFrame,
        columns: list[str],
        aggregates: Iterable[RunningAggregate],
    ) -> DataFrame:
        """Null out the columns that the windows do not need, except on the rows that will be returned."""
        required_cols = {self.key}
        for agg in aggregates:
            required_cols.update(agg.by, self.tiebreak if agg.delay is None else ())
        return events_df.withColumns(
            {
                c: F.expr(f"IF({_IS_TARGET_ROW_COL}, `{c}`, NULL)")
                for c in columns
                if c not in required_cols
            }
        )

    def _arrival(self, delay: int | None) -> tuple[Column, Column]:
        """Return the sort key at which a hot key's event arrives: its own, or before all rows at position + ``delay``."""
        position = F.when(
            F.col(self.key).isin(*self.busy_keys), F.col(POSITION_COL) + (delay or 0)
        )
        return position, F.struct(*self.tiebreak) if delay is None else F.lit(None)

    def _spread(
        self, events_df: DataFrame, agg_names: dict[RunningAggregate, str]
    ) -> DataFrame:
        """Route each row to its own slice and its aggregate inputs to their arrival slices, then add carry-over totals.

        Boundaries are replicated at every delay, so that a burst of events is also split at its arrival positions.
        """
        delays = sorted({agg.delay for agg in agg_names} - {None})
        slice_cols = {
            delay: f"_home{index}" for index, delay in enumerate([None, *delays])
        }
        slicer = RangeSlicer(self.cuts, self.tiebreak, shifts=delays)

        def get_destination_slice(delay: int | None) -> Column:
            has_values = _any_not_null(
                name for agg, name in agg_names.items() if agg.delay == delay
            )
            return F.when(
                has_values | F.col(_IS_TARGET_ROW_COL) if delay is None else has_values,
                F.col(slice_cols[delay]),
            )

        def mask_outside_slice(delay: int | None, name: str) -> Column:
            return F.expr(f"IF({_SLICE_COL} = {slice_cols[delay]}, {name}, NULL)")

        destinations = F.array_except(
            F.array(*map(get_destination_slice, slice_cols)), F.array(F.lit(None))
        )
        replicated_df = (
            slicer.number(
                events_df,
                {
                    slice_col: self._arrival(delay)
                    for delay, slice_col in slice_cols.items()
                },
            )
            .withColumn(_SLICE_COL, F.explode(destinations))
            .withColumns(
                {_IS_TARGET_ROW_COL: mask_outside_slice(None, _IS_TARGET_ROW_COL)}
                | {
                    name: mask_outside_slice(agg.delay, name)
                    for agg, name in agg_names.items()
                }
            )
        )
        # Values arriving at a hot position reach its rows only through the carry-over totals.
        return _union_by_name(
            [replicated_df, self._totals(replicated_df, agg_names)]
        ).where(slicer.can_hold_rows(F.col(_SLICE_COL)))

    def _totals(
        self, replicated_df: DataFrame, agg_names: dict[RunningAggregate, str]
    ) -> DataFrame:
        """Compute carry-over totals per slice and ``by`` group from all earlier slices (later slices if ``pending``)."""
        groupings = dict.fromkeys(agg.by for agg in agg_names)
        by_cols = list(dict.fromkeys(column for by in groupings for column in by))
        agg_exprs = [agg.combine(name).alias(name) for agg, name in agg_names.items()]
        hot_df = _filter_hot_keys(replicated_df)
        # A join on the key colocates a hot key's rows, so without a repartition one task would hold all their groups.
        slice_totals_df = (
            (self._shuffled(hot_df) if self.tasks else hot_df)
            .groupingSets(
                [[*self._partition, *by] for by in groupings],
                *self._partition,
                *by_cols,
            )
            .agg(
                F.grouping_id().alias("_grouping"),
                F.max(_IS_TARGET_ROW_COL).alias("_is_read"),
                *agg_exprs,
            )
        )

        def compute_carry_over(agg: RunningAggregate) -> Column:
            grouping_id = sum(
                1 << bit
                for bit, column in enumerate(reversed(by_cols))
                if column not in agg.by
            )
            slice_order = F.desc(_SLICE_COL) if agg.pending else F.asc(_SLICE_COL)
            window = Window.partitionBy(self.key, "_grouping", *by_cols).orderBy(
                slice_order
            )
            total = agg.combine(agg_names[agg]).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
            return F.when(F.col("_grouping") == grouping_id, total)

        carry_over_df = slice_totals_df.withColumns(
            {name: compute_carry_over(agg) for agg, name in agg_names.items()}
        )
        return carry_over_df.where("_is_read").drop("_grouping", "_is_read")

    def _lead_in(
        self, sliced_df: DataFrame, lookback_rows: int, order_cols: list[str]
    ) -> DataFrame:
        """Replicate into each slice the ``lookback_rows`` rows before it, even if they span several short slices."""
        tails_df = top_k_per_group(
            _filter_hot_keys(sliced_df),
            self._partition,
            [F.desc(c) for c in order_cols],
            lookback_rows,
        )
        following_window = (
            Window.partitionBy(self.key)
            .orderBy(_SLICE_COL, *order_cols)
            .rowsBetween(1, lookback_rows)
        )
        destinations = F.array_remove(
            F.collect_set(_SLICE_COL).over(following_window), F.col(_SLICE_COL)
        )
        overlap_df = tails_df.withColumn("_readers", destinations).withColumn(
            _SLICE_COL, F.explode("_readers")
        )
        return overlap_df.drop("_readers").withColumn(_IS_TARGET_ROW_COL, F.lit(False))


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def _compute_num_tasks(spark: SparkSession, row_count: int) -> int | None:
    """Return the task count needed to cap the rows per task, or None if one task per core is enough."""
    required_tasks = -(-row_count // _get_rows_per_task(spark))
    min_tasks = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return required_tasks if required_tasks > min_tasks else None


def _compute_slice_thresholds(
    spark: SparkSession, row_count: int, num_tasks: int | None = None
) -> tuple[int, float]:
    """Return the target rows per slice and the row count above which a key is hot.

    A hot key has more rows than an average shuffle partition. Since slicing costs a second pass, the key must also
    span several minimum-size slices or account for a large fraction of the data.
    """
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), num_tasks or 0
    )
    num_partitions = min(num_partitions, MAX_SLICES // SLICES_PER_PARTITION)
    min_hot_key_rows = min(
        min_slice_rows * SLICES_PER_PARTITION, row_count * HOT_KEY_FRACTION
    )
    return max(
        row_count // (num_partitions * SLICES_PER_PARTITION), min_slice_rows
    ), max(row_count / num_partitions, min_hot_key_rows)


def _filter_hot_keys(sliced_df: DataFrame) -> DataFrame:
    """Keep only the rows of hot keys, preventing the filter from being pushed below upstream joins.

    If pushed down, it would leave only the hot keys in the join's shuffle. Once AQE converts that join to a
    broadcast join, it would read those few partitions with equally few tasks.
    """
    return sliced_df.withColumn(_SLICE_COL, optimizer_barrier(F.col(_SLICE_COL))).where(
        F.col(_SLICE_COL) > 0
    )


def _prune_events(
    events_df: DataFrame, agg_names: dict[RunningAggregate, str]
) -> DataFrame:
    return events_df.where(
        F.col(_IS_TARGET_ROW_COL) | _any_not_null(agg_names.values())
    )


def _any_not_null(columns: Iterable[str]) -> Column:
    return F.expr(" OR ".join(f"{column} IS NOT NULL" for column in columns) or "false")


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
