"""Latency, queue depth and backlog metrics for transaction reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.functions.logic import null_to_false, sum_or_zero
from cardsift.functions.payments import needs_review
from cardsift.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    from_micros,
    to_micros,
    micros_between,
    floor_div,
)
from cardsift.monitoring.agent_runs import validate_runs
from cardsift.operators.ranking import exact_percentiles
from cardsift.policy import AUTO_BLOCK, DISMISS
from cardsift.session import materialize

START_DEADLINE = 90 * SECOND
BACKLOG_AGE = 5 * MINUTE
MIN_MEDIAN_BLOCK_CONFIDENCE = 92
TARGET_DEPTH_REDUCTION_PCT = 60


def compute_review_timings(transactions: DataFrame, agent_runs: DataFrame) -> DataFrame:
    """Return the earliest due, run start and run finish times for each transaction that ever needed review."""
    first_run_times = agent_runs.groupBy("transaction_id").agg(
        *(F.min(c).alias(c) for c in ("started_at", "finished_at"))
    )
    return _get_review_due_times(transactions).join(
        first_run_times, "transaction_id", "left"
    )


def _get_review_due_times(transactions: DataFrame) -> DataFrame:
    return (
        transactions.where(needs_review())
        .groupBy("transaction_id")
        .agg(F.min("loaded_at").alias("due_at"))
    )


def compute_daily_queue_depth(
    transactions: DataFrame, analyst_verdicts: DataFrame, agent_runs: DataFrame
) -> DataFrame:
    """Compute the time-weighted mean analyst queue depth, with and without the agent, for each date with arrivals.

    A transaction leaves the manual queue at its first review. It leaves the assisted queue earlier if the agent
    blocks or dismisses it. A day's total wait time is its closing depth times the length of the day, minus each
    event's depth change times its offset from midnight. This avoids exploding waits across the days they span,
    and the unpartitioned window processes only one row per day.
    """
    resolved_runs = validate_runs(agent_runs).where(
        F.col("effective_decision").isin(AUTO_BLOCK, DISMISS)
    )
    exits = analyst_verdicts.select("transaction_id", "reviewed_at").unionByName(
        resolved_runs.select("transaction_id", "finished_at"), allowMissingColumns=True
    )
    first_exits = exits.groupBy("transaction_id").agg(
        F.min("reviewed_at").alias("manual"),
        F.min(F.least("reviewed_at", "finished_at")).alias("assisted"),
    )

    def build_event(
        timestamp: Column, arrivals: int = 0, manual: int = 0, assisted: int = 0
    ) -> Column:
        deltas = {"arrivals": arrivals, "manual": manual, "assisted": assisted}
        return F.struct(
            timestamp.alias("at"),
            *(F.lit(delta).alias(name) for name, delta in deltas.items()),
        )

    def exit_time(queue: str) -> Column:
        return F.when(F.col(queue).isNotNull(), F.greatest(queue, "due_at"))

    queues = ("manual", "assisted")
    events = F.array(
        build_event(F.col("due_at"), arrivals=1, manual=1, assisted=1),
        build_event(exit_time("manual"), manual=-1),
        build_event(exit_time("assisted"), assisted=-1),
    )
    micros_since_midnight = F.pmod(to_micros("at"), F.lit(DAY)).cast("decimal(12,0)")
    daily_totals = (
        _get_review_due_times(transactions)
        .join(first_exits, "transaction_id", "left")
        .select(F.inline(events))
        .dropna()
        .groupBy(F.col("at").cast("date").alias("queue_date"))
        .agg(
            *(F.sum(name).alias(name) for name in ("arrivals", *queues)),
            *(
                F.sum(F.col(queue) * micros_since_midnight).alias(f"{queue}_early")
                for queue in queues
            ),
        )
    )
    manual_wait, assisted_wait = (
        F.sum(queue).over(Window.orderBy("queue_date")).cast("decimal(19,0)") * DAY
        - F.col(f"{queue}_early")
        for queue in queues
    )
    return daily_totals.select(
        "queue_date",
        "arrivals",
        (manual_wait.cast("double") / DAY).alias("manual_depth"),
        (assisted_wait.cast("double") / DAY).alias("assisted_depth"),
        F.try_divide(
            (manual_wait - assisted_wait).cast("double"), manual_wait.cast("double")
        ).alias("reduction"),
        (
            (manual_wait > 0)
            & (
                (manual_wait - assisted_wait) * 100
                >= manual_wait * TARGET_DEPTH_REDUCTION_PCT
            )
        ).alias("meets_goal"),
    ).where(F.col("arrivals") > 0)


def compute_daily_latency(review_timings: DataFrame) -> DataFrame:
    """Count missed start deadlines and compute exact decision latency percentiles per landing date."""
    latencies = materialize(
        review_timings.select(
            F.col("due_at").cast("date").alias("landing_date"),
            null_to_false(
                micros_between("due_at", "started_at") <= START_DEADLINE
            ).alias("started_in_time"),
            micros_between("due_at", "finished_at").alias("latency"),
        )
    )
    counts = latencies.groupBy("landing_date").agg(
        F.count("*").alias("due_count"),
        F.count("latency").alias("decided_count"),
        F.count_if(~F.col("started_in_time")).alias("breach_count"),
    )
    probabilities = {"p50_seconds": 0.5, "p95_seconds": 0.95, "max_seconds": 1.0}
    percentiles = exact_percentiles(
        latencies, "landing_date", F.col("latency"), probabilities
    )
    percentile_seconds = percentiles.withColumns(
        {name: F.col(name) / SECOND for name in probabilities}
    )
    return counts.join(percentile_seconds, "landing_date", "left")


def compute_hourly_alerts(
    review_timings: DataFrame, agent_runs: DataFrame
) -> DataFrame:
    """Compute overdue backlog and median block confidence alerts at the end of each hour with activity.

    Each transaction emits +1 when it enters the backlog and -1 when it exits, so the backlog is a running sum.
    """

    def to_epoch_hour(column: str, offset_micros: int = 0) -> Column:
        return floor_div(to_micros(column) + offset_micros, HOUR)

    def build_event(hour: Column, change: int = 0, is_activity: bool = False) -> Column:
        return F.struct(
            hour.alias("hour"),
            F.lit(change).alias("change"),
            F.lit(is_activity).alias("is_activity"),
        )

    entry_hour = to_epoch_hour("due_at", BACKLOG_AGE)
    exit_hour = F.when(
        F.col("finished_at").isNotNull(),
        F.greatest(to_epoch_hour("finished_at"), entry_hour),
    )
    events = F.array(
        build_event(to_epoch_hour("due_at"), is_activity=True),
        build_event(entry_hour, change=1),
        build_event(exit_hour, change=-1),
    )
    backlog_events = review_timings.select(F.inline(events))
    completion_events = validate_runs(agent_runs).select(
        to_epoch_hour("finished_at").alias("hour"),
        F.lit(True).alias("is_activity"),
        F.when(F.col("decision") == AUTO_BLOCK, F.col("confidence")).alias(
            "confidence"
        ),
    )
    # The exact median is cheap because confidence has only 101 values. The window below processes one row per hour.
    hourly_stats = (
        backlog_events.unionByName(completion_events, allowMissingColumns=True)
        .where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(
            sum_or_zero("change").alias("change"),
            F.max("is_activity").alias("is_active"),
            F.median("confidence").alias("median"),
        )
    )
    return (
        hourly_stats.withColumn("backlog", F.sum("change").over(Window.orderBy("hour")))
        .where("is_active")
        .select(
            from_micros((F.col("hour") + 1) * HOUR).alias("check_ts"),
            "backlog",
            (F.col("backlog") > 0).alias("backlog_alert"),
            F.col("median").alias("median_block_confidence"),
            null_to_false(F.col("median") < MIN_MEDIAN_BLOCK_CONFIDENCE).alias(
                "confidence_alert"
            ),
        )
    )
