"""Batch jobs for the main triage pipeline: enrichment, features, queueing, decisions and downstream actions."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.detectors.travel import with_travel_inputs
from cardsift.functions.payments import marked_for_review
from cardsift.functions.time import timestamp_lit
from cardsift.operators.joins import semi_join
from cardsift.plans.calendar import LAST_QUARTER, YEAR_CLOSE
from cardsift.policy import ESCALATE
from cardsift.session import materialize, new_scratch_path, temporary_folder
from cardsift.sources.inputs import Inputs
from cardsift.sources.schemas import TRANSACTIONS
from cardsift.triage.desk import TriageDesk
from cardsift.triage.enrichment import (
    BASIC_FLAGS_SCHEMA,
    ENRICHED_SCHEMA,
    Records,
    enrich,
    preview,
)
from cardsift.triage.export import DecisionExport
from cardsift.triage.feature_table import FeatureTable
from cardsift.triage.features import FEATURES_SCHEMA, derive_features, to_signals
from cardsift.triage.outcomes import DECISION_ROW, decided_at
from cardsift.triage.queue import (
    QueueConsumer,
    build_queue,
    sort_oldest_first,
    count_queue_entries,
)
from cardsift.triage.rules import VERDICT_SCHEMA, apply_rules, triage_rules


def id_pattern_lookup(
    spark: SparkSession, data_dir: str, pattern: str = "TXN_TEST%"
) -> DataFrame:
    """Find loaded transactions whose ID matches a LIKE pattern; the default matches test transactions."""
    transactions_df = Inputs(spark, data_dir).card_transactions
    return transactions_df.where(F.col("transaction_id").like(pattern)).select(
        *TRANSACTIONS.columns
    )


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add customer and merchant attributes and three flags, and register the ``enriched_transactions`` temp view."""
    enriched_df = enrich(_load_records(spark, data_dir)).select(*ENRICHED_SCHEMA)
    enriched_df.createOrReplaceTempView("enriched_transactions")
    return enriched_df


def enriched_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 enriched transactions, ordered by ID."""
    return preview(enrich(_load_records(spark, data_dir)))


def review_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transactions marked for review with their three basic flags."""
    review_df = enrich(_load_records(spark, data_dir)).where(marked_for_review())
    return review_df.select(
        "transaction_id", "customer_id", "amount_usd", *BASIC_FLAGS_SCHEMA
    )


def txn_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every enriched transaction and its eight features to the feature table."""
    feature_table = FeatureTable(spark, output or new_scratch_path(spark, "features"))
    feature_table.rebuild(_load_records(spark, data_dir))
    return feature_table.read()


def late_profile_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    late_from: datetime = LAST_QUARTER,
) -> DataFrame:
    """Build the feature table from the initial profiles, refresh it with late-arriving ones, and return the changes."""
    records = _load_records(spark, data_dir)
    initial_records = _load_records(spark, data_dir, late_from)
    feature_table = FeatureTable(spark, output or new_scratch_path(spark, "features"))
    feature_table.rebuild(initial_records._replace(transactions=records.transactions))
    version_before_refresh = feature_table.table.version
    is_late = F.col("loaded_at") >= timestamp_lit(late_from)
    late_records = Records(
        records.transactions.limit(0),
        records.cardholders.where(is_late),
        records.merchants.where(is_late),
    )
    feature_table.refresh(records, late_records)
    return feature_table.changes_since(version_before_refresh)


def review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the main features of the transactions marked for review."""
    feature_columns = [
        "txn_count_15m",
        "avg_amt_1d",
        "geo_mismatch_flag",
        "is_new_device",
        "is_crypto_txn",
    ]
    return derive_features(
        _load_records(spark, data_dir), only=marked_for_review()
    ).select("transaction_id", *feature_columns)


def fraud_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each transaction's features into eight boolean signals."""
    return to_signals(derive_features(_load_records(spark, data_dir)))


def signal_lookup(
    spark: SparkSession, data_dir: str, ids: list[str] | None = None
) -> DataFrame:
    """Return signals for the given transaction IDs, defaulting to all transactions ever escalated by an analyst."""
    records = _load_records(spark, data_dir)

    def filter_requested(df: DataFrame) -> DataFrame:
        if ids is not None:
            return df.where(F.col("transaction_id").isin(ids))
        escalated_df = Inputs(spark, data_dir).analyst_verdicts.where(
            F.col("decision") == ESCALATE
        )
        return semi_join(df, escalated_df.select("transaction_id"))

    customer_ids_df = materialize(
        filter_requested(records.transactions).select("customer_id").distinct()
    )
    return filter_requested(
        to_signals(derive_features(records.of_customers(customer_ids_df)))
    )


def triage_queue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build or rebuild the stored queue of risky transactions."""
    queue = _create_triage_desk(spark, output).queue
    queue.rebuild(build_queue(_load_records(spark, data_dir)))
    return queue.read()


def queue_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions pending a decision."""
    return count_queue_entries(_load_records(spark, data_dir))


def queue_by_time(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the full queue sorted oldest first, with each row's position and the queue size."""
    return sort_oldest_first(triage_queue(spark, data_dir, output))


def triage_decisions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Enqueue risky transactions, apply the triage rules, and write decisions, blocks and messages."""
    desk = _create_triage_desk(spark, output)
    desk.queue.rebuild(build_queue(_load_records(spark, data_dir)))
    desk.run(now)
    return desk.outcomes.decisions.read().select(
        "transaction_id", "customer_id", *VERDICT_SCHEMA, "decision.justification"
    )


def decision_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the decisions by transaction ID, each with its decision object as JSON."""
    outcomes = _create_triage_desk(spark, output).outcomes
    outcomes.decisions.upsert(_build_decisions(spark, data_dir))
    return outcomes.report()


def triage_with_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the triage rules with actual travel evidence to dismiss alerts for known travelers."""
    records = _load_records(spark, data_dir)
    travel_columns = ["has_travel_history", "recent_travel"]
    verdicts_df = apply_rules(
        with_travel_inputs(materialize(build_queue(records)), records),
        triage_rules(*map(F.col, travel_columns)),
    )
    return verdicts_df.select("transaction_id", *travel_columns, *VERDICT_SCHEMA)


def card_actions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = YEAR_CLOSE,
) -> DataFrame:
    """Enqueue one card-block request per high-confidence block decision, ignoring duplicate deliveries."""
    outcomes = _create_triage_desk(spark, output).outcomes
    _deliver_twice(_build_decisions(spark, data_dir, now), outcomes.request_blocks)
    return outcomes.card_actions.read()


def escalation_outbox(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = YEAR_CLOSE,
) -> DataFrame:
    """Enqueue one analyst message per escalation, ignoring duplicate deliveries."""
    outcomes = _create_triage_desk(spark, output).outcomes
    _deliver_twice(_build_decisions(spark, data_dir, now), outcomes.escalate)
    return outcomes.messages.read()


def decision_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all decisions as CSV with a JSON column, and read the files back."""
    export = DecisionExport(spark, output or new_scratch_path(spark, "export"))
    export.write(apply_rules(build_queue(_load_records(spark, data_dir))))
    return export.read().withColumn("tools_used", F.array_join("tools_used", ","))


def queue_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_built: datetime = LAST_QUARTER,
) -> DataFrame:
    """Build the queue as of an earlier date, merge in the current risky transactions, and compare the two versions."""
    queue = _create_triage_desk(spark, output).queue
    queue.rebuild(build_queue(_load_records(spark, data_dir, first_built)))
    version_before_merge = queue.feed.version
    queue.merge(build_queue(_load_records(spark, data_dir)))
    return queue.compared_with(version_before_merge)


def queue_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_built: datetime = LAST_QUARTER,
) -> DataFrame:
    """Poll the queue's change feed after the initial build, after a merge, and again with no new changes."""
    output = output or new_scratch_path(spark, "desk")
    queue = _create_triage_desk(spark, output).queue
    consumer = QueueConsumer(queue, f"{output}/consumer")
    queue.rebuild(build_queue(_load_records(spark, data_dir, first_built)))
    consumer.poll()
    queue.merge(build_queue(_load_records(spark, data_dir)))
    consumer.poll()
    consumer.poll()
    return consumer.received()


def decision_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_times: tuple[datetime, datetime] = (LAST_QUARTER, YEAR_CLOSE),
) -> DataFrame:
    """Run a full triage on one date and an incremental triage on a later date, and return the latest decisions."""
    decisions_df = _run_triage_twice(
        spark, data_dir, output, *run_times
    ).outcomes.decisions.read()
    return decisions_df.select(
        "transaction_id",
        F.to_json("decision").alias("decision"),
        "decision_time",
        *VERDICT_SCHEMA,
    )


def audit_trail(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_times: tuple[datetime, datetime] = (LAST_QUARTER, YEAR_CLOSE),
) -> DataFrame:
    """Return the inputs, rule trace and outcome of every decision across two consecutive triage runs."""
    audit_df = _run_triage_twice(spark, data_dir, output, *run_times).audit.read()
    return audit_df.select(
        "run_no",
        "decision_time",
        "transaction_id",
        "amount_usd",
        *FEATURES_SCHEMA,
        "rules_matched",
        *VERDICT_SCHEMA,
    )


def _load_records(
    spark: SparkSession, data_dir: str, loaded_before: datetime | None = None
) -> Records:
    return Records.of(Inputs(spark, data_dir, loaded_before))


def _create_triage_desk(spark: SparkSession, output: str | None) -> TriageDesk:
    return TriageDesk(spark, output or new_scratch_path(spark, "desk"))


def _build_decisions(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    return decided_at(
        apply_rules(build_queue(_load_records(spark, data_dir))), now
    ).select(*DECISION_ROW)


def _deliver_twice(
    decisions_df: DataFrame, handler: Callable[[DataFrame], None]
) -> None:
    """Call the handler twice with the same decisions to simulate at-least-once delivery."""
    with temporary_folder(decisions_df.sparkSession, "decisions") as temp_dir:
        materialized_df = materialize(decisions_df, temp_dir)
        handler(materialized_df)
        handler(materialized_df)


def _run_triage_twice(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    first: datetime,
    second: datetime,
) -> TriageDesk:
    desk = _create_triage_desk(spark, output)
    desk.queue.rebuild(build_queue(_load_records(spark, data_dir, first)))
    desk.run(first)
    desk.queue.merge(build_queue(_load_records(spark, data_dir)))
    desk.run(second)
    return desk
