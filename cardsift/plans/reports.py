"""Reporting jobs for the monitoring dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsift.detectors.playbook import playbook_verdicts
from cardsift.detectors.travel import screen_foreign_payments
from cardsift.functions.payments import needs_review
from cardsift.monitoring import (
    agent_runs,
    backtest,
    integrity,
    portfolio,
    quality,
    run_audit,
    timeliness,
)
from cardsift.monitoring.labels import labels
from cardsift.session import new_scratch_path
from cardsift.sources.inputs import Inputs
from cardsift.sources.schemas import FEEDS
from cardsift.sources.store import Outbox
from cardsift.triage.enrichment import Records
from cardsift.triage.queue import build_queue
from cardsift.triage.rules import apply_rules


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys, orphaned records, length violations and disallowed values in the four loaded tables."""
    inputs = Inputs(spark, data_dir)
    return integrity.breaches({feed.table: inputs[feed.table] for feed in FEEDS})


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume per risk score band, and how often the initial decision does not match the band."""
    return portfolio.summarize_daily_risk_bands(
        Inputs(spark, data_dir).card_transactions
    )


def case_loss_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize closed cases by fraud type: losses, write-offs and time to detection."""
    return portfolio.summarize_losses_by_type(Inputs(spark, data_dir).fraud_cases)


def approx_merchant_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer, device and IP address counts per merchant, monthly and overall."""
    return portfolio.estimate_merchant_reach(Inputs(spark, data_dir).card_transactions)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate transaction amount quantiles per merchant category."""
    return portfolio.estimate_amount_quantiles(
        Inputs(spark, data_dir).card_transactions
    )


def validate_decisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate agent responses against the decision schema; store valid responses and log invalid ones."""
    validation_log = agent_runs.ValidationLog(
        spark, output or new_scratch_path(spark, "validation")
    )
    validation_log.record(Inputs(spark, data_dir).agent_runs)
    return validation_log.read()


def agent_run_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Record each agent run's inputs, tool trace and decision, and report any requirement violations."""
    audit_outbox = Outbox(
        spark,
        output or new_scratch_path(spark, "run-audit"),
        run_audit.AUDITED_RUN_SCHEMA,
        "run_id",
    )
    audit_outbox.post(run_audit.audit_runs(Inputs(spark, data_dir)))
    return audit_outbox.read().select(*run_audit.RUN_SUMMARY_SCHEMA)


def decision_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the agent's decisions, patterns, confidence levels and tool use."""
    return agent_runs.compute_decision_distribution(Inputs(spark, data_dir).agent_runs)


def slowest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 slowest runs per model, each with its slowest tool call."""
    return agent_runs.get_slowest_runs(Inputs(spark, data_dir).agent_runs)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the agent's models on accuracy and cost per decision."""
    inputs = Inputs(spark, data_dir)
    return agent_runs.build_model_scorecard(
        inputs.agent_runs, labels(inputs.analyst_verdicts)
    )


def decision_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily latency for review transactions, and how often triage starts late."""
    inputs = Inputs(spark, data_dir)
    return timeliness.compute_daily_latency(
        timeliness.compute_review_timings(inputs.card_transactions, inputs.agent_runs)
    )


def ops_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly alerts for overdue backlog and low-confidence blocks."""
    inputs = Inputs(spark, data_dir)
    timings_df = timeliness.compute_review_timings(
        inputs.card_transactions, inputs.agent_runs
    )
    return timeliness.compute_hourly_alerts(timings_df, inputs.agent_runs)


def analyst_queue_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily mean analyst queue depth with and without the agent against the 60% reduction target."""
    inputs = Inputs(spark, data_dir)
    return timeliness.compute_daily_queue_depth(
        inputs.card_transactions, inputs.analyst_verdicts, inputs.agent_runs
    )


def block_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the agent meets the review and false-block targets at each confidence threshold."""
    inputs = Inputs(spark, data_dir)
    return quality.sweep_thresholds(
        agent_runs.get_valid_runs(inputs.agent_runs), labels(inputs.analyst_verdicts)
    )


def suppression_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly false-positive reduction and missed fraud from traveler alert suppression."""
    inputs = Inputs(spark, data_dir)
    alerts_df = screen_foreign_payments(inputs, only=needs_review())
    return quality.summarize_monthly_suppression(
        alerts_df, labels(inputs.analyst_verdicts)
    )


def rule_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each triage rule matches and determines the decision, and how often analysts confirmed fraud."""
    inputs = Inputs(spark, data_dir)
    return quality.evaluate_rules(
        apply_rules(build_queue(Records.of(inputs))), labels(inputs.analyst_verdicts)
    )


def compare_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the triage rules with the playbook in an agreement matrix."""
    return quality.build_agreement_matrix(_both_policies(Inputs(spark, data_dir)))


def evaluate_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the triage rules and the playbook against analyst verdicts."""
    inputs = Inputs(spark, data_dir)
    return quality.evaluate_policies(
        _both_policies(inputs), labels(inputs.analyst_verdicts)
    )


def case_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the playbook on closed cases, reporting detections, lead time and losses a block would have prevented."""
    return backtest.backtest_cases(Inputs(spark, data_dir))


def _both_policies(inputs: Inputs) -> dict[str, DataFrame]:
    return {
        "rules": apply_rules(build_queue(Records.of(inputs))),
        "playbook": playbook_verdicts(inputs),
    }
