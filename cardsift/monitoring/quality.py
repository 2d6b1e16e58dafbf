"""Decision quality metrics: accuracy against analyst labels and agreement between policies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.detectors.travel import SUPPRESS
from cardsift.functions.logic import null_to_false, sum_or_zero
from cardsift.functions.time import year_month
from cardsift.monitoring.labels import is_fraud
from cardsift.operators.versions import latest_per_key
from cardsift.policy import AUTO_BLOCK, DECISIONS, DISMISS, ESCALATE, PATTERNS
from cardsift.session import materialize
from cardsift.triage.rules import effective_decision

# Fraud team targets: the minimum share of analyst reviews avoided and the upper limit on the false block rate.
TARGET_REVIEWS_AVOIDED = 0.6
TARGET_FALSE_BLOCK_RATE = 0.02

ABSENT = "ABSENT"


def evaluate_policies(policies: dict[str, DataFrame], labels: DataFrame) -> DataFrame:
    """Compute precision, recall, false block rate and share of reviews avoided for each policy and decision."""
    policy_counts = [
        _count_by_label(verdicts, labels, "parsed_decision").withColumn(
            "policy", F.lit(name)
        )
        for name, verdicts in policies.items()
    ]
    prediction = F.col("parsed_decision")
    label = F.col("label")
    decision = F.col("decision")
    predicted = (prediction == decision) & label.isNotNull()
    actual = label == decision
    return (
        reduce(DataFrame.union, policy_counts)
        .withColumn("decision", F.explode(F.lit(list(DECISIONS))))
        .groupBy("policy", "decision")
        .agg(
            _count_where(predicted).alias("predicted"),
            _count_where(actual).alias("actual"),
            _count_where(predicted & actual).alias("correct"),
            _rate(actual, among=predicted).alias("class_precision"),
            _rate(predicted, among=actual).alias("class_recall"),
            *_target_metrics(prediction),
        )
    )


def evaluate_rules(verdicts: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each rule's match count, decision count (matches not overridden by an earlier rule) and fraud rate."""
    rule = F.col("rule")
    is_deciding_rule = F.col("pattern_matched") == rule
    is_match = is_deciding_rule | F.array_contains(F.split("rules_matched", ","), rule)
    is_labeled_match = is_match & F.col("label").isNotNull()
    return (
        _count_by_label(verdicts, labels, "rules_matched", "pattern_matched")
        .withColumn("rule", F.explode(F.lit(list(PATTERNS))))
        .groupBy("rule")
        .agg(
            _count_where(is_match).alias("matched"),
            _count_where(is_deciding_rule).alias("decided"),
            _count_where(is_labeled_match).alias("labeled"),
            _rate(is_fraud(), among=is_labeled_match).alias("fraud_rate"),
        )
    )


def sweep_thresholds(valid_runs: DataFrame, labels: DataFrame) -> DataFrame:
    """Evaluate the agent's latest valid decisions at every auto-block confidence threshold from 0 to 100."""
    latest_runs = latest_per_key(valid_runs, "transaction_id", "run_id")
    prediction = effective_decision(
        F.col("decision"), F.col("confidence"), F.col("threshold")
    )
    meets_review_target = F.col("reviews_avoided") >= TARGET_REVIEWS_AVOIDED
    meets_goal = meets_review_target & (
        F.col("false_block_rate") < TARGET_FALSE_BLOCK_RATE
    )
    return (
        _count_by_label(latest_runs, labels, "decision", "confidence")
        .withColumn("threshold", F.explode(F.sequence(F.lit(0), F.lit(100))))
        .groupBy("threshold")
        .agg(
            _count_where(prediction == AUTO_BLOCK).alias("blocks"),
            _count_where(prediction == ESCALATE).alias("escalations"),
            *_target_metrics(prediction),
        )
        .withColumn("meets_goal", null_to_false(meets_goal))
    )


def summarize_monthly_suppression(alerts: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute monthly false-positive rates of geographic alerts before and after suppression, and count missed frauds."""
    labeled_alerts = alerts.join(labels, "transaction_id", "left").withColumn(
        "alert_month", year_month("transaction_ts")
    )
    is_suppressed = F.col("outcome") == SUPPRESS
    has_label = F.col("label").isNotNull()
    return (
        labeled_alerts.withColumn("count", F.lit(1))
        .groupBy("alert_month")
        .agg(
            F.count("*").alias("alerts"),
            _count_where(is_suppressed).alias("suppressed"),
            _count_where(has_label).alias("labeled"),
            _rate(~is_fraud(), among=has_label).alias("fp_rate_before"),
            _rate(~is_fraud(), among=has_label & ~is_suppressed).alias("fp_rate_after"),
            _count_where(is_suppressed & is_fraud()).alias("missed_frauds"),
        )
    )


def build_agreement_matrix(policies: dict[str, DataFrame]) -> DataFrame:
    """Cross-tabulate the decisions and patterns of two policies."""
    left, right = (
        verdicts.select("transaction_id", "parsed_decision", "pattern_matched").toDF(
            "transaction_id", f"{name}_decision", f"{name}_pattern"
        )
        for name, verdicts in policies.items()
    )
    joined = (
        left.join(right, "transaction_id", "full").drop("transaction_id").fillna(ABSENT)
    )
    pair_counts = materialize(
        joined.groupBy(*joined.columns).agg(F.count("*").alias("txn_count"))
    )
    left_decision, right_decision = (F.col(f"{name}_decision") for name in policies)
    total_count = pair_counts.select(F.sum("txn_count")).scalar()
    return pair_counts.withColumns(
        {
            "share": F.col("txn_count") / total_count,
            "agrees": left_decision == right_decision,
        }
    )


def _count_by_label(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Count rows by label and the low-cardinality ``columns``.

    A zero-count placeholder row with null keys ensures that reports still have all their rows on empty input.
    """
    placeholder = df.sparkSession.range(0, 1, numPartitions=1).toDF("count")
    counts = (
        df.join(labels, "transaction_id", "left").groupBy(*columns, "label").count()
    )
    return counts.unionByName(placeholder, allowMissingColumns=True)


def _count_where(condition: Column) -> Column:
    return sum_or_zero(F.when(condition, F.col("count")))


def _rate(condition: Column, among: Column) -> Column:
    return F.try_divide(_count_where(condition & among), _count_where(among))


def _target_metrics(prediction: Column) -> list[Column]:
    is_labeled_block = (prediction == AUTO_BLOCK) & F.col("label").isNotNull()
    return [
        _rate(F.col("label") == DISMISS, among=is_labeled_block).alias(
            "false_block_rate"
        ),
        _rate(prediction != ESCALATE, among=prediction.isNotNull()).alias(
            "reviews_avoided"
        ),
    ]
