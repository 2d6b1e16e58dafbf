"""Merchant reputation checks and fraud victim rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.detectors.compromise import COMPROMISE_WINDOW
from cardsift.detectors.payments import Payments, get_current_payments, with_merchant
from cardsift.functions.logic import null_to_false
from cardsift.functions.payments import is_new_merchant, needs_review
from cardsift.operators.joins import lookup
from cardsift.operators.lookback import any_after, as_events
from cardsift.operators.versions import latest_per_key
from cardsift.session import materialize


def build_reputation_checks(
    transactions: DataFrame, merchants: DataFrame, agent_runs: DataFrame
) -> DataFrame:
    """Return transactions under review whose merchant is new or had not been analysed at load time."""
    payments = get_current_payments(transactions).where(
        F.col("merchant_id").isNotNull()
    )
    analysis_times = agent_runs.groupBy("transaction_id").agg(
        F.min("finished_at").alias("analysed_at")
    )
    first_analysis = (
        payments.join(analysis_times, "transaction_id")
        .groupBy("merchant_id")
        .agg(F.min("analysed_at").alias("analysed_at"))
    )
    reason_flags = {
        "is_unanalyzed": ~null_to_false(F.col("analysed_at") < F.col("loaded_at")),
        "is_new_merchant": is_new_merchant("registered_date", "transaction_ts"),
    }
    under_review = lookup(
        with_merchant(payments.where(needs_review()), merchants),
        first_analysis,
        "merchant_id",
    )
    flagged = under_review.withColumns(reason_flags).where(F.greatest(*reason_flags))
    return flagged.select(
        "transaction_id", "merchant_id", "merchant_name", *reason_flags
    )


def compute_victim_rates(transactions: DataFrame, fraud_cases: DataFrame) -> DataFrame:
    """Compute the count and share of each merchant's customers who were defrauded soon after paying there.

    ``lift`` is the ratio of that rate to the overall rate. High lift suggests a common point of purchase.
    """
    fraud_events = as_events(
        latest_per_key(fraud_cases, "case_id"), "first_fraud_txn_ts"
    )
    payments = Payments.of(transactions, as_events(fraud_cases, "first_fraud_txn_ts"))
    labeled_payments = payments.where(F.col("merchant_id").isNotNull()).evaluate(
        {"precedes_fraud": any_after(COMPROMISE_WINDOW, source=fraud_events)}
    )
    merchant_counts = materialize(
        labeled_payments.groupBy("merchant_id", "customer_id")
        .agg(F.max("precedes_fraud").alias("is_victim"))
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("customer_count"),
            F.count_if("is_victim").alias("victim_count"),
        )
    )
    victim_rate = F.col("victim_count") / F.col("customer_count")
    overall_rate = merchant_counts.select(
        F.try_divide(F.sum("victim_count"), F.sum("customer_count"))
    ).scalar()
    return merchant_counts.withColumns(
        {"victim_rate": victim_rate, "lift": F.try_divide(victim_rate, overall_rate)}
    )
