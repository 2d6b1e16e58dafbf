"""Backtest of the written policy against closed fraud cases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.detectors.payments import Payments
from cardsift.detectors.playbook import playbook_verdicts
from cardsift.functions.logic import first_match, sum_or_zero
from cardsift.functions.money import to_cents, from_cents
from cardsift.functions.payments import has_status
from cardsift.functions.time import SECOND, micros_between, shift_timestamp, floor_div
from cardsift.operators.lookback import count_before
from cardsift.operators.timeline import Measure, RunningAggregate
from cardsift.operators.versions import latest_per_key
from cardsift.policy import AUTO_BLOCK, DECISIONS
from cardsift.session import materialize
from cardsift.sources.inputs import Inputs


def backtest_cases(inputs: Inputs) -> DataFrame:
    """Return each case's transaction count, most severe decision and the loss its first block would have prevented.

    A case covers its customer's transactions from the first fraud to detection. Metrics are computed as differences
    of running totals at the case boundaries, which avoids a range join between cases and transactions.
    """
    cases = latest_per_key(inputs.fraud_cases, "case_id")
    valid_cases = cases.where(
        F.col("customer_id").isNotNull()
        & (F.col("first_fraud_txn_ts") <= F.col("detected_at_ts"))
    )
    timestamps_by_sign = F.create_map(
        F.lit(-1), "first_fraud_txn_ts", F.lit(1), shift_timestamp("detected_at_ts", 1)
    )
    boundaries = materialize(
        valid_cases.select(
            "case_id",
            "customer_id",
            F.explode(timestamps_by_sign).alias("sign", "transaction_ts"),
        )
    )

    payments = Payments.of(inputs.card_transactions, boundaries)
    verdicts = materialize(
        playbook_verdicts(inputs, {"spent_before": _cents_spent_before()}).drop(
            "decision"
        )
    )
    decision = F.col("parsed_decision")
    blocked_txn = F.when(
        decision == AUTO_BLOCK,
        F.struct("transaction_ts", "transaction_id", "spent_before"),
    )
    count_measures = {
        name: count_before(where=decision == name, source=verdicts)
        for name in DECISIONS
    }
    count_measures["txn_count"] = count_before(source=payments.rows)
    loss_measures = {
        "spent": _cents_spent_before(payments.rows),
        "next_block": Measure(
            (RunningAggregate(F.min, blocked_txn, 1, source=verdicts, pending=True),)
        ),
    }

    def value_at_boundary(sign: int, name: str) -> Column:
        return F.max(F.when(F.col("sign") == sign, F.col(name))).alias(name)

    count_deltas = [
        sum_or_zero(F.col("sign") * F.col(name)).alias(name) for name in count_measures
    ]
    boundary_metrics = payments.seen_from(boundaries, "case_id").evaluate(
        count_measures | loss_measures
    )
    case_metrics = boundary_metrics.groupBy("case_id").agg(
        *count_deltas,
        value_at_boundary(-1, "next_block"),
        value_at_boundary(1, "spent"),
    )

    outcomes = [
        *((F.col(name) > 0, name) for name in DECISIONS),
        (F.col("txn_count") > 0, "NOT_QUEUED"),
    ]
    first_block = F.when(F.col(AUTO_BLOCK) > 0, F.col("next_block"))
    return (
        cases.join(case_metrics, "case_id", "left")
        .fillna(0, list(count_measures))
        .select(
            "case_id",
            "fraud_type",
            "txn_count",
            sum(map(F.col, DECISIONS)).alias("review_count"),
            first_match(outcomes).otherwise("NO_TRANSACTIONS").alias("outcome"),
            first_block["transaction_id"].alias("first_block_id"),
            floor_div(
                micros_between(first_block["transaction_ts"], "detected_at_ts"), SECOND
            ).alias("lead_seconds"),
            from_cents(F.col("spent") - first_block["spent_before"]).alias(
                "preventable_usd"
            ),
        )
    )


def _cents_spent_before(source: DataFrame | None = None) -> Measure:
    """Return the running total of non-declined charges before the current row, in cents."""
    charged_cents = F.when(
        (F.col("amount_usd") > 0) & ~has_status("DECLINED"), to_cents("amount_usd")
    )
    return Measure(
        (RunningAggregate(F.sum, charged_cents, 1, source=source),), F.zeroifnull
    )
