"""Point-in-time detection of cards recently used at a compromised merchant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.detectors.payments import Payments
from cardsift.functions.time import DAY, to_micros, shift_timestamp
from cardsift.operators.joins import lookup
from cardsift.operators.lookback import as_events, count_before, min_before
from cardsift.operators.timeline import Measure, RunningAggregate, Timeline
from cardsift.operators.versions import latest_per_key
from cardsift.session import materialize

# Fraud within this window after a payment implicates the merchant. A card's exposure lasts for the same window.
COMPROMISE_WINDOW = 14 * DAY
MIN_VICTIMS = 3
CUSTOMERS_PER_VICTIM = 10


def find_exposed_payments(transactions: DataFrame, fraud_cases: DataFrame) -> DataFrame:
    """Return payments whose card was used within the lookback window at a merchant known by then to be compromised.

    An exposure starts at the later of the visit and ``known_since``, and ends ``COMPROMISE_WINDOW`` after the visit.
    Active exposures are counted as started minus expired, which avoids a self-join on payments.
    """
    fraud_events = _backdate_fraud_events(fraud_cases)
    payments = Payments.of(transactions, fraud_events).stored("merchant_id")
    visits = lookup(
        payments.rows,
        _find_compromised_merchants(payments, fraud_events),
        "merchant_id",
        "inner",
    ).withColumns(
        {
            "visit": F.struct(
                "transaction_ts", "transaction_id", "merchant_id", "known_since"
            ),
            "begins": F.greatest("transaction_ts", "known_since"),
        }
    )
    visits = materialize(
        visits.where(
            F.col("begins") < shift_timestamp("transaction_ts", COMPROMISE_WINDOW)
        )
    )
    exposure_starts = as_events(visits, "begins")
    latest_visit = Measure(
        (RunningAggregate(F.max, F.col("visit"), 1, source=exposure_starts),)
    )
    exposure_signals = {
        "exposure_count": F.col("begun") - F.col("visited") + F.col("visited_lately"),
        "exposure_transaction_id": latest_visit["transaction_id"],
        "compromised_merchant_id": latest_visit["merchant_id"],
        "known_since": latest_visit["known_since"],
    }
    counts = {
        "begun": count_before(source=exposure_starts),
        "visited": count_before(source=visits),
        "visited_lately": count_before(COMPROMISE_WINDOW, source=visits),
    }
    exposed = payments.evaluate(counts | exposure_signals).where(
        F.col("exposure_count") > 0
    )
    return exposed.select("transaction_id", "customer_id", *exposure_signals)


def _backdate_fraud_events(fraud_cases: DataFrame) -> DataFrame:
    """Convert cases to events, backdated so that a payment's lookback window captures fraud in the window after it."""
    cases = latest_per_key(fraud_cases, "case_id").where(
        F.col("detected_at_ts") >= F.col("first_fraud_txn_ts")
    )
    return as_events(
        cases.withColumn(
            "moved", shift_timestamp("first_fraud_txn_ts", -COMPROMISE_WINDOW - 1)
        ),
        "moved",
    )


def _find_compromised_merchants(
    payments: Payments, fraud_events: DataFrame
) -> DataFrame:
    """Return ``known_since`` per merchant: when its known victim count and victim rate first met the thresholds."""
    first_detected_at = min_before(
        COMPROMISE_WINDOW, F.col("detected_at_ts"), source=fraud_events
    )
    customers = (
        payments.where(F.col("merchant_id").isNotNull())
        .evaluate({"detected": first_detected_at})
        .groupBy("merchant_id", "customer_id")
        .agg(
            F.min("transaction_ts").alias("customer"), F.min("detected").alias("victim")
        )
    )
    transitions = materialize(
        customers.unpivot(
            ["merchant_id", "customer_id"], None, "becomes", "at"
        ).dropna()
    )
    is_victim = F.col("becomes") == "victim"
    running_counts = {
        "victims": count_before(where=is_victim, inclusive=True),
        "customers": count_before(where=~is_victim, inclusive=True),
    }
    merchant_timeline = Timeline(
        "merchant_id", to_micros("at"), {"customer_id": "string"}
    ).fit(transitions)
    merchant_counts = merchant_timeline.measure(
        transitions, running_counts, only=is_victim
    )
    meets_thresholds = (F.col("victims") >= MIN_VICTIMS) & (
        F.col("victims") * CUSTOMERS_PER_VICTIM >= F.col("customers")
    )
    return (
        merchant_counts.where(meets_thresholds)
        .groupBy("merchant_id")
        .agg(F.min("at").alias("known_since"))
    )
