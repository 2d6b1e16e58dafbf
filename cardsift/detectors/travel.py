"""P-005: evidence that a foreign payment is legitimate, used to suppress false-positive geographic alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift import policy
from cardsift.detectors.geography import TRAVEL_SIGNAL_WINDOW, YEAR, is_foreign
from cardsift.detectors.payments import Payments, Signals
from cardsift.detectors.proxies import with_proxy_flags
from cardsift.functions.logic import count_true, null_to_false
from cardsift.functions.payments import has_status, mcc_in_ranges
from cardsift.functions.time import DAY, HOUR, micros_between, floor_div
from cardsift.operators.lookback import any_before, count_before, first_seen
from cardsift.sources.inputs import Inputs
from cardsift.triage.enrichment import Records

TRAVELER_TIERS = ("GOLD", "PLATINUM")
MIN_FOREIGN_PAYMENTS = 3
RIDE_WINDOW = 72 * HOUR
SCORE_REDUCTION = 30

SUPPRESS = "SUPPRESS"
STANDARD_REVIEW = "STANDARD_REVIEW"
NO_SUPPRESSION = "NO_SUPPRESSION"

# Input columns for ``travel_history_signals`` alone, and combined with ``travel_evidence_signals``.
TRAVELER_COLUMNS = ("txn_country", "home_country", "customer_tier")
TRAVEL_COLUMNS = (*TRAVELER_COLUMNS, "mcc_code", "authorization_status")


def travel_history_signals() -> Signals:
    """Flag premium customers with several foreign payments in the past year.

    Requires the cardholder and merchant profiles.
    """
    is_premium = null_to_false(F.col("customer_tier").isin(*TRAVELER_TIERS))
    return {
        "foreign_count_365d": count_before(YEAR, is_foreign()),
        "has_travel_history": is_premium
        & (F.col("foreign_count_365d") >= MIN_FOREIGN_PAYMENTS),
    }


def travel_evidence_signals() -> Signals:
    """Flag a recent flight, or a recent hotel or ride in the payment's country. Requires the merchant profile.

    Any approved flight counts, because authorizations do not include the destination.
    """
    is_approved_flight = mcc_in_ranges(policy.AIRLINE_MCC_RANGES) & has_status(
        "APPROVED"
    )
    evidence = {
        "has_airline": any_before(TRAVEL_SIGNAL_WINDOW, is_approved_flight),
        "has_hotel": any_before(
            TRAVEL_SIGNAL_WINDOW,
            mcc_in_ranges(policy.HOTEL_MCC_RANGES),
            by=("txn_country",),
        ),
        "has_ride": any_before(
            RIDE_WINDOW, mcc_in_ranges(policy.RIDE_MCC_RANGES), by=("txn_country",)
        ),
    }
    return evidence | {"recent_travel": F.greatest(*evidence)}


def device_continuity_signals() -> Signals:
    """Compute how long the payment's device has been in use on the account."""
    return {
        "first_seen_ts": first_seen("device_id"),
        "device_age_days": floor_div(
            micros_between("first_seen_ts", "transaction_ts"), DAY
        ),
        "is_established_device": null_to_false(
            F.col("device_age_days") >= policy.ESTABLISHED_DEVICE_DAYS
        ),
    }


def suppression_signals() -> Signals:
    """Suppress an alert if all four criteria are met, or lower its score if three are.

    Requires the cardholder and merchant profiles and the proxy flags.
    """
    criteria = [
        F.col("has_travel_history"),
        F.col("recent_travel"),
        F.col("is_established_device"),
        ~F.col("is_proxy"),
    ]
    unmet_count = len(criteria) - F.col("criteria_met")
    outcome_signals = {
        "criteria_met": count_true(*criteria),
        "outcome": F.when(unmet_count == 0, SUPPRESS)
        .when(unmet_count == 1, STANDARD_REVIEW)
        .otherwise(NO_SUPPRESSION),
        "adjusted_score": F.col("risk_score").cast("bigint")
        - F.when(unmet_count == 1, SCORE_REDUCTION).otherwise(0),
    }
    return (
        device_continuity_signals()
        | travel_history_signals()
        | travel_evidence_signals()
        | outcome_signals
    )


def screen_foreign_payments(inputs: Inputs, only: Column | bool = True) -> DataFrame:
    """Return foreign payments with their ``suppression_signals``, optionally filtered by ``only``."""
    columns = (
        *TRAVEL_COLUMNS,
        "amount_usd",
        "device_id",
        "ip_address",
        "risk_score",
        "initial_decision",
    )
    payments = Payments.of(inputs.card_transactions).with_profiles(
        inputs.cardholders, inputs.merchants, *columns
    )
    return payments.evaluate(
        suppression_signals(),
        is_foreign() & only,
        lambda df: with_proxy_flags(df, inputs.ip_ranges),
    )


def with_travel_inputs(queue: DataFrame, records: Records) -> DataFrame:
    """Add the triage rules' two travel features to a stored queue; both are false if no current payment matches."""
    feature_columns = ["has_travel_history", "recent_travel"]
    payments = Payments.of(records.transactions).marking(queue)
    payments = payments.with_profiles(
        records.cardholders, records.merchants, *TRAVEL_COLUMNS, "is_marked"
    )
    travel_features = payments.evaluate(
        travel_history_signals() | travel_evidence_signals(), only=F.col("is_marked")
    )
    return queue.join(
        travel_features.select("transaction_id", *feature_columns),
        "transaction_id",
        "left",
    ).fillna(False, feature_columns)
