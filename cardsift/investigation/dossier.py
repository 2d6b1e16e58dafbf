"""Point-in-time customer context for each transaction under review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.detectors.account_log import get_account_activity, get_account_changes
from cardsift.detectors.card_testing import BURST_WINDOW
from cardsift.detectors.payments import Payments, Signals
from cardsift.detectors.proxies import with_proxy_flags
from cardsift.detectors.takeover import recent_change_signals
from cardsift.detectors.travel import device_continuity_signals, travel_evidence_signals
from cardsift.functions.payments import has_status, needs_review
from cardsift.functions.time import DAY
from cardsift.operators.lookback import (
    as_events,
    count_before,
    count_distinct_before,
    last_before,
    min_before,
    amount_stats_before,
)
from cardsift.operators.versions import latest_per_key
from cardsift.sources.inputs import Inputs
from cardsift.sources.schemas import Schema

HISTORY_WINDOW = 30 * DAY
HISTORY_COLUMNS = (
    "merchant_id",
    "device_id",
    "amount_usd",
    "authorization_status",
    "risk_score",
    "initial_decision",
)
_EVIDENCE_COLUMNS = (*HISTORY_COLUMNS, "ip_address", "mcc_code")
_PROFILE_COLUMNS = (
    "customer_tier",
    "kyc_status",
    "merchant_risk_rating",
    "txn_country",
)

# Dossiers exclude names, email addresses and phone numbers so they can be shared with an external agent.
DOSSIER_SCHEMA: Schema = {
    "transaction_id": "string",
    "customer_id": "string",
    "amount_usd": "decimal(14,2)",
    "customer_tier": "string",
    "kyc_status": "string",
    "merchant_risk_rating": "string",
    "count_15m": "bigint",
    "history_count": "bigint",
    "history_usd": "decimal(24,2)",
    "has_recent_change": "boolean",
    "recent_travel": "boolean",
    "device_age_days": "bigint",
    "is_proxy": "boolean",
    "prior_cases": "bigint",
}


def recent_history_signals(
    payments: Payments, window_micros: int = HISTORY_WINDOW
) -> Signals:
    """Build aggregates of the customer's prior ``payments`` in the lookback window, regardless of score or status."""
    distinct_count_columns = {
        "merchant_count": F.col("merchant_id"),
        "device_count": F.col("device_id"),
    }
    return {
        "txn_count": count_before(window_micros),
        "declined_count": count_before(window_micros, has_status("DECLINED")),
        "total_usd": amount_stats_before(window_micros)["total"],
        "max_usd": min_before(window_micros, -F.col("amount_usd")).then(F.negative),
        **count_distinct_before(payments.rows, window_micros, distinct_count_columns),
        "last_txn_ts": last_before([], window_micros)["transaction_ts"],
    }


def account_history_signals(fraud_cases: DataFrame) -> Signals:
    """Build signals for the customer's recent spending and count of fraud cases detected before the payment."""
    return {
        "history_count": count_before(HISTORY_WINDOW),
        "history_usd": amount_stats_before(HISTORY_WINDOW)["total"],
        "prior_cases": count_before(
            source=as_events(latest_per_key(fraud_cases, "case_id"), "detected_at_ts")
        ),
    }


def dossiers(inputs: Inputs) -> DataFrame:
    """Build one ``DOSSIER_SCHEMA`` row per transaction under review in a single pass over the history."""
    events = inputs.account_events
    cases = inputs.fraud_cases
    payments = Payments.of(
        inputs.card_transactions,
        get_account_activity(events),
        as_events(cases, "detected_at_ts"),
    ).with_profiles(
        inputs.cardholders, inputs.merchants, *_EVIDENCE_COLUMNS, *_PROFILE_COLUMNS
    )
    evidence = payments.evaluate(
        {"count_15m": count_before(BURST_WINDOW, inclusive=True)}
        | account_history_signals(cases)
        | recent_change_signals(get_account_changes(events))
        | device_continuity_signals()
        | travel_evidence_signals(),
        only=needs_review(),
    )
    return with_proxy_flags(evidence, inputs.ip_ranges).select(*DOSSIER_SCHEMA)
