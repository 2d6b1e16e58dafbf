"""P-004: scams, where the customer is tricked into paying a crypto or money transfer service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.detectors.account_log import get_inbound_transfers
from cardsift.detectors.payments import Payments, Signals
from cardsift.functions.logic import count_true, null_to_false
from cardsift.functions.payments import has_status, is_crypto, is_round_amount
from cardsift.functions.time import DAY, HOUR, shift_timestamp
from cardsift.operators.lookback import (
    count_before,
    count_distinct_before,
    first_seen,
    last_before,
    amount_stats_before,
)

FUNDING_WINDOW = 48 * HOUR
SPLIT_PAYMENT_WINDOW = 7 * DAY
WATCHLIST_WINDOW = 90 * DAY
MIN_SPLIT_PAYMENTS = 3
MIN_VICTIM_FLAGS = 3

# Demographics that rarely buy crypto unprompted: customers of retirement age and young customers with new accounts.
RETIREMENT_AGE = 65
YOUNG_AGE = 25
NEW_ACCOUNT_DAYS = 365

VICTIM_FLAGS = (
    "is_first_crypto",
    "is_atypical",
    "has_recent_funding",
    "is_round_amount",
)


def first_crypto_signals() -> Signals:
    return {
        "first_crypto_ts": first_seen(where=is_crypto()),
        "prior_crypto_count": count_before(where=is_crypto()),
        "is_first_crypto": is_crypto() & (F.col("prior_crypto_count") == 0),
    }


def demographic_signals() -> dict[str, Column]:
    """Return age and account tenure signals as of the payment date. Requires the cardholder profile."""

    def to_month_day(column: str) -> Column:
        return F.month(column) * 100 + F.day(column)

    is_before_birthday = to_month_day("transaction_ts") < to_month_day("date_of_birth")
    age = F.col("age_years")
    tenure = F.col("tenure_days")
    return {
        "age_years": F.year("transaction_ts")
        - F.year("date_of_birth")
        - is_before_birthday.cast("int"),
        "tenure_days": F.datediff(
            F.col("transaction_ts").cast("date"), "account_open_date"
        ),
        "is_atypical": null_to_false(
            (age >= RETIREMENT_AGE) | ((age < YOUNG_AGE) & (tenure < NEW_ACCOUNT_DAYS))
        ),
    }


def recent_funding_signals(account_events: DataFrame) -> Signals:
    """Count and sum inbound transfers within ``FUNDING_WINDOW`` before the payment."""
    transfers = get_inbound_transfers(account_events)
    return {
        "funding_count": count_before(FUNDING_WINDOW, source=transfers),
        "funding_usd": amount_stats_before(FUNDING_WINDOW, source=transfers)["total"],
        "has_recent_funding": F.col("funding_count") > 0,
    }


def split_payment_signals(crypto_payments: Payments) -> Signals:
    """Flag several payments spread over multiple dates within a week. Evaluate on ``crypto_payments`` only."""
    dates = {"dates_7d": F.col("transaction_ts").cast("date")}
    return {
        "payments_7d": count_before(SPLIT_PAYMENT_WINDOW, inclusive=True),
        **count_distinct_before(
            crypto_payments.rows, SPLIT_PAYMENT_WINDOW, dates, inclusive=True
        ),
        "total_7d_usd": amount_stats_before(SPLIT_PAYMENT_WINDOW, inclusive=True)[
            "total"
        ],
        "is_split": (F.col("payments_7d") >= MIN_SPLIT_PAYMENTS)
        & (F.col("dates_7d") > 1),
    }


def prior_decline_signals() -> Signals:
    """Return the count and latest timestamp of prior declines with the same merchant and amount."""
    attempt_key = ("merchant_id", "amount_usd")
    return {
        "prior_declines": count_before(where=has_status("DECLINED"), by=attempt_key),
        "last_declined_ts": last_before(
            [], where=has_status("DECLINED"), by=attempt_key
        )["transaction_ts"],
    }


def scam_score_signals(account_events: DataFrame) -> Signals:
    """Count scam flags; traders typically have one or two, victims three or four. Requires the cardholder profile."""
    score_signals = {
        "is_round_amount": is_round_amount(),
        "signal_count": count_true(*map(F.col, VICTIM_FLAGS)),
        "is_probable_victim": is_crypto() & (F.col("signal_count") >= MIN_VICTIM_FLAGS),
    }
    return (
        first_crypto_signals()
        | demographic_signals()
        | recent_funding_signals(account_events)
        | score_signals
    )


def find_watchlist_payments(payments: Payments, account_events: DataFrame) -> DataFrame:
    """Return crypto payments made while the customer is on the watchlist as a probable victim."""
    scored = payments.second_pass(
        scam_score_signals(account_events), ["is_probable_victim"], is_crypto()
    )
    trigger = last_before(
        ["transaction_id"], WATCHLIST_WINDOW, F.col("is_probable_victim")
    )
    watchlist_signals = {
        "trigger_transaction_id": trigger["transaction_id"],
        "watch_until": trigger["transaction_ts"].then(
            lambda trigger_ts: shift_timestamp(trigger_ts, WATCHLIST_WINDOW)
        ),
    }
    return (
        scored.evaluate(watchlist_signals)
        .where(F.col("watch_until").isNotNull())
        .drop("is_probable_victim")
    )
