"""Detect logins that suggest an account takeover, before any payment is made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.detectors.account_log import (
    get_account_activity,
    get_account_changes,
    get_logins,
)
from cardsift.detectors.payments import Payments, with_cardholder
from cardsift.detectors.takeover import (
    ACCOUNT_CHANGE_WINDOW,
    in_enrolment_grace_period,
    home_night_signals,
    with_home_time_zone,
)
from cardsift.operators.lookback import any_before
from cardsift.sources.inputs import Inputs

LOGIN_FLAGS = (
    "is_unseen_device",
    "in_grace",
    "is_home_night",
    "has_recent_change",
    "is_alert",
)


def screen_logins(inputs: Inputs) -> DataFrame:
    """Return every login with its ``LOGIN_FLAGS``, which are never null and use no data from after the login."""
    events = inputs.account_events
    device_key = ("device_id",)
    payments = Payments.of(inputs.card_transactions, get_account_activity(events))
    signals = {
        "has_signed_in": any_before(by=device_key),
        "has_paid": any_before(by=device_key, source=payments.rows),
        "in_grace": in_enrolment_grace_period(events),
        "has_recent_change": any_before(
            ACCOUNT_CHANGE_WINDOW, source=get_account_changes(events)
        ),
        "is_unseen_device": F.col("device_id").isNotNull()
        & ~(F.col("has_signed_in") | F.col("has_paid")),
        **home_night_signals(),
        "is_alert": F.col("is_unseen_device")
        & ~F.col("in_grace")
        & F.col("is_home_night"),
    }

    def with_profile_and_time_zone(df: DataFrame) -> DataFrame:
        return with_home_time_zone(
            with_cardholder(df, inputs.cardholders), inputs.home_zones
        )

    screened = payments.seen_from(get_logins(events), "event_id").evaluate(
        signals, context=with_profile_and_time_zone
    )
    return screened.select(
        "event_id", "customer_id", "event_ts", "device_id", *LOGIN_FLAGS
    )
