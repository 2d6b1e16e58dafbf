"""Event sources for the detectors, derived from the account login and funding log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.operators.lookback import as_events
from cardsift.operators.versions import deduplicate

# Event types that change an account's credentials or contact details.
CHANGE_EVENTS = (
    "PASSWORD_RESET",
    "EMAIL_CHANGE",
    "PHONE_CHANGE",
    "DEVICE_ENROLLED",
    "SIM_SWAP",
)
DEVICE_CONFIRMED = "DEVICE_CONFIRMED"
INBOUND_TRANSFER = "INBOUND_TRANSFER"


def get_account_activity(account_events: DataFrame) -> DataFrame:
    return as_events(account_events, "event_ts")


def get_account_changes(account_events: DataFrame) -> DataFrame:
    return deduplicate(
        _filter_by_event_type(account_events, *CHANGE_EVENTS), "event_id"
    )


def get_inbound_transfers(account_events: DataFrame) -> DataFrame:
    return deduplicate(
        _filter_by_event_type(account_events, INBOUND_TRANSFER), "event_id"
    )


def get_logins(account_events: DataFrame) -> DataFrame:
    return deduplicate(_filter_by_event_type(account_events, "LOGIN"), "event_id")


def get_device_confirmations(account_events: DataFrame) -> DataFrame:
    """Return device enrolments confirmed by the cardholder. Not deduplicated, since they are never counted."""
    return _filter_by_event_type(account_events, DEVICE_CONFIRMED)


def _filter_by_event_type(account_events: DataFrame, *event_types: str) -> DataFrame:
    return get_account_activity(account_events).where(
        F.col("event_type").isin(*event_types)
    )
