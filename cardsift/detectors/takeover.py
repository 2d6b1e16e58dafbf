"""P-003: account takeover, where an attacker gains control of the customer's account."""

from __future__ import annotations

from zoneinfo import available_timezones

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.detectors.account_log import get_device_confirmations
from cardsift.detectors.payments import Payments, Signals
from cardsift.functions.logic import null_to_false
from cardsift.functions.payments import is_high_value, mcc_in
from cardsift.functions.time import DAY, MINUTE
from cardsift.operators.joins import lookup
from cardsift.operators.lookback import (
    any_before,
    count_before,
    first_seen,
    last_before,
)
from cardsift.operators.timeline import Measure
from cardsift.policy import RESALE_MCCS

ACCOUNT_CHANGE_WINDOW = DAY
ENROLMENT_GRACE_PERIOD = 7 * DAY
SESSION_GAP = 30 * MINUTE

# Inclusive range of night hours in the customer's home time zone.
HOME_NIGHT_HOURS = (2, 4)

TAKEOVER_FLAGS = (
    "is_suspect_device",
    "is_home_night",
    "is_high_value",
    "is_first_time_merchant",
)


def with_home_time_zone(payments: DataFrame, home_zones: DataFrame) -> DataFrame:
    """Add the customer's ``time_zone``, and ``known_zone`` if it is a valid IANA name that Spark supports.

    Without this validation, Spark would also accept offsets and abbreviations, and fail the job on any other value.
    """
    time_zone = F.col("time_zone")
    iana_names = F.split(F.lit(" ".join(sorted(available_timezones()))), " ")
    probe_ts = F.try_make_timestamp(*map(F.lit, (2000, 1, 1, 0, 0, 0)), time_zone)
    is_valid_zone = F.array_contains(iana_names, time_zone) & probe_ts.isNotNull()
    zones = home_zones.withColumn("known_zone", F.when(is_valid_zone, time_zone))
    return lookup(payments, zones, ["home_country", "home_city"])


def home_night_signals() -> dict[str, Column]:
    """Convert to the customer's home time zone and flag night-time activity. Requires ``with_home_time_zone``."""
    return {
        "local_ts": F.convert_timezone(
            F.lit("UTC"), F.col("known_zone"), "transaction_ts"
        ),
        "is_home_night": null_to_false(F.hour("local_ts").between(*HOME_NIGHT_HOURS)),
    }


def first_time_merchant_signals() -> Signals:
    return {
        "first_ts": first_seen("merchant_id"),
        "is_first_time_merchant": F.col("first_ts").eqNullSafe(F.col("transaction_ts")),
    }


def recent_change_signals(changes: DataFrame) -> Signals:
    """Count the account's credential or contact ``changes`` in the preceding 24 hours and return the latest one."""
    latest_change = last_before(
        ["event_id", "event_type"], ACCOUNT_CHANGE_WINDOW, source=changes
    )
    return {
        "change_count": count_before(ACCOUNT_CHANGE_WINDOW, source=changes),
        "has_recent_change": F.col("change_count") > 0,
        "last_change_id": latest_change["event_id"],
        "last_change_type": latest_change["event_type"],
        "last_change_ts": latest_change["transaction_ts"],
    }


def in_enrolment_grace_period(account_events: DataFrame) -> Measure:
    """Check whether the cardholder confirmed enrolment of the row's device within the preceding week."""
    return any_before(
        ENROLMENT_GRACE_PERIOD,
        inclusive=True,
        by=("device_id",),
        source=get_device_confirmations(account_events),
    )


def suspect_device_signals(account_events: DataFrame) -> Signals:
    """Flag a device's first use on the account, unless it is within the enrolment grace period."""
    return {
        "first_seen_ts": first_seen("device_id"),
        "is_unseen_device": F.col("first_seen_ts").eqNullSafe(F.col("transaction_ts")),
        "in_grace": in_enrolment_grace_period(account_events),
        "is_suspect_device": F.col("is_unseen_device") & ~F.col("in_grace"),
    }


def takeover_signals(account_events: DataFrame) -> Signals:
    """Flag a takeover when all four ``TAKEOVER_FLAGS`` are set, since each alone is normal behaviour.

    Requires the cardholder profile and home time zone.
    """
    return (
        suspect_device_signals(account_events)
        | home_night_signals()
        | first_time_merchant_signals()
        | {"is_high_value": is_high_value(), "is_favored_mcc": mcc_in(RESALE_MCCS)}
        | {"is_takeover": F.least(*TAKEOVER_FLAGS)}
    )


def sessionize_payments(payments: Payments, gap: int = SESSION_GAP) -> DataFrame:
    """Return one row per customer session, starting a new session after inactivity longer than ``gap``."""
    with_boundaries = payments.second_pass(
        {"continues": any_before(gap)}, ["merchant_id", "amount_usd", "continues"]
    )
    first_in_session = last_before([], where=~F.col("continues"), inclusive=True)
    return (
        with_boundaries.evaluate({"session_start": first_in_session["transaction_ts"]})
        .groupBy("customer_id", "session_start")
        .agg(
            F.max("transaction_ts").alias("session_end"),
            F.count("*").alias("txn_count"),
            F.count_distinct("merchant_id").alias("merchant_count"),
            F.sum("amount_usd").alias("total_usd"),
        )
    )
