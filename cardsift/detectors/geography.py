"""P-002: geographic anomalies, where a card is used in an unlikely location for the cardholder."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift import policy
from cardsift.detectors.payments import Payments, Signals
from cardsift.functions.payments import (
    columns_differ,
    is_high_value,
    mcc_in,
    mcc_in_ranges,
)
from cardsift.functions.time import DAY, HOUR, SECOND, micros_between, floor_div
from cardsift.operators.lookback import any_before, previous_row, count_rows_before

TRAVEL_SIGNAL_WINDOW = 14 * DAY
MIN_TRAVEL_TIME = 2 * HOUR
YEAR = 365 * DAY
FREQUENT_TRIPS_PER_YEAR = 4
ANOMALY_COLUMNS = (
    "txn_country",
    "home_country",
    "ip_country",
    "mcc_code",
    "amount_usd",
    "avg_monthly_spend_usd",
)


def is_foreign() -> Column:
    """Check whether a payment was made outside the home country. Requires the cardholder and merchant profiles."""
    return columns_differ("txn_country", "home_country")


def geo_anomaly() -> Signals:
    """Flag payments with no recent travel spending and add related risk factors. Intended for foreign payments."""
    is_travel = mcc_in_ranges(
        policy.AIRLINE_MCC_RANGES + policy.HOTEL_MCC_RANGES + policy.RIDE_MCC_RANGES
    )
    return {
        "spent_on_travel": any_before(TRAVEL_SIGNAL_WINDOW, is_travel),
        "abroad_within_a_day": any_before(DAY, is_foreign()),
        "abroad_before": any_before(where=is_foreign()),
        "is_geo_anomaly": ~F.col("spent_on_travel"),
        "is_third_country_ip": columns_differ("ip_country", "home_country")
        & columns_differ("ip_country", "txn_country"),
        "is_favored_mcc": mcc_in(policy.RESALE_MCCS),
        "is_lone_high_value": is_high_value() & ~F.col("abroad_within_a_day"),
        "is_first_foreign": ~F.col("abroad_before"),
    }


def detect_impossible_travel(payments: Payments) -> DataFrame:
    """Return card-present payments whose IP country changed within ``MIN_TRAVEL_TIME`` of the previous payment."""
    previous = previous_row(["ip_country"])
    gap = micros_between("previous_ts", "transaction_ts")
    signals = {
        "previous_transaction_id": previous["transaction_id"],
        "previous_country": previous["ip_country"],
        "previous_ts": previous["transaction_ts"],
        "gap_seconds": floor_div(gap, SECOND),
    }
    is_impossible_travel = (
        F.col("card_present")
        & columns_differ("ip_country", "previous_country")
        & (gap <= MIN_TRAVEL_TIME)
    )
    flagged = payments.evaluate(signals).where(is_impossible_travel)
    return flagged.select("transaction_id", "customer_id", "ip_country", *signals).drop(
        "previous_ts"
    )


def build_trips(payments: Payments) -> DataFrame:
    """Group consecutive foreign payments into one row per trip, with a rolling one-year trip count."""
    # Payments in a trip share the same preceding domestic payment, so its ID serves as the grouping key.
    last_domestic_id = previous_row([], where=~is_foreign())["transaction_id"]
    first_payment = F.min(F.struct("transaction_ts", "transaction_id"))
    trips = (
        payments.evaluate({"left_after": last_domestic_id}, only=is_foreign())
        .groupBy("customer_id", "customer_tier", "left_after")
        .agg(
            first_payment.alias("first"),
            F.max("transaction_ts").alias("end_ts"),
            F.count("*").alias("txn_count"),
        )
        .select("customer_id", "customer_tier", "first.*", "end_ts", "txn_count")
    )
    is_platinum = F.col("customer_tier").eqNullSafe("PLATINUM")
    frequency_signals = {
        "trips_365d": count_rows_before(YEAR).then(lambda prior_count: prior_count + 1),
        "is_frequent_traveler": is_platinum
        & (F.col("trips_365d") > FREQUENT_TRIPS_PER_YEAR),
    }
    trips_with_frequency = replace(
        payments, rows=payments.timeline.settle(trips)
    ).evaluate(frequency_signals)
    return trips_with_frequency.select(
        "customer_id",
        F.col("transaction_id").alias("first_transaction_id"),
        F.col("transaction_ts").alias("start_ts"),
        "end_ts",
        "txn_count",
        *frequency_signals,
    )
