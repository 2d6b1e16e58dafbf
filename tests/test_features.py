"""Tests for feature edge cases and the incremental refresh of the feature table."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from cardsift.triage.features import derive_features
from tests.support.frames import (
    at,
    cardholder,
    merchant,
    create_records,
    collect_rows,
    transaction,
)

# Maps each customer ID to its transactions: (device ID, minute offset, merchant ID, expected is_new_device).
DEVICE_SCENARIOS = {
    "returning": [("a", 0, "M1", True), ("b", 1, "M1", True), ("a", 2, "M1", False)],
    "tied": [("a", 0, "M1", True), ("b", 1, "M1", True), ("b", 1, "M1", True)],
    "unknown first": [(None, 0, "M1", True), ("a", 1, "M1", False)],
    "unknown later": [
        ("a", 0, "M1", True),
        (None, 1, "M1", False),
        ("b", 1, "M1", True),
    ],
    "unenriched history": [("a", 0, "no profile", None), ("a", 1, "M1", False)],
    "untimed": [("a", 0, "M1", True), ("a", None, "M1", True)],
}


@pytest.fixture(scope="module")
def features(spark):
    times = ("01:59:59", "02:00:00", "05:59:59", "06:00:00")
    amounts = ("0", "-2000", "1000.01", "500", "500.01", None)
    transactions = [
        *(
            transaction(
                f"at {time}",
                transaction_ts=datetime.fromisoformat(f"2025-06-02 {time}"),
            )
            for time in times
        ),
        *(transaction(f"usd {amount}", amount_usd=amount) for amount in amounts),
        *(
            transaction(name, merchant_id=name)
            for name in ("eleven", "twelve", "future", "undated")
        ),
        transaction("no spend", customer_id="blank", ip_country="FR"),
        transaction("abroad", ip_country="FR"),
        transaction("no customer", customer_id="unknown"),
        *(
            transaction(
                f"run {n}", customer_id="long", transaction_ts=at(days=n), amount_usd=n
            )
            for n in range(1, 24)
        ),
        *(
            transaction(
                f"{customer_id} {n}",
                customer_id=customer_id,
                device_id=device_id,
                merchant_id=merchant_id,
                transaction_ts=(
                    None if minute_offset is None else at(minutes=minute_offset)
                ),
            )
            for customer_id, scenario in DEVICE_SCENARIOS.items()
            for n, (device_id, minute_offset, merchant_id, _) in enumerate(scenario)
        ),
    ]
    cardholders = [
        cardholder("blank", avg_monthly_spend_usd=None, home_country=None),
        *map(cardholder, ["C1", "long", *DEVICE_SCENARIOS]),
    ]
    registration_dates = {
        "eleven": date(2024, 7, 1),
        "twelve": date(2024, 6, 30),
        "future": date(2030, 1, 1),
        "undated": None,
    }
    merchants = [
        merchant(),
        *(
            merchant(name, registered_date=day)
            for name, day in registration_dates.items()
        ),
    ]
    records = create_records(spark, transactions, cardholders, merchants)
    return {
        row["transaction_id"]: row for row in collect_rows(derive_features(records))
    }


@pytest.mark.parametrize(
    ("flag", "set_on", "clear_on"),
    [
        (
            "is_off_hours",
            ["at 02:00:00", "at 05:59:59"],
            ["at 01:59:59", "at 06:00:00", "untimed 1"],
        ),
        (
            "is_round_amount",
            ["usd 0", "usd -2000"],
            ["usd 1000.01", "usd 500", "usd None"],
        ),
        ("is_extreme_value", ["usd 500.01"], ["usd 500", "usd None", "no spend"]),
        ("is_high_value_txn", ["usd 500.01", "no spend"], ["usd 500", "usd None"]),
        ("is_new_merchant", ["eleven", "future"], ["twelve", "undated"]),
        ("geo_mismatch_flag", ["abroad"], ["usd 0", "no spend"]),
    ],
)
def test_flag_edge_cases(features, flag, set_on, clear_on):
    expected = dict.fromkeys(set_on, True) | dict.fromkeys(clear_on, False)
    assert {name: features[name][flag] for name in expected} == expected


def test_excludes_transaction_with_missing_profile(features):
    assert "no customer" not in features


def test_rolling_count_and_average_use_row_based_windows(features):
    assert [features[f"run {n}"]["txn_count_15m"] for n in (1, 11, 12)] == [1, 11, 11]
    assert [features[f"run {n}"]["avg_amt_1d"] for n in (2, 21, 22)] == [
        Decimal("1.5"),
        11,
        12,
    ]


@pytest.mark.parametrize("who", DEVICE_SCENARIOS)
def test_new_device_flag(features, who):
    scenario = DEVICE_SCENARIOS[who]
    flags = [
        features.get(f"{who} {n}", {}).get("is_new_device")
        for n in range(len(scenario))
    ]
    assert flags == [is_new for *_, is_new in scenario]
