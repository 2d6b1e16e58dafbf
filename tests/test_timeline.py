"""Check that sliced windows match brute force for any slice boundaries, and that unskewed data is not sliced."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardsift.operators import lookback
from cardsift.operators.slices import SliceBoundary
from tests.support.frames import (
    NOON,
    assert_same_rows,
    at,
    cardholder,
    create_df,
    merchant,
    transaction,
)

WINDOW_TICKS = 3
NOON_MICROS = (
    NOON - NOON.replace(year=1970, month=1, day=1, hour=0)
) // NOON.resolution

ticks = st.integers(0, 12)
histories = st.lists(
    st.tuples(
        st.sampled_from("AAB"),
        ticks,
        st.sampled_from(["x", "y", None]),
        st.none() | st.integers(-3, 9),
    ),
    min_size=25,
    max_size=60,
)
cut_lists = st.lists(st.tuples(ticks, st.integers(0, 60)), min_size=1, max_size=12)


def build_test_timeline(spark, history, split_points):
    rows = [
        transaction(
            f"T{n:02d}",
            customer_id=customer_id,
            transaction_ts=at(microseconds=tick),
            device_id=device_id,
            amount_usd=amount,
        )
        | {"tick": tick}
        for n, (customer_id, tick, device_id, amount) in enumerate(history)
    ]
    boundaries = tuple(
        SliceBoundary(NOON_MICROS + tick, (f"T{n:02d}",)) for tick, n in split_points
    )
    timeline = replace(lookback.account_timeline(), busy_keys=("A",), cuts=boundaries)
    return rows, create_df(spark, "card_transactions", rows), timeline


def get_customer_rows(rows, row):
    """Return all rows for the same customer as ``row``, in timeline order."""
    return sorted(
        (r for r in rows if r["customer_id"] == row["customer_id"]),
        key=lambda r: (r["tick"], r["transaction_id"]),
    )


def brute_force_measures(rows, row):
    customer_rows = get_customer_rows(rows, row)
    current_tick = row["tick"]
    preceding_rows = customer_rows[: customer_rows.index(row)]
    window_rows = [
        r
        for r in customer_rows
        if current_tick - WINDOW_TICKS <= r["tick"] < current_tick
    ]
    amounts = [
        Decimal(r["amount_usd"]) for r in window_rows if r["amount_usd"] is not None
    ]
    device_rows = [
        r
        for r in customer_rows
        if row["device_id"] and r["device_id"] == row["device_id"]
    ]
    return {
        "transaction_id": row["transaction_id"],
        "strict": len(window_rows),
        "inclusive": sum(
            current_tick - WINDOW_TICKS <= r["tick"] <= current_tick
            for r in customer_rows
        ),
        "on_device": sum(r["tick"] < current_tick for r in device_rows),
        "total": sum(amounts) if amounts else None,
        "least": min(amounts, default=None),
        "devices": len({r["device_id"] for r in window_rows} - {None}),
        "first_seen": device_rows[0]["transaction_ts"] if device_rows else None,
        "last": window_rows[-1]["transaction_id"] if window_rows else None,
        "previous": preceding_rows[-1]["transaction_id"] if preceding_rows else None,
        "rows": sum(r["tick"] >= current_tick - WINDOW_TICKS for r in preceding_rows),
        "ahead": any(
            current_tick < r["tick"] <= current_tick + WINDOW_TICKS
            and r["device_id"] == "x"
            for r in customer_rows
        ),
    }


@settings(max_examples=6)
@given(histories, cut_lists)
def test_measures_match_brute_force(spark, history, split_points):
    rows, payments_df, timeline = build_test_timeline(spark, history, split_points)
    measures = {
        "strict": lookback.count_before(WINDOW_TICKS),
        "inclusive": lookback.count_before(WINDOW_TICKS, inclusive=True),
        "on_device": lookback.count_before(by=("device_id",)),
        "total": lookback.amount_stats_before(WINDOW_TICKS)["total"],
        "least": lookback.min_before(WINDOW_TICKS, F.col("amount_usd")),
        **lookback.count_distinct_before(
            payments_df, WINDOW_TICKS, {"devices": F.col("device_id")}
        ),
        "first_seen": lookback.first_seen("device_id"),
        "last": lookback.last_before(["transaction_id"], WINDOW_TICKS)[
            "transaction_id"
        ],
        "previous": lookback.previous_row([])["transaction_id"],
        "rows": lookback.count_rows_before(WINDOW_TICKS),
        "ahead": lookback.any_after(WINDOW_TICKS, F.col("device_id") == "x"),
    }
    result_df = timeline.measure(
        payments_df, measures, only=F.col("amount_usd").isNotNull()
    )
    expected = [
        brute_force_measures(rows, row) for row in rows if row["amount_usd"] is not None
    ]
    assert_same_rows(result_df.select("transaction_id", *measures), expected)


@settings(max_examples=6)
@given(histories, cut_lists)
def test_row_frames_span_short_slices(spark, history, split_points):
    rows, payments_df, timeline = build_test_timeline(spark, history, split_points)
    result_df = timeline.trailing(
        payments_df,
        5,
        lambda w: {
            "frame": F.collect_list("transaction_id").over(w.rowsBetween(-5, 0))
        },
    )

    def get_expected_frame(row):
        ids = [r["transaction_id"] for r in get_customer_rows(rows, row)]
        return ids[: ids.index(row["transaction_id"]) + 1][-6:]

    expected = [
        {"transaction_id": row["transaction_id"], "frame": get_expected_frame(row)}
        for row in rows
    ]
    assert_same_rows(result_df.select("transaction_id", "frame"), expected)


def test_unskewed_data_is_not_sliced(sliced):
    rows = [transaction(f"T{n}", customer_id=f"C{n % 500}") for n in range(2000)]
    assert (
        lookback.account_timeline()
        .fit(create_df(sliced, "card_transactions", rows))
        .cuts
        == ()
    )


SKEW_SCENARIOS = {
    "one account": lambda n: transaction(
        f"H{n}", transaction_ts=at(hours=n), amount_usd=n
    ),
    "one account in one second": lambda n: transaction(
        f"H{n}", transaction_ts=at(microseconds=n), amount_usd=n
    ),
    "one account at one instant": lambda n: transaction(f"H{n}", amount_usd=n),
    "one account without times": lambda n: transaction(
        f"H{n}", transaction_ts=None, amount_usd=n
    ),
    "one transaction sent again": lambda n: transaction("H", amount_usd=n),
    "copies of one record": lambda n: transaction("H", load_seq=0, amount_usd="999.99"),
}
