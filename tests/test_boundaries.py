"""Boundary-value tests for detectors and reports, with hand-computed expected results."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal
from itertools import count

from cardsift.plans import detection, reports
from tests.support.frames import (
    at,
    cardholder,
    collect_column_by_key,
    fraud_case,
    review,
    collect_rows,
    transaction,
    write_tables,
)

_id_counter = count(1000)
BOTH_TOOLS = ["transaction_history_analyst", "fraud_pattern_search"]


def event(event_type, event_ts, device=None, event_id=None):
    row = {
        "customer_id": "C1",
        "event_type": event_type,
        "event_ts": event_ts,
        "device_id": device,
        "loaded_at": at(),
    }
    return row | {"event_id": event_id or next(_id_counter)}


def run(
    transaction_id,
    started=at(),
    finished=None,
    decision="ESCALATE",
    confidence=95,
    tools=(),
    reported=None,
):
    """Build an external agent run record with a synthetic response."""
    response = {
        "decision": decision,
        "confidence": confidence,
        "pattern_matched": "NONE",
        "justification": "Because.",
    }
    return {
        "run_id": next(_id_counter),
        "transaction_id": transaction_id,
        "started_at": started,
        "finished_at": finished,
        "response": json.dumps(
            response
            | {
                "tools_used": (
                    sorted(set(tools) - {None}) if reported is None else reported
                )
            }
        ),
        "tool_calls": [{"tool": tool, "millis": 1} for tool in tools],
    }


def test_login_signals_at_window_boundaries(spark, tmp_path):
    local_2am = at(hours=-6)
    logins = {
        1: (at(hours=-6, microseconds=-1), "early"),
        2: (local_2am, "tied"),
        3: (local_2am, "tied"),
        4: (at(hours=-5), "tied"),
        5: (local_2am, "paid before"),
        6: (local_2am, "paid at once"),
        7: (local_2am, "confirmed"),
        8: (local_2am, "lapsed"),
        9: (at(hours=-3), "at five"),
        10: (local_2am, None),
    }
    events = [
        event("LOGIN", *login, event_id=event_id) for event_id, login in logins.items()
    ] * 2 + [
        event("DEVICE_CONFIRMED", at(days=-7, hours=-6), "confirmed"),
        event("DEVICE_CONFIRMED", at(days=-7, hours=-6, microseconds=-1), "lapsed"),
        event("SIM_SWAP", at(hours=-30, microseconds=-1)),
        event("PASSWORD_RESET", at(hours=-5)),
    ]
    data_dir = write_tables(
        tmp_path,
        account_events=events,
        card_transactions=[
            transaction(
                "before", transaction_ts=at(days=-400), device_id="paid before"
            ),
            transaction("tied", transaction_ts=local_2am, device_id="paid at once"),
        ],
        cardholders=[cardholder()],
        home_zones=[
            {
                "home_country": "US",
                "home_city": "Testville",
                "time_zone": "America/New_York",
            }
        ],
    )
    rows = collect_rows(detection.login_signals(spark, data_dir))
    flags = ("is_alert", "in_grace", "has_recent_change")
    assert len(rows) == len(logins)
    assert [{row["event_id"] for row in rows if row[flag]} for flag in flags] == [
        {2, 3, 6, 8},
        {7},
        {1, 9},
    ]


def test_card_exposure_starts_after_merchant_is_flagged_and_ends_14_days_after_purchase(
    spark, tmp_path
):
    def build_purchases(merchant_id, num_customers):
        return [
            transaction(
                f"{merchant_id} {n}",
                customer_id=f"{merchant_id} {n}",
                merchant_id=merchant_id,
            )
            for n in range(num_customers)
        ]

    def build_cases(merchant_id, num_victims):
        timestamps = {"first_fraud_txn_ts": at(days=1)}
        return [
            fraud_case(
                f"{merchant_id} {n}",
                customer_id=f"{merchant_id} {n}",
                detected_at_ts=at(days=2 + n),
                **timestamps,
            )
            for n in range(num_victims)
        ]

    payment_times = {
        "as it becomes known": at(days=4),
        "just after": at(days=4, microseconds=1),
        "last moment": at(days=14),
        "too late": at(days=14, microseconds=1),
    }
    payments = [
        transaction(name, customer_id="tenth 29", transaction_ts=ts)
        for name, ts in payment_times.items()
    ]
    payments += [
        transaction(
            merchant_id, customer_id=f"{merchant_id} 1", transaction_ts=at(days=9)
        )
        for merchant_id in ("big", "few")
    ]
    data_dir = write_tables(
        tmp_path,
        card_transactions=build_purchases("tenth", 30)
        + build_purchases("big", 31)
        + build_purchases("few", 2)
        + payments,
        fraud_cases=build_cases("tenth", 3)
        + build_cases("big", 3)
        + build_cases("few", 2),
    )
    exposed_payments = detection.compromised_card_payments(spark, data_dir)
    assert collect_column_by_key(exposed_payments, "known_since") == {
        "just after": at(days=4),
        "last moment": at(days=4),
    }


def test_backtest_uses_inclusive_bounds_and_sums_spend_from_first_block(
    spark, tmp_path
):
    transactions = [
        *(
            transaction(f"small {n}", transaction_ts=at(minutes=-n), amount_usd=1)
            for n in (1, 2, 3)
        ),
        review("large", amount_usd=500),
        transaction("tied", amount_usd=20),
        transaction(
            "declined", transaction_ts=at(hours=1), authorization_status="DECLINED"
        ),
        transaction("refund", transaction_ts=at(hours=1), amount_usd=-5),
        transaction(
            "at detection",
            transaction_ts=at(hours=2, microseconds=999_999),
            amount_usd=30,
        ),
        transaction("afterwards", transaction_ts=at(hours=2, seconds=1)),
    ]
    case_windows = {
        "caught": (at(minutes=-2), at(hours=2, microseconds=999_999)),
        "missed": (at(minutes=-3), at(microseconds=-1)),
        "reversed": (at(days=1), at(days=-1)),
    }
    cases = [
        fraud_case(name, customer_id="C1", first_fraud_txn_ts=start, detected_at_ts=end)
        for name, (start, end) in case_windows.items()
    ]
    result = reports.case_backtest(
        spark, write_tables(tmp_path, card_transactions=transactions, fraud_cases=cases)
    )
    assert {row.case_id: tuple(row)[2:] for row in result.collect()} == {
        "caught": (7, 1, "AUTO_BLOCK", "large", 7200, Decimal(550)),
        "missed": (3, 0, "NOT_QUEUED", None, None, None),
        "reversed": (0, 0, "NO_TRANSACTIONS", None, None, None),
    }


def test_queue_depth_carries_over_midnight_and_exactly_60_percent_meets_target(
    spark, tmp_path
):
    load_times = {
        "settled": at(hours=-3),
        "early verdict": at(),
        "weak block": at(days=1, hours=6),
        "later": at(days=3),
    }
    review_times = {"settled": at(hours=12), "early verdict": at(hours=-1)}
    data_dir = write_tables(
        tmp_path,
        card_transactions=[
            review(name, loaded_at=ts) for name, ts in load_times.items()
        ],
        analyst_verdicts=[
            {"verdict_id": next(_id_counter), "transaction_id": name, "reviewed_at": ts}
            for name, ts in review_times.items()
        ],
        agent_runs=[
            run("settled", finished=at(hours=3), decision="DISMISS"),
            run(
                "weak block",
                finished=at(days=1, hours=7),
                decision="AUTO_BLOCK",
                confidence=89,
            ),
        ],
    )
    assert sorted(
        map(tuple, reports.analyst_queue_depth(spark, data_dir).collect())
    ) == [
        (date(2025, 6, 2), 2, 15 / 24, 6 / 24, 0.6, True),
        (date(2025, 6, 3), 1, 0.25, 0.25, 0.0, False),
        (date(2025, 6, 5), 1, 1.5, 1.5, 0.0, False),
    ]


def test_audit_deduplicates_runs_and_uses_data_as_of_run_start(spark, tmp_path):
    compliant_calls = [*BOTH_TOOLS, None, "block_card", "block_card"]
    runs = [
        run(
            "T",
            at(hours=1),
            decision="AUTO_BLOCK",
            confidence=90,
            tools=compliant_calls,
        ),
        run(
            "T",
            at(hours=1, microseconds=-1),
            decision="AUTO_BLOCK",
            confidence=89,
            tools=BOTH_TOOLS,
            reported=[],
        ),
        run("T", at(days=-1), decision="MAYBE"),
    ]
    versions = [
        transaction("T", amount_usd=1),
        transaction("T", amount_usd=2, loaded_at=at(hours=1)),
    ]
    data_dir = write_tables(tmp_path, card_transactions=versions, agent_runs=runs * 2)
    reports.agent_run_audit(spark, data_dir, str(tmp_path / "audit"))
    audit = (
        reports.agent_run_audit(spark, data_dir, str(tmp_path / "audit"))
        .orderBy("run_id")
        .collect()
    )
    assert [(row.amount_usd, row.breaches) for row in audit] == [
        (2, ""),
        (1, "WEAK_BLOCK,NO_ACTION,TOOLS_MISREPORTED"),
        (None, "INVALID_RESPONSE,NO_HISTORY,NO_POLICY_SEARCH"),
    ]
    assert audit[0].tool_trace == ",".join([*BOTH_TOOLS, "block_card", "block_card"])


def test_start_latency_of_exactly_90_seconds_meets_sla(spark, tmp_path):
    runs = [
        run("on the dot", at(seconds=90), at(seconds=100)),
        run("late", at(seconds=90, microseconds=1), at(seconds=200)),
    ]
    data_dir = write_tables(
        tmp_path,
        card_transactions=map(review, ["on the dot", "late", "never"]),
        agent_runs=runs,
    )
    (daily_stats,) = reports.decision_latency(spark, data_dir).collect()
    assert tuple(daily_stats) == (date(2025, 6, 2), 3, 2, 2, 150.0, 195.0, 200.0)


def test_backlog_excludes_wait_of_exactly_5_minutes(spark, tmp_path):
    load_times = {
        "five minutes": at(minutes=55),
        "longer": at(minutes=55, microseconds=-1),
    }
    data_dir = write_tables(
        tmp_path,
        card_transactions=[
            review(name, loaded_at=load_times[name]) for name in load_times
        ],
    )
    assert collect_column_by_key(
        reports.ops_alerts(spark, data_dir), "backlog", "check_ts"
    ) == {at(hours=1): 1}
