"""Check the full playbook on one synthetic scenario per fraud pattern and against reference SQL."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta

import pytest

from cardsift.plans import detection, triage
from cardsift.plans.calendar import LAST_QUARTER, YEAR_CLOSE
from cardsift.sources.schemas import INPUT_SCHEMAS
from tests.support.frames import (
    assert_same_rows,
    at,
    cardholder,
    collect_column_by_key,
    get_expected_rows,
    merchant,
    read_table,
    review,
    collect_rows,
    transaction,
    write_tables,
)

NIGHT_AT_HOME = at(hours=-5)
IN_JAPAN = {"card_present": True, "ip_country": "JP"}


@pytest.fixture(scope="module")
def stories(tmp_path_factory):
    customer_ids = [
        "tester",
        "taken over",
        "new phone",
        "victim",
        "traveller",
        "behind proxy",
        "cloned",
    ]
    night_purchase = {
        "transaction_ts": NIGHT_AT_HOME,
        "device_id": "laptop",
        "merchant_id": "jeweller",
        "amount_usd": 900,
    }
    transactions = [
        *(
            transaction(
                f"history {customer_id}",
                customer_id=customer_id,
                transaction_ts=at(days=-200),
            )
            for customer_id in customer_ids
        ),
        *(
            review(
                f"test {n}",
                customer_id="tester",
                transaction_ts=at(minutes=n),
                device_id=f"bot {n // 3}",
                amount_usd="1.99",
            )
            for n in range(4)
        ),
        review(
            "bust-out",
            customer_id="tester",
            transaction_ts=at(minutes=20),
            device_id="bot 1",
            amount_usd=400,
        )
        | {"authorization_status": "PENDING_REVIEW"},
        review("takeover", customer_id="taken over", **night_purchase),
        review("enrolled", customer_id="new phone", **night_purchase),
        review("scam", customer_id="victim", mcc_code="6051", amount_usd=2000),
        *(
            transaction(
                f"hotel {customer_id} {days_ago}",
                customer_id=customer_id,
                transaction_ts=at(days=-days_ago),
                mcc_code="7011",
                **IN_JAPAN,
            )
            for customer_id in ("traveller", "behind proxy")
            for days_ago in (1, 100, 101)
        ),
        review("cafe", customer_id="traveller", **IN_JAPAN),
        review(
            "cafe by proxy",
            customer_id="behind proxy",
            ip_address="0.0.0.7",
            **IN_JAPAN,
        ),
        review("clone", customer_id="cloned", device_id="terminal", **IN_JAPAN),
    ]
    confirmation = {
        "customer_id": "new phone",
        "device_id": "laptop",
        "event_type": "DEVICE_CONFIRMED",
    }
    return write_tables(
        tmp_path_factory.mktemp("stories"),
        card_transactions=transactions,
        cardholders=[
            cardholder(customer_id, date_of_birth=date(1950, 1, 1))
            for customer_id in customer_ids
        ],
        merchants=[merchant(), merchant("jeweller")],
        account_events=[
            confirmation
            | {"event_id": 1, "event_ts": at(days=-3), "loaded_at": at(days=-3)}
        ],
        home_zones=[
            {
                "home_country": "US",
                "home_city": "Testville",
                "time_zone": "America/New_York",
            }
        ],
        ip_ranges=[{"first_ip": 0, "last_ip": 255, "kind": "VPN"}],
    )


def test_simple_rules_match_only_card_testing_and_scam(spark, stories):
    """The simple rules flag a test charge but miss the bust-out, and 03:00 local time is morning in gateway time."""
    patterns = collect_column_by_key(
        triage.triage_decisions(spark, stories), "pattern_matched"
    )
    expected = {"test 3": "P-001", "scam": "P-004"}
    assert {
        txn_id: pattern for txn_id, pattern in patterns.items() if pattern != "NONE"
    } == expected


@pytest.mark.parametrize(
    ("session", "tables"), [("spark", "sample_dir"), ("sliced", "awkward_dir")]
)
def test_verdicts_match_sql_and_justifications_include_amount(request, session, tables):
    data_dir = request.getfixturevalue(tables)
    decisions_df = detection.playbook_triage(request.getfixturevalue(session), data_dir)
    assert_same_rows(
        decisions_df.drop("justification"),
        get_expected_rows(data_dir, "playbook_verdicts"),
    )

    amounts = {
        row["transaction_id"]: row["amount_usd"]
        for row in get_expected_rows(data_dir, "newest_transactions")
    }
    for row in collect_rows(decisions_df):
        amount = amounts[row["transaction_id"]]
        assert row["justification"].startswith(
            f"USD {'unknown' if amount is None else amount} "
        )
        assert len(row["justification"]) <= 1500


def test_response_includes_all_playbook_steps_for_each_pattern(spark, stories):
    steps = defaultdict(list)
    for row in collect_rows(
        detection.playbook_response(spark, stories).orderBy("step_no")
    ):
        steps[row["transaction_id"]].append(row)
    assert {
        txn_id: " ".join(row["action"] for row in rows)
        for txn_id, rows in steps.items()
    } == {
        **{f"test {n}": "REVERSE" for n in range(4)},
        "bust-out": "DECLINE FREEZE_CARD REPLACE_CARD NOTIFY_BY_MOBILE ESCALATE",
        "clone": "RECALL_CHARGE BLOCK_CARD VERIFY_LOCATION OPEN_CASE REPORT_SUSPICIOUS_ACTIVITY "
        "REQUEST_MERCHANT_RECORD REPLACE_CARD",
        "takeover": "END_SESSIONS REAUTHENTICATE_BY_CALLBACK NOTIFY_BY_VOICE OPEN_CASE",
        "scam": "SHOW_SCAM_WARNING CALL_CUSTOMER SEND_REPORTING_HELP FLAG_SCAM_VICTIM",
    }
    assert (steps["scam"][1]["priority"], steps["scam"][1]["due_at"]) == (
        "HIGH",
        at() + timedelta(hours=1),
    )
    assert [row["only_after"] for row in steps["clone"]] == [None] * 3 + [
        "FRAUD_VERIFIED"
    ] * 3 + [None]


def test_audit_logs_each_change_between_runs_exactly_once(spark, awkward_dir, tmp_path):
    tables = {name: read_table(awkward_dir, name) for name in INPUT_SCHEMAS}
    first_run_tables = {
        name: [r for r in rows if r.get("loaded_at", at()) < LAST_QUARTER]
        for name, rows in tables.items()
    }
    first_run, second_run = (
        {
            row["transaction_id"]: row
            for row in get_expected_rows(data_dir, "playbook_judgements")
        }
        for data_dir in (
            write_tables(tmp_path / "early", **first_run_tables),
            awkward_dir,
        )
    )
    expected = [
        row | {"run_no": 1, "decision_time": LAST_QUARTER, "change_type": "NEW"}
        for row in first_run.values()
    ]
    for txn_id, row in (first_run | second_run).items():
        if first_run.get(txn_id) != second_run.get(txn_id):
            change_type = (
                "NEW"
                if txn_id not in first_run
                else "REVISED" if txn_id in second_run else "WITHDRAWN"
            )
            expected.append(
                row
                | {"run_no": 2, "decision_time": YEAR_CLOSE, "change_type": change_type}
            )
    assert {row["change_type"] for row in expected} == {"NEW", "REVISED", "WITHDRAWN"}
    for _ in range(2):
        assert_same_rows(
            detection.playbook_audit(spark, awkward_dir, str(tmp_path / "desk")),
            expected,
        )
