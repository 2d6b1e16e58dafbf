"""Tests for the triage rules, the triage queue and the decision export."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cardsift import policy
from cardsift.plans.triage import triage_decisions
from cardsift.triage.export import DecisionExport
from cardsift.triage.features import FEATURES_SCHEMA
from cardsift.triage.queue import QUEUE_SCHEMA, QueueConsumer, TriageQueue, build_queue
from cardsift.triage.rules import Rule, apply_rules, triage_rules
from tests.support.frames import (
    at,
    cardholder,
    collect_column_by_key,
    create_df,
    merchant,
    create_records,
    review,
    collect_rows,
)

FLAGS_BY_CODE = dict(
    zip(
        "GNOCRE",
        [name for name, data_type in FEATURES_SCHEMA.items() if data_type == "boolean"],
    )
)
"""Flag columns by one-letter code: Geo mismatch, New device, Off-hours, Crypto, Round amount and Extreme value."""


def entry(transaction_id, flags="", amount="25.00", count=5):
    row = {
        "transaction_id": transaction_id,
        "customer_id": "C1",
        "amount_usd": amount,
        "txn_count_15m": count,
    }
    return row | {name: code in flags for code, name in FLAGS_BY_CODE.items()}


def entries(spark, *rows):
    return create_df(spark, QUEUE_SCHEMA, rows)


@pytest.mark.parametrize(
    ("row", "options", "verdict", "matched"),
    [
        (entry("T", "NOE"), {}, ("P-003", "AUTO_BLOCK", 95), "P-003"),
        (entry("T", "GNOE"), {}, ("P-003", "AUTO_BLOCK", 95), "P-003,P-002"),
        (entry("T", "GNECR"), {}, ("P-002", "AUTO_BLOCK", 90), "P-002,P-004"),
        (entry("T", "N", "9.49", count=3), {}, ("P-001", "AUTO_BLOCK", 92), "P-001"),
        (entry("T", "N", "9.50"), {}, ("NONE", "ESCALATE", 60), ""),
        (
            entry("T", "N", "9.99"),
            {"exact_cents": True},
            ("P-001", "AUTO_BLOCK", 92),
            "P-001",
        ),
        (entry("T", "N", "1.00", count=2), {}, ("NONE", "ESCALATE", 60), ""),
        (entry("T", "N", None), {}, ("NONE", "ESCALATE", 60), ""),
        (entry("T", "CR"), {}, ("P-004", "ESCALATE", 80), "P-004"),
        (entry("T", "G"), {}, ("NONE", "ESCALATE", 60), ""),
        (entry("T", "G"), {"has_travel_history": True}, ("NONE", "ESCALATE", 60), ""),
        (
            entry("T", "G"),
            {"has_travel_history": True, "recent_travel": True},
            ("P-005", "DISMISS", 85),
            "P-005",
        ),
        (
            entry("T", "GO"),
            {"has_travel_history": True, "recent_travel": True},
            ("NONE", "ESCALATE", 60),
            "",
        ),
    ],
)
def test_first_matching_rule_determines_verdict(spark, row, options, verdict, matched):
    (result,) = collect_rows(apply_rules(entries(spark, row), triage_rules(**options)))
    assert (
        result["pattern_matched"],
        result["parsed_decision"],
        result["confidence"],
    ) == verdict
    assert result["rules_matched"] == matched
    assert tuple(result["decision"]) == policy.DECISION_KEYS


def test_custom_rule_cannot_auto_block_below_confidence_threshold(spark):
    rule = Rule(policy.Verdict("P-002", policy.AUTO_BLOCK, 89), F.lit(True), "A hunch.")
    assert collect_column_by_key(
        apply_rules(entries(spark, entry("T")), [rule]), "parsed_decision"
    ) == {"T": "ESCALATE"}


def test_queue_contains_latest_eligible_version_of_each_transaction(spark):
    transactions = [
        *(review(f"score {score}", risk_score=score) for score in (69, 70, 95, None)),
        review("approved", initial_decision="APPROVE"),
        review("corrected", amount_usd=1),
        review("corrected", amount_usd=2),
        review("corrected", amount_usd=3, risk_score=5),
    ]
    queue = build_queue(
        create_records(spark, transactions, [cardholder()], [merchant()])
    )
    assert collect_column_by_key(queue, "amount_usd") == {
        "score 70": 25,
        "score 95": 25,
        "corrected": 2,
    }


def test_merge_updates_only_amounts_and_rebuild_overwrites_queue(spark, tmp_path):
    queue = TriageQueue(spark, str(tmp_path))
    queue.rebuild(entries(spark, entry("kept"), entry("changed", "N")))
    source = entries(spark, entry("changed", "", None), entry("new"))
    queue.merge(source)
    queue.merge(source)
    assert queue.changes(2, 3).isEmpty()
    assert collect_column_by_key(queue.read(), "amount_usd") == {
        "kept": 25,
        "changed": None,
        "new": 25,
    }
    assert collect_column_by_key(queue.read(), "is_new_device")["changed"]

    queue.rebuild(source)
    assert collect_column_by_key(queue.read(), "is_new_device") == {
        "changed": False,
        "new": False,
    }


def test_consumer_receives_net_changes_once_across_restarts(spark, tmp_path):
    queue = TriageQueue(spark, str(tmp_path / "queue"))

    def poll():
        changes = QueueConsumer(queue, str(tmp_path / "consumer")).poll()
        return sorted(
            map(
                tuple,
                changes.select(
                    "transaction_id", "action", "is_update", "amount_usd"
                ).collect(),
            )
        )

    queue.rebuild(
        entries(
            spark,
            entry("back", amount=1),
            entry("gone", amount=1),
            entry("twice", amount=1),
        )
    )
    assert len(poll()) == 3
    queue.merge(
        entries(
            spark, entry("back", amount=2), entry("brief"), entry("twice", amount=2)
        )
    )
    queue.compact()
    queue.rebuild(entries(spark, entry("back", amount=1), entry("twice", amount=3)))
    assert poll() == [
        ("gone", "DELETE", False, 1),
        ("twice", "DELETE", True, 1),
        ("twice", "INSERT", True, 3),
    ]
    assert poll() == []


def test_export_overwrites_previous_output_and_writes_standard_csv(spark, tmp_path):
    ids = [
        "",
        " padded ",
        'say "hi"',
        "a,b",
        "two\r\nlines",
        "bare\rreturn",
        "back\\slash",
        "#comment",
        "null",
        "😀",
    ]
    export = DecisionExport(spark, str(tmp_path))
    export.write(apply_rules(entries(spark, entry("old"))))
    export_dir = export.write(apply_rules(entries(spark, *map(entry, ids))))
    assert collect_column_by_key(export.read(), "confidence") == dict.fromkeys(ids, 60)

    records = []
    for path in Path(export_dir).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    assert sorted(record["TRANSACTION_ID"] for record in records) == sorted(ids)
    assert list(json.loads(records[0]["DECISION"])) == sorted(policy.DECISION_KEYS)


def test_export_reader_supports_multiline_json(spark, tmp_path):
    export = DecisionExport(spark, str(tmp_path))
    export_dir = export.write(apply_rules(entries(spark)))
    decision = dict(
        zip(policy.DECISION_KEYS, ("DISMISS", 85, "P-005", 'A "trip".', ["search"]))
    )
    with (Path(export_dir) / "by-hand.csv").open("w", newline="") as file:
        csv.writer(file).writerows(
            [("TRANSACTION_ID", "DECISION"), ("T1", json.dumps(decision, indent=2))]
        )
    assert collect_rows(export.read()) == [{"transaction_id": "T1"} | decision]
