"""Tests for the agent investigation with and without a model. The model is a stub with synthetic responses."""

from __future__ import annotations

import json
from operator import itemgetter

from cardsift.investigation import agent
from cardsift.plans import casework
from cardsift.session import configured
from cardsift.sources.store import Table
from tests.support.frames import (
    at,
    cardholder,
    get_expected_rows,
    merchant,
    review,
    collect_rows,
    transaction,
    write_tables,
)


def test_rules_set_pattern_and_evidence_adjusts_confidence_without_model(
    spark, sample_dir
):
    result = collect_rows(casework.agent_investigation(spark, sample_dir))
    baseline = {
        row["transaction_id"]: row
        for row in get_expected_rows(sample_dir, "triage_with_travel")
    }
    get_id_and_pattern = itemgetter("transaction_id", "pattern_matched")
    assert sorted(map(get_id_and_pattern, result)) == sorted(
        map(get_id_and_pattern, baseline.values())
    )
    assert all(
        row["decision"]
        in ("ESCALATE", baseline[row["transaction_id"]]["parsed_decision"])
        for row in result
    )
    assert any(
        row["confidence"] != baseline[row["transaction_id"]]["confidence"]
        for row in result
    )
    assert {row["decided_by"] for row in result} == {"rules"}
    assert all(
        "The closest policy is DOC-" in row["justification"]
        for row in result
        if row["decision"] == "AUTO_BLOCK"
    )


def test_customer_history_and_merchant_reputation_each_affect_verdict(spark, tmp_path):
    merchant_ids = {
        "plain": "unrated",
        "big spender": "unrated",
        "at a bad shop": "bad",
        "at a good shop": "good",
    }
    foreign_payment = {"amount_usd": 900, "ip_country": "FR", "device_id": "laptop"}
    queued = [
        review(
            name, customer_id=name, merchant_id=merchant_ids[name], **foreign_payment
        )
        for name in merchant_ids
    ]
    spend_history = [
        transaction(
            f"T{n}",
            customer_id="big spender",
            transaction_ts=at(days=-n),
            amount_usd=800,
        )
        for n in range(1, 6)
    ]
    data_dir = write_tables(
        tmp_path,
        card_transactions=spend_history + queued,
        cardholders=list(map(cardholder, merchant_ids)),
        merchants=[
            merchant("unrated"),
            merchant("bad", merchant_risk_rating="HIGH"),
            merchant("good", merchant_risk_rating="LOW", chargeback_rate_pct="0.10"),
        ],
    )
    result = collect_rows(casework.agent_investigation(spark, data_dir))
    assert {
        row["transaction_id"]: (row["decision"], row["confidence"]) for row in result
    } == {
        "plain": ("AUTO_BLOCK", 90),
        "big spender": ("ESCALATE", 84),
        "at a bad shop": ("AUTO_BLOCK", 93),
        "at a good shop": ("ESCALATE", 88),
    }
    assert {row["tools_used"] for row in result} == {
        f"{agent.HISTORY_TOOL},{agent.REPUTATION_TOOL}"
    }


def test_model_receives_evidence_and_policy_is_enforced_on_responses(spark, tmp_path):
    def stub_model(prompts):
        def build_response(prompt):
            evidence = prompt.split("\n", 1)[1]
            confidence = int(json.loads(evidence)["transaction"]["amount_usd"])
            decision = {
                "decision": "AUTO_BLOCK",
                "confidence": confidence,
                "pattern_matched": "P-003",
            }
            return (
                json.dumps(decision | {"justification": evidence, "tools_used": []})
                if confidence
                else None
            )

        return [build_response(prompt) for prompt in prompts]

    amounts = {"sure": 97, "unsure": 60, "out of range": 101, "silent": 0}
    queued = [
        review(name, amount_usd=amount, device_id="laptop")
        for name, amount in amounts.items()
    ]
    data_dir = write_tables(
        tmp_path,
        card_transactions=[transaction("earlier", transaction_ts=at(days=-3)), *queued],
        cardholders=[cardholder()],
        merchants=[merchant(chargeback_rate_pct="2.50")],
        playbook_docs=[
            {"doc_id": "D1", "body": "A new device."},
            {"doc_id": "D2", "body": "Refunds."},
        ],
    )
    casework.agent_investigation(spark, data_dir, stub_model, str(tmp_path / "log"))
    stored_rows = collect_rows(
        Table(spark, str(tmp_path / "log"), agent.INVESTIGATION_SCHEMA).read()
    )
    result = {row["transaction_id"]: row for row in stored_rows}

    assert {
        name: (row["decided_by"], row["model_error"]) for name, row in result.items()
    } == {
        "sure": ("model", None),
        "unsure": ("model", None),
        "out of range": ("rules", "CONFIDENCE"),
        "silent": ("rules", "NOT_OBJECT"),
    }
    assert (result["sure"]["decision"], result["unsure"]["decision"]) == (
        "AUTO_BLOCK",
        "ESCALATE",
    )
    prompt_evidence = result["sure"]["justification"]
    assert result["sure"]["evidence"] == prompt_evidence
    assert json.loads(result["out of range"]["model_answer"])["confidence"] == 101
    assert "Test Person" not in prompt_evidence and "C1" not in prompt_evidence
    history, document, reputation = (
        json.loads(prompt_evidence)[tool] for tool in agent.TOOLS
    )
    assert (
        history["history_count"],
        document["doc_id"],
        reputation["chargeback_rate_pct"],
    ) == (1, "D1", 2.5)


def test_loads_model_from_session_config(spark):
    assert agent.load_configured_model(spark) is None
    with configured(spark, {agent.MODEL_CONFIG_KEY: "json:dumps"}):
        assert agent.load_configured_model(spark) is json.dumps
