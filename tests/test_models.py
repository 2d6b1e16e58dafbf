"""Check models for held-out accuracy and data leakage, and approximate aggregates against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from cardsift.models.review_ranking import MODEL_SCHEMA
from cardsift.plans import learning, reports
from cardsift.plans.calendar import CASE_TRAINING_END, REVIEW_TRAINING_END
from cardsift.sources.schemas import FRAUD_TYPES, INPUT_SCHEMAS
from cardsift.sources.store import Table
from tests.support.frames import (
    assert_same_rows,
    at,
    collect_column_by_key,
    get_expected_rows,
    fraud_case,
    read_table,
    review,
    collect_rows,
    run_sql,
    transaction,
    write_tables,
)


def compute_roc_auc(scores: dict[str, float], labels: dict[str, bool]) -> float:
    is_positive = pd.Series(labels)
    ranks = pd.Series(scores)[is_positive.index].rank()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def get_analyst_labels(data_dir):
    return {
        row["transaction_id"]: row["label"]
        for row in get_expected_rows(data_dir, "analyst_labels")
    }


def write_modified_tables(data_dir, output_dir, table_name, transform_row):
    tables = {name: read_table(data_dir, name) for name in INPUT_SCHEMAS}
    return write_tables(
        output_dir, **tables | {table_name: map(transform_row, tables[table_name])}
    )


def test_review_model_ranks_held_out_fraud_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores = collect_column_by_key(
        learning.review_fraud_model(spark, sample_dir, str(tmp_path / "saved")),
        "fraud_probability",
    )
    held_out_payments = [
        p
        for p in get_expected_rows(sample_dir, "payments")
        if p["needs_review"] and p["transaction_ts"] >= REVIEW_TRAINING_END
    ]
    assert scores.keys() == {p["transaction_id"] for p in held_out_payments}
    labels = {
        txn_id: label != "DISMISS"
        for txn_id, label in get_analyst_labels(sample_dir).items()
        if txn_id in scores
    }
    assert compute_roc_auc(scores, labels) >= 0.85

    def dismiss_if_held_out(verdict):
        return (
            verdict | {"decision": "DISMISS"}
            if verdict["transaction_id"] in scores
            else verdict
        )

    relabeled_dir = write_modified_tables(
        sample_dir, tmp_path / "data", "analyst_verdicts", dismiss_if_held_out
    )
    rescored_df = learning.review_fraud_model(
        spark, relabeled_dir, str(tmp_path / "saved")
    )
    assert collect_column_by_key(rescored_df, "fraud_probability") == scores
    assert Table(spark, str(tmp_path / "saved" / "model"), MODEL_SCHEMA).version == 2


def test_single_class_labels_yield_smoothed_prior(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        card_transactions=[
            review("a"),
            review("b"),
            review("later", transaction_ts=REVIEW_TRAINING_END),
        ],
        analyst_verdicts=[
            {"verdict_id": ord(txn_id), "transaction_id": txn_id, "decision": "DISMISS"}
            for txn_id in "ab"
        ],
    )
    assert collect_column_by_key(
        learning.review_fraud_model(spark, data_dir), "fraud_probability"
    ) == {"later": 0.25}


def test_anomaly_scores_detect_fraud_without_upstream_decisions(
    spark, sample_dir, tmp_path
):
    scores = collect_column_by_key(
        learning.spending_anomaly_scores(spark, sample_dir), "anomaly_score"
    )
    labels = get_analyst_labels(sample_dir)
    assert (
        compute_roc_auc(
            scores, {txn_id: labels.get(txn_id) == "AUTO_BLOCK" for txn_id in scores}
        )
        >= 0.85
    )

    null_overrides = dict.fromkeys(
        ("risk_score", "initial_decision", "authorization_status")
    )
    masked_dir = write_modified_tables(
        sample_dir, tmp_path, "card_transactions", lambda row: row | null_overrides
    )
    assert (
        collect_column_by_key(
            learning.spending_anomaly_scores(spark, masked_dir), "anomaly_score"
        )
        == scores
    )


def test_edge_case_rows_get_finite_scores(spark, awkward_dir):
    anomaly_scores = collect_column_by_key(
        learning.spending_anomaly_scores(spark, awkward_dir), "anomaly_score"
    )
    assert anomaly_scores.keys() == {
        row["transaction_id"] for row in get_expected_rows(awkward_dir, "payments")
    }
    assert np.isfinite(list(anomaly_scores.values())).all()
    probabilities = collect_column_by_key(
        learning.review_fraud_model(spark, awkward_dir), "fraud_probability"
    ).values()
    assert probabilities and all(0 <= p <= 1 for p in probabilities)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_calibration_matches_isotonic_regression(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    labels = get_analyst_labels(data_dir)
    outcomes = defaultdict(list)
    for row in get_expected_rows(data_dir, "newest_transactions"):
        if row["transaction_id"] in labels and row["risk_score"] in range(101):
            outcomes[row["risk_score"]].append(
                labels[row["transaction_id"]] != "DISMISS"
            )
    scores = sorted(outcomes)
    cum_counts, cum_frauds = (
        [0, *np.cumsum([agg(outcomes[score]) for score in scores])]
        for agg in (len, sum)
    )

    def compute_fitted_probability(i):
        """Return the fitted value at index ``i`` using the min-max formula for isotonic regression."""
        ends = range(i + 1, len(scores) + 1)
        return float(
            max(
                min(
                    (cum_frauds[b] - cum_frauds[a]) / (cum_counts[b] - cum_counts[a])
                    for b in ends
                )
                for a in range(i + 1)
            )
        )

    expected = [
        {
            "risk_score": s,
            "labeled_count": len(outcomes[s]),
            "fraud_count": sum(outcomes[s]),
            "fraud_probability": compute_fitted_probability(i),
        }
        for i, s in enumerate(scores)
    ]
    assert_same_rows(learning.risk_score_calibration(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("tables", "required"), [("sample_dir", 0.5), ("large_sample_dir", 0.75)]
)
def test_case_classifier_meets_accuracy_threshold_on_held_out_cases(
    spark, request, tables, required
):
    data_dir = request.getfixturevalue(tables)
    predictions = collect_column_by_key(
        learning.case_type_classifier(spark, data_dir), "predicted_type", "case_id"
    )
    held_out_cases = [
        c
        for c in get_expected_rows(data_dir, "newest_cases")
        if not c["detected_at_ts"] or c["detected_at_ts"] >= CASE_TRAINING_END
    ]
    assert predictions.keys() == {case["case_id"] for case in held_out_cases}
    eval_cases = [
        case
        for case in held_out_cases
        if case["fraud_type"] in FRAUD_TYPES and case["root_cause_summary"]
    ]
    assert (
        np.mean(
            [predictions[case["case_id"]] == case["fraud_type"] for case in eval_cases]
        )
        >= required
    )


def test_case_predictions_depend_only_on_root_cause_summary(spark, tmp_path):
    summaries = {
        "lower": "stolen password",
        "upper": "STOLEN PASSWORD",
        "empty": "",
        "missing": None,
    }
    held_out_cases = [
        fraud_case(case_id, root_cause_summary=summary, fraud_type="CARD_TESTING")
        for case_id, summary in summaries.items()
    ]
    training_cases = [
        fraud_case(
            fraud_type,
            fraud_type=fraud_type,
            root_cause_summary=summary,
            detected_at_ts=at(days=-99),
        )
        for fraud_type, summary in {
            "ACCOUNT_TAKEOVER": "password reset",
            "CARD_TESTING": "tiny charges",
            "UNKNOWN": "stolen",
        }.items()
    ]

    def predict(data_dir, cases):
        return collect_column_by_key(
            learning.case_type_classifier(
                spark, write_tables(data_dir, fraud_cases=cases)
            ),
            "predicted_type",
            "case_id",
        )

    predictions = predict(tmp_path / "trained", training_cases + held_out_cases)
    assert predictions["lower"] == predictions["upper"] == "ACCOUNT_TAKEOVER"
    assert {predictions["empty"], predictions["missing"]} <= {
        "ACCOUNT_TAKEOVER",
        "CARD_TESTING",
    }
    assert predict(tmp_path / "untrained", held_out_cases) == dict.fromkeys(summaries)


EXACT_REACH_SQL = """
    SELECT merchant_id, period, count(DISTINCT customer_id) AS customer_count,
        count(DISTINCT nullif(device_id, 'SYSTEM')) AS device_count,
        count(DISTINCT nullif(ip_address, 'N/A')) AS ip_count
    FROM (SELECT *, unnest([strftime(transaction_ts, '%Y-%m'), 'ALL']) AS period FROM card_transactions)
    WHERE merchant_id IS NOT NULL AND transaction_ts IS NOT NULL
    GROUP BY ALL
"""


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write data for one merchant and category with far more distinct values than a sketch can represent exactly."""
    rows = (
        transaction(
            f"T{n}",
            customer_id=f"C{n}",
            transaction_ts=at(minutes=n),
            amount_usd=n * 7919 % 50_021,
        )
        for n in range(80_000)
    )
    return write_tables(tmp_path_factory.mktemp("crowded"), card_transactions=rows)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "crowded_dir"])
def test_approx_merchant_reach_is_close_to_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimated, exact = (
        {(row.pop("merchant_id"), row.pop("period")): row for row in rows}
        for rows in (
            collect_rows(reports.approx_merchant_reach(spark, data_dir)),
            run_sql(data_dir, EXACT_REACH_SQL),
        )
    )
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimated[key] == pytest.approx(counts, rel=0.03)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "crowded_dir"])
def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    amounts_by_mcc = defaultdict(list)
    for row in get_expected_rows(data_dir, "newest_transactions"):
        if (row["amount_usd"] or 0) > 0:
            amounts_by_mcc[
                "UNKNOWN" if row["mcc_code"] is None else row["mcc_code"]
            ].append(row["amount_usd"])
    result = collect_rows(reports.approx_amount_quantiles(spark, data_dir))
    assert sorted(row["mcc_code"] for row in result) == sorted(amounts_by_mcc)
    for row in result:
        amounts = sorted(amounts_by_mcc[row["mcc_code"]])
        assert (row["txn_count"], row["max_usd"]) == (len(amounts), amounts[-1])
        for column, quantile in {
            "p50_usd": 0.5,
            "p95_usd": 0.95,
            "p99_usd": 0.99,
        }.items():
            ranks = range(
                bisect_left(amounts, row[column]) + 1,
                bisect_right(amounts, row[column]) + 1,
            )
            assert (
                min(abs(rank - quantile * len(amounts)) for rank in ranks)
                <= 0.002 * len(amounts) + 1
            )
