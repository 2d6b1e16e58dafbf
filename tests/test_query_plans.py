"""Check query plans when no table is small enough to broadcast."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from cardsift.investigation.dossier import dossiers
from cardsift.investigation.redaction import redacted_texts
from cardsift.plans import detection, triage
from cardsift.plans.catalog import JOBS
from cardsift.session import configured
from cardsift.sources.inputs import Inputs
from tests.support.frames import get_query_plan

FORBIDDEN_PLAN_PATTERNS = (
    "CartesianProduct",
    "NestedLoop",
    "BroadcastExchange",
    "Python",
    "SinglePartition",
)


@pytest.fixture
def at_scale(sliced):
    settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with configured(sliced, settings):
        yield sliced


def assert_scalable_plan(df):
    plan = get_query_plan(df)
    assert [operator for operator in FORBIDDEN_PLAN_PATTERNS if operator in plan] == []
    assert not re.search(r"hashpartitioning\(customer_id#\d+, \d+\), REPARTITION", plan)
    assert not re.search(
        r"PushedFilters: [^\n]*(In|EqualTo)\(customer_id", plan
    ), "a join would get only hot keys"


@pytest.mark.parametrize("build", [dossiers, redacted_texts])
def test_composite_plans_avoid_python_udfs_and_forced_broadcasts(
    at_scale, sample_dir, build
):
    assert_scalable_plan(build(Inputs(at_scale, sample_dir)))


@pytest.mark.parametrize(
    "name",
    [
        "signal_lookup",
        "triage_with_travel",
        "customer_history_30d",
        "impossible_travel",
        "merchant_check_list",
        "compare_models",
    ],
)
def test_job_plans_avoid_python_udfs_and_forced_broadcasts(at_scale, sample_dir, name):
    assert_scalable_plan(JOBS[name](at_scale, sample_dir))


def test_detector_scan_prunes_unused_columns(at_scale, sample_dir):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_query_plan(detection.time_velocity(at_scale, sample_dir)),
    )
    columns = set(re.findall(r"(\w+):", ",".join(read_schemas)))
    assert columns == {
        "transaction_id",
        "customer_id",
        "amount_usd",
        "transaction_ts",
        "load_seq",
    }


def test_review_filter_is_pushed_down_when_history_is_not_needed(at_scale, sample_dir):
    assert "EqualNullSafe(initial_decision,REVIEW)" in get_query_plan(
        triage.review_enriched(at_scale, sample_dir)
    )


def test_queue_count_avoids_window_and_pushes_down_risk_filter(at_scale, sample_dir):
    plan = get_query_plan(triage.queue_count(at_scale, sample_dir))
    assert "Window" not in plan and "GreaterThanOrEqual(risk_score,70)" in plan


def test_signal_lookup_semi_joins_customers_before_window(spark, sample_dir):
    window_input_plan = get_query_plan(
        triage.signal_lookup(spark, sample_dir, ["T1", "T2"])
    ).rpartition("Window")[2]
    assert re.search(r"Join \[customer_id[^\n]*LeftSemi", window_input_plan)


def test_fraud_signals_limits_transaction_shuffles(spark, sample_dir):
    """Only sliced accounts need a third shuffle. Others reuse one customer shuffle for profile, devices and window."""
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), redirect_stdout(StringIO()) as plan:
        triage.fraud_signals(spark, sample_dir).explain("formatted")
    assert len(re.findall(r"\) Exchange\nInput [^\n]*amount_usd", plan.getvalue())) == 2
