"""Audit of the external agent's runs against the fraud team's operating requirements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift import policy
from cardsift.detectors.travel import SUPPRESS, screen_foreign_payments
from cardsift.functions.time import to_micros
from cardsift.investigation.merchants import build_reputation_checks
from cardsift.monitoring.agent_runs import (
    PARSED_DECISION_SCHEMA,
    RUN_KEY_SCHEMA,
    validate_runs,
)
from cardsift.operators.joins import lookup
from cardsift.operators.timeline import Measure, RunningAggregate, Timeline
from cardsift.operators.versions import deduplicate
from cardsift.sources.inputs import Inputs
from cardsift.sources.schemas import INPUT_SCHEMAS, TRANSACTIONS, select_fields

# Conditionally required tools, in addition to the two that every run must call.
REPUTATION_TOOL = "web_search"
ACTION_TOOLS = {policy.AUTO_BLOCK: "block_card", policy.ESCALATE: "notify_analyst"}

RUN_INPUTS_SCHEMA = select_fields(
    TRANSACTIONS.columns, "customer_id", "amount_usd", "risk_score"
)
RUN_SUMMARY_SCHEMA = (
    RUN_KEY_SCHEMA
    | RUN_INPUTS_SCHEMA
    | {"tool_trace": "string"}
    | select_fields(PARSED_DECISION_SCHEMA, "decision", "confidence", "pattern_matched")
    | {"breaches": "string"}
)
AUDITED_RUN_SCHEMA = (
    RUN_SUMMARY_SCHEMA | INPUT_SCHEMAS["agent_runs"] | {"error": "string"}
)


def audit_runs(inputs: Inputs) -> DataFrame:
    """Return one row per run, including failed runs, with its inputs, tool calls, response and violations."""
    runs = validate_runs(
        _with_inputs_at_start(inputs.agent_runs, inputs.card_transactions)
    )
    txns_by_flag = {
        "needs_reputation_check": build_reputation_checks(
            inputs.card_transactions, inputs.merchants, inputs.agent_runs
        ),
        "is_traveller": screen_foreign_payments(inputs).where(
            F.col("outcome") == SUPPRESS
        ),
    }
    for name, flagged_txns in txns_by_flag.items():
        runs = lookup(
            runs,
            flagged_txns.select("transaction_id", F.lit(True).alias(name)),
            "transaction_id",
        )
    runs_with_trace = runs.withColumn(
        "trace", F.coalesce(F.array_compact("tool_calls.tool"), F.array())
    )
    violations = F.concat_ws(
        ",",
        *(
            F.when(is_violated, name)
            for name, is_violated in _violation_conditions().items()
        ),
    )
    return runs_with_trace.withColumns(
        {"tool_trace": F.array_join("trace", ","), "breaches": violations}
    ).select(*AUDITED_RUN_SCHEMA)


def _with_inputs_at_start(agent_runs: DataFrame, transactions: DataFrame) -> DataFrame:
    """As-of join each run to the latest version of its transaction loaded by the time the run started."""
    runs = agent_runs.withColumn("at", F.col("started_at"))
    versions = transactions.withColumns(
        {"at": F.col("loaded_at"), "run_id": F.col("load_seq")}
    )
    timeline_columns = ["transaction_id", "at", "run_id"]
    timeline = Timeline("transaction_id", to_micros("at"), {"run_id": "bigint"})
    latest_version = Measure(
        (
            RunningAggregate(
                F.max, F.struct("load_seq", *RUN_INPUTS_SCHEMA), 0, source=versions
            ),
        )
    )
    fitted_timeline = timeline.fit(
        runs.select(*timeline_columns).union(versions.select(*timeline_columns))
    )
    return fitted_timeline.measure(
        deduplicate(runs, "run_id"),
        {name: latest_version[name] for name in RUN_INPUTS_SCHEMA},
    )


def _violation_conditions() -> dict[str, Column]:
    """Map each violation code to its condition. The last four never apply to invalid responses, which have no decision."""
    decision = F.col("decision")

    def tool_not_called(tool: str) -> Column:
        return ~F.array_contains("trace", tool)

    history_tool, policy_tool = policy.RULE_TOOLS
    is_geographic_alert = (
        F.col("pattern_matched") == policy.GEOGRAPHIC_ANOMALY.pattern
    ) & (decision != policy.DISMISS)
    return {
        "INVALID_RESPONSE": F.col("error").isNotNull(),
        "NO_HISTORY": tool_not_called(history_tool),
        "NO_POLICY_SEARCH": tool_not_called(policy_tool),
        "NO_REPUTATION_CHECK": tool_not_called(REPUTATION_TOOL)
        & F.col("needs_reputation_check"),
        "SUPPRESSION_IGNORED": is_geographic_alert & F.col("is_traveller"),
        "WEAK_BLOCK": decision != F.col("effective_decision"),
        "NO_ACTION": F.greatest(
            *(
                (decision == name) & tool_not_called(tool)
                for name, tool in ACTION_TOOLS.items()
            )
        ),
        "TOOLS_MISREPORTED": F.sort_array("tools_used")
        != F.sort_array(F.array_distinct("trace")),
    }
