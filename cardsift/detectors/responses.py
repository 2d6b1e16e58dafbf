"""Response steps that the fraud policy requires for each matched pattern."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift import policy
from cardsift.functions.time import DAY, HOUR, shift_timestamp
from cardsift.sources.schemas import Schema

# Response SLA for each priority, measured from the transaction timestamp.
DEADLINES = {"IMMEDIATE": 0, "HIGH": HOUR, "NORMAL": DAY}


class Step(NamedTuple):
    """``upon`` limits a step to one authorization status or work order action. ``after`` is a prerequisite finding."""

    action: str
    priority: str
    upon: str | None = None
    after: str | None = None


# The steps per pattern, in order. Each contact step uses a channel that the pattern's attacker does not control.
# A scam victim's payment is never blocked.
RESPONSE_STEPS = {
    policy.CARD_TESTING: (
        Step("DECLINE", "IMMEDIATE", upon="DECLINE"),
        Step("FREEZE_CARD", "IMMEDIATE", upon="FREEZE_CARD"),
        Step("REPLACE_CARD", "NORMAL", upon="FREEZE_CARD"),
        Step("REVERSE", "NORMAL", upon="REVERSE"),
        Step("NOTIFY_BY_MOBILE", "HIGH", upon="FREEZE_CARD"),
        Step("ESCALATE", "HIGH", upon="FREEZE_CARD"),
    ),
    policy.GEOGRAPHIC_ANOMALY: (
        Step("DECLINE", "IMMEDIATE", upon="PENDING_REVIEW"),
        Step("RECALL_CHARGE", "HIGH", upon="APPROVED"),
        Step("BLOCK_CARD", "IMMEDIATE"),
        Step("VERIFY_LOCATION", "HIGH"),
        Step("OPEN_CASE", "NORMAL", after="FRAUD_VERIFIED"),
        Step("REPORT_SUSPICIOUS_ACTIVITY", "NORMAL", after="FRAUD_VERIFIED"),
        Step("REQUEST_MERCHANT_RECORD", "NORMAL", after="FRAUD_VERIFIED"),
        Step("REPLACE_CARD", "NORMAL"),
    ),
    policy.ACCOUNT_TAKEOVER: (
        Step("DECLINE", "IMMEDIATE", upon="PENDING_REVIEW"),
        Step("END_SESSIONS", "IMMEDIATE"),
        Step("REAUTHENTICATE_BY_CALLBACK", "HIGH"),
        Step("NOTIFY_BY_VOICE", "HIGH"),
        Step("OPEN_CASE", "NORMAL"),
    ),
    policy.CRYPTO_SCAM: (
        Step("SHOW_SCAM_WARNING", "IMMEDIATE"),
        Step("CALL_CUSTOMER", "HIGH"),
        Step("SEND_REPORTING_HELP", "NORMAL"),
        Step("FLAG_SCAM_VICTIM", "NORMAL"),
    ),
    policy.FREQUENT_TRAVELER: (Step("APPROVE", "IMMEDIATE", upon="PENDING_REVIEW"),),
}

RESPONSE_STEP_SCHEMA: Schema = {
    "transaction_id": "string",
    "customer_id": "string",
    "pattern_matched": "string",
    "step_no": "int",
    "action": "string",
    "priority": "string",
    "due_at": "timestamp_ntz",
    "only_after": "string",
}


def build_response_steps(verdicts: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Return one row per applicable step and target transaction; ``step_no`` is the step's position in the policy.

    Card testing involves several payments at once, so its steps are derived from each bust-out's ``work_orders``.
    Steps for the other patterns are derived from ``verdicts``.
    """
    pattern = F.col("pattern_matched")
    id_columns = ["transaction_id", "customer_id", "transaction_ts"]
    matches = verdicts.where(pattern != policy.CARD_TESTING.pattern).select(
        *id_columns, pattern, "authorization_status"
    )
    orders = work_orders.select(
        *id_columns, F.lit(policy.CARD_TESTING.pattern), "action"
    )

    def build_step(verdict: policy.Verdict, step_no: int, step: Step) -> Column:
        is_applicable = (pattern == verdict.pattern) & (
            step.upon is None or F.col("occasion") == step.upon
        )
        due_at = shift_timestamp("transaction_ts", DEADLINES[step.priority])
        fields = [
            *map(F.lit, (step_no, step.action, step.priority)),
            due_at,
            F.lit(step.after).cast("string"),
        ]
        return F.when(is_applicable, F.struct(*fields))

    steps = [
        build_step(verdict, *numbered_step)
        for verdict, pattern_steps in RESPONSE_STEPS.items()
        for numbered_step in enumerate(pattern_steps, 1)
    ]
    triggers = matches.union(orders).withColumnRenamed(
        "authorization_status", "occasion"
    )
    applicable_steps = F.inline(F.array_compact(F.array(*steps)))
    return triggers.select(
        "transaction_id", "customer_id", pattern, applicable_steps
    ).toDF(*RESPONSE_STEP_SCHEMA)
