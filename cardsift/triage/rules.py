"""Ordered decision rules, applied to all rows in a single projection."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift import policy
from cardsift.functions.logic import first_match
from cardsift.policy import Verdict
from cardsift.sources.schemas import Schema, to_ddl

VERDICT_SCHEMA: Schema = {
    "parsed_decision": "string",
    "confidence": "int",
    "pattern_matched": "string",
}
DECISION_STRUCT_TYPE = (
    "struct<decision: string, confidence: int, pattern_matched: string, "
    "justification: string, tools_used: array<string>>"
)

REASONS = {
    policy.ACCOUNT_TAKEOVER: "An unfamiliar device spent far beyond the usual level at night.",
    policy.GEOGRAPHIC_ANOMALY: "An unfamiliar device spent far beyond the usual level from another country.",
    policy.CARD_TESTING: "An unfamiliar device made a tiny charge in a run of transactions.",
    policy.CRYPTO_SCAM: "A round sum went to a crypto or transfer service, as scam victims are told to send.",
    policy.FREQUENT_TRAVELER: "A regular traveller on a recent trip paid from abroad with a familiar device.",
    policy.NO_PATTERN: "The score is high but no rule applies, so an analyst should decide.",
}


class Rule(NamedTuple):
    verdict: Verdict
    applies: Column
    justification: Column | str


def triage_rules(
    has_travel_history: Column | bool = False,
    recent_travel: Column | bool = False,
    exact_cents: bool = False,
) -> list[Rule]:
    """Return the triage rules for queue rows, in priority order.

    The queue has no travel data, so nothing is dismissed unless the caller supplies both travel inputs.
    The card testing rule rounds to whole dollars, so 9.50 does not count as small unless ``exact_cents`` is set.
    """
    is_new_device = F.col("is_new_device")
    is_off_hours = F.col("is_off_hours")
    is_geo_mismatch = F.col("geo_mismatch_flag")
    is_extreme_value = F.col("is_extreme_value")
    amount = F.col("amount_usd") if exact_cents else F.round("amount_usd")
    is_small_in_burst = (F.col("txn_count_15m") >= policy.BURST_SIZE) & (
        amount < policy.SMALL_AMOUNT_USD
    )
    conditions = {
        policy.ACCOUNT_TAKEOVER: is_new_device & is_extreme_value & is_off_hours,
        policy.GEOGRAPHIC_ANOMALY: is_new_device & is_extreme_value & is_geo_mismatch,
        policy.CARD_TESTING: is_new_device & is_small_in_burst,
        policy.CRYPTO_SCAM: F.col("is_crypto_txn") & F.col("is_round_amount"),
        policy.FREQUENT_TRAVELER: is_geo_mismatch
        & ~(is_new_device | is_off_hours)
        & has_travel_history
        & recent_travel,
    }
    return [
        Rule(verdict, condition, REASONS[verdict])
        for verdict, condition in conditions.items()
    ]


def apply_rules(
    df: DataFrame,
    rules: Sequence[Rule] | None = None,
    fallback_reason: Column | str = REASONS[policy.NO_PATTERN],
) -> DataFrame:
    """Assign each row the verdict of the first matching rule, or escalate it with ``fallback_reason``.

    Adds the ``decision`` struct, its fields as the ``VERDICT_SCHEMA`` columns and ``justification``, and
    ``rules_matched``, which lists every matching rule rather than just the first.
    """
    rules = triage_rules() if rules is None else rules
    verdict = first_match(
        (rule.applies, _verdict_columns(rule.verdict)) for rule in rules
    )
    evaluated_df = df.withColumns(
        {
            "_verdict": verdict.otherwise(_verdict_columns(policy.NO_PATTERN)),
            "justification": first_match(
                (rule.applies, rule.justification) for rule in rules
            ).otherwise(fallback_reason),
            "rules_matched": F.concat_ws(
                ",", *(F.when(rule.applies, rule.verdict.pattern) for rule in rules)
            ),
        }
    )
    decision = F.struct(
        *VERDICT_SCHEMA, "justification", F.lit(list(policy.RULE_TOOLS))
    ).cast(DECISION_STRUCT_TYPE)
    return (
        evaluated_df.select("*", "_verdict.*")
        .drop("_verdict")
        .withColumn("decision", decision)
    )


def effective_decision(
    decision: Column,
    confidence: Column,
    min_confidence: Column | int = policy.MIN_BLOCK_CONFIDENCE,
) -> Column:
    """Downgrade an auto-block to an analyst escalation when its confidence is below ``min_confidence``."""
    is_low_confidence_block = decision.isin(policy.AUTO_BLOCK) & (
        confidence < min_confidence
    )
    return F.when(is_low_confidence_block, policy.ESCALATE).otherwise(decision)


def _verdict_columns(verdict: Verdict) -> Column:
    pattern, decision, confidence = map(F.lit, verdict)
    return F.struct(effective_decision(decision, confidence), confidence, pattern).cast(
        f"struct<{to_ddl(VERDICT_SCHEMA)}>"
    )
