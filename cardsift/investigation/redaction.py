"""Redact PII from case notes and decision justifications for sharing outside the fraud team."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.detectors.payments import with_cardholder
from cardsift.functions.text import redact
from cardsift.monitoring.agent_runs import get_valid_runs
from cardsift.operators.joins import lookup
from cardsift.operators.versions import latest_per_key
from cardsift.sources.inputs import Inputs
from cardsift.sources.schemas import Schema

REDACTED_TEXT_SCHEMA: Schema = {
    "source": "string",
    "source_id": "string",
    "redacted_text": "string",
}


def redacted_texts(inputs: Inputs) -> DataFrame:
    """Return case notes and justifications from valid runs, with contact details and the customer's name redacted."""
    notes = latest_per_key(inputs.fraud_cases, "case_id").select(
        F.lit("CASE"), "case_id", "customer_id", "root_cause_summary"
    )
    customer_ids = latest_per_key(inputs.card_transactions, "transaction_id").select(
        "transaction_id", "customer_id"
    )
    justifications = lookup(
        get_valid_runs(inputs.agent_runs), customer_ids, "transaction_id"
    ).select(
        F.lit("RUN"), F.col("run_id").cast("string"), "customer_id", "justification"
    )
    texts = with_cardholder(
        notes.union(justifications).toDF("source", "source_id", "customer_id", "text"),
        inputs.cardholders,
    )
    return texts.withColumn("redacted_text", redact("text", "full_name")).select(
        *REDACTED_TEXT_SCHEMA
    )
