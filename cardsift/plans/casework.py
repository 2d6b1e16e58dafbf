"""Jobs that gather evidence for analysts and agents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.detectors.compromise import MIN_VICTIMS
from cardsift.detectors.payments import Payments
from cardsift.functions.payments import needs_review
from cardsift.investigation import (
    agent,
    dossier,
    merchants,
    precedents,
    redaction,
    rings,
)
from cardsift.operators.versions import latest_per_key
from cardsift.session import materialize, new_scratch_path, temporary_folder
from cardsift.sources.inputs import Inputs
from cardsift.sources.store import Table
from cardsift.triage.enrichment import Records
from cardsift.triage.queue import build_queue
from cardsift.triage.rules import apply_rules


def customer_history_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the customer's previous 30 days for every review transaction."""
    payments = Payments.of(Inputs(spark, data_dir).card_transactions).stored(
        *dossier.HISTORY_COLUMNS
    )
    signals = dossier.recent_history_signals(payments)
    return payments.evaluate(signals, only=needs_review()).select(
        "transaction_id", "customer_id", *signals
    )


def case_dossier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one PII-free evidence record per review transaction."""
    table = Table(
        spark, output or new_scratch_path(spark, "dossiers"), dossier.DOSSIER_SCHEMA
    )
    table.replace(dossier.dossiers(Inputs(spark, data_dir)))
    return table.read()


def merchant_check_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the review transactions whose merchant needs a reputation check."""
    inputs = Inputs(spark, data_dir)
    return merchants.build_reputation_checks(
        inputs.card_transactions, inputs.merchants, inputs.agent_runs
    )


def compromised_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants where several customers paid shortly before they were defrauded."""
    inputs = Inputs(spark, data_dir)
    victim_rates_df = merchants.compute_victim_rates(
        inputs.card_transactions, inputs.fraud_cases
    )
    return victim_rates_df.where(F.col("victim_count") >= MIN_VICTIMS)


def similar_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each decision with a fraud pattern, find the three closed cases of that type with the closest loss amount."""
    inputs = Inputs(spark, data_dir)
    return precedents.find_similar_cases(
        apply_rules(build_queue(Records.of(inputs))), inputs.fraud_cases
    )


def playbook_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the three most relevant policy documents for each case note."""
    inputs = Inputs(spark, data_dir)
    index = precedents.index_documents(inputs.playbook_docs)
    return precedents.search(
        index,
        latest_per_key(inputs.fraud_cases, "case_id"),
        "case_id",
        "root_cause_summary",
    )


def redact_pii(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export case notes and decision reasons with names, email addresses and phone numbers redacted."""
    table = Table(
        spark,
        output or new_scratch_path(spark, "redacted"),
        redaction.REDACTED_TEXT_SCHEMA,
    )
    table.replace(redaction.redacted_texts(Inputs(spark, data_dir)))
    return table.read()


def agent_investigation(
    spark: SparkSession,
    data_dir: str,
    model: agent.Model | None = None,
    output: str | None = None,
) -> DataFrame:
    """Investigate every queued transaction with three tools, and store evidence, model responses and verdicts."""
    inputs = Inputs(spark, data_dir)
    log_table = Table(
        spark, output or new_scratch_path(spark, "agent"), agent.INVESTIGATION_SCHEMA
    )
    with temporary_folder(spark, "queue") as scratch_dir:
        evidence_df = agent.gather_evidence(
            materialize(build_queue(Records.of(inputs)), scratch_dir), inputs
        )
        log_table.append(
            agent.investigate(evidence_df, model or agent.load_configured_model(spark))
        )
    return log_table.appended(log_table.version - 1).select(*agent.CONCLUSION_SCHEMA)


def linked_account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by shared devices, phones or email addresses."""
    inputs = Inputs(spark, data_dir)
    return rings.find_rings(
        rings.build_account_links(inputs.card_transactions, inputs.cardholders)
    )


def fraud_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of hops from each account to one with a confirmed fraud case."""
    inputs = Inputs(spark, data_dir)
    return rings.compute_fraud_exposure(
        rings.build_account_links(inputs.card_transactions, inputs.cardholders),
        inputs.fraud_cases,
    )
