"""Similarity search over closed fraud cases and policy documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsift import policy
from cardsift.functions.logic import first_match
from cardsift.functions.money import to_cents
from cardsift.functions.text import terms
from cardsift.functions.time import SECOND, micros_between
from cardsift.operators.joins import lookup
from cardsift.operators.ranking import nearest
from cardsift.operators.versions import latest_per_key, top_k_per_group
from cardsift.session import materialize

# Maps each fraud pattern to the ``fraud_type`` of its cases.
CASE_TYPES = {
    policy.CARD_TESTING.pattern: "CARD_TESTING",
    policy.GEOGRAPHIC_ANOMALY.pattern: "GEOGRAPHIC_ANOMALY",
    policy.ACCOUNT_TAKEOVER.pattern: "ACCOUNT_TAKEOVER",
    policy.CRYPTO_SCAM.pattern: "CRYPTO_RAMP_FRAUD",
}

# Round scores before ranking so that floating-point summation order cannot affect the result.
SCORE_DECIMALS = 9


def find_similar_cases(
    verdicts: DataFrame, fraud_cases: DataFrame, k: int = 3
) -> DataFrame:
    """For each verdict with a fraud pattern, find the ``k`` closed cases of that type with losses nearest its amount."""
    case_type = first_match(
        (F.col("pattern_matched") == pattern, name)
        for pattern, name in CASE_TYPES.items()
    )
    with_fraud_type = verdicts.select(
        "transaction_id", "amount_usd", case_type.alias("fraud_type")
    ).dropna()
    queries = with_fraud_type.withColumn("cents", to_cents("amount_usd"))
    detection_seconds = F.call_function(
        "div", micros_between("first_fraud_txn_ts", "detected_at_ts"), F.lit(SECOND)
    )
    cases = (
        latest_per_key(fraud_cases, "case_id")
        .where(
            F.col("fraud_type").isin(*CASE_TYPES.values())
            & F.col("total_loss_usd").isNotNull()
        )
        .select(
            "case_id",
            "fraud_type",
            "total_loss_usd",
            detection_seconds.alias("detection_seconds"),
        )
        .withColumn("cents", to_cents("total_loss_usd"))
    )
    return nearest(
        queries, cases, "fraud_type", "cents", "transaction_id", "case_id", k
    ).select(
        "transaction_id",
        F.col("rank").alias("case_rank"),
        "case_id",
        "fraud_type",
        "total_loss_usd",
        F.abs(F.col("total_loss_usd") - F.col("amount_usd"))
        .cast("decimal(24,2)")
        .alias("loss_gap_usd"),
        "detection_seconds",
    )


def index_documents(playbook_docs: DataFrame) -> DataFrame:
    """Build an inverted index with each term's ``idf`` and its L2-normalized TF-IDF weight per document."""
    doc_terms = playbook_docs.select(
        "doc_id", "pattern_id", F.explode(terms("body")).alias("term")
    )
    doc_count = playbook_docs.select(F.count("*")).scalar()
    doc_freq = F.count("*").over(Window.partitionBy("term"))
    term_counts = (
        doc_terms.groupBy(*doc_terms.columns)
        .count()
        .withColumn("idf", 1 + F.log((1 + doc_count) / (1 + doc_freq)))
    )
    postings = F.collect_list(
        F.struct("doc_id", "pattern_id", F.col("weight").alias("doc_weight"))
    )
    # The policy library does not grow with the data, so posting lists stay short.
    return materialize(
        _normalize_tfidf(term_counts, "doc_id")
        .groupBy("term", "idf")
        .agg(postings.alias("postings"))
    )


def search(
    index: DataFrame, queries: DataFrame, key_col: str, text_col: str, k: int = 3
) -> DataFrame:
    """Return the top ``k`` documents for each query, ranked by cosine similarity to the full query text."""
    term_counts = (
        queries.select(key_col, F.explode(terms(text_col)).alias("term"))
        .groupBy(key_col, "term")
        .count()
    )
    scores = (
        _normalize_tfidf(
            lookup(term_counts, index.select("term", "idf"), "term", "inner"), key_col
        )
        .transform(lookup, index.drop("idf"), "term", "inner")
        .select(key_col, "weight", F.inline("postings"))
        .groupBy(key_col, "doc_id", "pattern_id")
        .agg(F.sum(F.col("weight") * F.col("doc_weight")).alias("score"))
    )
    top_docs = top_k_per_group(
        scores,
        key_col,
        [F.round("score", SCORE_DECIMALS).desc(), "doc_id"],
        k,
        rank="doc_rank",
    )
    return top_docs.select(key_col, "doc_rank", "doc_id", "pattern_id", "score")


def _normalize_tfidf(term_counts: DataFrame, key_col: str) -> DataFrame:
    weight = F.col("count") * F.col("idf")
    return term_counts.withColumn(
        "weight",
        weight / F.sqrt(F.sum(weight * weight).over(Window.partitionBy(key_col))),
    )
