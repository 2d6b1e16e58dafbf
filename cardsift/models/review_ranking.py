"""Fraud probability model for review transactions, trained on analyst verdicts."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift import policy
from cardsift.detectors.geography import is_foreign
from cardsift.detectors.payments import Payments
from cardsift.detectors.scams import demographic_signals, first_crypto_signals
from cardsift.detectors.travel import travel_evidence_signals, travel_history_signals
from cardsift.functions.payments import (
    columns_differ,
    is_crypto,
    is_high_value,
    is_new_merchant,
    is_round_amount,
    is_small_charge,
    mcc_in,
    needs_review,
)
from cardsift.models.behaviour import behaviour_signals, log_scale
from cardsift.monitoring.labels import is_fraud
from cardsift.session import materialize, temporary_folder
from cardsift.sources.schemas import Schema
from cardsift.sources.store import Table
from cardsift.triage.features import OFF_HOURS

REGULARIZATION = 0.01
MAX_ITERATIONS = 30
MODEL_SCHEMA: Schema = {"weights": "array<double>", "intercept": "double"}
READS = (
    "amount_usd",
    "device_id",
    "ip_country",
    "mcc_code",
    "authorization_status",
    "card_present",
    "risk_score",
    "initial_decision",
    "txn_country",
    "home_country",
    "customer_tier",
    "date_of_birth",
    "account_open_date",
    "avg_monthly_spend_usd",
    "chargeback_rate_pct",
    "is_high_risk_category",
    "registered_date",
)


def build_review_features(payments: Payments) -> DataFrame:
    """Build the point-in-time feature array ``inputs`` per review transaction. Requires customer and merchant profiles."""
    signals = (
        behaviour_signals()
        | travel_history_signals()
        | travel_evidence_signals()
        | first_crypto_signals()
        | demographic_signals()
    )
    feature_array = F.array(
        *(
            F.coalesce(feature.cast("double"), F.lit(0.0))
            for feature in _feature_columns()
        )
    )
    review_txns = payments.evaluate(signals, only=needs_review())
    return review_txns.select(
        "transaction_id", "transaction_ts", feature_array.alias("inputs")
    )


def train(features: DataFrame, labels: DataFrame, model_folder: str) -> None:
    """Fit a logistic regression on the labeled rows and save it as the latest version in ``model_folder``.

    If either class is missing, fall back to an intercept-only model that predicts the smoothed fraud rate.
    """
    examples = features.join(labels, "transaction_id").select(
        "inputs", is_fraud().cast("double").alias("label")
    )
    # Rebalance first: few rows are labeled, and every iteration runs one task per partition.
    with temporary_folder(features.sparkSession, "examples") as temp_dir:
        training_df = materialize(examples.hint("rebalance"), temp_dir).withColumn(
            "features", array_to_vector("inputs")
        )
        fraud_count, non_fraud_count = training_df.agg(
            F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
        ).first()
        weights, intercept = [0.0] * len(_feature_columns()), math.log(
            (fraud_count + 1) / (non_fraud_count + 1)
        )
        if fraud_count and non_fraud_count:
            lr_model = LogisticRegression(
                regParam=REGULARIZATION, maxIter=MAX_ITERATIONS
            ).fit(training_df)
            weights, intercept = (
                lr_model.coefficients.toArray().tolist(),
                lr_model.intercept,
            )
    model_df = (
        features.sparkSession.range(1, numPartitions=1)
        .select(F.lit(weights), F.lit(intercept))
        .toDF(*MODEL_SCHEMA)
    )
    Table(features.sparkSession, model_folder, MODEL_SCHEMA).replace(model_df)


def score(
    features: DataFrame, model_folder: str, version: int | None = None
) -> DataFrame:
    """Predict ``fraud_probability`` for each row using a saved model (the latest version by default)."""
    weights, intercept = (
        Table(features.sparkSession, model_folder, MODEL_SCHEMA).read(version).first()
    )
    margin = sum(
        (F.col("inputs")[index] * weight for index, weight in enumerate(weights)),
        F.lit(intercept),
    )
    # Round off floating-point noise caused by the nondeterministic order of gradient aggregation.
    return features.select(
        "transaction_id",
        F.round(1 / (1 + F.exp(-margin)), 6).alias("fraud_probability"),
    )


def _feature_columns() -> list[Column]:
    is_new_device = F.col("device_hours") < 24
    is_foreign_ip = columns_differ("ip_country", "home_country")
    return [
        F.least("risk_score", F.lit(100)),
        log_scale("amount_usd"),
        log_scale("amount_usd") - log_scale("usual_usd"),
        log_scale("amount_usd") - log_scale("avg_monthly_spend_usd"),
        is_small_charge(),
        is_high_value(),
        is_round_amount(),
        F.col("card_present"),
        F.hour("transaction_ts").between(*OFF_HOURS),
        log_scale("recent_count"),
        log_scale("recent_small_count"),
        log_scale("earlier_count"),
        log_scale("device_hours"),
        log_scale("country_hours"),
        is_new_device,
        is_new_device & is_foreign_ip,
        is_foreign_ip,
        is_foreign(),
        F.col("has_travel_history"),
        F.col("recent_travel"),
        is_crypto(),
        F.col("is_first_crypto"),
        is_crypto() & F.col("is_atypical"),
        mcc_in(policy.CARD_TESTING_MCCS),
        mcc_in(policy.RESALE_MCCS),
        log_scale("chargeback_rate_pct"),
        F.col("is_high_risk_category"),
        is_new_merchant("registered_date", "transaction_ts"),
    ]
