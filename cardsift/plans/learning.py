"""Model training and scoring jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.detectors.payments import Payments
from cardsift.functions.logic import null_to_false
from cardsift.functions.time import timestamp_lit
from cardsift.models import anomaly, calibration, case_types, review_ranking
from cardsift.monitoring.labels import labels
from cardsift.operators.versions import latest_per_key
from cardsift.plans.calendar import CASE_TRAINING_END, REVIEW_TRAINING_END
from cardsift.session import materialize, new_scratch_path
from cardsift.sources.inputs import Inputs


def review_fraud_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trained_until: datetime = REVIEW_TRAINING_END,
) -> DataFrame:
    """Train and save a model on labeled review transactions before the cutoff; predict fraud probability for later ones."""
    inputs = Inputs(spark, data_dir)
    model_dir = f"{output or new_scratch_path(spark, 'review')}/model"
    features_df = materialize(
        review_ranking.build_review_features(_payments(inputs, *review_ranking.READS))
    )
    is_training = F.col("transaction_ts") < timestamp_lit(trained_until)
    review_ranking.train(
        features_df.where(is_training), labels(inputs.analyst_verdicts), model_dir
    )
    return review_ranking.score(features_df.where(~is_training), model_dir)


def risk_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the upstream risk score to a fraud probability, using analyst verdicts as labels."""
    inputs = Inputs(spark, data_dir)
    return calibration.calibrate_scores(
        inputs.card_transactions, labels(inputs.analyst_verdicts)
    )


def case_type_classifier(
    spark: SparkSession, data_dir: str, trained_until: datetime = CASE_TRAINING_END
) -> DataFrame:
    """Train a classifier on notes from cases detected before the cutoff and predict the fraud type of the rest."""
    cases_df = latest_per_key(Inputs(spark, data_dir).fraud_cases, "case_id")
    is_training = null_to_false(F.col("detected_at_ts") < timestamp_lit(trained_until))
    return case_types.predict_fraud_types(
        cases_df.where(is_training), cases_df.where(~is_training)
    )


def spending_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each payment relative to the customer's spending."""
    return anomaly.compute_anomaly_scores(
        _payments(Inputs(spark, data_dir), *anomaly.INPUT_COLUMNS)
    )


def _payments(inputs: Inputs, *columns: str) -> Payments:
    return Payments.of(inputs.card_transactions).with_profiles(
        inputs.cardholders, inputs.merchants, *columns
    )
