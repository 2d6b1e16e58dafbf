"""Fraud type classification from analysts' case notes."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.text import terms
from cardsift.session import cached
from cardsift.sources.schemas import FRAUD_TYPES

# Feature hashing keeps the model size independent of the vocabulary size.
NUM_HASH_FEATURES = 2**15
SMOOTHING = 0.05


def predict_fraud_types(labeled_cases: DataFrame, cases: DataFrame) -> DataFrame:
    """Train naive Bayes on ``labeled_cases`` and return a ``predicted_type`` for each row of ``cases``.

    A term counts once per note, so that a long, repetitive note does not outweigh the others. Predictions are null
    if there are no valid training examples.
    """
    training_cases = labeled_cases.where(
        F.col("fraud_type").isin(*FRAUD_TYPES) & F.col("root_cause_summary").isNotNull()
    )
    with cached(_vectorize_notes(training_cases, "fraud_type")) as examples:
        classes = sorted(
            fraud_type
            for (fraud_type,) in examples.select("fraud_type").distinct().collect()
        )
        if not classes:
            return cases.select(
                "case_id", F.lit(None).cast("string").alias("predicted_type")
            )
        label = F.array_position(F.lit(classes), F.col("fraud_type")) - 1
        model = NaiveBayes(smoothing=SMOOTHING).fit(examples.withColumn("label", label))
    predictions = model.transform(_vectorize_notes(cases, "case_id"))
    return predictions.select(
        "case_id",
        F.lit(classes)[F.col("prediction").cast("int")].alias("predicted_type"),
    )


def _vectorize_notes(cases: DataFrame, passthrough_col: str) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(
        cases.select(passthrough_col, terms("root_cause_summary").alias("terms"))
    ).drop("terms")
