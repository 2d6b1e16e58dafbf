"""Calibration of the upstream risk score to a fraud probability."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.monitoring.labels import is_fraud
from cardsift.operators.versions import latest_per_key
from cardsift.session import materialize


def calibrate_scores(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Estimate a non-decreasing fraud probability for each labeled risk score using isotonic regression.

    The fit depends only on the counts per score, so it uses at most 101 weighted points.
    """
    scored = latest_per_key(transactions, "transaction_id").where(
        F.col("risk_score").between(0, 100)
    )
    counts = materialize(
        scored.join(labels, "transaction_id")
        .groupBy("risk_score")
        .agg(
            F.count("*").alias("labeled_count"),
            F.count_if(is_fraud()).alias("fraud_count"),
        )
    )
    points = counts.withColumns(
        {
            "features": F.col("risk_score").cast("double"),
            "label": F.col("fraud_count") / F.col("labeled_count"),
        }
    )
    model = IsotonicRegression(
        weightCol="labeled_count", predictionCol="fraud_probability"
    ).fit(points)
    return model.transform(points).drop("features", "label")
