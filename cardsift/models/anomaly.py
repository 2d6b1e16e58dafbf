"""Unsupervised anomaly scoring of payments against each customer's history.

Each feature measures a deviation from the customer's history and is bucketed into a few integer levels. The model is
each feature's empirical distribution over all payments, and the score sums the negative log tail probabilities,
``-ln P(feature >= value)``, following Li et al. 2022, "ECOD".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.detectors.payments import Payments
from cardsift.functions.payments import columns_differ
from cardsift.models.behaviour import behaviour_signals, log_scale
from cardsift.session import materialize

MAX_LEVEL = 40
LEVELS_PER_UNIT = 2
INPUT_COLUMNS = (
    "amount_usd",
    "device_id",
    "ip_country",
    "home_country",
    "avg_monthly_spend_usd",
    "chargeback_rate_pct",
)


def compute_anomaly_scores(payments: Payments) -> DataFrame:
    """Return each payment's ``anomaly_score``; higher is more unusual. Requires customer and merchant profiles."""
    features = _traits()
    levels = {name: _bucketize(value) for name, value in features.items()}
    levels_df = materialize(
        payments.evaluate(behaviour_signals() | levels).select(
            "transaction_id", "customer_id", *features
        )
    )
    tail_scores = _fit_histograms(levels_df, list(features))
    score = sum(
        F.lit(by_level)[F.col(feature)] for feature, by_level in tail_scores.items()
    )
    return levels_df.select(
        "transaction_id", "customer_id", score.alias("anomaly_score")
    )


def _traits() -> dict[str, Column]:
    """Return the log-scale anomaly features; higher values are more unusual."""
    log_amount_ratio = log_scale("amount_usd") - log_scale("usual_usd")
    avg_hourly_count = F.try_divide("earlier_count", F.col("account_hours") + 24)
    return {
        "larger_than_usual": log_amount_ratio,
        "smaller_than_usual": -log_amount_ratio,
        "beyond_monthly_spend": log_scale("amount_usd")
        - log_scale("avg_monthly_spend_usd"),
        "newer_device": log_scale("account_hours") - log_scale("device_hours"),
        "newer_country": log_scale("account_hours") - log_scale("country_hours"),
        "away_from_home": columns_differ("ip_country", "home_country").cast("double"),
        "faster_than_usual": log_scale("recent_count") - log_scale(avg_hourly_count),
        "disputed_merchant": log_scale("chargeback_rate_pct"),
    }


def _bucketize(value: Column) -> Column:
    """Bucket a value into a level from 0 to ``MAX_LEVEL``. Nulls map to 0 (not anomalous)."""
    return F.least(
        F.greatest(F.floor(value * LEVELS_PER_UNIT), F.lit(0)), F.lit(MAX_LEVEL)
    ).cast("int")


def _fit_histograms(
    levels_df: DataFrame, feature_cols: list[str]
) -> dict[str, list[float]]:
    """Return the negative log tail probability per feature and level. Collects at most a few hundred values."""
    counts = (
        levels_df.unpivot([], feature_cols, "trait", "level")
        .groupBy("trait", "level")
        .count()
    )
    feature_window = Window.partitionBy("trait")
    inverse_tail_prob = F.sum("count").over(feature_window) / F.sum("count").over(
        feature_window.orderBy(F.desc("level"))
    )
    tail_scores = {feature: [0.0] * (MAX_LEVEL + 1) for feature in feature_cols}
    for feature, level, value in counts.select(
        "trait", "level", F.log(inverse_tail_prob)
    ).collect():
        tail_scores[feature][level] = value
    return tail_scores
