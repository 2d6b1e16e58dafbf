"""Ground-truth transaction labels derived from analyst verdicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.operators.versions import latest_per_key
from cardsift.policy import DECISIONS, DISMISS


def labels(analyst_verdicts: DataFrame) -> DataFrame:
    """Return each transaction's latest verdict as ``label``, omitting transactions whose latest verdict is invalid."""
    latest_verdicts = latest_per_key(analyst_verdicts, "transaction_id", "verdict_id")
    return latest_verdicts.where(F.col("decision").isin(*DECISIONS)).select(
        "transaction_id", F.col("decision").alias("label")
    )


def is_fraud() -> Column:
    """Return whether the analyst blocked or escalated the transaction, or null if it is unlabeled."""
    return F.col("label") != DISMISS
