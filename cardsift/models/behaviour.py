"""Behavioural features that compare a payment with the customer's history. Shared by both payment models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsift.detectors.card_testing import BUST_OUT_WINDOW
from cardsift.detectors.payments import Signals
from cardsift.functions.payments import is_small_charge
from cardsift.functions.time import HOUR, micros_between
from cardsift.operators.lookback import count_before, first_seen, amount_stats_before


def behaviour_signals() -> Signals:
    """Return point-in-time signals that use no upstream score or decision. Requires the customer profile."""

    def hours_since(start_ts: Column) -> Column:
        return micros_between(start_ts, "transaction_ts") / HOUR

    return {
        "account_hours": first_seen().then(hours_since),
        "device_hours": first_seen("device_id").then(hours_since),
        "country_hours": first_seen("ip_country").then(hours_since),
        "earlier_count": count_before(),
        "recent_count": count_before(BUST_OUT_WINDOW),
        "recent_small_count": count_before(BUST_OUT_WINDOW, is_small_charge()),
        "usual_usd": amount_stats_before(where=F.col("amount_usd") > 0)["mean"],
    }


def log_scale(value: str | Column) -> Column:
    """Log-transform a heavy-tailed value as ``log1p(abs(value))``. Defined for all numbers; preserves nulls."""
    return F.log1p(F.abs(value).cast("double"))
