"""P-001: card testing, where micro-charges validate a stolen card before one large charge."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.detectors.payments import Payments, Signals
from cardsift.functions.logic import null_to_false
from cardsift.functions.money import to_cents
from cardsift.functions.payments import (
    columns_differ,
    has_status,
    is_new_merchant,
    is_small_charge,
    mcc_in,
)
from cardsift.functions.time import DAY, MINUTE
from cardsift.operators.lookback import (
    any_after,
    count_before,
    min_before,
    amount_stats_before,
)
from cardsift.operators.versions import latest_per_key
from cardsift.policy import BURST_SIZE, CARD_TESTING_MCCS
from cardsift.sources.schemas import Schema, to_ddl

BURST_WINDOW = 15 * MINUTE
BUST_OUT_WINDOW = 30 * MINUTE
BUST_OUT_MULTIPLIER = 50
TEST_CHARGE_CENTS = (49, 99)

# Criteria for the merchant clusters that card testers favour: MCCs, countries and chargeback rate in percent.
DIGITAL_GOODS_MCCS = ("5815", "5816")
GAME_TOPUP_MCCS = ("5816",)
OFFSHORE_COUNTRIES = ("CY", "MT", "IM", "GI")
SOUTHEAST_ASIA = ("BN", "ID", "KH", "LA", "MM", "MY", "PH", "SG", "TH", "TL", "VN")
HIGH_CHARGEBACK_PCT = 1

WORK_ORDER_SCHEMA: Schema = {
    "transaction_id": "string",
    "action": "string",
    "customer_id": "string",
    "amount_usd": "decimal(14,2)",
}


def velocity_signals() -> Signals:
    """Return each customer's rolling 15-minute and 1-day count, sum and mean, including the current payment."""
    signals: Signals = {}
    for label, window in {"15m": BURST_WINDOW, "1d": DAY}.items():
        amount_stats = amount_stats_before(window, inclusive=True)
        signals |= {
            f"count_{label}": count_before(window, inclusive=True),
            f"sum_{label}": amount_stats["total"],
            f"mean_{label}": amount_stats["mean"],
        }
    return signals | {"is_burst": F.col("count_15m") >= BURST_SIZE}


def micro_charge_traits() -> dict[str, Column]:
    """Return row-level indicators of a test charge. Requires the cardholder and merchant profiles."""
    return {
        "is_small": is_small_charge(),
        "has_test_ending": null_to_false(
            (F.col("amount_usd") > 0)
            & (to_cents("amount_usd") % 100).isin(*TEST_CHARGE_CENTS)
        ),
        "is_testing_mcc": mcc_in(CARD_TESTING_MCCS),
        "is_foreign_merchant": columns_differ("merchant_country", "home_country"),
        "is_card_absent": null_to_false(~F.col("card_present")),
    }


def bust_out_signals() -> Signals:
    """Flag charges that far exceed the mean of several recent small charges."""
    small_charge_stats = amount_stats_before(BUST_OUT_WINDOW, is_small_charge())
    # Cross-multiply instead of dividing to keep the comparison with the mean exact.
    exceeds_threshold = (
        F.col("amount_usd") * F.col("small_count")
        > F.col("small_total_usd") * BUST_OUT_MULTIPLIER
    )
    return {
        "small_count": small_charge_stats["count"],
        "small_total_usd": small_charge_stats["total"],
        "small_mean": small_charge_stats["mean"],
        "is_bust_out": null_to_false(
            (F.col("small_count") >= BURST_SIZE) & exceeds_threshold
        ),
    }


def prioritize_bursts(payments: Payments) -> DataFrame:
    """Assign HIGH priority to bust-outs and LOW to small charges in a burst with no subsequent bust-out.

    The latter are often just a customer trying out a subscription.
    """
    burst_signals = {
        "small_in_burst_span": count_before(
            BURST_WINDOW, is_small_charge(), inclusive=True
        ),
        "is_in_burst": is_small_charge() & (F.col("small_in_burst_span") >= BURST_SIZE),
    }
    is_bust_out = F.col("is_bust_out")
    evidence_columns = ["amount_usd", "small_count", "small_mean"]
    candidates = payments.second_pass(
        bust_out_signals() | burst_signals,
        [*evidence_columns, "is_bust_out"],
        is_bust_out | F.col("is_in_burst"),
    )
    return (
        candidates.evaluate(
            {"is_followed": any_after(BUST_OUT_WINDOW, is_bust_out, inclusive=True)}
        )
        .where(is_bust_out | ~F.col("is_followed"))
        .withColumn("priority", F.when(is_bust_out, "HIGH").otherwise("LOW"))
        .drop("is_bust_out", "is_followed")
    )


def build_work_orders(payments: Payments) -> DataFrame:
    """Build orders per bust-out to freeze the card, decline the largest pending charge and reverse test charges."""
    amount = F.col("amount_usd")
    is_bust_out = F.col("is_bust_out")
    current_payment = F.struct("transaction_id", "amount_usd", "transaction_ts")
    amount_desc_key = F.struct(
        (-amount).alias("negated"), "transaction_id", "amount_usd", "transaction_ts"
    )
    is_pending = has_status("PENDING_REVIEW") & amount.isNotNull()
    target_signals = {
        "largest_pending": min_before(
            BUST_OUT_WINDOW, F.when(is_pending, amount_desc_key), inclusive=True
        ),
        "is_paid_test": is_small_charge() & has_status("APPROVED"),
    }
    candidates = payments.second_pass(
        bust_out_signals() | target_signals,
        ["amount_usd", "is_bust_out", *target_signals],
        is_bust_out | F.col("is_paid_test"),
    ).evaluate({"is_followed": any_after(BUST_OUT_WINDOW, is_bust_out)})

    def build_order(action: str, condition: Column, target: Column) -> Column:
        fields = [
            target["transaction_id"],
            F.lit(action),
            F.col("customer_id"),
            target["amount_usd"],
        ]
        order_schema = (
            f"struct<{to_ddl(WORK_ORDER_SCHEMA)}, transaction_ts timestamp_ntz>"
        )
        return F.when(
            condition & target.isNotNull(),
            F.struct(*fields, target["transaction_ts"]).cast(order_schema),
        )

    orders = F.array(
        build_order("FREEZE_CARD", is_bust_out, current_payment),
        build_order("DECLINE", is_bust_out, F.col("largest_pending")),
        build_order(
            "REVERSE", F.col("is_paid_test") & F.col("is_followed"), current_payment
        ),
    )
    return candidates.select(F.inline(F.array_compact(orders))).distinct()


def find_card_testing_merchants(merchants: DataFrame, as_of: date) -> DataFrame:
    """Return merchants whose latest profile matches at least one cluster that card testers favour."""
    country = F.col("country")
    cluster_flags = {
        "is_offshore_digital": mcc_in(DIGITAL_GOODS_MCCS)
        & null_to_false(country.isin(*OFFSHORE_COUNTRIES)),
        "is_young_high_chargeback": is_new_merchant("registered_date", F.lit(as_of))
        & null_to_false(F.col("chargeback_rate_pct") > HIGH_CHARGEBACK_PCT),
        "is_asian_game_topup": mcc_in(GAME_TOPUP_MCCS)
        & null_to_false(country.isin(*SOUTHEAST_ASIA)),
    }
    flagged = latest_per_key(merchants, "merchant_id").withColumns(cluster_flags)
    return flagged.where(F.greatest(*cluster_flags)).select(
        "merchant_id", "mcc_code", "country", *cluster_flags
    )
