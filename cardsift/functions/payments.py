"""Row-level predicates on transactions and their profiles. Only the ``needs_review`` filter can return null."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsift import policy
from cardsift.functions.logic import null_to_false
from cardsift.functions.time import calendar_months_between


def marked_for_review() -> Column:
    return F.col("initial_decision").eqNullSafe("REVIEW")


def needs_review() -> Column:
    """Check whether the transaction is marked for review and meets the risk score threshold."""
    return (F.col("risk_score") >= policy.REVIEW_SCORE) & marked_for_review()


def has_status(status: str) -> Column:
    return F.col("authorization_status").eqNullSafe(status)


def columns_differ(left_col: str, right_col: str) -> Column:
    return null_to_false(F.col(left_col) != F.col(right_col))


def is_small_charge() -> Column:
    """Check for a small charge typical of card testing, excluding refunds and zero amounts."""
    return null_to_false(
        (F.col("amount_usd") > 0) & (F.col("amount_usd") < policy.SMALL_AMOUNT_USD)
    )


def is_round_amount() -> Column:
    return null_to_false(F.col("amount_usd") % policy.ROUND_AMOUNT_USD == 0)


def is_high_value(spend_if_missing: int | None = None) -> Column:
    """Check whether the amount exceeds the policy multiple of the customer's average monthly spend."""
    monthly_spend = F.coalesce("avg_monthly_spend_usd", F.lit(spend_if_missing))
    return null_to_false(
        F.col("amount_usd") > monthly_spend * policy.HIGH_VALUE_SPEND_MULTIPLE
    )


def is_new_merchant(registered_col: str, as_of: str | Column) -> Column:
    """Check whether the merchant is under a year old in calendar months. Future registrations count as new."""
    return null_to_false(
        calendar_months_between(registered_col, as_of) < policy.NEW_MERCHANT_MONTHS
    )


def mcc_in(codes: tuple[str, ...]) -> Column:
    return null_to_false(F.col("mcc_code").isin(*codes))


def mcc_in_ranges(ranges: tuple[tuple[str, str], ...]) -> Column:
    """Check whether the merchant category code is exactly four digits and within any of the inclusive ranges."""
    code = F.col("mcc_code")
    return null_to_false(
        reduce(or_, (code.between(*bounds) for bounds in ranges))
        & code.rlike(r"\A[0-9]{4}\z")
    )


def is_crypto() -> Column:
    """Check whether the merchant is a crypto exchange or a money-transfer service."""
    return mcc_in(policy.CRYPTO_MCCS)
