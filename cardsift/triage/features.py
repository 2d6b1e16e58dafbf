"""The eight features used by the triage rules, and their corresponding boolean signals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardsift import policy
from cardsift.functions.logic import optimizer_barrier, null_to_false
from cardsift.functions.money import to_cents, from_cents
from cardsift.functions.payments import is_crypto, is_high_value, is_round_amount
from cardsift.operators.copies import (
    MULTIPLICITY_COL,
    collapse_duplicates,
    expand_duplicates,
)
from cardsift.operators.joins import hint_shuffle_hash, lookup
from cardsift.operators.lookback import account_timeline
from cardsift.operators.timeline import Timeline
from cardsift.sources.schemas import Schema
from cardsift.triage.enrichment import (
    ENRICHED_SCHEMA,
    HAS_MERCHANT_COL,
    LINEAGE_SCHEMA,
    Records,
    select_customer_context,
    with_basic_flags,
    with_merchant_context,
)

# Number of preceding rows in the rolling count and average. Despite the column names, these windows are row-based;
# see ``detectors.card_testing.velocity_signals`` for the time-based versions.
COUNT_WINDOW_ROWS = 10
AVG_WINDOW_ROWS = 20

# Inclusive hour range that counts as off-hours, in gateway time.
OFF_HOURS = (2, 5)

FEATURES_SCHEMA: Schema = {
    "txn_count_15m": "bigint",
    "avg_amt_1d": "decimal(18,6)",
    "geo_mismatch_flag": "boolean",
    "is_new_device": "boolean",
    "is_off_hours": "boolean",
    "is_crypto_txn": "boolean",
    "is_round_amount": "boolean",
    "is_extreme_value": "boolean",
}
FEATURE_ROW_SCHEMA = ENRICHED_SCHEMA | FEATURES_SCHEMA

# Tiebreakers for feature rows with the same timestamp and ID. ``copy_order`` distinguishes exact duplicates.
FEATURE_ORDER_SCHEMA = LINEAGE_SCHEMA | {"copy_order": "int"}

_DEVICE_HISTORY_COLUMNS = ("device", "new_at")


def derive_features(
    records: Records, history_df: DataFrame | None = None, only: Column | bool = True
) -> DataFrame:
    """Return the enriched rows matching ``only``, with the ``FEATURES_SCHEMA`` and ``FEATURE_ORDER_SCHEMA`` columns.

    Do not pre-filter the input: the features need approved and declined rows as history. ``only`` is an optional
    transaction predicate; customers with no matching row are dropped before their rows are sorted. If ``records``
    is a subset, ``history_df`` must include at least the first use of every device by its customers.
    """
    enriched_df = with_basic_flags(
        _with_recent_activity(records, history_df, F.lit(only))
    )
    transaction_ts = F.col("transaction_ts")
    features = {
        "geo_mismatch_flag": F.col("geo_mismatch"),
        "is_new_device": null_to_false(transaction_ts == F.col("new_at"))
        | transaction_ts.isNull(),
        "is_off_hours": null_to_false(F.hour(transaction_ts).between(*OFF_HOURS)),
        "is_crypto_txn": is_crypto(),
        "is_round_amount": is_round_amount(),
        "is_extreme_value": is_high_value(),
    }
    return (
        enriched_df.withColumns(features)
        .where(F.lit(only))
        .drop(HAS_MERCHANT_COL, *_DEVICE_HISTORY_COLUMNS)
    )


def get_device_first_seen(transactions_df: DataFrame) -> DataFrame:
    """Return the earliest transaction_ts per customer_id and device_id, including null device IDs."""
    by_device = transactions_df.where(F.col("customer_id").isNotNull()).groupBy(
        "customer_id", "device_id"
    )
    return by_device.agg(F.min("transaction_ts").alias("transaction_ts"))


def _with_recent_activity(
    records: Records, history_df: DataFrame | None, predicate: Column
) -> DataFrame:
    """Add customer and merchant context, the device's ``new_at``, and the customer's rolling count and average."""
    timeline = account_timeline("load_seq").fit(records.transactions)
    transactions_df = records.transactions.where(F.col("customer_id").isNotNull())
    tiebreakers = list(LINEAGE_SCHEMA)
    if timeline.inseparable:
        is_heavily_duplicated = F.col("load_seq").isin(
            [load_seq for _, load_seq in timeline.inseparable]
        )
        transactions_df = collapse_duplicates(
            transactions_df, is_heavily_duplicated, AVG_WINDOW_ROWS + 1
        )
        tiebreakers = [*tiebreakers, MULTIPLICITY_COL]
    df = with_merchant_context(transactions_df, records.merchants)
    customers_df = select_customer_context(records.cardholders)
    if not timeline.cuts:
        return _with_unsliced_account_activity(
            df, customers_df, history_df, predicate, timeline, tiebreakers
        )

    # Split off the hot keys after the merchant join so that both branches reuse the same shuffle.
    # Hot-key rows with no matching merchant are excluded from both; hot-key device history is read separately.
    is_hot_key = F.when(
        F.col("customer_id").isin(*timeline.busy_keys), F.col(HAS_MERCHANT_COL)
    ).otherwise(False)
    df = df.withColumn("_is_busy", optimizer_barrier(is_hot_key))
    unsliced_df = _with_unsliced_account_activity(
        df.where(~F.col("_is_busy")),
        customers_df,
        history_df,
        predicate,
        timeline,
        tiebreakers,
    )
    devices_df = _build_device_history(
        records.transactions if history_df is None else history_df, predicate
    )
    profiles_df = hint_shuffle_hash(
        lookup(devices_df, customers_df, "customer_id", "inner")
    )
    same_device = F.col("device_id").eqNullSafe(F.col("device"))
    hot_key_df = lookup(
        df.where("_is_busy"), profiles_df, "customer_id", "inner", same_device
    )
    sliced_df = timeline.trailing(
        hot_key_df.drop("device"),
        AVG_WINDOW_ROWS,
        _recent_activity_columns,
        then_by=tiebreakers,
    )
    combined_df = unsliced_df.unionByName(sliced_df).drop("_is_busy")
    return expand_duplicates(combined_df) if timeline.inseparable else combined_df


def _with_unsliced_account_activity(
    df: DataFrame,
    customers_df: DataFrame,
    history_df: DataFrame | None,
    predicate: Column,
    timeline: Timeline,
    tiebreakers: list[str],
) -> DataFrame:
    """Add device history, profile and recent activity in a single shuffle, for accounts that fit in one task."""
    input_columns = df.columns
    if history_df is not None:
        first_seen_df = get_device_first_seen(history_df).where(
            ~F.col("customer_id").isin(list(timeline.busy_keys))
        )
        df = df.unionByName(first_seen_df, allowMissingColumns=True)
    if timeline.tasks:
        df = df.repartition(timeline.tasks, "customer_id")
    account_window = Window.partitionBy("customer_id")
    device_window = Window.partitionBy("customer_id", "device_id")
    with_new_at_df = (
        df.withColumns(
            {
                name: agg_expr.over(account_window)
                for name, agg_expr in _account_start_aggregates(predicate).items()
            }
        )
        .withColumn("first_use", F.min("transaction_ts").over(device_window))
        .where(F.col("is_wanted") & F.col(HAS_MERCHANT_COL))
        .select(*input_columns, _device_new_at(F.col("first_use")).alias("new_at"))
    )
    ordered_window = account_window.orderBy(
        "_position", *dict.fromkeys([*timeline.tiebreak, *tiebreakers])
    )
    joined_df = with_new_at_df.join(
        hint_shuffle_hash(customers_df), "customer_id"
    ).withColumn("_position", timeline.at)
    return joined_df.withColumns(_recent_activity_columns(ordered_window)).drop(
        "_position"
    )


def _recent_activity_columns(in_order: WindowSpec) -> dict[str, Column]:
    row_number = F.row_number().over(in_order)
    avg_window = in_order.rowsBetween(-AVG_WINDOW_ROWS, 0)
    rolling_sum = from_cents(F.sum(to_cents("amount_usd")).over(avg_window))
    return {
        "txn_count_15m": F.least(row_number, F.lit(COUNT_WINDOW_ROWS + 1)).cast(
            "bigint"
        ),
        "avg_amt_1d": F.try_divide(
            rolling_sum, F.count("amount_usd").over(avg_window)
        ).cast(FEATURES_SCHEMA["avg_amt_1d"]),
        "copy_order": row_number,
    }


def _build_device_history(history_df: DataFrame, predicate: Column) -> DataFrame:
    """Return ``new_at`` per customer and ``device``, for customers with a row matching ``predicate``."""
    account_starts_df = history_df.groupBy("customer_id").agg(
        *(
            agg_expr.alias(name)
            for name, agg_expr in _account_start_aggregates(predicate).items()
        )
    )
    first_seen_df = lookup(
        get_device_first_seen(history_df),
        account_starts_df.where("is_wanted"),
        "customer_id",
        "inner",
    )
    return first_seen_df.select(
        "customer_id", "device_id", _device_new_at(F.col("transaction_ts"))
    ).toDF("customer_id", *_DEVICE_HISTORY_COLUMNS)


def _account_start_aggregates(predicate: Column) -> dict[str, Column]:
    """Return per-customer aggregates: first timestamp, first null-device timestamp, and whether any row matches."""
    transaction_ts = F.col("transaction_ts")
    return {
        "any_device": F.min(transaction_ts),
        "unknown_device": F.min(F.when(F.col("device_id").isNull(), transaction_ts)),
        "is_wanted": F.max(predicate),
    }


def _device_new_at(first_seen_ts: Column) -> Column:
    """Return the timestamp at which a device counts as new, or null. Requires the ``_account_start_aggregates`` columns.

    A device is new only if none of the customer's strictly earlier transactions could have used it. This always holds
    when there is no earlier transaction. Otherwise, a null device ID on the current or an earlier transaction means
    prior use cannot be ruled out. Transactions without a profile also count as history.
    """
    ambiguous_after_ts = F.when(
        F.col("device_id").isNull(), F.col("any_device")
    ).otherwise(F.col("unknown_device"))
    return F.when(~null_to_false(first_seen_ts > ambiguous_after_ts), first_seen_ts)


def to_signals(features_df: DataFrame) -> DataFrame:
    """Convert each feature row to eight boolean signals that correspond to the fraud patterns."""
    signals = {
        "s_burst": F.col("txn_count_15m") >= policy.BURST_SIZE,
        "s_small_amt": F.col("amount_usd") < policy.SMALL_AMOUNT_USD,
        "s_geo": F.col("geo_mismatch_flag"),
        "s_new_device": F.col("is_new_device"),
        "s_off_hours": F.col("is_off_hours"),
        "s_crypto": F.col("is_crypto_txn"),
        "s_round_amt": F.col("is_round_amount"),
        "s_high_value": F.col("is_extreme_value"),
    }
    return features_df.withColumns(signals).select("transaction_id", *signals)
