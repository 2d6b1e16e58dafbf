"""Enrichment of transactions with customer and merchant attributes."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.payments import columns_differ, is_high_value, is_new_merchant
from cardsift.operators.joins import hint_shuffle_hash, lookup, semi_join
from cardsift.sources.inputs import Inputs
from cardsift.sources.schemas import (
    CARDHOLDERS,
    MERCHANTS,
    TRANSACTIONS,
    Schema,
    select_fields,
)

CUSTOMER_CONTEXT_SCHEMA = select_fields(
    CARDHOLDERS.columns,
    "full_name",
    "home_country",
    "home_city",
    "customer_tier",
    "avg_monthly_spend_usd",
    "account_open_date",
)
MERCHANT_CONTEXT_SCHEMA: Schema = {
    **select_fields(
        MERCHANTS.columns,
        "merchant_name",
        "merchant_category",
        "merchant_risk_rating",
        "chargeback_rate_pct",
    ),
    "merchant_registered_date": "date",
    "is_high_risk_category": "boolean",
}
BASIC_FLAGS_SCHEMA: Schema = dict.fromkeys(
    ("geo_mismatch", "is_new_merchant", "is_high_value_txn"), "boolean"
)
ENRICHED_SCHEMA = (
    TRANSACTIONS.columns
    | CUSTOMER_CONTEXT_SCHEMA
    | MERCHANT_CONTEXT_SCHEMA
    | BASIC_FLAGS_SCHEMA
)

# Load sequence numbers of an enriched row's three source records. They break ties on timestamp and ID.
LINEAGE_SCHEMA: Schema = dict.fromkeys(
    ("load_seq", "cardholder_seq", "merchant_seq"), "bigint"
)

HAS_MERCHANT_COL = "_has_merchant"


class Records(NamedTuple):
    """The three source tables for triage, including duplicates and corrections."""

    transactions: DataFrame
    cardholders: DataFrame
    merchants: DataFrame

    @classmethod
    def of(cls, inputs: Inputs) -> Records:
        return cls(inputs.card_transactions, inputs.cardholders, inputs.merchants)

    def of_customers(self, df: DataFrame) -> Records:
        """Filter transactions to the customers in ``df``. Their features depend only on their own full history."""
        return self._replace(
            transactions=semi_join(self.transactions, df.select("customer_id"))
        )


RECORD_FEEDS = (TRANSACTIONS, CARDHOLDERS, MERCHANTS)


def enrich(records: Records) -> DataFrame:
    """Join transactions to merchant and customer profiles, adding the basic flags and ``LINEAGE_SCHEMA`` columns.

    Nothing is deduplicated: duplicate profile IDs fan out rows, and unmatched transactions are dropped.
    """
    with_merchant = with_merchant_context(
        records.transactions, records.merchants
    ).where(HAS_MERCHANT_COL)
    customers = hint_shuffle_hash(select_customer_context(records.cardholders))
    return with_basic_flags(
        lookup(with_merchant.drop(HAS_MERCHANT_COL), customers, "customer_id", "inner")
    )


def with_merchant_context(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Left join transactions to every matching merchant profile. ``HAS_MERCHANT_COL`` is null for unmatched rows."""
    merchant_context = merchants.withColumnRenamed(
        "registered_date", "merchant_registered_date"
    ).select(
        "merchant_id",
        *MERCHANT_CONTEXT_SCHEMA,
        F.col("load_seq").alias("merchant_seq"),
        F.lit(True).alias(HAS_MERCHANT_COL),
    )
    return lookup(transactions, hint_shuffle_hash(merchant_context), "merchant_id")


def select_customer_context(cardholders: DataFrame) -> DataFrame:
    """Select the customer profile columns used for enrichment."""
    return cardholders.select(
        "customer_id",
        *CUSTOMER_CONTEXT_SCHEMA,
        F.col("load_seq").alias("cardholder_seq"),
    )


def with_basic_flags(joined_df: DataFrame) -> DataFrame:
    """Add the ``BASIC_FLAGS_SCHEMA`` columns to transactions already joined to customer and merchant profiles."""
    return joined_df.withColumns(
        {
            "geo_mismatch": columns_differ("ip_country", "home_country"),
            "is_new_merchant": is_new_merchant(
                "merchant_registered_date", "transaction_ts"
            ),
            "is_high_value_txn": is_high_value(spend_if_missing=0),
        }
    )


def preview(enriched_df: DataFrame, num_rows: int = 20) -> DataFrame:
    """Return the first ``num_rows`` rows by transaction ID, numbered in ``row_no``. The result is deterministic."""
    sort_cols = ["transaction_id", *LINEAGE_SCHEMA]
    other_cols = [name for name in ENRICHED_SCHEMA if name not in sort_cols]
    head_df = enriched_df.orderBy(*sort_cols).limit(num_rows)
    collected_df = head_df.agg(
        F.sort_array(F.collect_list(F.struct(*sort_cols, *other_cols))).alias("rows")
    )
    numbered_df = collected_df.select(F.posexplode("rows").alias("index", "row"))
    return numbered_df.select(
        (F.col("index") + 1).alias("row_no"),
        *(f"row.{name}" for name in ENRICHED_SCHEMA),
    )
