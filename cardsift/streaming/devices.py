"""Streaming registry of the devices seen on each account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsift.functions.time import DAY, micros_between
from cardsift.policy import ESTABLISHED_DEVICE_DAYS
from cardsift.sources.schemas import Schema
from cardsift.sources.store import KeyedTable
from cardsift.streaming.runner import EVERY_MINUTE, start

REGISTERED_DEVICE_SCHEMA: Schema = {
    "customer_id": "string",
    "device_id": "string",
    "first_seen_ts": "timestamp_ntz",
    "last_seen_ts": "timestamp_ntz",
    "first_transaction_id": "string",
    "is_established": "boolean",
}


def aggregate_device_usage(transactions: DataFrame) -> DataFrame:
    """Compute the first and last use per customer and device from a batch or streaming DataFrame.

    All transaction versions count, because a row that is later corrected still shows that the device was used.
    """
    first_txn = F.min(F.struct("transaction_ts", "transaction_id"))
    usage_span_micros = micros_between("first_seen_ts", "last_seen_ts")
    return (
        transactions.dropna(subset=["customer_id", "device_id", "transaction_ts"])
        .groupBy("customer_id", "device_id")
        .agg(
            first_txn["transaction_ts"].alias("first_seen_ts"),
            F.max("transaction_ts").alias("last_seen_ts"),
            first_txn["transaction_id"].alias("first_transaction_id"),
        )
        .withColumn(
            "is_established", usage_span_micros >= ESTABLISHED_DEVICE_DAYS * DAY
        )
    )


class DeviceRegistry:
    """A streaming aggregation with fixed-size state per key and no watermark, since entries never expire."""

    def __init__(self, spark: SparkSession, folder: str):
        self._checkpoint = f"{folder}/checkpoint"
        self._register = KeyedTable(
            spark,
            f"{folder}/register",
            REGISTERED_DEVICE_SCHEMA,
            "customer_id",
            "device_id",
        )

    def start(
        self, transactions: DataFrame, interval: str | None = EVERY_MINUTE
    ) -> StreamingQuery:
        return start(
            aggregate_device_usage(transactions),
            self._store,
            self._checkpoint,
            interval,
            "update",
        )

    def read(self) -> DataFrame:
        return self._register.read()

    def compact(self) -> None:
        """Compact the registry, dropping superseded entries. Call only while the stream is stopped."""
        self._register.compact()

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        # Upsert replayed batches too: it is harmless, and Spark commits state only for rows that are consumed.
        self._register.upsert(updates)
