"""Incrementally maintained alert tables that stay exact with late, duplicate or corrected rows.

A watermark would drop late rows, and a windowed aggregation cannot retract a corrected one. Instead, each monitor
keeps a ledger (changelog) of row versions added to and retracted from the current history. Each micro-batch
recomputes only the account periods (time buckets) that its ledger entries can affect and replaces their alerts.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsift.detectors.account_log import get_account_changes
from cardsift.detectors.card_testing import (
    BURST_WINDOW,
    BUST_OUT_WINDOW,
    bust_out_signals,
)
from cardsift.detectors.payments import Payments
from cardsift.detectors.takeover import ACCOUNT_CHANGE_WINDOW, recent_change_signals
from cardsift.functions.payments import is_small_charge, needs_review
from cardsift.functions.time import MINUTE, SECOND, to_micros, micros_between, floor_div
from cardsift.operators.lookback import min_before
from cardsift.operators.seek import LookupKeys
from cardsift.policy import BURST_SIZE
from cardsift.session import run_concurrently, materialize, temporary_folder
from cardsift.sources.schemas import (
    ACCOUNT_EVENTS_SCHEMA,
    TRANSACTIONS,
    Schema,
    select_fields,
)
from cardsift.sources.store import KeyedTable, Table
from cardsift.streaming.ledger import PERIOD, PaymentLedger
from cardsift.streaming.runner import EVERY_MINUTE, multiplex, part, start

_ACCOUNT_PERIOD_KEY = ("customer_id", "period")


class Monitor(ABC):
    """Base class for monitors. Subclasses define the input columns, alert schema and detection logic."""

    reads: tuple[str, ...]
    alert: Schema

    identified_by = "transaction_id"
    """Column that uniquely identifies an alert within an account and period."""

    looks_back: int
    """Maximum lookback from an alert's event time, in microseconds. Also the length of a period."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._checkpoint = f"{folder}/checkpoint"
        self._payments = PaymentLedger(
            spark, folder, self.reads, self.looks_back, _ACCOUNT_PERIOD_KEY
        )
        self._ledgers = {"payments": self._payments.entries}
        key = (*_ACCOUNT_PERIOD_KEY, self.identified_by)
        self._alerts = KeyedTable(
            spark,
            f"{folder}/alerts",
            self.alert | PERIOD,
            *key,
            indexes=[_ACCOUNT_PERIOD_KEY],
        )

    def start(
        self, transactions: DataFrame, interval: str | None = EVERY_MINUTE
    ) -> StreamingQuery:
        return start(transactions, self.apply, self._checkpoint, interval)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._receive(batch_df, batch_id)
        with temporary_folder(self._spark, "monitor") as scratch_dir:
            self._revise(scratch_dir)

    def read(self) -> DataFrame:
        return self._alerts.read().drop("period")

    def compact(self) -> None:
        """Compact the alert table and ledgers, dropping superseded alerts. Call only while the stream is stopped."""
        run_concurrently(
            self._spark,
            *(table.compact for table in [self._alerts, *self._ledgers.values()]),
        )

    @abstractmethod
    def _find(self, period_keys: LookupKeys, scratch_dir: str) -> DataFrame:
        """Detect alerts for ``period_keys``, each tagged with the ``period`` of the latest time it depends on."""

    def _period(self, ts_micros: Column) -> Column:
        return floor_div(ts_micros, self.looks_back).alias("period")

    def _receive(self, batch_df: DataFrame, batch_id: int) -> None:
        self._payments.receive(batch_df, batch_id)

    def _unseen(self, ledger_name: str) -> DataFrame:
        """Return the ledger's unprocessed entries that can affect an alert."""
        return self._ledgers[ledger_name].appended(self._alerts.progress(ledger_name))

    def _revise(self, scratch_dir: str) -> None:
        new_entries = map(self._unseen, self._ledgers)
        changed = reduce(
            DataFrame.union, (df.select(*_ACCOUNT_PERIOD_KEY) for df in new_entries)
        ).dropna()

        def expand_periods(*offsets: int) -> LookupKeys:
            return LookupKeys(
                changed.withColumn(
                    "period",
                    F.explode(F.array(*(F.col("period") + n for n in offsets))),
                )
            )

        stale_keys = expand_periods(0, 1)
        self._alerts.upsert(
            stale_keys.among(self._find(expand_periods(-1, 0, 1), scratch_dir)),
            in_place_of=self._alerts.holding(stale_keys),
            **{name: ledger.version for name, ledger in self._ledgers.items()},
        )


class VelocityMonitor(Monitor):
    """Detects transaction bursts per customer using a 15-minute window that slides every 5 minutes."""

    reads = ("amount_usd",)
    looks_back = BURST_WINDOW
    slide = 5 * MINUTE
    identified_by = "window_start"
    alert = {
        "customer_id": "string",
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "txn_count": "bigint",
        "small_count": "bigint",
        "total_usd": "decimal(24,2)",
    }

    def _find(self, period_keys: LookupKeys, scratch_dir: str) -> DataFrame:
        window = F.window(
            "transaction_ts",
            f"{self.looks_back} microseconds",
            f"{self.slide} microseconds",
        )
        return (
            period_keys.among(self._payments.current(period_keys, scratch_dir))
            .groupBy("customer_id", window)
            .agg(
                F.count("*").alias("txn_count"),
                F.count_if(is_small_charge()).alias("small_count"),
                F.sum("amount_usd").alias("total_usd"),
            )
            .where(F.col("txn_count") >= BURST_SIZE)
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
            .select(*self.alert, self._period(to_micros("window_end") - 1))
        )


class BustOutMonitor(Monitor):
    """Detects large charges that follow a burst of card-testing charges."""

    reads = ("amount_usd",)
    looks_back = BUST_OUT_WINDOW
    alert = {
        **select_fields(
            TRANSACTIONS.columns,
            "transaction_id",
            "customer_id",
            "transaction_ts",
            "amount_usd",
        ),
        "small_count": "bigint",
        "small_total_usd": "decimal(24,2)",
        "burst_start_ts": "timestamp_ntz",
    }

    def _find(self, period_keys: LookupKeys, scratch_dir: str) -> DataFrame:
        current_txns = materialize(
            period_keys.among(self._payments.current(period_keys, scratch_dir)),
            scratch_dir,
        )
        payments = Payments.of(current_txns, are_current=True)
        burst_start_ts = min_before(
            BUST_OUT_WINDOW, F.when(is_small_charge(), F.col("transaction_ts"))
        )
        return payments.evaluate(
            bust_out_signals() | {"burst_start_ts": burst_start_ts}
        ).where("is_bust_out")


class AccountChangeMonitor(Monitor):
    """Detects transactions needing review shortly after a credential or contact change, in either arrival order."""

    reads = ("risk_score", "initial_decision")
    looks_back = ACCOUNT_CHANGE_WINDOW
    alert = {
        "transaction_id": "string",
        **select_fields(ACCOUNT_EVENTS_SCHEMA, "customer_id", "event_id", "event_type"),
        "gap_seconds": "bigint",
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        change_schema = select_fields(
            ACCOUNT_EVENTS_SCHEMA, "event_id", "customer_id", "event_type"
        ) | {"transaction_ts": "timestamp_ntz"}
        self._changes = Table(
            spark,
            f"{folder}/changes",
            change_schema | PERIOD,
            indexes=[_ACCOUNT_PERIOD_KEY],
        )
        self._ledgers["changes"] = self._changes

    def start(
        self,
        transactions: DataFrame,
        account_events: DataFrame,
        interval: str | None = EVERY_MINUTE,
    ) -> StreamingQuery:
        return super().start(
            multiplex({"transaction": transactions, "event": account_events}), interval
        )

    def _receive(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = get_account_changes(part(batch_df, "event")).select(
            "*", self._period(to_micros("transaction_ts"))
        )
        run_concurrently(
            self._spark,
            lambda: self._payments.receive(part(batch_df, "transaction"), batch_id),
            lambda: self._changes.append(changes, batch=batch_id),
        )

    def _unseen(self, ledger_name: str) -> DataFrame:
        entries = super()._unseen(ledger_name)
        return entries.where(needs_review()) if ledger_name == "payments" else entries

    def _find(self, period_keys: LookupKeys, scratch_dir: str) -> DataFrame:
        changes = materialize(self._changes.holding(period_keys), scratch_dir)
        review_txns = period_keys.among(
            self._payments.current(period_keys, scratch_dir, needs_review())
        )
        payments = Payments.of(
            materialize(review_txns, scratch_dir), changes, are_current=True
        )
        event_cols = {
            "event_id": F.col("last_change_id"),
            "event_type": F.col("last_change_type"),
            "gap_seconds": floor_div(
                micros_between("last_change_ts", "transaction_ts"), SECOND
            ),
        }
        return payments.evaluate(recent_change_signals(changes) | event_cols).where(
            F.col("event_id").isNotNull()
        )
