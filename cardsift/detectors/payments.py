"""Cleaned payment history and signal evaluation, shared by all policy detectors."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.operators.joins import hint_shuffle_hash, lookup
from cardsift.operators.lookback import account_timeline
from cardsift.operators.timeline import Measure, Timeline
from cardsift.operators.versions import latest_per_key, latest_per_mostly_unique_key
from cardsift.session import materialize
from cardsift.sources.schemas import LOADER_COLUMNS

Signals = dict[str, Measure | Column]
"""Named outputs of a detector: measures over history, and column expressions that may reference earlier entries.

Merge several detectors' signals with ``|`` to evaluate them in a single shuffle.
"""

_ID_COLUMNS = ("transaction_id", "customer_id", "transaction_ts")
_NON_SIGNAL_COLUMNS = (
    "full_name",
    "email",
    "phone",
    "merchant_name",
    "merchant_category",
    "currency",
    *LOADER_COLUMNS,
)


def get_current_payments(transactions: DataFrame) -> DataFrame:
    """Return the latest version of each transaction, dropping those with a null customer ID or timestamp."""
    return _drop_null_keys(latest_per_key(transactions, "transaction_id"))


def _drop_null_keys(transactions: DataFrame) -> DataFrame:
    return transactions.dropna(subset=["customer_id", "transaction_ts"])


def with_cardholder(payments: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Left join the latest cardholder profile."""
    return lookup(
        payments,
        hint_shuffle_hash(
            latest_per_key(cardholders, "customer_id").drop(*LOADER_COLUMNS)
        ),
        "customer_id",
    )


def with_merchant(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Left join the latest merchant profile and derive ``txn_country``.

    Card-present payments use the terminal's country, even if the chain is registered elsewhere. All other
    payments use the merchant's country.
    """
    profiles = latest_per_key(merchants, "merchant_id").drop(
        "mcc_code", "city", *LOADER_COLUMNS
    )
    joined = lookup(
        payments,
        hint_shuffle_hash(profiles.withColumnRenamed("country", "merchant_country")),
        "merchant_id",
    )
    country = F.when(F.col("card_present"), F.col("ip_country")).otherwise(
        F.col("merchant_country")
    )
    return joined.withColumn("txn_country", country)


@dataclass(frozen=True, eq=False)
class Payments:
    """Deduplicated payments, with a timeline that distributes skewed accounts across tasks."""

    rows: DataFrame
    timeline: Timeline

    @classmethod
    def of(
        cls,
        transactions: DataFrame,
        *events: DataFrame,
        are_current: bool = False,
        are_wide: bool = False,
    ) -> Payments:
        """Build from loaded transactions. Pass any ``events`` that signals will read, so their hot keys are split too.

        Set ``are_current`` if there is already one row per ID, which saves a shuffle. Set ``are_wide`` if many
        columns will be read, as it is then cheaper to find the duplicate IDs first and shuffle only those rows.
        Large inputs use the same strategy, since each task would otherwise sort all the rows it reads.
        """
        activity = transactions.select(
            "customer_id", "transaction_ts", "transaction_id"
        )
        for source in events:
            activity = activity.union(
                source.select("customer_id", "transaction_ts", F.lit(""))
            )
        timeline = account_timeline().fit(activity)
        if are_current:
            deduplicated = transactions
        elif are_wide or timeline.tasks:
            deduplicated = latest_per_mostly_unique_key(
                transactions, "transaction_id", timeline.tasks
            )
        else:
            deduplicated = latest_per_key(transactions, "transaction_id")
        return cls(_drop_null_keys(deduplicated), timeline)

    def transform(self, func: Callable[..., DataFrame], *args: object) -> Payments:
        return replace(self, rows=func(self.rows, *args))

    def with_profiles(
        self, cardholders: DataFrame, merchants: DataFrame, *columns: str | Column
    ) -> Payments:
        """Join the profile columns that signals use. Sliced rows are read twice, so their join is materialized.

        Spark cannot prune columns across materialization, so pass the extra ``columns`` if only a subset is needed.
        """
        joined = with_cardholder(with_merchant(self.rows, merchants), cardholders)
        projected = (
            joined.select(*_ID_COLUMNS, *columns)
            if columns
            else joined.drop(*_NON_SIGNAL_COLUMNS)
        )
        return replace(self, rows=self.timeline.settle(projected))

    def marking(self, df: DataFrame) -> Payments:
        """Add ``is_marked``: true for transaction IDs in ``df``, otherwise null. IDs in ``df`` must be unique."""
        marked_ids = df.select("transaction_id", F.lit(True).alias("is_marked"))
        return replace(
            self,
            rows=self.rows.join(
                hint_shuffle_hash(marked_ids), "transaction_id", "left"
            ),
        )

    def stored(self, *columns: str) -> Payments:
        """Materialize the ID columns and ``columns``, for signals that read the payments more than once."""
        return replace(self, rows=materialize(self.rows.select(*_ID_COLUMNS, *columns)))

    def seen_from(self, events: DataFrame, id_column: str) -> Payments:
        """Use ``events`` as the rows to evaluate on the same timeline. They need customer_id and transaction_ts."""
        return replace(
            self,
            rows=events.withColumn("transaction_id", F.col(id_column).cast("string")),
        )

    def where(self, condition: Column) -> Payments:
        """Filter the payments, restricting both the output rows and the history that signals read."""
        return self.transform(DataFrame.where, condition)

    def evaluate(
        self,
        signals: Signals,
        only: Column | None = None,
        context: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Compute signals over all payments and add them as columns, optionally filtering the output by ``only``.

        ``context`` runs after the shuffle to join in data that the signals need only for the output rows.
        """
        measures = {
            name: signal
            for name, signal in signals.items()
            if isinstance(signal, Measure)
        }
        df = context(self.timeline.measure(self.rows, measures, only))
        return add_columns(
            df,
            {name: signal for name, signal in signals.items() if name not in measures},
        )

    def second_pass(
        self, signals: Signals, columns: list[str], condition: Column | bool = True
    ) -> Payments:
        """Return evaluated and filtered payments as a new history, for signals that depend on other rows' signals."""
        filtered = self.evaluate(signals).where(F.lit(condition))
        projected = filtered.select(*_ID_COLUMNS, *columns)
        return replace(self, rows=self.timeline.settle(projected))


def add_columns(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add new columns, each of which may reference earlier ones as lateral column aliases."""
    return df.select("*", *(column.alias(name) for name, column in columns.items()))
