"""The queue of risky transactions awaiting a decision, stored as a change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.functions.payments import needs_review
from cardsift.functions.time import to_micros_nulls_last
from cardsift.operators.joins import semi_join
from cardsift.operators.ranking import running_total
from cardsift.operators.seek import LookupKeys
from cardsift.operators.versions import top_k_per_group
from cardsift.session import materialize, temporary_folder
from cardsift.sources.schemas import TRANSACTIONS, select_fields
from cardsift.sources.store import VERSION_COL, Table
from cardsift.triage.enrichment import LINEAGE_SCHEMA, Records
from cardsift.triage.features import FEATURES_SCHEMA, derive_features

QUEUE_SCHEMA = (
    select_fields(
        TRANSACTIONS.columns,
        "transaction_id",
        "customer_id",
        "merchant_id",
        "amount_usd",
        "transaction_ts",
        "risk_score",
        "initial_decision",
    )
    | FEATURES_SCHEMA
)
CHANGE_FEED_SCHEMA = {"action": "string", "is_update": "boolean"} | QUEUE_SCHEMA

# An update is a DELETE of the old row followed by an INSERT of the new one; the action names also sort in that order.
DELETE = "DELETE"
INSERT = "INSERT"


def select_queue_entries(
    features_df: DataFrame, revision_col: str | None = None
) -> DataFrame:
    """Filter to feature rows that need review and keep the last one per transaction, in feature order.

    If ``features_df`` includes superseded rows, ``revision_col`` names a column whose value is higher on current rows.
    """
    tiebreakers = [
        *LINEAGE_SCHEMA,
        *([revision_col] if revision_col else []),
        "copy_order",
    ]
    latest_first = [F.desc_nulls_first("transaction_ts"), *map(F.desc, tiebreakers)]
    return top_k_per_group(
        features_df.where(needs_review()), "transaction_id", latest_first, 1
    ).select(*QUEUE_SCHEMA)


def build_queue(records: Records) -> DataFrame:
    """Build queue entries from the loaded records."""
    return select_queue_entries(derive_features(records, only=needs_review()))


def count_queue_entries(records: Records) -> DataFrame:
    """Count the entries ``build_queue`` would return, using profile semi-joins instead of computing features."""
    needs_review_df = semi_join(
        records.transactions.where(needs_review()),
        records.cardholders.select("customer_id"),
    )
    matched_df = semi_join(needs_review_df, records.merchants.select("merchant_id"))
    return matched_df.agg(F.count_distinct("transaction_id").alias("queue_size"))


def sort_oldest_first(queue: DataFrame) -> DataFrame:
    """Sort a stored queue by timestamp, adding each row's position and the total queue size."""
    ranked_df = running_total(
        queue,
        to_micros_nulls_last("transaction_ts"),
        "transaction_id",
        F.lit(1),
        "queue_position",
    )
    queue_size = queue.select(F.count("*")).scalar()
    return ranked_df.select(
        "queue_position", queue_size.alias("queue_size"), *QUEUE_SCHEMA
    ).orderBy("queue_position")


class TriageQueue:
    """A queue backed by a change feed. Each write is one atomic batch, so the two always stay consistent."""

    def __init__(self, spark: SparkSession, path: str):
        self.feed = Table(spark, path, CHANGE_FEED_SCHEMA, indexes=[["transaction_id"]])

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current queue rows, optionally limited to the ``transaction_id`` values in ``keys_df``."""
        changes_df = (
            self.feed.versioned()
            if keys_df is None
            else self.feed.holding(LookupKeys(keys_df.select("transaction_id")))
        )
        if self.feed.version > self.feed.base_version():
            changes_df = top_k_per_group(
                changes_df, "transaction_id", [F.desc(VERSION_COL), F.desc("action")], 1
            )
        return changes_df.where(F.col("action") == INSERT).select(*QUEUE_SCHEMA)

    def rebuild(self, entries_df: DataFrame) -> None:
        """Replace the queue contents with ``entries_df``. Consumers receive only the changed rows."""
        images_df = _pack_as_struct(entries_df, "new").join(
            _pack_as_struct(self.read(), "old"), "transaction_id", "full"
        )
        self.feed.append(_to_change_rows(images_df))

    def merge(self, entries_df: DataFrame, **progress: int) -> None:
        """Upsert entries: insert new transactions and update only the amount of existing ones. Nothing is deleted.

        Features keep their originally queued values because they are the evidence for the decision.
        """
        if self.feed.reflects(**progress):
            return
        with temporary_folder(self.feed.spark, "queue-merge") as temp_dir:
            if self.feed.version:
                entries_df = materialize(entries_df, temp_dir)
            images_df = _pack_as_struct(entries_df, "new").join(
                _pack_as_struct(self.read(entries_df), "old"), "transaction_id", "left"
            )
            merged_row = F.coalesce(
                F.col("old").withField("amount_usd", F.col("new.amount_usd")), "new"
            )
            self.feed.append(
                _to_change_rows(images_df.withColumn("new", merged_row)), **progress
            )

    def compact(self) -> None:
        """Compact the feed into one version for faster reads. Consumers still receive every change."""
        self.feed.replace(
            self.read().withColumns(
                {"action": F.lit(INSERT), "is_update": F.lit(False)}
            )
        )

    def changes(self, after_version: int, until_version: int) -> DataFrame:
        """Return the net changes between two versions, omitting rows that were changed and then reverted."""
        changes_df = self.feed.appended(after_version, until_version)
        if until_version - max(after_version, 0) <= 1:
            return changes_df.drop(VERSION_COL)
        row_struct = F.struct(*QUEUE_SCHEMA)
        sort_key = F.struct(VERSION_COL, "action")
        images_df = changes_df.groupBy("transaction_id").agg(
            F.min_by(F.when(F.col("action") == DELETE, row_struct), sort_key).alias(
                "old"
            ),
            F.max_by(F.when(F.col("action") == INSERT, row_struct), sort_key).alias(
                "new"
            ),
        )
        return _to_change_rows(images_df)

    def compared_with(self, version: int) -> DataFrame:
        """Return the queue with a ``merge_action`` column: INSERTED, UPDATED or UNCHANGED since ``version``."""
        upserted_df = self.changes(version, self.feed.version).where(
            F.col("action") == INSERT
        )
        joined_df = self.read().join(
            upserted_df.select("transaction_id", "is_update"), "transaction_id", "left"
        )
        action = (
            F.when(F.col("is_update"), "UPDATED")
            .when(~F.col("is_update"), "INSERTED")
            .otherwise("UNCHANGED")
        )
        return joined_df.select(*QUEUE_SCHEMA, action.alias("merge_action"))


class QueueConsumer:
    """Consumes each queue change exactly once by committing its offset together with the received changes."""

    def __init__(self, queue: TriageQueue, path: str):
        self._queue = queue
        self._inbox = Table(queue.feed.spark, path, CHANGE_FEED_SCHEMA)

    def poll(self) -> DataFrame:
        """Return the net changes since the last poll by this consumer or an earlier one with the same path."""
        poll_number = self._inbox.version + 1
        version = self._queue.feed.version
        changes_df = self._queue.changes(self._inbox.progress("queue"), version)
        self._inbox.append(changes_df, queue=version, read=poll_number)
        return self._inbox.appended(poll_number - 1, poll_number).drop(VERSION_COL)

    def received(self) -> DataFrame:
        """Return all changes received so far, each with its poll number as ``read_no``."""
        return self._inbox.versioned().select(
            F.col(VERSION_COL).alias("read_no"), *CHANGE_FEED_SCHEMA
        )


def _pack_as_struct(df: DataFrame, struct_name: str) -> DataFrame:
    return df.select("transaction_id", F.struct(*QUEUE_SCHEMA).alias(struct_name))


def _to_change_rows(images_df: DataFrame) -> DataFrame:
    """Convert ``old`` and ``new`` row images, either of which may be null, to change feed rows."""
    old, new = F.col("old"), F.col("new")
    exploded_df = images_df.where(~old.eqNullSafe(new)).select(
        (old.isNotNull() & new.isNotNull()).alias("is_update"),
        F.explode(F.create_map(F.lit(DELETE), old, F.lit(INSERT), new)).alias(
            "action", "image"
        ),
    )
    return exploded_df.where(F.col("image").isNotNull()).select(
        "action", "is_update", "image.*"
    )
