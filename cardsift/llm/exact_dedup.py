"""Exact deduplication against a persistent digest index, using only DataFrame operations."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.llm.corpus import filter_documents, lower_ascii, select_texts
from cardsift.operators.joins import lookup
from cardsift.session import materialize
from cardsift.sources.files import Folder

_LAYOUT_PREFIX = "buckets-"


class DigestIndex:
    """Maps the SHA-256 digest of every ingested text to the id of its canonical document.

    The index is a Parquet table, bucketed and sorted by digest. Each new batch is shuffled into matching buckets
    for a sort-merge join, so the index itself is never shuffled. Concurrent writers are not supported. ``buckets``
    defaults to the session's shuffle partition count; an existing index keeps its original bucket count.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._spark = spark
        existing = [
            name.removeprefix(_LAYOUT_PREFIX)
            for name in Folder(spark, path).names(f"{_LAYOUT_PREFIX}*")
        ]
        self.buckets = int(
            existing[0]
            if existing
            else buckets or spark.conf.get("spark.sql.shuffle.partitions")
        )
        table_dir = Folder(spark, f"{path}/{_LAYOUT_PREFIX}{self.buckets}")
        table_dir.create()
        self._table = (
            f"digest_index_{hashlib.sha256(table_dir.uri.encode()).hexdigest()[:24]}"
        )
        location = table_dir.uri.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"""
        )

    def entries(self) -> DataFrame:
        """Refresh the index table and return its (digest, keep_id) rows."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return rows whose ``digest`` is not indexed, using a sort-merge anti-join with one partition per bucket."""
        return self._merge(df, "left_anti")

    def admit(self, docs: DataFrame) -> DataFrame:
        """Append the batch's new digests to the index and return a keep/drop decision for each document.

        Texts are duplicates if they match after lowercasing A to Z; null is treated as empty. Within a batch, the
        duplicate with the largest ``doc_id`` is kept, unless an earlier batch already indexed the text. Repeated rows
        count once. This is idempotent: a rerun, even after a partial failure, gives the same decisions and adds no
        duplicate entries.

        Returns doc_id, keep_id, group_size (matching texts in this batch), kept and the binary digest. Digests are
        shuffled instead of texts, and duplicates are partially aggregated to one row per task before the shuffle.
        """
        digest = F.unhex(F.sha2(lower_ascii(F.col("text")), 256))
        digests = materialize(
            select_texts(docs).select("doc_id", digest.alias("digest")).distinct()
        )
        # Materialize, or Spark pushes the anti-join below the aggregation and sends all copies of a text to one task.
        groups = materialize(
            digests.groupBy("digest").agg(
                F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
            )
        )
        self.unseen(groups.drop("group_size")).write.insertInto(self._table)
        resolved = materialize(self._merge(groups.drop("keep_id"), "inner"))
        is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
        return lookup(digests, resolved, "digest", "inner").select(
            "doc_id", "keep_id", "group_size", is_kept, "digest"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Add a batch to the index and return its deduplicated documents with all their columns."""
        return filter_documents(docs, self.admit(docs))

    def _merge(self, df: DataFrame, how: str) -> DataFrame:
        return df.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )
