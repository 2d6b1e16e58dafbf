"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import string
import threading

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cardsift.operators.versions import deduplicate
from cardsift.session import configured, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_conf_lock = threading.Lock()


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def drop_null_ids(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("doc_id").isNotNull())


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select a non-null bigint ``doc_id``, a non-null ``text`` and any ``extra_cols``."""
    return drop_null_ids(docs).select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text"), *extra_cols
    )


def replace_invalid_utf8(texts: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 bytes in ``text``, for steps that operate on characters."""
    return texts.withColumn("text", F.make_valid_utf8("text"))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII text uses ``lower``, which gives the same result much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def fold(num_folds: int) -> Column:
    """Return a document's zero-based fold. It depends only on ``doc_id``, so other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def repartition_fixed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition into a fixed number of partitions, so that AQE does not over-coalesce when rows are small."""
    return df.repartition(_num_shuffle_partitions(df), *keys)


def group_by_bucket(df: DataFrame) -> GroupedData:
    """Group by the zero-based ``bucket``, assigning buckets to partitions round-robin for less skew than hashing."""
    bucketed = df.withColumn("bucket", F.col("bucket").cast("int"))
    return bucketed.repartitionById(_num_shuffle_partitions(df), "bucket").groupBy(
        "bucket"
    )


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def settle(df: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Materialize ``df`` after a large shuffle and delete the shuffle files without waiting for garbage collection."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with _conf_lock, configured(df.sparkSession, cleanup_conf):
        materialized = materialize(df, parent_dir)
    return materialized.select("*")


def filter_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept`` in ``decisions``, with all columns, deduplicated by ``doc_id``."""
    unique_docs = deduplicate(
        docs.select(F.col("doc_id").cast("bigint"), F.struct("*").alias("row")),
        "doc_id",
    )
    return unique_docs.join(
        decisions.where("kept").select("doc_id"), "doc_id", "left_semi"
    ).select("row.*")
