"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory. Its result is materialized
as Parquet, so losing an executor only requires recomputing the current stage. All stages except the last preserve
their input columns. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsift.llm import jobs
from cardsift.llm.corpus import filter_documents
from cardsift.llm.exact_dedup import DigestIndex
from cardsift.llm.mixing import SourceMixer
from cardsift.llm.near_dedup import find_near_duplicates
from cardsift.llm.packing import pack_pieces
from cardsift.session import materialize, new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labelled documents."""
    return jobs.fit_moderation_chain(spark, sf_dir).remove(docs, jobs.BANNED_CATEGORIES)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping a single row with the largest ID per group."""
    return DigestIndex(spark, new_scratch_path(spark, "digest-index")).deduplicate(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents that share 80% of their five-word shingles and keep the smallest ID per cluster."""
    return filter_documents(docs, find_near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its word quota. Documents with no words are dropped."""
    mixer = SourceMixer(docs)
    return mixer.mix(jobs.compute_default_quotas(mixer))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including repeats, and pack the resulting pieces, with their token IDs, into sequences."""
    packed_df = pack_pieces(jobs.build_checksummed_pieces(docs), jobs.SEQUENCE_LENGTH)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
