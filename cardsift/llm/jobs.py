"""Predefined corpus jobs. Each takes a session and a directory with ``documents``, ``labels`` and ``embeddings``."""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.llm import lm_scoring
from cardsift.llm.corpus import fold
from cardsift.llm.exact_dedup import DigestIndex
from cardsift.llm.line_dedup import remove_repeated_lines
from cardsift.llm.mixing import Quota, SourceMixer
from cardsift.llm.near_dedup import find_near_duplicates
from cardsift.llm.packing import tokenize_into_pieces, pack_pieces
from cardsift.llm.quality import QualityClassifier
from cardsift.llm.suffix_dedup import remove_repeated_passages
from cardsift.llm.top_k import quantize, top_k_search
from cardsift.llm.toxicity import ToxicityChain
from cardsift.llm.word_baseline import score_unigram_baseline
from cardsift.operators.versions import deduplicate
from cardsift.session import materialize, new_scratch_path, temporary_folder

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
TOKENIZER_FILENAME = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2
BANNED_CATEGORIES = ("toxic",)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer path under ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILENAME}."
        )
    return os.path.join(directory, TOKENIZER_FILENAME)


def compute_default_quotas(mixer: SourceMixer) -> list[Quota]:
    """Compute quotas for a budget of 150% of the corpus word count, capped at two epochs per source.

    Sources are sorted by name (nulls last) and assigned weights cycling through 5, 2, 1.
    """
    sources = sorted(mixer.source_sizes, key=lambda source: (source is None, source))
    return mixer.plan(
        dict(zip(sources, cycle(SOURCE_WEIGHTS))),
        MIX_SHARE * sum(mixer.source_sizes.values()),
        MAX_EPOCHS,
    )


def fit_moderation_chain(spark: SparkSession, data_dir: str) -> ToxicityChain:
    """Fit a classifier chain on the two labelled categories: spam (low-quality text), followed by toxic."""
    labels = read_table(spark, data_dir, "labels").withColumn(
        "spam", 1 - F.col("quality")
    )
    return ToxicityChain.fit(
        read_table(spark, data_dir, "documents"), labels, ("spam", *BANNED_CATEGORIES)
    )


def build_checksummed_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(tokenizer_dir), SEQUENCE_LENGTH, EOS_TOKEN_ID
    )
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "ids"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    mixer = SourceMixer(read_table(spark, data_dir, "documents"))
    return mixer.report(compute_default_quotas(mixer))


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Map each document to its canonical copy. Reuse ``index_dir`` to deduplicate against all previous runs."""
    index = DigestIndex(spark, index_dir or new_scratch_path(spark, "digest-index"))
    dedup_results = index.admit(read_table(spark, data_dir, "documents"))
    return dedup_results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and runs of lines that have at least three words and occur earlier in the corpus."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents")).drop(
        "removed_lines"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spam and toxicity probabilities, and whether it is rejected as toxic."""
    return fit_moderation_chain(spark, data_dir).score(
        read_table(spark, data_dir, "documents"), BANNED_CATEGORIES
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in packed 1,024-token sequences, with a checksum instead of token IDs."""
    pieces = build_checksummed_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_LENGTH)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal counts for duplicate passages of 100+ bytes, and a digest of the remaining text."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbors of every hundredth embedding by integer inner product, excluding itself."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k_search(vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under a unigram baseline and an attention model, with a 20% holdout.

    Both models use ASCII-lowercased text, so neither is penalized for capitalization.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = fold(5) == 1
    with temporary_folder(spark, "subwords") as temp_dir:
        corpus = lm_scoring.TokenizedCorpus.of(
            docs, resolve_tokenizer_path(tokenizer_dir), temp_dir, lower_case=True
        )
        scores = materialize(
            lm_scoring.score(lm_scoring.train(corpus.where(~is_held_out)), corpus)
        )
    joined_scores = score_unigram_baseline(docs, ~is_held_out).join(
        deduplicate(scores, "doc_id"), "doc_id"
    )
    return joined_scores.select(
        "doc_id", is_held_out.alias("held_out"), *joined_scores.columns[1:]
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with a 20% holdout and return each document's probability of being high quality."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = fold(5) == 0
    classifier = QualityClassifier.fit(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out), "quality"
    )
    return classifier.score(docs, threshold=0.3).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest ID in its cluster, using Jaccard similarity >= 0.8 on four-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )
