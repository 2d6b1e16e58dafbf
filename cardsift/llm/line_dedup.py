"""Line-level deduplication by winnowing (Schleimer, Wilkerson and Aiken 2003), using only DataFrame operations.

1. A window is ``min_lines`` lines, or fewer if they contain at least ``min_words`` words. The minimum line hash in
   each window is a fingerprint, so a line with that many words is always selected. Identical windows select the
   same line, so every duplicate is guaranteed to share a fingerprint with its first occurrence.
2. Positions are joined on fingerprint. Most fingerprints are unique and are filtered out at this step.
3. Each match is expanded in both directions to every window that selected the fingerprint. Matching windows are
   compared only with their first occurrence, so even a line in a third of all documents causes no pairwise join.
4. Later occurrences are removed. Overlapping windows together cover the entire duplicate run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.functions.logic import optimizer_barrier
from cardsift.llm.corpus import WORD_PATTERN, select_texts
from cardsift.operators.joins import lookup
from cardsift.session import materialize, temporary_folder


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int | None = 3
) -> DataFrame:
    """Remove every run of lines that also starts earlier and has at least ``min_lines`` lines or ``min_words`` words.

    A duplicate paragraph or notice is removed even if it is a single line, along with any short lines that repeat
    with it. Lines of one or two words can recur by chance, so they are kept unless adjacent lines also repeat.
    With ``min_words=None``, only the line threshold applies.

    "Earlier" means a smaller ``doc_id``, or a smaller line number in the same document; the two runs may overlap.
    Lines are split on line feeds and matched exactly by 64-bit hash. Blank lines do not count toward or interrupt
    a run, and are removed only when inside one. Null text is treated as empty and has no lines. Duplicate input rows
    are not matched against each other, and each gets the same result. Other columns are ignored.

    Returns doc_id, the remaining text, n_lines, n_removed and removed_lines (zero-based line numbers).
    """
    if min_lines < 1 or (min_words is not None and min_words < 1):
        raise ValueError("min_lines and min_words must be at least 1.")
    with temporary_folder(docs.sparkSession, "line-dedup") as temp_dir:
        fingerprints = materialize(
            winnow(_split_lines(select_texts(docs)), min_lines, min_words), temp_dir
        )
        windows = materialize(
            _expand_to_windows(
                _filter_repeated_fingerprints(fingerprints), min_lines, min_words
            ),
            temp_dir,
        )
        removals = materialize(_collect_duplicate_lines(windows))

    removed_indices = F.coalesce("removed_lines", F.array().cast("array<int>"))
    retained_indices = F.array_except(
        F.transform("lines", lambda _, idx: idx), removed_indices
    )
    # Force a sort-merge join, not a broadcast: removals grow with the corpus and are far larger in memory than on disk.
    return _split_lines(
        select_texts(docs).join(removals.hint("merge"), "doc_id", "left")
    ).select(
        "doc_id",
        F.array_join(
            F.transform(retained_indices, lambda idx: F.get("lines", idx)), "\n"
        ).alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size(removed_indices).cast("bigint").alias("n_removed"),
        removed_indices.alias("removed_lines"),
    )


def winnow(
    doc_lines: DataFrame, min_lines: int, min_words: int | None = None
) -> DataFrame:
    """Return (doc_id, fingerprint, hashes, numbers, words) for each window minimum and its surrounding lines."""
    # Cap word counts at min_words to avoid scanning the rest of a long line. Threshold checks are unaffected.
    word_counts = F.transform(
        "lines",
        lambda line: F.size(F.split(line, WORD_PATTERN, (min_words or 1) + 1)) - 1,
    )
    nonblank_indices = F.transform("counts", lambda count, idx: F.when(count > 0, idx))
    hashed_lines = (
        doc_lines.withColumn("counts", optimizer_barrier(word_counts))
        .withColumn("numbers", optimizer_barrier(F.array_compact(nonblank_indices)))
        .withColumn("words", optimizer_barrier(F.array_remove("counts", 0)))
        .withColumn(
            "hashes",
            optimizer_barrier(
                F.transform("numbers", lambda idx: F.xxhash64(F.get("lines", idx)))
            ),
        )
    )

    def find_min_hash_position(window: Column) -> Column:
        hashes = F.slice("hashes", window["start"], window["size"])
        return (
            window["start"]
            + F.array_position(hashes, F.array_min(hashes)).cast("int")
            - 1
        )

    def attach_context(position: Column) -> Column:
        start = F.greatest(position - min_lines + 1, F.lit(1))
        columns = ("hashes", "numbers", "words")
        context = [
            F.slice(name, start, position + min_lines - start).alias(name)
            for name in columns
        ]
        return F.struct(F.element_at("hashes", position).alias("fingerprint"), *context)

    fingerprint_positions = F.array_distinct(
        F.transform(_line_windows(min_lines, min_words), find_min_hash_position)
    )
    return hashed_lines.select(
        "doc_id", F.inline(F.transform(fingerprint_positions, attach_context))
    )


def _split_lines(texts: DataFrame) -> DataFrame:
    lines = F.when(F.col("text") == "", F.array()).otherwise(F.split("text", "\n"))
    return texts.withColumn("lines", optimizer_barrier(lines)).drop("text")


def _line_windows(min_lines: int, min_words: int | None) -> Column:
    """Return (start, size) for every window over a row's lines. Longer runs are covered by the windows they contain."""

    def build_windows(size: Column) -> Column:
        def meets_threshold(start: Column) -> Column:
            n_words = F.aggregate(
                F.slice("words", start, size), F.lit(0), lambda acc, count: acc + count
            )
            return (size == min_lines) | (n_words >= F.lit(min_words))

        last_start = F.size("words") - size + 1
        starts = F.filter(
            F.when(last_start > 0, F.sequence(F.lit(1), last_start)).otherwise(
                F.array()
            ),
            meets_threshold,
        )
        return F.transform(
            starts, lambda start: F.struct(start.alias("start"), size.alias("size"))
        )

    return F.flatten(
        F.transform(
            F.sequence(F.lit(1 if min_words else min_lines), F.lit(min_lines)),
            build_windows,
        )
    )


def _filter_repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    duplicates = fingerprints.groupBy("fingerprint").count().where(F.col("count") > 1)
    return lookup(
        fingerprints, duplicates.select("fingerprint"), "fingerprint", "left_semi"
    )


def _expand_to_windows(
    matches: DataFrame, min_lines: int, min_words: int | None
) -> DataFrame:
    """Return (run, position, last_line) for each surrounding window whose minimum hash is the fingerprint."""
    hashes = F.slice("hashes", "start", "size")
    windows = matches.select("*", F.inline(_line_windows(min_lines, min_words)))
    return windows.where(F.array_min(hashes) == F.col("fingerprint")).select(
        hashes.alias("run"),
        F.struct("doc_id", F.element_at("numbers", F.col("start")).alias("line")).alias(
            "position"
        ),
        F.element_at("numbers", F.col("start") + F.col("size") - 1).alias("last_line"),
    )


def _collect_duplicate_lines(windows: DataFrame) -> DataFrame:
    first_occurrences = windows.groupBy("run").agg(
        F.min("position").alias("original"), F.count("*").alias("occurrences")
    )
    matched = lookup(
        windows, first_occurrences.where(F.col("occurrences") > 1), "run", "inner"
    )
    duplicates = matched.where(F.col("position") > F.col("original"))
    lines = duplicates.select(
        "position.doc_id",
        F.explode(F.sequence("position.line", "last_line")).alias("line"),
    )
    return lines.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("line")).alias("removed_lines")
    )
