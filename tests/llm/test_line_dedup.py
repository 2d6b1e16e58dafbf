from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from cardsift.llm import jobs, statements
from cardsift.llm.line_dedup import remove_repeated_lines, winnow
from tests.llm.corpora import (
    make_corpus_df,
    edge_case_rows,
    random_text,
    run_sql,
    split_words,
    write_corpus,
)
from tests.support.frames import assert_same_rows, collect_column_by_key, get_query_plan


def brute_force_line_dedup(rows, min_lines, min_words):
    seen, results = set(), {}
    for doc_id, text in sorted(
        {doc_id: text for doc_id, text in rows if doc_id is not None}.items()
    ):
        lines, removed = text.split("\n") if text else [], set()
        non_blank_indices = [
            index for index, line in enumerate(lines) if split_words(line)
        ]
        for size in range(1, 2 * min_lines):
            for start in range(len(non_blank_indices) - size + 1):
                indices = non_blank_indices[start : start + size]
                window = tuple(lines[index] for index in indices)
                if window in seen and (
                    size >= min_lines
                    or min_words
                    and len(split_words(" ".join(window))) >= min_words
                ):
                    removed.update(range(indices[0], indices[-1] + 1))
                seen.add(window)
        results[doc_id] = {
            "doc_id": doc_id,
            "text": "\n".join(
                line for index, line in enumerate(lines) if index not in removed
            ),
            "n_lines": len(lines),
            "n_removed": len(removed),
            "removed_lines": sorted(removed),
        }
    return [results[doc_id] for doc_id, _ in rows if doc_id is not None]


@pytest.mark.parametrize("min_words", [None, 3])
@pytest.mark.parametrize("min_lines", [1, 3, 5])
def test_matches_brute_force(spark, min_lines, min_words):
    rng = Random(min_lines)
    lines = ["a", "b", "c", "A", "d\r", "", " "]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(25)))) for n in range(-20, 60)
    ]
    rows += [
        *edge_case_rows(100),
        (200, "\n".join(f"line {n % 15_000}" for n in range(20_000))),
        rows[0],
    ]
    result_df = remove_repeated_lines(make_corpus_df(spark, rows), min_lines, min_words)
    assert_same_rows(result_df, brute_force_line_dedup(rows, min_lines, min_words))


@pytest.mark.parametrize("limits", [(3, 3), (4, 7)])
def test_matches_brute_force_with_mixed_line_lengths(spark, limits):
    rng = Random(11)
    lines = [
        random_text(rng, rng.choice([1, 1, 1, 2, 2, 3, 5, 8])) for _ in range(30)
    ] + ["", " \t", " two\twords "]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(12)))) for n in range(200)]
    assert_same_rows(
        remove_repeated_lines(make_corpus_df(spark, rows), *limits),
        brute_force_line_dedup(rows, *limits),
    )


def test_removes_repeated_one_and_two_line_passages_and_boilerplate(spark, tmp_path):
    # All texts, including the rights notice, are synthetic test data.
    rng, notice = Random(12), "All rights reserved."
    one_line = random_text(rng, 51)
    two_lines = f"{random_text(rng, 50)}\nend"
    cases = [
        (one_line, one_line),
        (two_lines, two_lines),
        (one_line, ""),
        (two_lines, ""),
        (f"above\n{one_line}\nbetween\n{two_lines}\nbelow", "above\nbetween\nbelow"),
        (f"{notice}\nfirst\n{notice}", f"{notice}\nfirst"),
        (f"second\n{notice}", "second"),
        ("Home\nAbout us", "Home\nAbout us"),
        ("Home\n\nAbout us\nthird", "third"),
        ("fourth\nend", "fourth\nend"),
    ]
    input_texts, expected_texts = zip(*cases)
    data_dir = write_corpus(tmp_path, documents=enumerate(input_texts))
    result_df = jobs.repeated_lines(spark, data_dir)
    assert collect_column_by_key(result_df, "text", "doc_id") == dict(
        enumerate(expected_texts)
    )
    assert_same_rows(result_df, run_sql(data_dir, statements.REPEATED_LINES_SQL))


def test_removes_entire_repeated_passage_when_its_lines_first_occur_separately(spark):
    rows = [
        (1, "a\nx\nb\ny\nc\nz\nd"),
        (2, "a\nb\nc\nd"),
        (3, "top\na\nb\n\nc\nd\nend"),
        (4, "a\nb\nend"),
    ]
    result_df = remove_repeated_lines(make_corpus_df(spark, rows))
    assert collect_column_by_key(result_df, "text", "doc_id") == dict(rows) | {
        3: "top\nend"
    }
    assert "Python" not in get_query_plan(result_df) and "Arrow" not in get_query_plan(
        result_df
    )


def test_winnowing_keeps_about_two_lines_per_window(spark):
    lines_df = spark.range(50).select(
        F.col("id").alias("doc_id"),
        F.expr("transform(sequence(1, 400), n -> concat(id, ' ', n))").alias("lines"),
    )
    assert winnow(lines_df, 9).count() == pytest.approx(50 * 400 * 2 / 10, rel=0.05)
