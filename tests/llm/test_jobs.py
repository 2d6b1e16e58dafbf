"""Tests for the corpus jobs (reference SQL and empty input) and the full pipeline. The toxic word is synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from cardsift.llm import jobs, statements
from cardsift.session import materialize
from tests.llm.corpora import (
    edge_case_rows,
    random_text,
    run_sql,
    split_words,
    write_corpus,
)
from tests.support.frames import assert_same_rows, collect_rows

SQL_BY_JOB = {
    jobs.exact_duplicates: statements.EXACT_DUPLICATES_SQL,
    jobs.repeated_lines: statements.REPEATED_LINES_SQL,
    jobs.nearest_vectors: statements.NEAREST_VECTORS_SQL,
    jobs.near_duplicate_groups: statements.NEAR_DUPLICATE_GROUPS_SQL,
}
JOBS_WITHOUT_SQL = [
    jobs.source_mix,
    jobs.toxicity_scores,
    jobs.packing_layout,
    jobs.repeated_passages,
    jobs.language_model_scores,
    jobs.quality_scores,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_same_rows(job(spark, sample_dir), run_sql(sample_dir, SQL_BY_JOB[job]))


@pytest.mark.parametrize("job", [*SQL_BY_JOB, *JOBS_WITHOUT_SQL])
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    assert collect_rows(job(spark, write_corpus(tmp_path))) == []


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = Random(10)
    base_rows = [
        (n, random_text(rng, 80) + " zorblat" * (n % 8 == 0), "abcd"[n % 4])
        for n in range(200)
    ]
    duplicate_rows = [
        (300, base_rows[1][1].replace("a", "A"), None),
        (301, base_rows[2][1] + " more", "a"),
    ]
    labels = [(n, 1, int(n % 8 == 0)) for n in range(150)]
    data_dir = write_corpus(
        tmp_path,
        documents=base_rows + duplicate_rows + edge_case_rows(400),
        labels=labels,
    )

    docs = jobs.read_table(spark, data_dir, "documents")
    rows_by_stage = {}
    input_columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, data_dir))
        rows_by_stage[name] = collect_rows(docs)
    id_counts = {
        name: Counter(row["doc_id"] for row in rows if not row.get("piece"))
        for name, rows in rows_by_stage.items()
    }

    assert id_counts["toxicity"] == Counter(
        [*(n for n in range(200) if n % 8), 300, 301, *range(400, 406), 405]
    )
    assert id_counts["toxicity"] - id_counts["exact_dedup"] == Counter([1, 400, 405])
    assert id_counts["exact_dedup"] - id_counts["near_dedup"] == Counter([301])
    words_before, words_after = (
        sum(len(split_words(row["text"])) for row in rows_by_stage[name])
        for name in ("near_dedup", "mixing")
    )
    assert (
        abs(words_after - 1.5 * words_before) <= 20_200
        and max(id_counts["mixing"].values()) == 2
    )
    assert id_counts["packing"] == id_counts["mixing"]
