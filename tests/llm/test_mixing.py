from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from cardsift.llm.jobs import compute_default_quotas
from cardsift.llm.mixing import SourceMixer, allocate_budget
from tests.llm.corpora import make_corpus_df, edge_case_rows, split_words
from tests.support.frames import assert_same_rows, get_query_plan, collect_rows


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = {"tiny": 10, "small": 60, "large": 1000, "unwanted": 5}
    weights = {"tiny": 5, "small": 2, "large": 1}
    assert allocate_budget(sizes, weights, 400, 2) == {
        "tiny": 20,
        "small": 120,
        "large": 260,
        "unwanted": 0,
    }
    assert allocate_budget(sizes, weights, 10**6, 2)["large"] == 2000


def test_each_source_meets_its_target_and_mix_matches_report(spark):
    rng = Random(1)
    rows = [
        (n, "word " * rng.randint(1, 90), rng.choice(["é", "b", "B", "b", "a", None]))
        for n in range(900)
    ]
    rows += [(*row, "a") for row in edge_case_rows(1000)] + [(2000, "", "wordless")]
    docs_df = make_corpus_df(spark, rows)
    mixer = SourceMixer(docs_df)
    quotas = compute_default_quotas(mixer)
    report = collect_rows(mixer.report(quotas))

    assert sorted((r["doc_id"], r["size"]) for r in report) == sorted(
        (doc_id, len(split_words(text)))
        for doc_id, text, _ in rows
        if doc_id is not None
    )
    assert sum(quota.target for quota in quotas) == pytest.approx(
        1.5 * sum(row["size"] for row in report)
    )
    for quota in quotas:
        source_rows = [row for row in report if row["source"] == quota.source]
        assert (
            abs(sum(row["taken"] for row in source_rows) - quota.target)
            <= max(row["size"] for row in source_rows) / 2
        )
        assert all(row["taken"] <= 2 * row["size"] for row in source_rows)

    mixed_df = mixer.mix(quotas)
    expected_copies = Counter()
    for row in report:
        expected_copies[row["doc_id"]] += row["copies"]
    assert mixed_df.columns == docs_df.columns
    assert Counter(row["doc_id"] for row in collect_rows(mixed_df)) == +expected_copies
    assert "hashpartitioning" not in get_query_plan(mixed_df)

    repartitioned_mixer = SourceMixer(docs_df.repartition(7))
    assert_same_rows(
        repartitioned_mixer.report(compute_default_quotas(repartitioned_mixer)), report
    )


def test_inclusion_probability_is_proportional_to_priority_and_capped_at_one(spark):
    docs_df = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("only").alias("source")
    )
    priority = (
        F.when(F.col("doc_id") < 1000, 1000)
        .when(F.col("doc_id") % 2 == 0, 3)
        .otherwise(1)
    )
    mixer = SourceMixer(docs_df, size=F.lit(1), priority=priority)
    report_df = mixer.report(mixer.plan({"only": 1}, budget=8600, max_epochs=2))
    sampling_rates = dict(
        report_df.groupBy(F.round("inclusion", 6)).agg(F.avg("copies")).collect()
    )
    assert sampling_rates == pytest.approx({1.0: 1.0, 0.6: 0.6, 0.2: 0.2}, abs=0.015)
    assert report_df.agg(F.sum("taken")).first()[0] == 8600
