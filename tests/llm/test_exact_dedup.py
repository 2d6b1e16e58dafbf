from __future__ import annotations

import pyarrow.parquet as pq

from cardsift.llm.exact_dedup import DigestIndex
from tests.llm.corpora import make_corpus_df, edge_case_rows
from tests.support.frames import collect_column_by_key, get_query_plan, collect_rows


def test_deduplication_ignores_only_ascii_case_and_handles_edge_cases(spark, tmp_path):
    docs = make_corpus_df(
        spark,
        [
            *enumerate(["Café", "CAFé", "CAFÉ", "cafe", "CAFE", "cafe "], 1),
            *edge_case_rows(10),
        ],
    )
    index = DigestIndex(spark, str(tmp_path))
    groups_by_doc_id = {
        row["doc_id"]: (row["keep_id"], row["group_size"])
        for row in collect_rows(index.admit(docs))
    }
    expected_duplicates = {
        1: (2, 2),
        2: (2, 2),
        4: (5, 2),
        5: (5, 2),
        10: (11, 2),
        11: (11, 2),
    }
    assert groups_by_doc_id == expected_duplicates | {
        doc_id: (doc_id, 1) for doc_id in (3, 6, 12, 13, 14, 15)
    }

    deduplicated_df = index.deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_column_by_key(deduplicated_df, "digest", "doc_id") == dict.fromkeys(
        (2, 3, 5, 6, 11, 12, 13, 14, 15), "digest"
    )


def test_reopened_index_deduplicates_against_earlier_batches(spark, tmp_path):
    index_dir = str(tmp_path / "the user's index")
    DigestIndex(spark, index_dir, buckets=3).admit(
        make_corpus_df(spark, [(n, f"text {n}") for n in range(50)])
    )
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    index = DigestIndex(spark, index_dir, buckets=9)
    batch_df = make_corpus_df(spark, [(70, "TEXT 7"), (71, "new"), (72, "New")])
    for _ in range(2):
        assert collect_column_by_key(index.admit(batch_df), "keep_id", "doc_id") == {
            70: 7,
            71: 72,
            72: 72,
        }
    assert (index.buckets, index.entries().count()) == (3, 51)
    for file in tmp_path.rglob("*.parquet"):
        digests = pq.read_table(file)["digest"].to_pylist()
        assert digests == sorted(digests)


def test_sort_merge_anti_join_shuffles_only_the_batch(spark, tmp_path):
    plan = get_query_plan(
        DigestIndex(spark, str(tmp_path), 5).unseen(
            spark.createDataFrame([(b"x",)], "digest binary")
        )
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
