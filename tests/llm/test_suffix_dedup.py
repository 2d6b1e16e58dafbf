from __future__ import annotations

import hashlib
import re
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardsift.llm import jobs
from cardsift.llm.arrays import RaggedArray
from cardsift.llm.front_coding import merge_runs
from cardsift.llm.suffix_dedup import remove_repeated_passages
from cardsift.llm.suffixes import SuffixIndexer, merge_spans
from tests.llm.corpora import make_corpus_df, edge_case_rows, random_text
from tests.support.frames import assert_same_rows, read_table


def brute_force_dedup(rows, min_length):
    seen, results = set(), {}
    for doc_id, text in sorted(
        {doc_id: text for doc_id, text in rows if doc_id is not None}.items()
    ):
        content = (text or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - min_length + 1):
            if content[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"x" * min_length
            seen.add(content[start : start + min_length])
        results[doc_id] = {
            "doc_id": doc_id,
            "n_bytes": len(content),
            "spans": [
                {"start": span.start(), "end": span.end()}
                for span in re.finditer(b"x+", duplicate_mask)
            ],
            "kept": bytes(
                byte
                for byte, is_duplicate in zip(content, duplicate_mask)
                if not is_duplicate
            ),
        }
    return [results[doc_id] for doc_id, _ in rows if doc_id is not None]


def with_lcp_lengths(strings):
    return [
        (len(commonprefix([previous, string])), string)
        for previous, string in zip([b"", *strings], strings)
    ]


@given(
    st.lists(
        st.lists(st.text("\0ab", min_size=5, max_size=5).map(str.encode)).map(sorted),
        max_size=9,
    )
)
def test_loser_tree_merge_returns_sorted_strings_and_lcp_lengths(runs):
    encoded_runs = [
        iter([(lcp, string[lcp:]) for lcp, string in with_lcp_lengths(run)])
        for run in runs
    ]
    merged = list(merge_runs(encoded_runs, 5))
    assert [entry[1:] for entry in merged] == with_lcp_lengths(
        sorted(string for run in runs for string in run)
    )
    assert [
        [string for run_id, _, string in merged if run_id == index]
        for index in range(len(runs))
    ] == runs


@given(
    st.lists(st.text("\0ab", max_size=90), max_size=6),
    st.sampled_from([2, 5, 8, 13]),
    st.booleans(),
)
def test_sparse_suffix_array_finds_all_repeats_regardless_of_frequent_ngrams(
    texts, min_length, has_frequent_ngrams
):
    texts = [*texts, "ab" * min_length]
    doc_ids = np.arange(len(texts))
    content = RaggedArray.from_binary(pa.array(texts))
    indexer = SuffixIndexer(min_length)
    if has_frequent_ngrams:
        indexer = SuffixIndexer(
            min_length, indexer.routes(next(indexer.sample(doc_ids, content)))[::3]
        )
    entries = next(indexer.sample(doc_ids, content))
    runs = []
    spans = []
    for partition in filter(len, (entries[::2].copy(), entries[1::2].copy())):
        order, repeated_spans = indexer.sort_distinct(partition)
        runs.append(indexer.encode(partition[order]))
        spans.append(repeated_spans)
    actual = merge_spans(
        np.concatenate([*spans, indexer.repeats(*indexer.merge(runs))])
    ).tolist()
    expected = brute_force_dedup(list(enumerate(texts)), min_length)
    assert actual == [
        (row["doc_id"], span["start"], span["end"])
        for row in expected
        for span in row["spans"]
    ]


@pytest.mark.parametrize(
    "sizes",
    [{}, {"bucket_size": 150, "fan_out": 8}],
    ids=["one exchange", "several exchanges"],
)
def test_matches_brute_force(spark, sizes):
    rng = Random(4)
    source = random_text(rng, 300)
    phrase = "a line that is on a third of all pages, and almost but not quite a repeat"
    rows = [
        (n, f"{random_text(rng, 9)} {phrase} {random_text(rng, 9)}")
        for n in range(-100, 300)
    ]
    excerpts = (
        source[rng.randrange(900) :][: rng.randrange(80, 300)] for _ in range(60)
    )
    rows += [
        (n, excerpt + random_text(rng, 5)) for n, excerpt in enumerate(excerpts, 300)
    ]
    rows += [
        (400, "é" * 49 + "x"),
        (401, "é" * 49 + "x"),
        (402, "z" * 100),
        (403, "z" * 70_000),
        (404, "\0" * 101),
    ]
    rows += [
        *[(500 + n, source) for n in range(30)],
        *edge_case_rows(600),
        *[(700, random_text(rng, 60))] * 2,
    ]
    assert_same_rows(
        remove_repeated_passages(make_corpus_df(spark, rows), **sizes),
        brute_force_dedup(rows, 100),
    )


def test_matches_brute_force_on_sample_corpus(spark, sample_dir):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for row in brute_force_dedup(
            [
                (row["doc_id"], row["text"])
                for row in read_table(sample_dir, "documents")
            ],
            100,
        )
    ]
    assert_same_rows(jobs.repeated_passages(spark, sample_dir), expected)
