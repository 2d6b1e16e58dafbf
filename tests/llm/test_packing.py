from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardsift.llm import jobs
from cardsift.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from cardsift.llm.packing_plan import SequenceLayout, SumIndex, best_fit, plan_layouts
from cardsift.llm.subwords import SubwordEncoder
from tests.llm.corpora import make_corpus_df, edge_case_rows, random_text
from tests.support.frames import read_table, collect_rows

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　\0aZ9é.'ß字😀<",
    "  ",
    " the",
    "'s",
    "'ll",
    "<|endoftext|>",
    "x" * 250,
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(jobs.resolve_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return SubwordEncoder(
        Path(jobs.resolve_tokenizer_path()).read_text(encoding="utf-8")
    )


def assert_same_token_ids(encoder, tokenizer, texts):
    ids = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [ids[row].tolist() for row in range(len(ids))] == expected


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(),
        max_size=8,
    )
)
def test_token_ids_match_reference_tokenizer(encoder, tokenizer, texts):
    assert_same_token_ids(encoder, tokenizer, texts)


def test_token_ids_match_for_every_fast_path_character(encoder, tokenizer):
    assert_same_token_ids(
        encoder,
        tokenizer,
        [f"x {c} a{c}a 1{c}1 .{c}. {c}{c}'s {c}\n y" for c in map(chr, range(0x800))],
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = Path(jobs.resolve_tokenizer_path()).with_name("word_bpe_49k.json")
    assert_same_token_ids(
        SubwordEncoder(path.read_text(encoding="utf-8")),
        Tokenizer.from_file(str(path)),
        ["A b\n c", ""],
    )


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**9)))
def test_plan_uses_each_piece_once_without_exceeding_capacity(histogram):
    used = Counter()
    for lengths, count in plan_layouts(histogram, 40):
        assert count > 0 and 0 < sum(lengths) <= 40
        for length in lengths:
            used[length] += count
    assert used == histogram


@given(st.lists(st.integers(1, 12), max_size=7), st.integers(1, 30))
def test_finds_complement_with_fewest_pieces_when_one_exists(piece_lengths, gap):
    subset_sums = {(0, 0)}
    for length in piece_lengths:
        subset_sums |= {
            (total + length, count + 1) for total, count in subset_sums if count < 3
        }
    complement = SumIndex(Counter(piece_lengths)).complement(gap)
    assert (complement and len(complement)) == min(
        (count for total, count in subset_sums if total == gap), default=None
    )
    assert not complement or (
        sum(complement) == gap and Counter(complement) <= Counter(piece_lengths)
    )


def test_exact_complements_use_fewer_sequences_than_best_fit():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert sum(layout.times for layout in best_fit(histogram, 100)) == 1100
    assert plan_layouts(histogram, 100) == [
        SequenceLayout((51, 26, 23), 600),
        SequenceLayout((27, 27, 23, 23), 300),
    ]


def assert_packed_without_gaps(pieces, capacity):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rng = Random(3)
    rows = [
        (n, random_text(rng, rng.randrange(40)) if n % 3 else "one length")
        for n in range(300)
    ] + edge_case_rows(1000)
    pieces_df = tokenize_into_pieces(
        make_corpus_df(spark, rows),
        jobs.resolve_tokenizer_path(),
        capacity=64,
        end_id=2,
    )
    packed_df = pack_pieces(
        pieces_df.withColumns(
            {name: pieces_df.piece for name in ("row", "offset", "shard")}
        ),
        64,
        10,
    )
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in collect_rows(assemble_sequences(packed_df))
    }
    packed_pieces = collect_rows(packed_df)
    assert_packed_without_gaps(packed_pieces, 64)

    actual = Counter(
        (
            p["doc_id"],
            p["piece"],
            p["start"],
            *sequences[p["sequence_id"]][p["offset"] :][: p["length"]],
        )
        for p in packed_pieces
    )
    expected = Counter()
    for doc_id, text in rows[:-1]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(reversed(range(len(ids), 0, -64))):
            expected[
                (doc_id, piece, max(end - 64, 0), *ids[max(end - 64, 0) : end])
            ] += 1
    assert actual == expected


def test_sample_corpus_packs_with_low_padding_overhead(spark, sample_dir, tokenizer):
    pieces = collect_rows(jobs.packing_layout(spark, sample_dir))
    texts = {row["doc_id"]: row["text"] for row in read_table(sample_dir, "documents")}
    ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }
    total_tokens = sum(map(len, ids.values()))
    assert sum(piece["length"] for piece in pieces) == total_tokens
    for piece in pieces:
        piece_token_ids = np.array(
            ids[piece["doc_id"]][piece["start"] :][: piece["length"]], "<u4"
        )
        assert piece["ids_crc32"] == zlib.crc32(piece_token_ids.tobytes())
    best_fit_count = sum(
        layout.times
        for layout in best_fit(Counter(piece["length"] for piece in pieces), 1024)
    )
    assert assert_packed_without_gaps(pieces, 1024) <= min(
        best_fit_count, 1.03 * total_tokens / 1024
    )


def test_raises_when_piece_exceeds_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )
