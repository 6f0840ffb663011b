"""Tests for tokenization round trips and for packing against sequential best-fit decreasing."""

import random
from bisect import bisect_left, insort
from collections import defaultdict
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sessionworth.llm import tokens
from sessionworth.llm.packing import assemble_sequences, pack_best_fit
from sessionworth.llm.plans import TOKENIZER
from sessionworth.llm.tokens import (
    CachingTokenizer,
    tokenize_into_chunks,
    tokenizer_path,
)
from sessionworth.operators.small import create_small_dataframe
from tests.llm.samples import documents, make_edge_case_corpus, with_conflicting_columns

EDGE_CASE_FRAGMENTS = [
    *" \n\t'sé1.漢🙂\u00a0\u0085\u2003\u3000\x1c",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
]


@cache
def encoders(name: str) -> tuple[CachingTokenizer, Tokenizer]:
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    reference_tokenizer.encode_special_tokens = True
    return (
        CachingTokenizer(Path(tokenizer_path(name)).read_text(encoding="utf-8")),
        reference_tokenizer,
    )


def reference_token_ids(text: str | None, name: str = TOKENIZER) -> list[int]:
    return encoders(name)[1].encode(text or "", add_special_tokens=False).ids


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def validate_and_count_sequences(rows: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = encoders(name)[0].encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
        reference_token_ids(t, name) for t in texts
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_SLOTS", 50)
    encoder = CachingTokenizer(
        Path(tokenizer_path(TOKENIZER)).read_text(encoding="utf-8")
    )
    slot_boundary_text = " ".join(
        "a" * size + suffix for size in range(18, 28) for suffix in "bc\0"
    )
    for text in [slot_boundary_text] * 2 + [
        text for _, text in make_edge_case_corpus()
    ]:
        assert encoder.encode(pa.array([text], pa.string()))[
            0
        ].tolist() == reference_token_ids(text)


def test_documents_round_trip_through_packed_sequences(spark):
    rows = make_edge_case_corpus()
    chunks_df = tokenize_into_chunks(
        documents(spark, rows), tokenizer_path(TOKENIZER), 2, piece_tokens=256
    )
    packed_df = pack_best_fit(chunks_df, 256)
    assignments = packed_df.drop("ids").collect()
    validate_and_count_sequences(assignments, 256)
    assert all(row.length == 256 for row in assignments if row.piece > 0)

    ids_by_chunk = {}
    for sequence in assemble_sequences(packed_df).collect():
        offsets = [chunk.offset for chunk in sequence.pieces[1:]]
        for chunk, ids in zip(
            sequence.pieces, np.split(np.frombuffer(sequence.ids, "<u4"), offsets)
        ):
            ids_by_chunk[chunk.doc_id, chunk.piece] = ids.tolist()
    ids_by_doc = defaultdict(list)
    for row in sorted(assignments, key=lambda row: row.piece):
        assert row.start == len(ids_by_doc[row.doc_id])
        ids_by_doc[row.doc_id] += ids_by_chunk[row.doc_id, row.piece]
    assert ids_by_doc == {
        doc_id: [*reference_token_ids(text), 2] for doc_id, text in rows
    }


def test_splits_only_oversized_documents_and_keeps_all_rows(spark):
    rows = [(1, " a" * 3), (2, " a" * 4), (3, " a" * 7), (None, None), (4, ""), (4, "")]
    chunks_df = tokenize_into_chunks(
        documents(spark, rows), tokenizer_path(TOKENIZER), 2, piece_tokens=4
    )
    expected = [(1, 0, 0, 4), (2, 0, 0, 1), (2, 1, 1, 4), (3, 0, 0, 4), (3, 1, 4, 4)]
    expected += [(None, 0, 0, 1), (4, 0, 0, 1), (4, 0, 0, 1)]
    assert [row[:4] for row in chunks_df.collect()] == expected


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: rng.randint(1, 128),
        lambda rng: rng.choice([37, 37, rng.randint(10, 70)]),
        lambda rng: 1,
    ],
    ids=["uniform", "one hot length", "all tiny"],
)
def test_packing_is_valid_and_within_one_percent_of_sequential_best_fit(crowded, draw):
    rng = random.Random(0)
    lengths = [draw(rng) for _ in range(3_000)]
    chunks_df = with_conflicting_columns(
        create_small_dataframe(crowded, [(length,) for length in lengths], "length int")
    )
    rows = (
        pack_best_fit(chunks_df, 128)
        .select("length", "sequence_id", "offset", "id")
        .collect()
    )
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert {row.id for row in rows} == {"mine"}
    assert validate_and_count_sequences(rows, 128) <= 1.01 * best_fit_decreasing(
        lengths, 128
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_best_fit(create_small_dataframe(spark, [(3,), (length,)], "length int"), 8)
