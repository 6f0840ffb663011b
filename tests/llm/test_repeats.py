"""Tests for substring and suffix-array deduplication against a brute-force n-gram lookup."""

import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionworth.llm.fm_index import FMIndex, WaveletTree
from sessionworth.llm.shared_passages import TaskSizeLimits
from sessionworth.llm.substring_dedup import long_matches, remove_repeated_substrings
from sessionworth.llm.suffix_dedup import extended_matches, remove_repeated_passages
from sessionworth.llm.words import Words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_edge_case_corpus,
    generate_words,
)

OPERATORS = [remove_repeated_substrings, remove_repeated_passages]


def split(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def find_repeated_windows(
    rows: list[tuple[int, str | None]], width: int
) -> list[list[int]]:
    """Return, per row, the start offsets of word windows that also occur under a lower doc ID."""
    windows = [
        list(zip(*(split(text)[offset:] for offset in range(width))))
        for _, text in rows
    ]
    min_doc_ids = {}
    for (doc_id, _), doc_windows in zip(rows, windows, strict=True):
        min_doc_ids |= {
            window: min(doc_id, min_doc_ids.get(window, doc_id))
            for window in doc_windows
        }
    return [
        [
            start
            for start, window in enumerate(doc_windows)
            if min_doc_ids[window] < doc_id
        ]
        for (doc_id, _), doc_windows in zip(rows, windows, strict=True)
    ]


def test_words_and_hashes_are_consistent_with_whitespace_split():
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join("a" * size + suffix for size in range(30) for suffix in ("b", "\0")),
    ]
    words = Words.of(pa.array(texts))
    expected = [split(text) for text in texts]
    flat_words = [word for doc_words in expected for word in doc_words]
    assert words.strings().to_pylist() == flat_words
    assert words.counts.tolist() == list(map(len, expected))
    for codes in (words.hashes.tolist(), words.symbols().tolist()):
        assert (
            len(set(zip(flat_words, codes, strict=True)))
            == len(set(flat_words))
            == len(set(codes))
        )


def test_wavelet_tree_has_exact_ranks_and_is_smaller_than_fixed_width_encoding():
    rng = np.random.default_rng(0)
    sequence = rng.zipf(1.6, 50_000) % 4_000
    tree = WaveletTree(sequence, np.bincount(sequence))
    symbols = rng.choice(sequence, 300)
    positions = rng.integers(0, len(sequence) + 1, (1, 300))
    expected = [
        (sequence[:pos] == symbol).sum() for symbol, pos in zip(symbols, positions[0])
    ]
    assert tree.rank(symbols, positions)[0].tolist() == expected
    assert 8 * tree.nbytes < 12 * len(sequence)


def test_backward_search_counts_occurrences_and_detects_earlier_documents():
    text = np.array([1, 2, 1, 2, 0, 3, 1, 2, 3, 0])
    ranks = np.repeat([0, 1], 5)
    index = FMIndex(text, ranks, longest_pattern=4)
    cases = [([1, 2], 3, 0), ([1, 2, 3], 1, 1), ([2, 2], 0, 2), ([2, 3, 1], 0, 2)]
    for pattern, count, first_rank in cases:
        interval = np.array([[0], [index.rows]])
        for symbol in reversed(pattern):
            interval = index.prepend(np.array([symbol]), interval)
        assert interval[1, 0] - interval[0, 0] == count
        for rank in range(3):
            assert index.occurs_before(interval, np.array([rank]))[0] == (
                first_rank < rank
            )


@settings(deadline=None, max_examples=60)
@given(
    st.randoms(use_true_random=True), st.integers(1, 14), st.sampled_from([1, 2, 3, 50])
)
def test_both_matchers_find_exactly_the_repeated_windows(rng, width, vocab_size):
    source = generate_words(rng, 160, vocab_size)
    rows = [
        (
            rng.randrange(4),
            " ".join(
                apply_random_edits(rng, source, rng.randrange(8))[rng.randrange(130) :]
            ),
        )
        for _ in range(rng.randint(1, 7))
    ]
    words = Words.of(pa.array([text for _, text in rows]))
    ranks = np.array([r for r, _ in rows])
    expected = {
        doc_offset + start
        for doc_offset, starts in zip(words.bounds, find_repeated_windows(rows, width))
        for start in starts
    }
    suffix_matcher = partial(
        extended_matches, min_words=width, anchor_words=rng.randint(1, width)
    )
    for matcher in (partial(long_matches, threshold=width), suffix_matcher):
        matches = zip(*matcher(words, ranks), strict=True)
        assert {
            pos for start, end in matches for pos in range(start, end - width + 1)
        } == expected


@pytest.mark.parametrize("operator", OPERATORS)
def test_small_blocks_and_skewed_anchors_do_not_change_results(crowded, operator):
    shared_passage = " ".join(generate_words(random.Random(1), 90))
    rows = make_edge_case_corpus() + [
        (1_000 + i, f"n{i} {shared_passage}") for i in range(80)
    ]
    limits = TaskSizeLimits(block_bytes=20_000, shard_bytes=8_000, anchor_uses=2)
    result = operator(documents(crowded, rows), 9, sizes=limits).collect()
    result_by_id = {row.doc_id: row for row in result}
    assert len(result) == len(rows)
    for (doc_id, text), starts in zip(
        rows, find_repeated_windows(rows, 9), strict=True
    ):
        removed, actual = {
            start + offset for start in starts for offset in range(9)
        }, result_by_id[doc_id]
        assert split(actual.text) == [
            word for pos, word in enumerate(split(text)) if pos not in removed
        ]
        assert (actual.n_words, actual.n_removed) == (len(split(text)), len(removed))
        assert {
            pos
            for span in actual.spans
            for pos in range(span.first_word, span.end_word)
        } == removed


@pytest.mark.parametrize("operator", OPERATORS)
def test_handles_null_and_duplicate_ids_and_preserves_surrounding_whitespace(
    spark, operator
):
    rows = [
        (None, "a b c", "a b c"),
        (None, "p q r", "p q r"),
        (1, "a b c a b c", "a b c a b c"),
        (1, "a b c a b c", "a b c a b c"),
        (2, "é\n\na  b\tc\nend", "é\n\n\nend"),
        (2, "p q r a b c", "p q r "),
        (3, None, None),
    ]
    result_df = operator(documents(spark, [row[:2] for row in rows]), 3).select(
        "doc_id", "text"
    )
    expected = [(doc_id, expected_text) for doc_id, _, expected_text in rows]
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
