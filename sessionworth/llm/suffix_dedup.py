"""Deduplication of long passages using sparse suffix arrays.

Only suffixes that start at a minimiser are indexed, about one in eighteen (Grabowski and
Raniszewski, 2015). Every duplicate of the minimum length contains such a suffix at the same offset
in each copy, so sorting the suffixes, comparing adjacent ones and extending matches in both
directions finds all duplicates.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from sessionworth.llm.arrays import sizes_to_offsets, distinct, find_run_offsets
from sessionworth.llm.shared_passages import TaskSizeLimits, remove_duplicate_passages
from sessionworth.llm.words import Words, find_minimisers


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    *,
    sizes: TaskSizeLimits = TaskSizeLimits(),
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur in an earlier document.

    The document with the smallest id keeps the passage. Words are split on ASCII whitespace and
    compared exactly.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and the removed
    ``spans`` for every input row; other columns are ignored. A null text has no words and stays
    null. Rows with the same id are not deduplicated against each other, and rows with a null id
    are left unchanged and excluded from matching.
    """
    anchor_words = max(1, min_words // 3)
    matcher = partial(extended_matches, min_words=min_words, anchor_words=anchor_words)
    return remove_duplicate_passages(documents, matcher, min_words, anchor_words, sizes)


def extended_matches(
    words: Words, ranks: np.ndarray, min_words: int, anchor_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end word offsets of matches with lower-ranked passages.

    Suffixes that are adjacent when sorted by right context may not be when sorted by left context,
    so both directions are indexed. Two suffixes match if their common left and right contexts
    together cover ``min_words`` words.
    """
    ngrams_per_window = min_words - anchor_words + 1
    ngram_hashes = words.gram_hashes(anchor_words)
    symbols = words.symbols()
    minimisers = distinct(
        find_minimisers(ngram_hashes, words.window_starts(min_words), ngrams_per_window)
    )
    passage_idx = words.text_of(minimisers)
    right = _SparseSuffixArray(
        symbols,
        minimisers,
        np.arange(min_words),
        words.bounds[passage_idx + 1] - minimisers,
    )
    left = _SparseSuffixArray(
        symbols,
        minimisers - 1,
        -np.arange(ngrams_per_window),
        minimisers - words.bounds[passage_idx],
    )

    is_match = np.zeros(len(symbols), bool)
    for left_length in range(ngrams_per_window):
        group_ids = right.groups(min_words - left_length) * len(
            minimisers
        ) + left.groups(left_length)
        order = np.argsort(group_ids)
        run_offsets = find_run_offsets(group_ids[order])
        rank = ranks[passage_idx[order]]
        min_rank = np.repeat(
            np.minimum.reduceat(rank, run_offsets[:-1]), np.diff(run_offsets)
        )
        is_match[minimisers[order[rank > min_rank]] - left_length] = True
    match_starts = np.flatnonzero(is_match)
    return match_starts, match_starts + min_words


class _SparseSuffixArray:
    """Sorted suffixes, read at ``offsets`` from ``starts`` for up to ``max_lengths`` words."""

    def __init__(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        offsets: np.ndarray,
        max_lengths: np.ndarray,
    ) -> None:
        suffixes = symbols.take(starts[:, None] + offsets, mode="clip")
        suffixes[np.abs(offsets) >= max_lengths[:, None]] = 0
        self._order = np.argsort(suffixes.view(f"S{suffixes.strides[0]}").ravel())
        suffixes = suffixes[self._order]
        matches_previous = (suffixes[1:] == suffixes[:-1]) & (suffixes[1:] > 0)
        self._common = np.logical_and.accumulate(matches_previous, axis=1).sum(axis=1)

    def groups(self, length: int) -> np.ndarray:
        """Return a group id per suffix, shared by suffixes with the same first ``length`` words."""
        group_ids = np.empty(len(self._order), np.int64)
        group_ids[self._order] = sizes_to_offsets(self._common < length)
        return group_ids
