"""Substring deduplication using matching statistics over one compressed FM-index per shard."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from sessionworth.llm.arrays import ranges
from sessionworth.llm.fm_index import FMIndex
from sessionworth.llm.shared_passages import TaskSizeLimits, remove_duplicate_passages
from sessionworth.llm.words import Words

# Passages are split into lanes of this many windows; each vectorized step advances all lanes.
_LANE_WINDOWS = 48


def remove_repeated_substrings(
    documents: DataFrame,
    min_words: int = 13,
    *,
    sizes: TaskSizeLimits = TaskSizeLimits()
) -> DataFrame:
    """Remove substrings of at least ``min_words`` words found in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected in the
    original input, not the text left after removal. Repeats within one document are ignored.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and the removed
    ``spans`` for every input row; other columns are ignored. A null text has no words and stays
    null. Rows with the same id are not deduplicated against each other, and rows with a null id
    are left unchanged and excluded from matching.
    """
    matcher = partial(long_matches, threshold=min_words)
    return remove_duplicate_passages(
        documents, matcher, min_words, max(1, min_words // 2), sizes
    )


def long_matches(
    words: Words, ranks: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end word offsets of matches with lower-ranked passages.

    A match has at least ``threshold`` words. The matching statistic at an end offset is the length
    that backward search matches from there. A short one rules out every window containing the
    unmatched substring, so each lane first probes a prefix of its last unresolved window and skips
    ahead if that prefix is not found.
    """
    symbols = words.symbols()
    text = np.insert(symbols, words.bounds[1:], 0)
    index = FMIndex(
        text, np.repeat(ranks, words.counts + 1), _LANE_WINDOWS + threshold - 1
    )
    full_interval = np.array([[0], [index.rows]])
    probe_words = (threshold + 2) // 3

    n_lanes = (words.counts - threshold) // _LANE_WINDOWS + 1
    lane_start = np.repeat(words.bounds[:-1], n_lanes) + _LANE_WINDOWS * ranges(
        0, n_lanes
    )
    window = np.minimum(
        lane_start + _LANE_WINDOWS - 1, np.repeat(words.bounds[1:], n_lanes) - threshold
    )
    rank = np.repeat(ranks, n_lanes)
    start = end = window + probe_words
    intervals = np.repeat(full_interval, len(lane_start), axis=1)
    match_starts, match_ends = [], []
    while len(lane_start):
        intervals = index.prepend(symbols[start - 1], intervals)
        found = index.occurs_before(intervals, rank)
        start = start - found
        is_probing = end - window < threshold
        probe_matched = is_probing & (start == window)
        stopped = ~found | (~is_probing & (start == lane_start))
        is_match = stopped & (end - start >= threshold)
        match_starts.append(start[is_match])
        match_ends.append(end[is_match])

        window = np.where(stopped, np.minimum(start, end - threshold) - 1, window)
        restart = stopped | probe_matched
        end = np.where(
            restart, window + np.where(probe_matched, threshold, probe_words), end
        )
        start = np.where(restart, end, start)
        active = np.flatnonzero(window >= lane_start)
        intervals = np.where(restart, full_interval, intervals).take(active, axis=1)
        lane_start, window, rank, start, end = (
            a[active] for a in (lane_start, window, rank, start, end)
        )
    return np.concatenate(match_starts), np.concatenate(match_ends)
