"""A compressed word-level FM-index (Ferragina and Manzini, 2000) with vectorized search."""

import numpy as np

from sessionworth.llm.arrays import sizes_to_offsets


class WaveletTree:
    """A wavelet tree that answers rank queries using space close to the sequence's entropy.

    Frequent symbols get short codes. Each level is one bit vector, in the pointerless layout of
    Claude, Navarro and Ordóñez (2015).
    """

    def __init__(self, sequence: np.ndarray, counts: np.ndarray) -> None:
        weights = np.maximum(counts, 1)
        self._depths = np.maximum(np.ceil(np.log2(weights.sum() / weights)), 1).astype(
            np.uint8
        )
        self._paths = _build_prefix_codes(self._depths)
        self._levels: list[tuple[np.ndarray, int]] = []
        codes = self._paths.astype(np.uint32)[sequence]
        for level in range(self._depths.max()):
            codes = codes[: counts[self._depths > level].sum()]
            bits = (codes & (1 << level)) > 0
            left = codes.compress(~bits)
            self._levels.append((_build_rank_directory(bits), len(left)))
            codes = np.concatenate([left, codes.compress(bits)])
        alphabet = np.arange(len(counts))
        self._leaf_starts = self._descend(
            alphabet, np.zeros((1, len(counts)), np.int64)
        )[0]

    @property
    def nbytes(self) -> int:
        """Total size in bytes of the bit vectors and their rank directories."""
        return sum(directory.nbytes for directory, _ in self._levels)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each position in ``positions[:, i]``."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        depths = self._depths[symbols]
        order = np.argsort(depths, kind="stable")
        codes = self._paths[symbols[order]]
        offsets = positions.take(order, axis=1)
        for level, n_finished in enumerate(np.cumsum(np.bincount(depths))[:-1]):
            directory, zeros = self._levels[level]
            active_offsets = offsets[:, n_finished:]
            entry = directory.take(active_offsets >> 5)
            ones = (entry >> 32) + np.bitwise_count(
                entry & ((1 << (active_offsets & 31)) - 1)
            )
            active_offsets -= ones
            active_offsets += (codes[n_finished:] >> level & 1) * (
                zeros + ones - active_offsets
            )
        result = np.empty_like(offsets)
        result[:, order] = offsets
        return result


class FMIndex:
    """An FM-index over texts that are terminated by symbol 0 and belong to ranked documents.

    A pattern is represented by its range of suffix array rows. Suffixes are sorted only as deep
    as the longest pattern requires.
    """

    def __init__(
        self, text: np.ndarray, ranks: np.ndarray, longest_pattern: int
    ) -> None:
        suffix_array = _build_suffix_array(text, longest_pattern)
        counts = np.bincount(text)
        self.rows = len(text)
        self._first_rows = sizes_to_offsets(counts)
        self._preceding = WaveletTree(text[suffix_array - 1], counts)
        self._least_ranks = [
            ranks.astype(np.min_scalar_type(ranks.max()))[suffix_array]
        ]
        while len(child_ranks := self._least_ranks[-1]) > 1:
            self._least_ranks.append(np.minimum(child_ranks[:-1:2], child_ranks[1::2]))

    def prepend(self, symbols: np.ndarray, row_ranges: np.ndarray) -> np.ndarray:
        """Run one backward search step and return each extended pattern's half-open row range."""
        return self._first_rows[symbols] + self._preceding.rank(symbols, row_ranges)

    def occurs_before(self, row_ranges: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return whether each pattern occurs in a document whose rank is below the given rank."""
        found = np.zeros(len(ranks), bool)
        query_idx = np.arange(len(ranks))
        first = row_ranges[0]
        last = row_ranges[1] - 1
        unresolved = first <= last
        for min_ranks in self._least_ranks:
            query_idx = query_idx[unresolved]
            first = first[unresolved]
            last = last[unresolved]
            if not len(query_idx):
                break
            has_lower_rank = (
                np.minimum(min_ranks[first], min_ranks[last]) < ranks[query_idx]
            )
            found[query_idx] = has_lower_rank
            first, last = (first + 1) >> 1, (last - 1) >> 1
            unresolved = np.flatnonzero(~has_lower_rank & (first <= last))
        return found


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffix positions by at least their first ``depth`` symbols, using prefix doubling."""
    ranks, prefix_length = text.astype(np.int64), 1
    while True:
        rank_pairs = ranks << 32
        rank_pairs[:-prefix_length] += ranks[prefix_length:]
        order = np.argsort(rank_pairs)
        prefix_length = 2 * prefix_length
        if prefix_length >= depth:
            return order
        rank_pairs = rank_pairs[order]
        ranks[order] = sizes_to_offsets(rank_pairs[1:] != rank_pairs[:-1])


def _build_prefix_codes(depths: np.ndarray) -> np.ndarray:
    """Build LSB-first prefix codes whose leaves are the last nodes of each level."""
    codes = np.zeros(len(depths), np.int64)
    internal_nodes = np.zeros(1, np.int64)
    for level in range(depths.max()):
        leaves = np.flatnonzero(depths == level + 1)
        nodes = np.concatenate([internal_nodes, internal_nodes | (1 << level)])
        internal_nodes, codes[leaves] = np.split(nodes, [len(nodes) - len(leaves)])
    return codes


def _build_rank_directory(bits: np.ndarray) -> np.ndarray:
    """Pack each 32-bit block (low half) with the count of preceding set bits (high half)."""
    padded = np.pad(bits, (0, 32 - len(bits) % 32))
    blocks = np.packbits(padded, bitorder="little").view("<u4").astype(np.int64)
    return (sizes_to_offsets(np.bitwise_count(blocks))[:-1] << 32) | blocks
