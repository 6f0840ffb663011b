"""Vectorized word splitting for batches of texts, with words stored as UTF-8 byte offsets."""

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sessionworth.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    mix,
    ranges,
)

_SPACE = ord(" ")
_ALL_BYTES = bytes(range(256))

# Byte translation tables for word splitting. Each maps every separator to a space.
WHITE_SPACE_TABLE = re.sub(rb"[\t-\r]", b" ", _ALL_BYTES)
WHITE_SPACE_LOWER_TABLE = WHITE_SPACE_TABLE.lower()
ALPHANUMERIC_LOWER_TABLE = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", _ALL_BYTES.lower())

# Spans within a text, as zero-based offsets with exclusive ends.
SPANS_TYPE = (
    "array<struct<first_word: long, end_word: long, first_byte: long, end_byte: long>>"
)

# Multiplier for the polynomial hashes: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts.

    Word ``w`` is ``data[starts[w]:ends[w]]``; text ``t`` has words ``bounds[t]:bounds[t+1]``.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        translation_table: bytes = WHITE_SPACE_TABLE,
    ) -> "Words":
        """Split the texts into words. Null texts are treated as empty."""
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b" ".join([b"", *raw_texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        text_starts = (
            sizes_to_offsets(
                np.fromiter(map(len, raw_texts), np.int64, len(raw_texts)) + 1
            )
            + 1
        )
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that lies within one text."""
        return ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        lengths = self.ends - self.starts
        hashes = mix(self.heads) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_words] - 1) // 8
        word_index = np.repeat(long_words, extra_block_counts)
        block_index = ranges(1, extra_block_counts)
        blocks = self._octets[
            np.minimum(
                self.starts[word_index] + 8 * block_index, self.ends[word_index] - 8
            )
        ]
        block_hashes = mix(blocks + block_index.astype(np.uint64) * _HASH_MULTIPLIER)
        hashes[long_words] += np.add.reduceat(
            block_hashes, sizes_to_offsets(extra_block_counts)[:-1]
        )
        return mix(hashes)

    @cached_property
    def heads(self) -> np.ndarray:
        """Each word's prefix of up to eight bytes, as a little-endian uint64."""
        return (
            self._octets[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.ends - self.starts, 8)]
        )

    def gram_hashes(self, width: int) -> np.ndarray:
        """Hash the ``width``-word n-gram starting at each word, ignoring text boundaries."""
        ngram_hashes = self.hashes.copy()
        for shift in range(1, width):
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes[:-shift] += self.hashes[shift:]
        return mix(ngram_hashes)

    def strings(self, word_indices: np.ndarray | None = None) -> pa.Array:
        """Return the bytes of the given words, or of all words by default."""
        indices = np.arange(len(self.starts)) if word_indices is None else word_indices
        return self._words_and_gaps.take(2 * indices)

    def symbols(self) -> np.ndarray:
        """Dictionary-encode the words as collision-free integer ids starting at 1."""
        return self.strings().dictionary_encode().indices.to_numpy() + 1

    def phrases(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Return the bytes of each word range, with words joined by single spaces."""
        words = to_list_array(
            self.strings(ranges(starts, sizes)), sizes_to_offsets(sizes)
        )
        return pc.binary_join(words, pa.scalar(b" ", pa.large_binary()))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Merge overlapping or adjacent word ranges into one ``SPANS_TYPE`` array per text."""
        order = np.argsort(starts)
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        text_indices = self.text_of(starts)
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (starts[1:] > max_ends[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        starts = starts[is_span_start]
        ends = max_ends[np.roll(is_span_start, -1)]
        text_indices = text_indices[is_span_start]
        spans = to_struct_array(
            first_word=starts - self.bounds[text_indices],
            end_word=ends - self.bounds[text_indices],
            first_byte=self.starts[starts] - self.text_starts[text_indices],
            end_byte=self.ends[ends - 1] - self.text_starts[text_indices],
        )
        return to_list_array(spans, np.searchsorted(starts, self.bounds))

    @cached_property
    def _words_and_gaps(self) -> pa.Array:
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    @property
    def _octets(self) -> np.ndarray:
        """A zero-copy uint64 view of the eight bytes starting at each offset."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)


def find_minimisers(
    ngram_hashes: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the index of the minimum hash in the window at each start; ties go to the leftmost.

    Selection depends only on content, so identical text spans select the same relative offset.
    """
    minima = (ngram_hashes >> 32 << 32) | np.arange(len(ngram_hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        shift = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-shift], minima[shift:])
        current_size += shift
    return (minima[starts] & 0xFFFFFFFF).astype(np.int64)
