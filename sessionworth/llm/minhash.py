"""Shingle sets and their circulant MinHash signatures (Li and Li, 2022)."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_digest

from sessionworth.llm.arrays import distinct, get_or_build_cached, mix, iter_text_slices
from sessionworth.llm.words import WHITE_SPACE_LOWER_TABLE, Words

_SHINGLE_BATCH_SIZE = 1024


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words produces a
    single shingle, and a text with no words produces none.
    """
    for batch in iter_text_slices(texts):
        words = Words.of(batch, WHITE_SPACE_LOWER_TABLE)
        ngram_hashes = words.gram_hashes(shingle_size).view(np.int64)
        for start, end in pairwise(words.bounds.tolist()):
            if 0 < end - start < shingle_size:
                yield np.frombuffer(xxh3_64_digest(words.hashes[start:end]), np.int64)
            else:
                yield distinct(ngram_hashes[start : max(start, end - shingle_size + 1)])


class CirculantMinHash(NamedTuple):
    """Computes MinHash signatures of length ``bands * band_rows`` from only two permutations.

    The first permutation shuffles the universe once. Signature element k is the set's minimum
    under the second permutation, circularly shifted by k. With the defaults, two sets with Jaccard
    similarity 0.75 have about a one in four million chance of sharing no LSH band.
    """

    bands: int = 40
    band_rows: int = 4
    universe: int = 1 << 22
    seed: int = 42

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a shingle set."""
        permutation, shifts = get_or_build_cached(_build_permutations, self)
        positions = permutation[shingles % self.universe]
        minima = np.full(shifts.shape[1], self.universe, np.int32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            np.minimum(
                minima,
                shifts[positions[start : start + _SHINGLE_BATCH_SIZE]].min(0),
                out=minima,
            )
        return minima

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per signature and band, seeded with the band index."""
        rows = signatures.reshape(-1, self.bands, self.band_rows).astype(np.uint64)
        keys = mix(np.arange(self.bands))
        for row in range(self.band_rows):
            keys = mix(keys + rows[:, :, row])
        return keys.view(np.int64)


def _build_permutations(family: CirculantMinHash) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a sliding-window view of the second.

    Row ``i`` of the view holds the second permutation's value at ``i`` under every shift.
    """
    rng = np.random.RandomState(family.seed)
    signature_length = family.bands * family.band_rows
    initial_perm = np.arange(family.universe, dtype=np.int32)
    circulant_perm = np.arange(-signature_length, family.universe, dtype=np.int32)
    rng.shuffle(initial_perm)
    rng.shuffle(circulant_perm[signature_length:])
    circulant_perm[:signature_length] = circulant_perm[-signature_length:]
    return initial_perm, sliding_window_view(circulant_perm, signature_length)
