"""Tokenize documents into chunks of token ids that each fit in one training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sessionworth.llm.arrays import (
    sizes_to_offsets,
    get_or_build_cached,
    mix,
    ranges,
    iter_text_slices,
)
from sessionworth.llm.tasks import configure_executors

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")

# UTF-8 lead bytes of non-ASCII whitespace. Any other byte above 0x20 can start a word.
_WHITE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_WORD_START_TABLE = bytes(
    byte > ord(" ") and byte not in _WHITE_SPACE_LEAD_BYTES for byte in range(256)
)

# The word cache is a hash table of about 50 MB. Each slot stores a word, its length and token ids.
_SLOTS, _SLOT_BYTES, _SLOT_IDS = 1 << 20, 24, 12
_WORDS_PER_CALL = 200


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_chunks(
    documents: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    piece_tokens: int = 1024,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split it if it exceeds ``piece_tokens``.

    Only the first chunk of a document may be shorter than ``piece_tokens``. Returns ``doc_id``,
    ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). Special tokens that appear in a text are encoded as plain text.

    Each row is treated as a document, even with a null or duplicate id; other columns are ignored.
    A null or empty text produces only ``eos_token_id``.
    """
    configure_executors(documents.sparkSession)
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = get_or_build_cached(CachingTokenizer, tokenizer_broadcast.value)
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_text_slices(batch["text"]):
                ids, offsets = tokenizer.encode(texts)
                ids_with_eos = np.insert(ids, offsets[1:], eos_token_id)
                yield _split_into_chunks(
                    doc_ids, ids_with_eos, np.diff(offsets) + 1, piece_tokens
                )
                doc_ids = doc_ids[len(texts) :]

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize, _CHUNK_SCHEMA
    )


class CachingTokenizer:
    """A tokenizer that caches token ids per word when doing so cannot change the output.

    Byte-level tokenizers never merge across a word's leading space, so each word can be encoded
    independently. Other tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_words(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._slot_words = np.zeros((_SLOTS, _SLOT_BYTES // 8), np.uint64)
        self._slot_sizes = np.zeros(_SLOTS, np.uint8)
        self._slot_ids = np.zeros(
            (_SLOTS, _SLOT_IDS), np.min_scalar_type(len(self._token_bytes))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        utf8_texts = [text.decode(errors="replace").encode() for text in raw_texts]
        if not self._by_word:
            return self._encode_whole(utf8_texts)
        data = b"".join(utf8_texts)
        text_starts = sizes_to_offsets(np.fromiter(map(len, utf8_texts), np.int64))
        is_boundary = _word_start_mask(data, text_starts)
        is_boundary[text_starts] = True
        starts = np.flatnonzero(is_boundary)

        words = _to_binary_array(data, starts).dictionary_encode()
        word_codes = words.indices.to_numpy()
        unique_indices = np.empty(len(words.dictionary), np.int64)
        unique_indices[word_codes] = np.arange(len(word_codes))
        id_buffer, id_starts, token_counts = self._encode_words(
            data, starts[unique_indices], np.diff(starts)[unique_indices]
        )
        token_counts = token_counts[word_codes]
        ids = id_buffer[ranges(id_starts[word_codes], token_counts)]
        return ids, sizes_to_offsets(token_counts)[np.searchsorted(starts, text_starts)]

    def _encode_words(
        self, data: bytes, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a token id buffer, plus each word's start offset in it and token count.

        Cache misses are encoded and, if they fit, cached, evicting the slot's previous entry.
        """
        padded_bytes = np.frombuffer(data + bytes(_SLOT_BYTES), np.uint8)
        keys = sliding_window_view(padded_bytes, _SLOT_BYTES)[starts]
        keys *= np.arange(_SLOT_BYTES) < lengths[:, None]
        keys[:, -1] = np.minimum(lengths, _SLOT_BYTES)
        keys = keys.view(np.uint64)
        slots = (mix(keys).sum(axis=1) % _SLOTS).astype(np.int64)
        misses = np.flatnonzero(
            (self._slot_words.take(slots, axis=0) != keys).any(axis=1)
        )

        uncached_words = padded_bytes[ranges(starts[misses], lengths[misses])].tobytes()
        new_ids, offsets = self._encode_new(
            uncached_words, sizes_to_offsets(lengths[misses])
        )
        id_buffer = np.append(new_ids, self._slot_ids.take(slots, axis=0))
        id_starts = len(new_ids) + _SLOT_IDS * np.arange(len(slots))
        token_counts = self._slot_sizes[slots].astype(np.int64)
        id_starts[misses], token_counts[misses] = offsets[:-1], np.diff(offsets)

        cacheable = misses[
            (lengths[misses] < _SLOT_BYTES) & (token_counts[misses] <= _SLOT_IDS)
        ]
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        to_cache = cacheable[first_indices]
        self._slot_words[target_slots], self._slot_sizes[target_slots] = (
            keys[to_cache],
            token_counts[to_cache],
        )
        self._slot_ids[target_slots] = id_buffer.take(
            id_starts[to_cache, None] + np.arange(_SLOT_IDS), mode="clip"
        )
        return id_buffer, id_starts, token_counts

    def _encode_new(
        self, words: bytes, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for uncached words, batching those with a leading space."""
        is_batch_start = ~_word_start_mask(words, offsets)[offsets]
        is_batch_start[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_whole(
            [words[start:end] for start, end in pairwise(offsets[is_batch_start])]
        )
        return ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_whole(self, utf8_texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [text.decode() for text in utf8_texts]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), _TOKEN_ID_DTYPE
        )
        return ids, sizes_to_offsets(np.fromiter(map(len, encodings), np.int64))


def _splits_at_words(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
        and all(token["special"] for token in config["added_tokens"])
    )


def _word_start_mask(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return a ``len(data) + 1`` mask of the spaces that precede a word in the same text."""
    mask = np.zeros(len(data) + 1, bool)
    can_start_word = np.frombuffer(data.translate(_WORD_START_TABLE), bool)
    mask[:-2] = (np.frombuffer(data, np.uint8)[:-1] == ord(" ")) & can_start_word[1:]
    mask[offsets - 1] = False
    return mask


def _to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _split_into_chunks(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    chunk_counts = -(-sizes // max_tokens)
    doc_index = np.repeat(np.arange(len(sizes)), chunk_counts)
    chunk_index = ranges(0, chunk_counts)
    end = sizes[doc_index] - (chunk_counts[doc_index] - 1 - chunk_index) * max_tokens
    length = np.minimum(end, max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": _to_binary_array(
                ids, sizes_to_offsets(length) * _TOKEN_ID_DTYPE.itemsize
            ).cast(pa.binary()),
        }
    )
