"""Detect benchmark contamination in training documents with a broadcast n-gram hash set."""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionworth.llm.arrays import (
    to_list_array,
    to_struct_array,
    distinct,
    ranges,
    find_run_offsets,
    iter_text_slices,
)
from sessionworth.llm.columns import document_key, remove_spans, count_span_words
from sessionworth.llm.tasks import configure_executors
from sessionworth.llm.words import ALPHANUMERIC_LOWER_TABLE, SPANS_TYPE, Words
from sessionworth.sources.scratch import materialize

_HITS_SCHEMA = f"n_words long, spans {SPANS_TYPE}, item_ids array<string>"
_ITEMS_SCHEMA = pa.schema({"item_id": pa.string(), "text": pa.large_string()})
_FILTER_SLOTS_PER_NGRAM = 16


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_percent: int = 5,
    *,
    broadcast_bytes: int = 16 << 20,
) -> DataFrame:
    """Annotate each document with the word spans that match a benchmark n-gram.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An n-gram is
    ``ngram_size`` consecutive words of a benchmark item ``(item_id, text)``, or the whole item if
    it is shorter. Every hash match is verified against the actual words.

    Returns every row with ``n_words``, ``n_hit``, the matched ``spans``, the matched ``item_ids``
    as sorted strings, and ``contaminated``, which is true if there are matches and they cover at
    least ``min_percent`` of the words. Existing columns with those names are overwritten and all
    others are preserved. Null texts have no words. Item ids are deduplicated and exclude nulls.

    Each broadcast covers at most ``broadcast_bytes`` of benchmark text, plus one item. A benchmark
    within that limit needs no shuffle; a larger one takes one scan per batch and a join.
    """
    spark = documents.sparkSession
    configure_executors(spark)
    keyed_df = documents.select(
        F.struct("*").alias("row"), document_key().alias("document")
    )
    empty_spans = F.array().cast(SPANS_TYPE)
    empty_item_ids = F.array().cast("array<string>")

    broadcast_index, hit_dfs = None, []
    for items in _split_benchmark(benchmark, broadcast_bytes):
        if broadcast_index is not None:
            hits_df = keyed_df.select(
                "document", _scan(broadcast_index, empty_spans).alias("hits")
            )
            hit_dfs.append(materialize(hits_df.filter(F.size("hits.spans") > 0)))
            broadcast_index.destroy()
        broadcast_index = spark.sparkContext.broadcast(
            BenchmarkNgramIndex(items, ngram_size)
        )

    if hit_dfs:
        agg_exprs = (
            F.flatten(F.collect_list(f"hits.{name}")).alias(name)
            for name in ("spans", "item_ids")
        )
        previous_hits_df = (
            reduce(DataFrame.union, hit_dfs).groupBy("document").agg(*agg_exprs)
        )
        keyed_df = keyed_df.join(previous_hits_df, "document", "left")
    else:
        keyed_df = keyed_df.withColumns(
            {"spans": empty_spans, "item_ids": empty_item_ids}
        )

    n_words = F.col("hits.n_words")
    n_hit = count_span_words(F.col("hits.spans"))
    item_ids = F.array_union("hits.item_ids", F.coalesce("item_ids", empty_item_ids))
    annotated_row = (
        F.col("row")
        .withField("n_words", n_words)
        .withField("n_hit", n_hit)
        .withField("spans", F.col("hits.spans"))
        .withField("item_ids", F.sort_array(item_ids))
        .withField("contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * n_words))
    )
    scanned_df = keyed_df.withColumn("hits", _scan(broadcast_index, F.col("spans")))
    return scanned_df.select(annotated_row.alias("row")).select("row.*")


def decontaminate(annotated_df: DataFrame, *, cut_spans: bool = False) -> DataFrame:
    """Drop rows flagged by ``find_contamination``; optionally cut matched spans from the rest."""
    clean_df = annotated_df.filter(~F.col("contaminated"))
    if cut_spans:
        return clean_df.withColumn("text", remove_spans(F.col("text"), F.col("spans")))
    return clean_df


def _split_benchmark(benchmark: DataFrame, batch_bytes: int) -> Iterator[pa.Table]:
    """Yield the benchmark in size-limited batches. Always yields at least one batch."""
    items_df = benchmark.filter("text <> ''").select(
        F.col("item_id").cast("string"), "text"
    )
    batch, size_bytes = [], 0
    for item in items_df.toLocalIterator():
        if size_bytes >= batch_bytes:
            yield pa.Table.from_pylist(batch, _ITEMS_SCHEMA)
            batch, size_bytes = [], 0
        batch.append(item.asDict())
        size_bytes += len(item.text.encode())
    yield pa.Table.from_pylist(batch, _ITEMS_SCHEMA)


def _scan(broadcast_index: Broadcast, previous_spans: Column) -> Column:
    """Search ``row.text`` for benchmark n-grams and merge in the spans from previous scans."""

    @F.arrow_udf(_HITS_SCHEMA)
    def scan(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results, offset = [], 0
        for batch in iter_text_slices(texts):
            results.append(
                broadcast_index.value.search(batch, spans.slice(offset, len(batch)))
            )
            offset += len(batch)
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic, or filter pushdown on its result would evaluate it again.
    return scan.asNondeterministic()(F.col("row.text"), previous_spans)


class _NgramHashSet(NamedTuple):
    """Distinct n-grams of one width, sorted by hash. Each maps to a range of ``items``."""

    width: int
    sieve: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray


class BenchmarkNgramIndex:
    """An n-gram index over a batch of benchmark items, with one hash set per n-gram width."""

    def __init__(self, items: pa.Table, ngram_size: int) -> None:
        self._ids = items["item_id"].combine_chunks()
        self._words = Words.of(items["text"], ALPHANUMERIC_LOWER_TABLE)
        widths = np.minimum(self._words.counts, ngram_size)
        symbols = self._words.symbols()
        self._sets = [
            self._hash_set(np.flatnonzero(widths == width), width, symbols)
            for width in distinct(widths[widths > 0]).tolist()
        ]

    def search(self, texts: pa.Array, previous_spans: pa.ListArray) -> pa.StructArray:
        """Return a ``_HITS_SCHEMA`` struct for each text, merging in ``previous_spans``."""
        words = Words.of(texts, ALPHANUMERIC_LOWER_TABLE)
        offsets = np.repeat(
            words.bounds[:-1], previous_spans.value_lengths().fill_null(0).to_numpy()
        )
        starts = [offsets + previous_spans.flatten().field("first_word").to_numpy()]
        ends = [offsets + previous_spans.flatten().field("end_word").to_numpy()]
        text_item_pairs = [np.zeros(0, np.int64)]
        for ngrams in self._sets:
            positions, ngram_ids = self._verified_hits(words, ngrams)
            starts.append(positions)
            ends.append(positions + ngrams.width)
            text_idx, ngram_idx = np.divmod(
                distinct(words.text_of(positions) << 32 | ngram_ids), 1 << 32
            )
            item_counts = (
                ngrams.item_bounds[ngram_idx + 1] - ngrams.item_bounds[ngram_idx]
            )
            items = ngrams.items[ranges(ngrams.item_bounds[ngram_idx], item_counts)]
            text_item_pairs.append(np.repeat(text_idx, item_counts) << 32 | items)

        text_idx, item_idx = np.divmod(
            distinct(np.concatenate(text_item_pairs)), 1 << 32
        )
        ids = self._ids.take(item_idx)
        text_idx = text_idx[ids.is_valid().to_numpy(zero_copy_only=False)]
        return to_struct_array(
            n_words=words.counts,
            spans=words.spans(np.concatenate(starts), np.concatenate(ends)),
            item_ids=to_list_array(
                ids.drop_null(), np.searchsorted(text_idx, np.arange(len(texts) + 1))
            ),
        )

    def _hash_set(
        self, items: np.ndarray, width: int, symbols: np.ndarray
    ) -> _NgramHashSet:
        starts = ranges(
            self._words.bounds[items], self._words.counts[items] - width + 1
        )
        hashes = self._words.gram_hashes(width)[starts].view(np.int64)
        order = np.argsort(hashes)
        starts, hashes = starts[order], hashes[order]
        offsets = find_run_offsets(*(symbols[starts + i] for i in range(width)))
        prefilter = np.zeros(
            1 << (_FILTER_SLOTS_PER_NGRAM * len(offsets)).bit_length(), bool
        )
        prefilter[hashes & (len(prefilter) - 1)] = True
        item_idx = self._words.text_of(starts)
        return _NgramHashSet(
            width,
            prefilter,
            hashes[offsets[:-1]],
            starts[offsets[:-1]],
            offsets,
            item_idx,
        )

    def _verified_hits(
        self, words: Words, ngrams: _NgramHashSet
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position in ``words`` and the n-gram id of each exact match."""
        hashes = words.gram_hashes(ngrams.width).view(np.int64)
        positions = np.flatnonzero(ngrams.sieve[hashes & (len(ngrams.sieve) - 1)])
        positions = positions[
            positions + ngrams.width <= words.bounds[words.text_of(positions) + 1]
        ]
        lower_bounds = np.searchsorted(ngrams.hashes, hashes[positions])
        counts = (
            np.searchsorted(ngrams.hashes, hashes[positions], side="right")
            - lower_bounds
        )
        positions = np.repeat(positions, counts)
        ngram_ids = ranges(lower_bounds, counts)
        widths = np.full(len(positions), ngrams.width)
        expected = self._words.phrases(ngrams.firsts[ngram_ids], widths)
        is_match = pc.equal(words.phrases(positions, widths), expected).to_numpy(
            zero_copy_only=False
        )
        return positions[is_match], ngram_ids[is_match]
