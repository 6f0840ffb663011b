"""Co-locate candidate duplicate passages in shards and remove the confirmed duplicates.

An index of the whole corpus does not fit in one task, and searching for every document in every
shard is quadratic. Passages are therefore sharded by content:

1. Each window of words has an *anchor*, its minimiser. Equal windows have equal anchors, so a
   window whose anchor occurs once in the corpus is unique and can be skipped.
2. Each shared anchor gets a routing key (``home``), the id of one of the text segments containing
   it. Consecutive windows with the same key are shuffled as one passage, keeping copies contiguous.
3. A matcher compares the actual words within each shard. Anchor hashes only determine routing.

An anchor too frequent for one shard is salted across several (the ``dealt`` column). Each shard
leaves only its own first copy of a window unresolved, and those few are deduplicated by a 128-bit
fingerprint.

Texts are shuffled once, into blocks that all steps reuse. No state is stored outside Spark's
lineage, so lost partitions are recomputed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from sessionworth.llm.arrays import mix, find_run_offsets
from sessionworth.llm.columns import remove_spans, count_span_words
from sessionworth.llm.tasks import repartition_into_blocks, configure_executors
from sessionworth.llm.words import SPANS_TYPE, Words, find_minimisers

# Takes a shard's passages and their document ranks, and returns the start and end word offsets of
# matches: spans of at least one window that also occur in a lower-ranked passage.
Matcher = Callable[[Words, np.ndarray], tuple[np.ndarray, np.ndarray]]

_ANCHOR_SCHEMA = "anchor long, stretch long, uses long"
_PASSAGE_SCHEMA = (
    "route long, dealt boolean, doc_id long, block long, first long, passage binary"
)
_MATCH_SCHEMA = (
    "doc_id long, block long, fingerprint binary, firsts array<long>, ends array<long>"
)
_MARKED_SCHEMA = f"doc_id long, text string, n_words long, spans {SPANS_TYPE}"

_SEGMENT_WORDS = 256
# A segment id (``stretch``) is the block id followed by this many bits for its index in the block.
_POSITION_BITS = 28


class TaskSizeLimits(NamedTuple):
    """Limits on how much data a task holds in memory at once. They do not affect results."""

    block_bytes: int = 2 << 20
    shard_bytes: int = 3 << 20
    anchor_uses: int = 256


def remove_duplicate_passages(
    documents: DataFrame,
    matcher: Matcher,
    width: int,
    anchor_words: int,
    sizes: TaskSizeLimits,
) -> DataFrame:
    """Remove every window of ``width`` words that also occurs in a document with a smaller id.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and the removed
    ``spans`` for every row.
    """
    if not 1 <= anchor_words <= width:
        raise ValueError("an anchor needs between one word and those of a window")
    configure_executors(documents.sparkSession)
    steps = _PassageDedupSteps(matcher, width, anchor_words, sizes)
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    blocks = repartition_into_blocks(
        texts, F.octet_length("text"), sizes.block_bytes
    ).groupBy("block")

    by_anchor = Window.partitionBy("anchor")
    shared_anchors = (
        blocks.applyInArrow(lambda block: steps.count_anchors(block), _ANCHOR_SCHEMA)
        .select(
            F.shiftright("stretch", _POSITION_BITS).alias("block"),
            "anchor",
            F.min("stretch").over(by_anchor).alias("home"),
            F.sum("uses").over(by_anchor).alias("uses"),
        )
        .filter("uses > 1")
    )
    shard_results = (
        blocks.cogroup(shared_anchors.groupBy("block"))
        .applyInArrow(
            lambda block, anchors: steps.send_passages(block, anchors), _PASSAGE_SCHEMA
        )
        .repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(steps.search_shards, _MATCH_SCHEMA)
    )
    is_matched = F.isnull("fingerprint")
    by_fingerprint = Window.partitionBy(
        "fingerprint", F.when(is_matched, F.col("block"))
    )
    repeats = (
        shard_results.withColumn("oldest", F.min("doc_id").over(by_fingerprint))
        .filter(is_matched | (F.col("doc_id") > F.col("oldest")))
        .select("block", "firsts", "ends")
    )
    marked = blocks.cogroup(repeats.groupBy("block")).applyInArrow(
        _mark_duplicate_spans, _MARKED_SCHEMA
    )
    return marked.select(
        "doc_id",
        remove_spans(F.col("text"), F.col("spans")).alias("text"),
        "n_words",
        count_span_words(F.col("spans")).alias("n_removed"),
        "spans",
    )


class _AnchorOccurrences(NamedTuple):
    """A block's anchor occurrences, each covering window starts ``first`` through ``last``."""

    anchor: np.ndarray
    first: np.ndarray
    last: np.ndarray
    doc_id: np.ndarray
    stretch: np.ndarray


@dataclass(frozen=True)
class _PassageDedupSteps:
    matcher: Matcher
    width: int
    anchor_words: int
    sizes: TaskSizeLimits

    def count_anchors(self, block: pa.Table) -> pa.Table:
        """Return one row per distinct anchor in a block, with its count and lowest segment id."""
        _, occurrences = self._uses(block)
        order = np.argsort(occurrences.anchor)
        run_offsets = find_run_offsets(occurrences.anchor[order])
        return pa.table(
            {
                "anchor": occurrences.anchor[order[run_offsets[:-1]]],
                "stretch": np.minimum.reduceat(
                    occurrences.stretch[order], run_offsets[:-1]
                ),
                "uses": np.diff(run_offsets),
            }
        )

    def send_passages(self, block: pa.Table, anchors: pa.Table) -> pa.Table:
        """Extract a block's passages with shared anchors and assign each a shard key, ``route``."""
        words, occurrences = self._uses(block)
        rows = (
            pc.index_in(occurrences.anchor, anchors["anchor"]).fill_null(-1).to_numpy()
        )
        shared_idx = np.flatnonzero(rows >= 0)
        occurrences, anchors = _AnchorOccurrences(
            *(column[shared_idx] for column in occurrences)
        ), anchors.take(rows[shared_idx])
        # Round up to a power of two so adjacent anchors of similar frequency get the same salt.
        skew_factor = np.maximum(anchors["uses"].to_numpy() / self.sizes.anchor_uses, 1)
        n_salts = np.exp2(np.ceil(np.log2(skew_factor))).astype(np.uint64)
        route = (
            mix(anchors["home"].to_numpy()) + mix(occurrences.stretch) % n_salts
        ).view(np.int64)

        run_offsets = find_run_offsets(
            route,
            n_salts > 1,
            occurrences.stretch,
            shared_idx - np.arange(len(shared_idx)),
        )
        run_starts = run_offsets[:-1]
        starts = words.starts[occurrences.first[run_starts]].tolist()
        ends = words.ends[
            occurrences.last[run_offsets[1:] - 1] + self.width - 1
        ].tolist()
        passages = [
            words.data[start:end] for start, end in zip(starts, ends, strict=True)
        ]
        return pa.table(
            {
                "route": route[run_starts],
                "dealt": n_salts[run_starts] > 1,
                "doc_id": occurrences.doc_id[run_starts],
                "block": occurrences.stretch[run_starts] >> _POSITION_BITS,
                "first": occurrences.first[run_starts],
                "passage": pa.array(passages, pa.binary()),
            }
        )

    def search_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield, per shard and document, a row of matches and one per unresolved fingerprint."""
        group_keys = ["doc_id", "block", "fingerprint"]
        for shard in _iter_shards(batches, self.sizes.shard_bytes):
            grouped = self._search(shard).group_by(group_keys, use_threads=False)
            aggregated = grouped.aggregate([("first", "list"), ("end", "list")])
            yield from aggregated.rename_columns(
                [*group_keys, "firsts", "ends"]
            ).to_batches()

    def _search(self, shard: pa.Table) -> pa.Table:
        """Return a shard's matches, then its unresolved windows, as block-relative word offsets."""
        words = Words.of(shard["passage"])
        doc_ids = shard["doc_id"].to_numpy()
        starts, ends = self.matcher(words, np.unique(doc_ids, return_inverse=True)[1])
        size = len(words.starts) + 1
        start_counts = np.bincount(starts, minlength=size)
        is_matched = (
            np.cumsum(start_counts - np.bincount(ends - self.width + 1, minlength=size))
            > 0
        )

        windows = words.window_starts(self.width)
        matched = np.flatnonzero(is_matched)
        run_offsets = find_run_offsets(
            matched - np.arange(len(matched)), words.text_of(matched)
        )
        is_salted = np.repeat(shard["dealt"].to_numpy(), words.counts)
        unresolved = windows[is_salted[windows] & ~is_matched[windows]]
        phrases = words.phrases(
            unresolved, np.full(len(unresolved), self.width)
        ).to_pylist()
        fingerprints = [None] * (len(run_offsets) - 1) + list(
            map(xxh3_128_digest, phrases)
        )

        first_window = np.append(matched[run_offsets[:-1]], unresolved)
        last_window = np.append(matched[run_offsets[1:] - 1], unresolved)
        passage_idx = words.text_of(first_window)
        shift = shard["first"].to_numpy()[passage_idx] - words.bounds[passage_idx]
        return pa.table(
            {
                "doc_id": doc_ids[passage_idx],
                "block": shard["block"].take(passage_idx),
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "first": first_window + shift,
                "end": last_window + self.width + shift,
            }
        )

    def _uses(self, block: pa.Table) -> tuple[Words, _AnchorOccurrences]:
        block_id = block["block"][0].as_py()
        block = _sort_block(block).slice(0, len(block) - block["doc_id"].null_count)
        words = Words.of(block["text"])
        windows = words.window_starts(self.width)
        ngram_hashes = words.gram_hashes(self.anchor_words)
        minimisers = find_minimisers(
            ngram_hashes, windows, self.width - self.anchor_words + 1
        )
        run_offsets = find_run_offsets(minimisers)
        first = windows[run_offsets[:-1]]
        last = windows[run_offsets[1:] - 1]
        doc_idx = words.text_of(first)
        segment_sizes = np.diff(
            find_run_offsets(doc_idx, (first - words.bounds[doc_idx]) // _SEGMENT_WORDS)
        )
        segment_ids = np.repeat(
            np.arange(len(segment_sizes)) + (block_id << _POSITION_BITS), segment_sizes
        )
        anchors = ngram_hashes[minimisers[run_offsets[:-1]]].view(np.int64)
        return words, _AnchorOccurrences(
            anchors, first, last, block["doc_id"].to_numpy()[doc_idx], segment_ids
        )


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block deterministically so word offsets agree across steps. Null ids sort last."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Regroup passages sorted by ``route`` into shards, without splitting any route."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        buffered = pa.Table.from_batches([*pending, batch])
        route_starts = find_run_offsets(buffered["route"].to_numpy())[:-1]
        cum_bytes = np.cumsum(pc.binary_length(buffered["passage"]).to_numpy())
        shard_starts = route_starts[
            find_run_offsets(cum_bytes[route_starts] // shard_bytes)[:-1]
        ]
        for start, end in pairwise(shard_starts):
            yield buffered[start:end]
        pending = buffered[shard_starts[-1] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _mark_duplicate_spans(block: pa.Table, repeats: pa.Table) -> pa.Table:
    block = _sort_block(block)
    words = Words.of(block["text"])
    spans = words.spans(
        *(pc.list_flatten(repeats[name]).to_numpy() for name in ("firsts", "ends"))
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text": block["text"],
            "n_words": words.counts,
            "spans": spans,
        }
    )
