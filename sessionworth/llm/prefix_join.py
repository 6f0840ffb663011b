"""Exact set similarity join across clusters, using prefix filtering.

With each set's elements sorted by ascending frequency, two similar sets must share an element in
their prefixes (Xiao et al., 2008). Sets that only share boilerplate have prefixes made of rarer
elements, so they are pruned before candidate generation.

Sets already known to be connected form a cluster (the ``clan`` column), and only edges between
clusters are needed. Many small, mutually similar clusters would still produce a quadratic number
of edges. So while the estimated comparisons exceed the budget, each set first verifies its two best
candidates from small hash buckets (cells), and connected clusters are merged. The final pass always
compares all remaining candidates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionworth.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    mix,
    find_run_offsets,
)
from sessionworth.llm.columns import bind_once
from sessionworth.llm.tasks import repartition_into_blocks
from sessionworth.operators.components import connected_components
from sessionworth.operators.skew import aggregate_for_skew_join
from sessionworth.sources.scratch import materialize

_SHINGLE_FREQUENCY_SCHEMA = "block long, shingle long, holders long, token long"
_PREFIX_SCHEMA = (
    "token long, node long, clan struct<weight: long, node: long>, "
    "size long, remaining long, parities array<long>"
)
_BLOCK_SHINGLES = 1 << 18
_PARITY_WORDS = 8
_FIRST_CELL, _CELL_GROWTH = 8, 16


def verify_pairs(pairs: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the ``(node, neighbour)`` pairs whose full ``shingles`` meet the Jaccard threshold."""
    sets = sets.select("node", "shingles")
    joined = pairs.join(sets, "node").join(
        sets.toDF("neighbour", "others"), "neighbour"
    )
    overlap = F.size(F.array_intersect("shingles", "others")).cast("long")
    size_sum = F.size("shingles").cast("long") + F.size("others")
    is_similar = bind_once(
        overlap, lambda n: _meets_jaccard_threshold(n, size_sum, threshold_pct)
    )
    return joined.filter(is_similar).select(*pairs.columns)


def find_cross_cluster_edges(
    sets: DataFrame, threshold_pct: int, comparisons_per_set: int = 200
) -> Iterator[DataFrame]:
    """Yield batches of verified ``(node, neighbour)`` edges linking all clusters with similar sets.

    ``sets`` is a materialized table of ``node``, ``shingles`` and the cluster key ``clan``, a
    ``(weight, node)`` struct that should sort highest for the largest clusters. Their members are
    only looked up, never used as probes, so a huge cluster is not compared with itself.
    ``comparisons_per_set`` affects performance, not which clusters are connected.
    """
    entries = materialize(_build_prefix_index(sets, threshold_pct))
    budget = comparisons_per_set * sets.count()
    cell_size = _FIRST_CELL
    while True:
        entries = materialize(_add_token_group_stats(entries, threshold_pct))
        probes = materialize(entries.filter("seeks"))
        n_comparisons, max_group_size = probes.agg(
            F.sum("crowd"), F.max("crowd")
        ).first()
        if not n_comparisons:
            return
        if n_comparisons <= budget or max_group_size <= cell_size:
            pairs = _find_candidate_pairs(
                probes, entries, threshold_pct, cells=F.lit(1)
            )
            yield verify_pairs(
                pairs.select("node", "neighbour").distinct(), sets, threshold_pct
            )
            return

        pairs = _find_candidate_pairs(
            probes, entries, threshold_pct, cells=F.ceil(F.col("crowd") / cell_size)
        )
        candidate = F.struct("neighbour", "other_clan")
        tie_break = F.xxhash64("node", "neighbour")
        best_two = F.array(
            F.max_by(candidate, F.struct("other_clan", "closeness", tie_break)),
            F.max_by(candidate, F.struct("closeness", tie_break)),
        )
        candidates = pairs.groupBy("node", "clan").agg(
            F.array_distinct(best_two).alias("partners")
        )
        edges = materialize(
            verify_pairs(
                candidates.select("node", "clan", F.inline("partners")),
                sets,
                threshold_pct,
            )
        )
        yield edges.select("node", "neighbour")
        entries = _merge_clusters(entries, edges)
        cell_size = cell_size * _CELL_GROWTH


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, threshold_pct: int
) -> Column:
    """Check whether two sets have a Jaccard similarity of at least ``threshold_pct`` percent."""
    return 100 * overlap >= threshold_pct * (size_sum - overlap)


def _add_token_group_stats(entries: DataFrame, threshold_pct: int) -> DataFrame:
    """Add each entry's token group size (``crowd``) and whether it should probe (``seeks``)."""
    bounds = F.struct(F.max("clan").alias("top"), F.min("size").alias("least")).alias(
        "others"
    )
    stats = aggregate_for_skew_join(
        entries, "token", F.count("*").alias("crowd"), bounds
    )
    can_match = _meets_jaccard_threshold(
        F.col("remaining"), F.col("size") + F.col("others.least"), threshold_pct
    )
    is_probe = (F.col("clan") < F.col("others.top")) & can_match
    return (
        entries.drop("crowd")
        .join(stats, "token")
        .withColumn("seeks", is_probe)
        .drop("others")
    )


def _find_candidate_pairs(
    probes: DataFrame, entries: DataFrame, threshold_pct: int, cells: Column
) -> DataFrame:
    """Join within ``cells`` hash buckets per token and prune pairs using cheap overlap bounds."""
    cell = F.pmod(F.xxhash64("token", "node"), cells).alias("cell")
    pairs = probes.select("token", cell, F.struct("*").alias("a")).join(
        entries.select("token", cell, F.struct("*").alias("b")), ["token", "cell"]
    )
    a, b = F.col("a"), F.col("b")
    # Each differing parity bit implies at least one element in the symmetric difference.
    hamming_distance = sum(
        F.bit_count(a.parities[word].bitwiseXOR(b.parities[word]))
        for word in range(_PARITY_WORDS)
    )
    size_sum = a.size + b.size
    max_overlap = F.least(
        a.remaining, b.remaining, F.shiftright(size_sum - hamming_distance, 1)
    )
    return pairs.filter(
        (a.clan < b.clan)
        & _meets_jaccard_threshold(max_overlap, size_sum, threshold_pct)
    ).select(
        "a.node",
        "a.clan",
        b.node.alias("neighbour"),
        b.clan.alias("other_clan"),
        (1 - hamming_distance / size_sum).alias("closeness"),
    )


def _merge_clusters(entries: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel connected clusters with the maximum cluster key in their component."""
    components = connected_components(
        edges.selectExpr("clan.node", "other_clan.node AS neighbour")
    )
    clusters = edges.selectExpr("explode(array(clan, other_clan)) AS clan").distinct()
    labelled = materialize(
        clusters.join(components, F.col("clan.node") == F.col("node"))
    )
    max_keys = aggregate_for_skew_join(
        labelled, "leader", F.max("clan").alias("merged")
    )
    joined = entries.join(
        labelled.join(max_keys, "leader").select("clan", "merged"), "clan", "left"
    )
    return joined.withColumn("clan", F.coalesce("merged", "clan")).drop("merged")


def _build_prefix_index(sets: DataFrame, threshold_pct: int) -> DataFrame:
    blocks = repartition_into_blocks(sets, F.size("shingles"), _BLOCK_SHINGLES).groupBy(
        "block"
    )
    by_shingle = Window.partitionBy("shingle")
    shared_shingles = (
        blocks.applyInArrow(_count_shingle_frequencies, _SHINGLE_FREQUENCY_SCHEMA)
        .select(
            "block",
            "shingle",
            F.sum("holders").over(by_shingle).alias("holders"),
            F.bit_xor("token").over(by_shingle).alias("token"),
        )
        .filter("holders > 1")
    )
    return blocks.cogroup(shared_shingles.groupBy("block")).applyInArrow(
        lambda block, shingles: _compute_prefixes(block, shingles, threshold_pct),
        _PREFIX_SCHEMA,
    )


def _flatten_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's flattened shingles and the row index of each."""
    sets = block["shingles"].combine_chunks()
    return sets.flatten().to_numpy(), sets.value_parent_indices().to_numpy()


def _count_shingle_frequencies(block: pa.Table) -> pa.Table:
    """Count the sets containing each shingle. Shingles in the same sets share a ``token``."""
    shingles, rows = _flatten_shingles(block)
    order = np.argsort(shingles)
    run_offsets = find_run_offsets(shingles[order])
    node_hashes = mix(block["node"].to_numpy() + 1).view(np.int64)[rows[order]]
    return pa.table(
        {
            "block": np.full(len(run_offsets) - 1, block["block"][0].as_py()),
            "shingle": shingles[order[run_offsets[:-1]]],
            "holders": np.diff(run_offsets),
            "token": np.bitwise_xor.reduceat(node_hashes, run_offsets[:-1]),
        }
    )


def _compute_prefixes(
    block: pa.Table, shared_shingles: pa.Table, threshold_pct: int
) -> pa.Table:
    """Return each set's prefix tokens, with the number of shingles remaining from each token on."""
    shingles, rows = _flatten_shingles(block)
    sizes = np.bincount(rows, minlength=len(block))
    parities = np.zeros((len(block), _PARITY_WORDS), np.int64)
    np.bitwise_xor.at(
        parities, (rows, (shingles >> 6) % _PARITY_WORDS), 1 << (shingles & 63)
    )

    lookup_idx = (
        pc.index_in(shingles, shared_shingles["shingle"]).fill_null(-1).to_numpy()
    )
    rows = rows[lookup_idx >= 0]
    shared_shingles = shared_shingles.take(lookup_idx[lookup_idx >= 0])
    order = np.lexsort(
        (
            shared_shingles["token"].to_numpy(),
            shared_shingles["holders"].to_numpy(),
            rows,
        )
    )
    rows = rows[order]
    tokens = shared_shingles["token"].to_numpy()[order]
    remaining = sizes_to_offsets(np.bincount(rows))[rows + 1] - np.arange(len(rows))
    run_starts = find_run_offsets(rows, tokens)[:-1]
    run_starts = run_starts[
        100 * remaining[run_starts] >= threshold_pct * sizes[rows[run_starts]]
    ]
    rows = rows[run_starts]
    return pa.table(
        {
            "token": tokens[run_starts],
            "node": block["node"].take(rows),
            "clan": block["clan"].take(rows),
            "size": sizes[rows],
            "remaining": remaining[run_starts],
            "parities": to_list_array(
                parities[rows].ravel(), _PARITY_WORDS * np.arange(len(rows) + 1)
            ),
        }
    )
