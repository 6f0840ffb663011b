"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

Documents with the same shingle set collapse into one *node*. Buckets are never capped or expanded
into all pairs. Each member is verified against its bucket's *pivot*, the most central member, and
joins the cluster (the ``clan`` column) of the highest-weight pivot it matches. Buckets whose
members all share a cluster need no further comparisons. Members of the remaining buckets go
through an exact prefix-filter join to find edges between clusters.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from sessionworth.llm.arrays import to_list_array, to_struct_array
from sessionworth.llm.columns import document_key
from sessionworth.llm.minhash import CirculantMinHash, iter_shingle_sets
from sessionworth.llm.prefix_join import find_cross_cluster_edges, verify_pairs
from sessionworth.llm.tasks import configure_executors
from sessionworth.operators.components import connected_components
from sessionworth.operators.key_filter import prefilter_by_keys
from sessionworth.operators.skew import aggregate_for_skew_join
from sessionworth.sources.scratch import materialize

_MAX_BROADCAST_DUPLICATES = 1_000_000


def find_near_duplicates(
    documents: DataFrame,
    shingle_size: int = 5,
    threshold_percent: int = 75,
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Group near-duplicates into connected components, keeping the smallest id in each.

    Two documents are connected when their shingle sets (see ``iter_shingle_sets``) have a Jaccard
    similarity of at least ``threshold_percent``. A lower threshold needs a ``minhash`` with more
    or shorter bands.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and the join key ``document``
    for every row; other columns are ignored. Texts that are null or have no words never match.
    Rows that share an id are each compared by their own text, and a null id ranks last.
    """
    configure_executors(documents.sparkSession)
    texts_df = documents.select("doc_id", "text")
    sketches_df = materialize(
        texts_df.select(
            document_key().alias("document"),
            _minhash_sketch(shingle_size, minhash).alias("sketch"),
        ).select("document", "document.doc_id", "sketch.*")
    )
    nodes_df = materialize(
        sketches_df.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.first("buckets").alias("buckets"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    members_df = materialize(_get_bucket_members(nodes_df))
    shingles_df = materialize(
        _load_shingle_sets(
            nodes_df.join(members_df, "node", "left_semi"), texts_df, shingle_size
        )
    )

    pivots_df = aggregate_for_skew_join(
        members_df, "bucket", F.max("clan").alias("pivot")
    )
    candidates_df = members_df.join(pivots_df, "bucket").selectExpr(
        "node", "pivot.node AS neighbour", "pivot"
    )
    pivot_edges_df = materialize(
        verify_pairs(
            candidates_df.filter("node <> neighbour").distinct(),
            shingles_df,
            threshold_percent,
        )
    )
    edges_df = pivot_edges_df.select("node", "neighbour")
    unresolved_df = materialize(
        _find_unresolved_nodes(members_df, pivot_edges_df).join(shingles_df, "node")
    )
    if not unresolved_df.isEmpty():
        edges_df = reduce(
            DataFrame.union,
            find_cross_cluster_edges(unresolved_df, threshold_percent),
            edges_df,
        )

    components_df = nodes_df.join(connected_components(edges_df), "node").select(
        "digest", "leader", "first_id"
    )
    min_ids_df = aggregate_for_skew_join(
        components_df, "leader", F.min("first_id").alias("component_id")
    )
    labels_df = nodes_df.join(
        components_df.join(min_ids_df, "leader").drop("first_id"), "digest", "left"
    )
    labels_df = materialize(labels_df.select("digest", "first_id", "component_id"))
    component_id = F.coalesce("component_id", "first_id", "doc_id")
    return sketches_df.join(labels_df, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "document",
    )


def drop_near_copies(documents: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Drop the rows of ``documents`` that ``find_near_duplicates`` marked as duplicates.

    Texts are shuffled only if there are more than a million duplicates to drop.
    """
    duplicates_df = materialize(groups_df.filter(~F.col("kept")).select("document"))
    if duplicates_df.count() <= _MAX_BROADCAST_DUPLICATES:
        duplicates_df = F.broadcast(duplicates_df)
    keyed_df = documents.select(
        F.struct("*").alias("row"), document_key().alias("document")
    )
    return keyed_df.join(duplicates_df, "document", "left_anti").select("row.*")


def _minhash_sketch(shingle_size: int, minhash: CirculantMinHash) -> Column:
    @F.arrow_udf("n_shingles long, digest binary, buckets array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, digests, signatures = [], [], []
        for shingles in iter_shingle_sets(texts, shingle_size):
            sizes.append(len(shingles))
            digests.append(xxh3_128_digest(shingles))
            signatures.append(minhash.signature(shingles))
        buckets = minhash.buckets(np.array(signatures)).ravel()
        return to_struct_array(
            n_shingles=pa.array(sizes, pa.int64()),
            digest=pa.array(digests, pa.binary()),
            buckets=to_list_array(buckets, minhash.bands * np.arange(len(texts) + 1)),
        )

    return sketch("text")


def _get_bucket_members(nodes_df: DataFrame) -> DataFrame:
    """Return the members of every bucket that contains more than one node.

    Each node starts as its own cluster, weighted by the total size of its shared buckets.
    """
    entries_df = nodes_df.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets_df = aggregate_for_skew_join(
        entries_df, "bucket", F.count("*").alias("crowd")
    ).filter("crowd > 1")
    weight = F.sum("crowd").over(Window.partitionBy("node")).alias("weight")
    return entries_df.join(shared_buckets_df, "bucket").withColumn(
        "clan", F.struct(weight, "node")
    )


def _load_shingle_sets(
    nodes_df: DataFrame, texts_df: DataFrame, shingle_size: int
) -> DataFrame:
    """Recompute each given node's ``shingles`` from its document with the smallest id."""

    @F.arrow_udf("digest binary, shingles array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = list(iter_shingle_sets(texts, shingle_size))
        return to_struct_array(
            digest=pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
            shingles=pa.array(shingle_sets, pa.list_(pa.int64())),
        )

    keys_df = materialize(nodes_df.selectExpr("node", "digest", "first_id AS doc_id"))
    shingles_df = prefilter_by_keys(texts_df, keys_df, "doc_id").select(
        "doc_id", compute_shingles("text").alias("set")
    )
    sources_df = shingles_df.selectExpr(
        "struct(doc_id, set.digest) AS source", "set.shingles"
    )
    matched_df = sources_df.join(
        keys_df.selectExpr("struct(doc_id, digest) AS source", "node"), "source"
    )
    return matched_df.dropDuplicates(["source"]).select("node", "shingles")


def _find_unresolved_nodes(
    members_df: DataFrame, pivot_edges_df: DataFrame
) -> DataFrame:
    """Return ``node`` and ``clan`` for members of buckets with an unverified cross-cluster pair."""
    best_pivots_df = pivot_edges_df.groupBy("node").agg(F.max("pivot").alias("pivot"))
    clusters_df = (
        members_df.filter("crowd > 2")
        .join(best_pivots_df, "node", "left")
        .select("bucket", "node", F.coalesce("pivot", "clan").alias("clan"))
    )
    is_mixed = (F.min("clan.node") < F.max("clan.node")).alias("is_mixed")
    mixed_buckets_df = aggregate_for_skew_join(clusters_df, "bucket", is_mixed).filter(
        "is_mixed"
    )
    return (
        clusters_df.join(mixed_buckets_df, "bucket").select("node", "clan").distinct()
    )
