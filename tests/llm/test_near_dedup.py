"""Tests for circulant MinHash and the similarity join, against a brute-force all-pairs baseline."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from sessionworth.llm.minhash import CirculantMinHash, iter_shingle_sets
from sessionworth.llm.near_dedup import drop_near_copies, find_near_duplicates
from sessionworth.llm.prefix_join import find_cross_cluster_edges
from sessionworth.llm.tasks import configure_executors
from sessionworth.operators.small import create_small_dataframe
from tests.llm.samples import documents, apply_random_edits, generate_words


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    return set(zip(*(words[offset:] for offset in range(5))))


def brute_force_similar_pairs(shingle_sets: list[set]) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 75 * len(shingle_sets[a] | shingle_sets[b])
    }


def connected_components(num_nodes: int, edges) -> list[int]:
    component_ids = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(component_ids[node] for node in edge)
        if low < high:
            component_ids = [
                low if component == high else component for component in component_ids
            ]
    return component_ids


def collect_similar_pairs(
    spark, texts: list[list[str]], clans: int, comparisons: int
) -> set[tuple]:
    configure_executors(spark)
    shingle_sets = iter_shingle_sets(pa.array(map(" ".join, texts)), 5)
    rows = [
        (i, hashes.tolist(), {"weight": 0, "node": i % clans})
        for i, hashes in enumerate(shingle_sets)
    ]
    schema = "node long, shingles array<long>, clan struct<weight: long, node: long>"
    edge_dfs = find_cross_cluster_edges(
        create_small_dataframe(spark, rows, schema), 75, comparisons
    )
    return {tuple(sorted(pair)) for df in edge_dfs for pair in df.collect()}


def make_near_duplicate_corpus(rng: random.Random) -> list[list[str]]:
    """Build a corpus with near duplicates above, below and exactly at the similarity threshold.

    It also includes shared boilerplate and a transitive chain of overlapping documents.
    """
    original, boilerplate, chain, boundary_case = (
        generate_words(rng, size, 10**9) for size in (90, 60, 500, 44)
    )
    return [
        *(apply_random_edits(rng, original, rng.randint(2, 4)) for _ in range(150)),
        *(
            boilerplate + generate_words(rng, rng.randint(6, 40), 10**9)
            for _ in range(120)
        ),
        *(chain[start : start + 100] for start in range(0, 400, 12)),
        *(boundary_case[:size] for size in (44, 34, 26)),
    ]


def test_signature_values_are_minima_of_circularly_shifted_permutation():
    minhash = CirculantMinHash(bands=3, band_rows=2, universe=97, seed=5)
    rng = np.random.RandomState(5)
    initial_perm = rng.permutation(97)
    circulant_perm = rng.permutation(97)
    elements = np.array([3, 40, 41, 96])
    expected = [
        np.roll(circulant_perm, shift)[initial_perm[elements]].min()
        for shift in range(6, 0, -1)
    ]
    assert minhash.signature(elements).tolist() == expected


def test_band_collision_rate_is_consistent_with_jaccard_similarity():
    rng = np.random.default_rng(0)
    minhash = CirculantMinHash()
    collisions = []
    for _ in range(300):
        union = rng.integers(-(2**63), 2**63, 400)
        signatures = [minhash.signature(union[50:]), minhash.signature(union[:-50])]
        left_buckets, right_buckets = minhash.buckets(np.array(signatures))
        collisions.append((left_buckets == right_buckets).sum())
    assert min(collisions) > 0
    assert abs(np.mean(collisions) / minhash.bands - 0.75**4) < 0.02


def test_short_texts_have_one_shingle_and_blank_texts_have_none():
    texts = [
        None,
        " ",
        "a b",
        "A\n b",
        "b a",
        "a b c d e",
        "a b c d e f",
        "x x x x x x x",
    ]
    shingle_sets = list(iter_shingle_sets(pa.array(texts), 5))
    assert list(map(len, shingle_sets)) == [0, 0, 1, 1, 1, 1, 2, 1]
    assert shingle_sets[2] == shingle_sets[3] != shingle_sets[4]


def test_prefix_join_finds_all_cross_cluster_edges(crowded):
    texts = make_near_duplicate_corpus(random.Random(3))
    expected = {
        (a, b)
        for a, b in brute_force_similar_pairs(list(map(shingles, texts)))
        if a % 7 != b % 7
    }
    assert collect_similar_pairs(crowded, texts, clans=7, comparisons=10**9) == expected


def test_dense_cluster_is_connected_by_sparse_subset_of_edges(spark):
    rng = random.Random(5)
    original = generate_words(rng, 200, 10**9)
    texts = make_near_duplicate_corpus(rng) + [
        apply_random_edits(rng, original, 3) for _ in range(600)
    ]
    all_edges = brute_force_similar_pairs(list(map(shingles, texts)))
    found_edges = collect_similar_pairs(spark, texts, 10**9, 100)
    assert (
        found_edges <= all_edges
        and len(found_edges) < 3 * len(texts) < len(all_edges) / 10
    )
    assert connected_components(len(texts), found_edges) == connected_components(
        len(texts), all_edges
    )


def test_components_match_brute_force_with_skewed_buckets(crowded):
    rng = random.Random(4)
    texts = make_near_duplicate_corpus(rng)
    texts += [texts[0]] * 150
    rng.shuffle(texts)
    expected = connected_components(
        len(texts), brute_force_similar_pairs(list(map(shingles, texts)))
    )
    result_df = find_near_duplicates(
        documents(crowded, list(enumerate(map(" ".join, texts))))
    )
    assert [
        row.component_id for row in result_df.orderBy("doc_id").collect()
    ] == expected


def test_handles_null_and_duplicate_ids(spark):
    rows = [(None, "a b"), (5, "A B"), (5, "A B"), (7, "a b"), (7, "c")]
    rows += [(None, "d"), (8, None), (9, "")]
    docs_df = documents(spark, rows)
    components_df = find_near_duplicates(docs_df)
    assert components_df.count() == len(rows)
    deduplicated_df = drop_near_copies(docs_df, components_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [row for row in rows if row[1] != "a b"]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
