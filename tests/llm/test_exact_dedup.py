"""Tests for exact deduplication using content-defined chunk hashes."""

import random

from sessionworth.llm.exact_dedup import find_exact_duplicates
from sessionworth.llm.plans_sql import EXACT_DEDUP_SQL
from sessionworth.sources.tables import read_table
from tests.comparing import assert_same_rows, run_sql
from tests.llm.samples import documents, generate_words


def test_hash_collisions_do_not_cause_false_duplicates(crowded, messy_dir):
    docs_df = read_table(crowded, messy_dir, "documents")
    result_df = find_exact_duplicates(docs_df, chunk_sentences=2, hash_bits=2)
    assert_same_rows(result_df.drop("recipe"), run_sql(messy_dir, EXACT_DEDUP_SQL))


def test_insertion_changes_only_adjacent_chunks(spark):
    sentences = generate_words(random.Random(0), 2_000, 10**6)
    rows = [
        (1, ". ".join(sentences)),
        (2, ". ".join([*sentences[:700], "new", *sentences[700:]])),
    ]
    first, second = find_exact_duplicates(documents(spark, rows)).collect()
    assert first.kept and second.kept and len(first.recipe) > 60
    assert 0 < len(set(first.recipe) ^ set(second.recipe)) <= 3


def test_respects_chunk_order_and_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, "a.b"),
        (1, "A.B"),
        (None, "a.b"),
        (2, "b.a"),
        (None, "a.b.b"),
        (3, None),
        (4, ""),
    ]
    result = find_exact_duplicates(documents(spark, rows), chunk_sentences=1).collect()
    assert len(result) == 6
    assert {row[:4] for row in result} == {
        (1, 1, 2, True),
        (None, 1, 2, False),
        (2, 2, 1, True),
        (None, None, 1, True),
        (3, 4, 2, False),
        (4, 4, 2, True),
    }
