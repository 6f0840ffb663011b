"""Tests for benchmark decontamination."""

import numpy as np
import pyarrow as pa

from sessionworth.llm.decontamination import (
    BenchmarkNgramIndex,
    decontaminate,
    find_contamination,
)
from sessionworth.llm.words import Words
from sessionworth.operators.small import create_small_dataframe
from sessionworth.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.samples import documents


def test_benchmark_over_broadcast_limit_gives_same_matches(crowded, messy_dir):
    input_dfs = [
        read_table(crowded, messy_dir, name) for name in ("documents", "benchmark")
    ]
    assert_same_rows(
        find_contamination(*input_dfs, broadcast_bytes=400),
        find_contamination(*input_dfs),
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Words, "gram_hashes", lambda words, _: np.zeros(len(words.starts), "u8")
    )
    index = BenchmarkNgramIndex(
        pa.table({"item_id": ["x", "y"], "text": ["a b c", "d e"]}), 2
    )
    null_spans = pa.nulls(
        2, pa.list_(pa.struct({"first_word": pa.int64(), "end_word": pa.int64()}))
    )
    matches = index.search(pa.array(["c d a", "b q b c"]), null_spans).to_pylist()
    assert [(len(row["spans"]), row["item_ids"]) for row in matches] == [
        (0, []),
        (1, ["x"]),
    ]


def test_applies_contamination_threshold_and_removes_documents_or_spans(spark):
    items = [
        (10, "Secret"),
        (10, "secret!"),
        (9, "secret"),
        (None, "nameless"),
        (2, None),
    ]
    rows = [
        (1, "SECRET" + " ok" * 19),
        (2, "é, (secret)" + " ok" * 19),
        (2, "é, (secret)" + " ok" * 19),
        (None, "nameless"),
        (3, "secrets"),
        (4, None),
    ]
    benchmark_df = create_small_dataframe(spark, items, "item_id long, text string")
    flagged_df = find_contamination(documents(spark, rows), benchmark_df)
    assert [
        (r.n_words, r.n_hit, r.item_ids, r.contaminated, r.hits)
        for r in flagged_df.collect()
    ] == [
        (20, 1, ["10", "9"], True, "mine"),
        (21, 1, ["10", "9"], False, "mine"),
        (21, 1, ["10", "9"], False, "mine"),
        (1, 1, [], True, "mine"),
        (1, 0, [], False, "mine"),
        (0, 0, [], False, "mine"),
    ]
    assert [row[:2] for row in decontaminate(flagged_df).collect()] == [
        *rows[1:3],
        *rows[4:],
    ]
    cleaned_texts = [
        row.text for row in decontaminate(flagged_df, cut_spans=True).collect()
    ]
    assert cleaned_texts == ["é, ()" + " ok" * 19] * 2 + ["secrets", None]
