"""End-to-end corpus pipeline tests on synthetic data. The "toxic" terms are made-up words."""

import random

import pyarrow as pa

import corpus_pipeline
from sessionworth.operators.small import create_small_dataframe
from sessionworth.sources.scratch import materialize
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
    write_table,
)


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path):
    rng = random.Random(0)
    words = {doc_id: generate_words(rng, 80, 400) for doc_id in range(100)}
    words |= {
        41: words[40],
        42: apply_random_edits(rng, words[40], 1),
        60: generate_words(rng, 20_000, 400),
    }
    base_texts = {
        doc_id: " ".join(doc_words) for doc_id, doc_words in words.items()
    } | {70: None, 71: ""}
    base_texts[None] = "a row without an id"
    texts = base_texts | {
        doc_id: f"grumbl {base_texts[doc_id]} snarfle grumbl" for doc_id in range(20)
    }
    texts |= {
        doc_id: f"{base_texts[doc_id]}\nSubscribe now" for doc_id in range(20, 30)
    }
    texts |= {
        doc_id: f"{texts[doc_id]}\nRare once toxic ones go"
        for doc_id in (0, *range(30, 39))
    }
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(0, 100, 2)]
    write_table(tmp_path, "labels", labels, doc_id=pa.int64(), toxic=pa.int32())
    items = [(0, " ".join(words[50][10:30])), (1, " ".join(words[60][:20]))]
    write_table(tmp_path, "benchmark", items, item_id=pa.int64(), text=pa.string())

    def build_rows(texts: dict) -> list[tuple]:
        rows = [*texts.items(), (99, texts[99])]
        return sorted(
            ((doc_id, text, text and len(text) or None) for doc_id, text in rows),
            key=repr,
        )

    docs_df = with_conflicting_columns(
        create_small_dataframe(
            spark, build_rows(texts), f"{DOCUMENT_SCHEMA}, n_chars long"
        )
    )
    expected_dtypes = docs_df.dtypes
    expected_changes = [
        (range(20), {}),
        ((), {doc_id: base_texts[doc_id] for doc_id in range(20, 30)}),
        ((41, 42), {}),
        ((50,), {}),
    ]
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), (dropped_ids, updated_texts) in zip(
        filter_stages, expected_changes, strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        } | updated_texts
        actual = docs_df.collect()
        assert docs_df.dtypes == expected_dtypes, name
        assert sorted((row[:3] for row in actual), key=repr) == build_rows(texts), name
        assert {row[3:] for row in actual} == {
            ("mine",) * len(CONFLICTING_COLUMN_NAMES)
        }, name

    packed_doc_ids = [
        row.doc_id
        for row in pack(spark, docs_df, str(tmp_path)).filter("piece = 0").collect()
    ]
    assert sorted(packed_doc_ids, key=repr) == sorted([*texts, 99], key=repr)


def test_empty_corpus_produces_no_chunks(spark, blank_dir):
    assert corpus_pipeline.run(spark, blank_dir).collect() == []
