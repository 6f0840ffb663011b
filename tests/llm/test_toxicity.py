"""Tests for the positive-unlabelled (PU) toxicity model. The "toxic" terms are made-up words."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sessionworth.llm.plans import toxicity_scores
from sessionworth.llm.pu_learning import SparseRows, fit_non_negative_pu, sigmoid
from sessionworth.llm.toxicity import ToxicityModel
from sessionworth.operators.small import create_small_dataframe
from tests.comparing import assert_same_rows, index_by_key
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_words, write_table

LABEL_SCHEMA = "doc_id long, toxic int"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def scores(spark, shop_dir) -> pa.Table:
    return toxicity_scores(spark, shop_dir).toArrow()


def test_unlabelled_positives_are_not_learned_as_negatives():
    rng = np.random.default_rng(0)
    y_true = rng.random(4_000) < 0.3
    is_labelled = y_true & (rng.random(4_000) < 0.1)
    features = np.column_stack([y_true, rng.random((4_000, 5)) < 0.3])
    examples = SparseRows(4_000, *np.nonzero(features), np.ones(features.sum()))
    weights, bias = fit_non_negative_pu(
        examples, is_labelled, ~is_labelled, 0.28, np.full(6, 1e-5)
    )
    assert ((sigmoid(examples.times(weights) + bias) >= 0.7) == y_true).all()


def test_held_out_precision_and_recall_meet_thresholds(scores, shop_dir):
    rows = index_by_key(scores, "doc_id")
    labels = pq.read_table(f"{shop_dir}/labels.parquet").to_pylist()
    assert len(rows) == pq.read_metadata(f"{shop_dir}/documents.parquet").num_rows
    for doc_id, row in rows.items():
        assert row["held_out"] == is_held_out(doc_id)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    held_out = [label for label in labels if is_held_out(label["doc_id"])]
    toxic_ids = {label["doc_id"] for label in held_out if label["toxic"]}
    flagged_ids = {
        label["doc_id"] for label in held_out if rows[label["doc_id"]]["predicted"]
    }
    assert len(toxic_ids & flagged_ids) >= max(
        0.8 * len(toxic_ids), 0.9 * len(flagged_ids)
    )


def test_held_out_labels_do_not_leak_into_scores(spark, scores, shop_dir, tmp_path):
    labels = pq.read_table(f"{shop_dir}/labels.parquet").to_pylist()
    flipped = [
        (row["doc_id"], row["toxic"] ^ is_held_out(row["doc_id"])) for row in labels
    ]
    write_table(tmp_path, "labels", flipped, doc_id=pa.int64(), toxic=pa.int32())
    (tmp_path / "documents.parquet").symlink_to(f"{shop_dir}/documents.parquet")
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), scores)


def test_generalizes_from_positives_to_unseen_word_forms_and_scores_edge_cases(crowded):
    rng = random.Random(0)
    rows = [(doc_id, " ".join(generate_words(rng, 60, 300))) for doc_id in range(400)]
    rows[:60] = [
        (doc_id, f"Grumbl{doc_id} {text} grumbl{doc_id}s!")
        for doc_id, text in rows[:60]
    ]
    rows += [rows[0], (None, "no id"), *enumerate(EDGE_CASE_TEXTS, 500)]
    labels = [
        *((doc_id, 1) for doc_id in range(25)),
        (0, 1),
        (None, 1),
        (100, None),
        (999, 1),
    ]
    model = ToxicityModel.fit(
        documents(crowded, rows),
        create_small_dataframe(crowded, labels, LABEL_SCHEMA),
        prior=0.15,
        max_positives=20,
        max_unlabelled=300,
    )
    text_with_toxic_suffix = " ".join(
        generate_words(rng, 5_000, 300) + ["grumbling"] * 30
    )
    scored = model.score(
        documents(crowded, [*rows, (-1, text_with_toxic_suffix)])
    ).collect()
    assert len(scored) == len(rows) + 1 and {row.kept for row in scored} == {"mine"}
    assert {row.doc_id for row in scored if row.predicted} == set(range(-1, 60))
    assert {row.score for row in scored if not row.text} == {
        min(row.score for row in scored)
    }


@pytest.mark.parametrize("labels", [[], [(1, 1), (7, 1), (8, 1)]])
def test_flags_no_documents_with_insufficient_training_data(spark, labels):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    scored_df = ToxicityModel.fit(
        docs_df, create_small_dataframe(spark, labels, LABEL_SCHEMA)
    ).score(docs_df)
    assert [(row.score, row.predicted) for row in scored_df.collect()] == [(0.5, 0)] * 2
