"""Tests that each deterministic query returns the same rows as its DuckDB reference SQL."""

import pytest

from sessionworth.features.table import summarize
from sessionworth.plans import (
    features,
    history,
    ingest,
    sessions,
)
from sessionworth.schema import VISIT_KEY
from sessionworth.sources.tables import read_table
from tests.running import run_selected_queries


@pytest.fixture(scope="module")
def on_shop_tables(request, spark, tiny_dir):
    return run_selected_queries(request, spark, tiny_dir)


@pytest.fixture(scope="module")
def on_odd_rows(request, crowded, odd_dir):
    return run_selected_queries(request, crowded, odd_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir)


def test_edge_case_data_covers_all_hot_key_types(crowded, odd_dir):
    sample = summarize(read_table(crowded, odd_dir, "train_events")).sample
    assert ("guest",) in sample.once_per(VISIT_KEY).hot_keys(["user_id"])
    assert ("s5hot",) in sample.once_per(VISIT_KEY).hot_keys(["user_session"])
    assert sample.hot_keys(["user_id", "start_order"])
