"""Tests for feature engineering and preprocessing, using a log small enough to verify by hand."""

import re
from math import log

import pytest
from pyspark.sql import functions as F

from sessionworth.features import sessions, users
from sessionworth.features.preparation import Preparation, prepare_logs
from sessionworth.features.table import (
    Lag,
    build_features,
    build_feature_table,
    summarize,
    expand_type_counts,
)
from sessionworth.functions.times import parse_time
from sessionworth.schema import LABEL, VISIT_KEY, Funnel
from sessionworth.sources.tables import read_table
from tests.comparing import assert_same_rows, index_by_key, to_records
from tests.samples import TEST, TRAIN, event, make_events_df, generate_edge_case_events

EVENT_TYPES = ["add_to_cart", "buy", "remove", "view"]
VISITS = [("s1", "u1"), ("s2", "u1"), ("s3", "u1"), ("s3", "u2")]
VISITS += [("s4", "u2"), ("s5", "u3"), ("s6", None)]
U1 = [2, 1, 0, 3]
U2 = [0, 0, 0, 3]
U3 = [0, 0, 1, 0]
EXPECTED_FEATURES = {
    "total_events": [4, 1, 2, 2, 1, 0, 1],
    "unique_products": [2, 1, 1, 1, 1, 0, 1],
    "unique_categories": [1, 1, 1, 1, 1, 0, 1],
    "type_counts": [
        [1, 1, 0, 2],
        [0, 0, 0, 1],
        [1, 0, 0, 1],
        [1, 0, 0, 1],
        [0, 0, 0, 1],
        U3,
        None,
    ],
    "session_duration_sec": [100, 0, 20, 20, None, 0, 0],
    "events_per_sec": [0.04, 1, 0.1, 0.1, None, 0, 1],
    "view_to_cart_rate": [1 / 3, 0, 0.5, 0.5, 0, 0, None],
    "cart_to_buy_rate": [0.5, 0, 0, 0, 0, 0, None],
    "product_diversity": [0.5, 1, 0.5, 0.5, 1, None, 1],
    "category_diversity": [0.25, 1, 0.5, 0.5, 1, None, 1],
    "start_hour": [10, 9, 23, 23, None, 12, 13],
    "start_day_of_week": [1, 0, 6, 6, None, 1, 1],
    "start_month": [6, 6, 6, 6, None, 7, 7],
    "session_value": [30, 5, 15, 15, 8, 2, 4],
    "user_avg_events": [2, 2, 2, 1.5, 1.5, 0, None],
    "user_type_counts": [U1, U1, U1, U2, U2, U3, None],
    # s3 is u2's first session. u2 sorts after u1, so u2's lag value applies to both s3 rows.
    "prev_session_value": [None, 30, None, None, 15, None, None],
}


@pytest.fixture(scope="module")
def prepared(spark):
    return prepare_logs(
        make_events_df(spark, TRAIN), make_events_df(spark, TEST).drop(LABEL)
    )


def test_features_match_hand_computed_values(prepared):
    rows = index_by_key(prepared[1], *VISIT_KEY)
    assert set(rows) == set(VISITS)
    assert prepared[1].columns == [*VISIT_KEY, *EXPECTED_FEATURES]
    assert {
        name: [rows[visit][name] for visit in VISITS] for name in EXPECTED_FEATURES
    } == EXPECTED_FEATURES


def test_shared_session_counts_twice_in_medians(prepared):
    assert prepared[0].medians == {
        "session_duration_sec": 10,
        "events_per_sec": 0.1,
        "view_to_cart_rate": 1 / 6,
        "cart_to_buy_rate": 0,
        "product_diversity": 0.75,
        "category_diversity": 0.75,
        "user_avg_events": 1.75,
        "prev_session_value": 22.5,
    }


def test_new_data_uses_training_event_types_and_medians(prepared):
    preparation, _, features_df = prepared
    rows = index_by_key(preparation.matrix(features_df), "user_session")
    names = preparation.feature_names
    t1, t2 = (
        dict(zip(names, rows[key]["features"], strict=True)) for key in ("t1", "t2")
    )
    assert preparation.event_types == EVENT_TYPES and len(t1) == 14 + 2 * len(
        EVENT_TYPES
    )
    assert (t1["view"], t1["remove"], t1["user_view_count"], t1["events_per_sec"]) == (
        1,
        0,
        1,
        0.5,
    )
    assert t1["session_duration_sec"] == pytest.approx(log(1 + 4))
    assert t2["session_duration_sec"] == pytest.approx(log(1 + 10))
    assert (t2["events_per_sec"], t2["start_hour"], t2["cart_to_buy_rate"]) == (
        0.1,
        -1,
        1,
    )
    assert t1["prev_session_value"] == t2["prev_session_value"] == 22.5


def test_time_lag_uses_saved_history_for_new_sessions(spark, tmp_path):
    test_df = make_events_df(
        spark, [*TEST, event("s3", "u1", "2025-08-01 00:00:00", value=1000.0)]
    )
    preparation, train_df, _ = prepare_logs(
        make_events_df(spark, TRAIN), test_df, Lag.TIME
    )
    rows = index_by_key(train_df, *VISIT_KEY)
    lag_values = [rows[visit]["prev_session_value"] for visit in VISITS]
    assert lag_values == [5, None, 30, None, 15, None, None]

    preparation.save(spark, str(tmp_path))
    loaded = Preparation.load(spark, str(tmp_path))
    features_df = loaded.features(loaded.summarize(test_df))
    actual = features_df.select(
        "user_session", "prev_session_value", "user_avg_events"
    ).collect()
    assert sorted(actual) == [("s3", 30, 1.5), ("t1", 15, 1.5), ("t2", None, 1)]


def test_funnel_event_types_are_case_sensitive_and_configurable(spark):
    events_df = make_events_df(
        spark,
        [event("s", kind=event_type) for event_type in ("VIEW", "CART", "CART", "BUY")],
    )
    assert sessions.compute_session_funnel(events_df).first() == ("s", 0, 0, 0, 0, 0)
    uppercase_funnel = Funnel("VIEW", "CART", "BUY")
    assert sessions.compute_session_funnel(events_df, uppercase_funnel).first() == (
        "s",
        1,
        2,
        1,
        1,
        1 / 3,
    )


def test_numeric_ids_sort_numerically(crowded):
    events_df = make_events_df(
        crowded, [event(str(i), "7", value=float(i)) for i in range(8, 20)]
    )
    numeric_df = events_df.withColumns(
        {name: F.col(name).cast("long") for name in VISIT_KEY}
    )
    actual = dict(
        build_features(numeric_df)
        .select("user_session", "prev_session_value")
        .collect()
    )
    assert actual == {8: None} | {i: i - 1 for i in range(9, 20)}


def test_builds_matrix_without_event_types_or_labels(spark):
    events_df = make_events_df(
        spark, [event("s", None, kind=None, product=None, category=None)]
    )
    preparation, train_df, _ = prepare_logs(events_df, events_df)
    assert preparation.matrix(train_df).first().features == [0, 0, 0] + [-1] * 11


def test_type_counts_expand_into_named_columns(prepared):
    row = (
        expand_type_counts(prepared[1], EVENT_TYPES)
        .filter("user_session = 's1'")
        .first()
    )
    assert (row.view, row.buy, row.user_add_to_cart_count) == (2, 1, 2)
    with pytest.raises(ValueError, match="ambiguous"):
        expand_type_counts(prepared[1], ["VIEW", "buy", "remove", "view"])


def test_event_numbering_preserves_rows_and_orders_by_session_and_time(crowded):
    events_df = make_events_df(crowded, generate_edge_case_events(1, 200))
    result_df = sessions.number_events_by_session(events_df)
    rows = sorted(to_records(result_df), key=lambda row: row["row_no"])
    sort_keys = [
        [(row[c] is None, row[c]) for c in ("user_session", "event_time")]
        for row in rows
    ]
    assert [row["row_no"] for row in rows] == list(range(1, events_df.count() + 1))
    assert sort_keys == sorted(sort_keys)
    expected_df = events_df.withColumn("event_time", parse_time("event_time"))
    assert_same_rows(result_df.select(events_df.columns), expected_df)


def test_paginated_session_lists_are_complete_and_sorted(crowded):
    rows = generate_edge_case_events(1, 400)
    visits = {(user, session) for *_, user, session, _ in rows}
    pairs = sorted(visit for visit in visits if None not in visit)
    expected = {
        user: [session for session_user, session in pairs if session_user == user]
        for user, _ in pairs
    }
    events_df = make_events_df(crowded, rows)
    session_lists = users.collect_session_ids(events_df).collect()
    assert {
        user: ids for user, ids, count in session_lists if count == len(ids)
    } == expected
    pages = {
        (user, page): ids
        for user, page, ids, _ in users.paginate_session_ids(events_df, 3).collect()
    }
    assert ("guest", 2) in pages and pages == {
        (user, offset // 3 + 1): ids[offset : offset + 3]
        for user, ids in expected.items()
        for offset in range(0, len(ids), 3)
    }


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_feature_plan_stays_distributed_and_in_the_jvm(crowded, odd_dir, capsys):
    plan = get_query_plan(
        build_features(read_table(crowded, odd_dir, "train_events")), capsys
    )
    assert not re.findall(
        "Python|Cartesian|NestedLoop|SinglePartition|SortMergeJoin", plan
    )
    assert re.search(r"hashpartitioning\(user_id#\d+, _run#", plan)


def test_events_are_scanned_twice_even_with_hot_keys(crowded, odd_dir):
    events_df = read_table(crowded, odd_dir, "train_events")
    rows_read = crowded.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    build_features(events_df.mapInArrow(count_rows, events_df.schema)).collect()
    assert rows_read.value == 2 * events_df.count()


def test_hot_session_distinct_counts_are_merged_from_partial_counts(crowded):
    rows = [
        event("crawler", product=f"p{i % 900}", category=f"c{i % 7}")
        for i in range(1_800)
    ]
    visits = summarize(
        make_events_df(crowded, rows + [event(f"s{i}") for i in range(1_000)])
    )
    assert visits.totals.agg(F.max("unique_products")).first()[0] < 200
    counts_df = (
        build_feature_table(visits)
        .groupBy("unique_products", "unique_categories")
        .count()
    )
    assert sorted(counts_df.collect()) == [(1, 1, 1_000), (900, 7, 1)]


def test_plan_column_count_is_independent_of_event_type_cardinality(spark, capsys):
    def count_plan_columns(num_types: int) -> list[int]:
        events_df = make_events_df(
            spark, [event(f"s{i % 50}", kind=f"t{i % num_types}") for i in range(1_000)]
        )
        features_df = build_features(events_df)
        counts_df = users.type_counts(events_df)
        assert {sum(row.type_counts) for row in features_df.collect()} == {20}
        assert [row.event_count for row in counts_df.collect()] == [
            1_000 // num_types
        ] * num_types
        plans = (get_query_plan(df, capsys) for df in (features_df, counts_df))
        return [len(set(re.findall(r"(\w+)#\d+", plan))) for plan in plans]

    assert count_plan_columns(1_000) == count_plan_columns(10)


def test_session_funnel_prunes_columns_and_pushes_down_filter(spark, tiny_dir, capsys):
    plan = get_query_plan(
        sessions.compute_session_funnel(read_table(spark, tiny_dir, "train_events")),
        capsys,
    )
    assert "ReadSchema: struct<event_type:string,user_session:string>" in plan
    assert "PushedFilters: [IsNotNull(user_session)]" in plan
