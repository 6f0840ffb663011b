"""Tests for exactly-once processing in streams and incremental tables after a crash or replay."""

import threading
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sessionworth.features.table import Lag, build_features, summarize
from sessionworth.incremental.tables import FeatureTable, SessionTable, UserTable
from sessionworth.learning.stack import Stack
from sessionworth.learning.trees import TreeSetting
from sessionworth.operators import key_filter
from sessionworth.plans import streams
from sessionworth.schema import VISIT_KEY
from sessionworth.sources.store import TableStore
from sessionworth.streaming import jobs
from sessionworth.streaming.arrivals import read_event_stream, run_available_now
from sessionworth.streaming.sink import read_current
from tests.comparing import assert_same_rows
from tests.samples import event, make_events_df, generate_edge_case_events

STREAM_QUERIES = [
    streams.stream_ingest_events,
    streams.stream_session_features,
    streams.stream_user_profiles,
    streams.stream_latest_user_value,
    streams.stream_score_sessions,
]


@pytest.fixture
def feed(crowded, tmp_path):
    """Return a helper that appends events, then runs a job from its checkpoint until caught up."""

    def append_and_run(job, *rows):
        input_dir = str(tmp_path / "inbox")
        if rows:
            make_events_df(crowded, rows).write.parquet(input_dir, mode="append")
        run_available_now(
            crowded, job(read_event_stream(crowded, input_dir), str(tmp_path))
        )
        return str(tmp_path)

    return append_and_run


def crash_at_commit(patch, after: bool):
    """Patch TableStore.commit to raise just before or just after committing."""
    original_commit = TableStore.commit

    def failing_commit(store, **progress):
        if after:
            original_commit(store, **progress)
        raise ConnectionError("the cluster went away")

    patch.setattr(TableStore, "commit", failing_commit)


def make_delivery_batch(spark, epoch_seconds, *rows):
    return make_events_df(spark, rows).withColumn(
        "delivered_at", F.timestamp_seconds(F.lit(epoch_seconds))
    )


@pytest.mark.parametrize("after", [False, True], ids=["before_commit", "after_commit"])
def test_failed_batch_is_applied_exactly_once(crowded, feed, monkeypatch, after):
    def read_profiles(output_dir):
        return (
            read_current(crowded, output_dir)
            .select("session_count", "product_events")
            .collect()
        )

    assert read_profiles(feed(jobs.track_users, event("s1"))) == [(1, 1)]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_at_commit(patch, after)
        feed(jobs.track_users, event("s1"), event("s2"))
    assert read_profiles(feed(jobs.track_users, event("s2"), event("s3"))) == [(3, 5)]


def test_resuming_tables_from_different_checkpoint_raises(feed, tmp_path):
    def with_new_checkpoint(events_df, output_dir):
        return jobs.track_users(events_df, output_dir).option(
            "checkpointLocation", f"{tmp_path}/new"
        )

    feed(jobs.track_users, event("s1"))
    with pytest.raises(StreamingQueryException, match="has the query"):
        feed(with_new_checkpoint, event("s2"))


def test_ingestion_preserves_duplicate_events_across_restarts(crowded, feed):
    feed(jobs.land_events, event("s"))
    output_dir = feed(jobs.land_events)
    assert jobs.read_landed_events(crowded, output_dir).select(
        "event_date"
    ).collect() == [(None,)]
    feed(jobs.land_events, event("s"), event("s", time="2024-01-01 23:00:00-02:00"))
    daily_counts_df = (
        jobs.read_landed_events(crowded, output_dir)
        .groupBy(F.expr("string(event_date)"))
        .count()
    )
    assert dict(daily_counts_df.collect()) == {None: 2, "2024-01-02": 1}


def test_late_event_can_change_latest_session(crowded, feed):
    def update_latest_sessions(*rows):
        output_dir = feed(jobs.track_latest_values, *rows)
        return dict(
            read_current(crowded, output_dir)
            .select("user_id", "user_session")
            .collect()
        )

    march = event("march", time="2024-03-01 00:00:00", value=1.0)
    april = event("april", time="2024-04-01 00:00:00", value=2.0)
    unlabelled_rows = [event(f"s{i}", f"u{i}") for i in range(20)]
    assert update_latest_sessions(march, april, *unlabelled_rows) == {"u": "april"}
    assert update_latest_sessions(
        event("april", user=None, time="2024-02-01 00:00:00")
    ) == {"u": "march"}


def test_session_is_rescored_when_user_features_change(spark, feed):
    # In this data, a session's label is 100 if and only if its user has a purchase outside it.
    train_rows = [event(f"s{i}", f"u{i}", value=100.0 * (i % 2)) for i in range(80)]
    train_rows += [
        event(None, f"u{i}", kind="buy", product=None) for i in range(1, 80, 2)
    ]
    visits = summarize(make_events_df(spark, train_rows))
    stack = Stack.fit_single(visits, TreeSetting(1, max_depth=1), Lag.TIME)
    job = partial(jobs.track_predictions, stack=stack)

    feed(job, *(event(f"t{i}", f"u{i}") for i in range(20)), event("t0", "u1"))
    output_dir = feed(job, event(None, "u0", kind="buy", product=None))
    assert dict(
        read_current(spark, output_dir).filter("session_value > 0").collect()
    ) == {"t0": 50}
    assert TableStore(spark, f"{output_dir}/tables").keys("current").count() == 20 + 1


def test_delivery_is_applied_exactly_once_across_crashes_and_replays(
    spark, tmp_path, monkeypatch
):
    table = SessionTable(spark, str(tmp_path))
    first_df = make_delivery_batch(
        spark, 1, event("a", product="p"), event("new", product="p")
    )
    second_df = make_delivery_batch(spark, 2, event("a", product="q"))
    with pytest.raises(FileNotFoundError):
        table.apply(first_df)
    table.load(make_events_df(spark, [event("a", product="p"), event("b")]))

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        crash_at_commit(patch, after=False)
        table.apply(first_df)
    assert table.apply(second_df) == 1
    assert table.apply(first_df.union(second_df)) == 1
    assert table.apply(first_df.union(second_df)) == 0
    table.load(make_events_df(spark, [event("ignored")]))
    with pytest.raises(ValueError, match="sessions, not users"):
        UserTable(spark, str(tmp_path)).apply(first_df)

    result_df = table.read().select(
        "user_session", "total_events", "unique_products", "merge_action"
    )
    expected = [("a", 3, 2, "updated"), ("b", 1, 1, "kept"), ("new", 1, 1, "inserted")]
    assert sorted(result_df.collect()) == expected


def test_incremental_refresh_rewrites_only_affected_rows(spark, tmp_path):
    # u1's late label on s1 becomes u2's lag value in s2, which also applies to s2's null-user row.
    # s3 is unaffected: its lag comes from u3, and u1's updated user features are not stored there.
    visits = [
        ("s1", "u1"),
        ("s1", "u2"),
        ("s2", "u2"),
        ("s2", None),
        ("s3", "u1"),
        ("s3", "u3"),
    ]
    visits += [("s0", "u3"), ("s0", "u4"), ("far", "u5")]
    events_df = make_events_df(
        spark, [event(*visit, value=float(i)) for i, visit in enumerate(visits)]
    )
    late_df = make_delivery_batch(spark, 1, event("s1", "u1", value=50.0))
    table = FeatureTable(spark, str(tmp_path))
    table.load(events_df)
    table.apply(late_df)

    rebuilt_df = build_features(events_df.union(late_df.drop("delivered_at")))
    assert_same_rows(table.read().drop("is_new"), rebuilt_df)
    version_counts_df = (
        TableStore(spark, str(tmp_path)).keys("features").groupBy(*VISIT_KEY).count()
    )
    assert {
        row.user_session for row in version_counts_df.filter("count > 1").collect()
    } == {"s1", "s2"}


@pytest.mark.parametrize("kind", [UserTable, FeatureTable])
def test_apply_is_idempotent_and_rejects_modified_delivery(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path))
    batch_df = make_delivery_batch(spark, 1, event("a"))
    table.load(make_events_df(spark, [event("a")]))
    assert table.apply(batch_df) == 1
    snapshot = table.read().toArrow()
    assert table.apply(batch_df) == 0
    for modified_df in (
        batch_df.union(batch_df),
        make_delivery_batch(spark, 1, event("b")),
    ):
        with pytest.raises(ValueError, match="has changed since it was applied"):
            table.apply(modified_df.union(make_delivery_batch(spark, 0, event("c"))))
    assert_same_rows(table.read(), snapshot)


def test_single_hot_user_event_rewrites_few_rows_with_saturated_filters(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_filter, "_WORDS", 1)
    rows = [
        event(f"s{i:04}", "guest" if i % 2 else f"u{i}", value=1.0)
        for i in range(1_000)
    ]
    events_df = make_events_df(spark, rows)
    late_df = make_delivery_batch(spark, 1, event("s0501", "guest", value=9.0))
    table = FeatureTable(spark, str(tmp_path))
    table.load(events_df)
    table.apply(late_df)

    rebuilt_df = build_features(events_df.union(late_df.drop("delivered_at")))
    assert_same_rows(table.read().drop("is_new"), rebuilt_df)
    store = TableStore(spark, str(tmp_path))
    version_counts = {
        name: store.keys(name).count() for name in ("totals", "user_totals", "features")
    }
    assert version_counts == {
        "totals": 1_000 + 1,
        "user_totals": 501 + 1,
        "features": 1_000 + 2,
    }


def test_incremental_deliveries_match_full_rebuild(crowded, tmp_path):
    rows = generate_edge_case_events(3, 300)
    table = FeatureTable(crowded, str(tmp_path))
    table.load(make_events_df(crowded, rows))
    late_rows = generate_edge_case_events(4, 300)[::30]
    batches_df = make_delivery_batch(crowded, 1, *late_rows[::2]).union(
        make_delivery_batch(crowded, 2, *late_rows[1::2])
    )
    assert table.apply(batches_df) == 2
    assert_same_rows(
        table.read().drop("is_new"),
        build_features(make_events_df(crowded, [*rows, *late_rows])),
    )


def test_hot_session_distinct_ids_share_one_bucket_and_are_not_recounted(
    crowded, tmp_path
):
    def make_crawler_events(product_ids):
        event_types = ["view", "cart", None]
        return [
            event("bot", f"u{i % 2}", kind=event_types[i % 3], product=f"p{i}")
            for i in product_ids
        ]

    rows = make_crawler_events([*range(100), *range(50)])
    late_rows = make_crawler_events(range(90, 110))
    table = FeatureTable(crowded, str(tmp_path))
    table.load(make_events_df(crowded, rows))
    assert len(list(tmp_path.glob("ids/*/_bucket=*"))) == 1

    table.apply(make_delivery_batch(crowded, 1, *late_rows))
    actual = table.read().select("user_id", "total_events", "unique_products").collect()
    assert sorted(actual) == [("u0", 170, 110), ("u1", 170, 110)]
