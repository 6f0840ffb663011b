"""Tests for the table store and temporary table storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from sessionworth.operators.key_filter import prefilter_by_keys
from sessionworth.operators.small import create_small_dataframe
from sessionworth.schema import EVENT_COLUMNS, LABEL
from sessionworth.sources.scratch import materialize, get_scratch_root, temporary_tables
from sessionworth.sources.store import TableStore

HEADER = (*EVENT_COLUMNS, LABEL)


def session_with_buckets(spark, num_buckets):
    session = spark.newSession()
    session.conf.set("spark.sessionworth.storeBuckets", num_buckets)
    return session


def upsert(store, spark, *rows):
    store.upsert(
        "prices",
        create_small_dataframe(spark, rows, "item string, price int"),
        ["item"],
    )


def test_read_returns_latest_committed_row_per_key(spark, tmp_path):
    spark = session_with_buckets(spark, 1)
    for price in range(5):
        store = TableStore(spark, str(tmp_path), max_parts=3)
        upsert(store, spark, (None, price), (f"item{price // 2}", price))
        store.commit(step=price)
    upsert(store, spark, ("item0", 99))

    reopened = TableStore(spark, str(tmp_path))
    assert reopened.progress == {"step": 4}
    assert sorted(reopened.read("prices").fillna("").collect()) == [
        ("", 4),
        ("item0", 1),
        ("item1", 3),
        ("item2", 4),
    ]
    assert reopened.keys("prices").count() == 5


def test_lookup_and_compaction_skip_unrelated_buckets(spark, tmp_path):
    spark = session_with_buckets(spark, 4)
    store = TableStore(spark, str(tmp_path), max_parts=2)
    upsert(store, spark, *((f"item{i}", 0) for i in range(100)))
    initial_files = set(store.read("prices").inputFiles())
    for price in (1, 2):
        upsert(store, spark, ("item7", price))
        store.commit()

    lookup_df = store.lookup(
        "prices", create_small_dataframe(spark, [("item7",)], "item string"), "item"
    )
    assert lookup_df.collect() == [("item7", 2)] and len(lookup_df.inputFiles()) == 1
    current_df = store.read("prices")
    assert (
        len(initial_files) == 4
        and len(initial_files & set(current_df.inputFiles())) == 3
    )
    assert current_df.count() == 100 and len(store.superseded()) == 3
    assert not [
        old_path
        for old_path in store.superseded()
        for active_file in current_df.inputFiles()
        if old_path in active_file
    ]


def test_file_scan_count_is_constant_across_upserts(spark, tmp_path, capsys):
    store = TableStore(spark, str(tmp_path))
    scan_counts = []
    for price in range(3):
        upsert(store, spark, ("item", price))
        keys_df = store.keys("prices")
        prefilter_by_keys(
            keys_df, prefilter_by_keys(keys_df, keys_df, "item"), "item"
        ).explain()
        scan_counts.append(capsys.readouterr().out.count("FileScan"))
    assert scan_counts == [3, 3, 3]


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.commit(writer=1)
    with pytest.raises(FileExistsError):
        second_writer.commit(writer=2)


def test_temporary_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    retained_df = materialize(spark.range(3))
    initial_paths = set(checkpoint_dir.iterdir())
    with temporary_tables(spark):
        materialize(spark.range(3))
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    assert set(checkpoint_dir.iterdir()) == initial_paths and retained_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(("buckets", "files_per_bucket"), [(2, 3), (65, 1)])
def test_bulk_load_shuffles_only_for_high_bucket_counts(
    spark, tmp_path, buckets, files_per_bucket
):
    session = spark.newSession()
    session.conf.set("spark.sessionworth.storeBuckets", buckets)
    store = TableStore(session, str(tmp_path), bulk=True)
    store.upsert("items", session.range(3_000, numPartitions=3), ["id"])
    store.commit()

    reopened = TableStore(session, str(tmp_path))
    assert len(reopened.read("items").inputFiles()) == buckets * files_per_bucket
    assert reopened.lookup("items", session.range(7, 8), "id").collect() == [(7,)]
