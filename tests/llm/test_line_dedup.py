"""Tests for line deduplication and its LSM-style index."""

import pyarrow.parquet as pq
import pytest

from sessionworth.llm.line_dedup import LineIndex, drop_frequent_lines, hash_lines
from tests.llm.samples import documents


def test_line_frequency_counts_distinct_documents(crowded):
    rows = [
        (1, "ad\nown\nown\nown", "own\nown\nown", 4, 1),
        (2, " AD\t\r\n\n \nÉ", "\n \nÉ", 4, 1),
        (None, "Ad", "", 1, 1),
        (3, "twice\né\n", "twice\né\n", 3, 0),
        (3, "twice\né\n", "twice\né\n", 3, 0),
        (3, "twice\n\né", "twice\n\né", 3, 0),
        (4, None, None, 1, 0),
        (5, "", "", 1, 0),
    ]
    docs_df = documents(crowded, [row[:2] for row in rows])
    result_df = drop_frequent_lines(docs_df, 3, batches=2, fanout=2)
    assert result_df.columns == docs_df.columns
    actual = result_df.select(
        "doc_id", "text", "n_lines", "n_dropped", "row", "`a.b`"
    ).collect()
    expected = [(doc_id, *rest, "mine", "mine") for doc_id, _, *rest in rows]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_index_runs_are_sorted_compacted_and_persisted(spark, tmp_path):
    def make_batch(batch_no: int):
        unique_lines = "\n".join(f"line {batch_no}.{line_no}" for line_no in range(50))
        return documents(spark, [(batch_no, f"footer\n{unique_lines}")])

    index = LineIndex(spark, str(tmp_path), min_documents=2, fanout=2)
    for batch_no in (0, 0, 1):
        index.add(hash_lines(make_batch(batch_no)), f"day {batch_no}")
    assert [len(level) for level in index.levels] == [0, 1]
    assert [path.name for path in tmp_path.glob("run_*")] == index.levels[1]

    index = LineIndex(spark, str(tmp_path), min_documents=2, fanout=2)
    index.add(hash_lines(make_batch(2)), "day 2")
    (latest_run,), (compacted_run,) = index.levels
    assert [
        pq.read_table(tmp_path / run).num_rows for run in (latest_run, compacted_run)
    ] == [50, 101]
    for part_file in tmp_path.glob("run_*/*.parquet"):
        hashes = pq.read_table(part_file)["line_hash"].to_pylist()
        assert hashes == sorted(hashes)

    cleaned_df = index.clean(documents(spark, [(9, "line 0.1\nFooter\nfresh")]))
    assert cleaned_df.first().text == "line 0.1\nfresh"
    assert not [
        table for table in spark.catalog.listTables() if table.name.startswith("run_")
    ]
    with pytest.raises(ValueError, match="counts up to 2"):
        LineIndex(spark, str(tmp_path), min_documents=3)
