"""Tests for the corpus queries against their reference SQL and on empty tables."""

import pytest

from sessionworth.llm import plans, plans_sql
from tests.comparing import assert_same_rows, run_sql

SQL_BY_QUERY = {
    plans.substring_dedup: plans_sql.SUBSTRING_DEDUP_SQL,
    plans.exact_dedup: plans_sql.EXACT_DEDUP_SQL,
    plans.line_dedup: plans_sql.LINE_DEDUP_SQL,
    plans.near_dedup: plans_sql.NEAR_DEDUP_SQL,
    plans.suffix_array_dedup: plans_sql.PASSAGE_DEDUP_SQL,
    plans.benchmark_contamination: plans_sql.CONTAMINATION_SQL,
}
QUERIES_WITHOUT_SQL = [
    plans.packed_sequences,
    plans.chat_perspectives,
    plans.url_verdicts,
    plans.toxicity_scores,
]
UDF_FREE_QUERIES = [
    plans.exact_dedup,
    plans.line_dedup,
    plans.chat_perspectives,
    plans.url_verdicts,
]


@pytest.mark.parametrize("folder", ["tiny_dir", "messy_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, SQL_BY_QUERY[query]))


@pytest.mark.parametrize(
    "query", [query for query in SQL_BY_QUERY if query not in UDF_FREE_QUERIES]
)
def test_results_are_independent_of_arrow_batch_size(spark, messy_dir, query):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "2k")
    assert_same_rows(query(session, messy_dir), run_sql(messy_dir, SQL_BY_QUERY[query]))


@pytest.mark.parametrize("query", [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL])
def test_empty_tables_produce_no_rows(spark, blank_dir, capsys, query):
    result_df = query(spark, blank_dir)
    result_df.explain()
    if query in UDF_FREE_QUERIES:
        plan = capsys.readouterr().out
        assert "Python" not in plan and "Arrow" not in plan
    assert result_df.collect() == []
