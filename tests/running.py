"""Helpers to run a test module's queries concurrently, since small Spark jobs are latency-bound."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def parametrize_queries(*queries: Query) -> pytest.MarkDecorator:
    """Run a test once per ``query``."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def run_selected_queries(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    data_dir: str,
    get_options: Callable[[Query], Mapping] = lambda query: {},
) -> Callable[[Query], pa.Table]:
    """Run each distinct query once for the selected tests that use the calling fixture.

    Return a function that looks up a query's result or re-raises its exception.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    queries = dict.fromkeys(test.callspec.params["query"] for test in tests)

    def run_query(query: Query) -> pa.Table:
        return query(spark, data_dir, **get_options(query)).toArrow()

    with ThreadPoolExecutor(6) as pool:
        futures = {query: pool.submit(run_query, query) for query in reversed(queries)}
    return lambda query: futures[query].result()
