"""Tests that approximate queries stay within their stated error bounds."""

import numpy as np
import pytest

from sessionworth.plans import features, features_sql, reports, users, users_sql
from sessionworth.plans.common_sql import TEST_CTES, TRAIN_CTES
from tests.comparing import assert_same_rows, index_by_key, run_sql


@pytest.fixture(params=["shop_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_is_quantile(estimate, values, probability, rank_error):
    values = np.array(values)
    other_values = values[~np.isclose(values, estimate, rtol=1e-9, atol=0)]
    assert len(other_values) < len(values)
    assert (other_values < estimate).sum() <= (probability + rank_error) * len(
        values
    ) + 1
    assert (other_values > estimate).sum() <= (1 - probability + rank_error) * len(
        values
    ) + 1


def test_approximate_medians(spark, data_dir):
    exact = run_sql(data_dir, features_sql.FULL_FEATURES)
    estimates = features.approx_medians(spark, data_dir).collect()
    assert len(estimates) == 8
    for name, non_null_count, median in estimates:
        values = exact[name].drop_null().to_pylist()
        assert non_null_count == len(values)
        assert_is_quantile(median, values, 0.5, rank_error=0.001)


def test_daily_value_quantiles(spark, data_dir):
    labels_sql = f"""WITH {TRAIN_CTES} SELECT start_time::DATE AS day, list(session_value) AS labels
        FROM train_sessions WHERE session_value IS NOT NULL GROUP BY day"""
    exact = index_by_key(run_sql(data_dir, labels_sql), "day")
    estimates = reports.approx_value_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for day, session_count, *quantiles in estimates:
        assert session_count == len(exact[day]["labels"]) and quantiles == sorted(
            quantiles
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert_is_quantile(
                estimate, exact[day]["labels"], probability, rank_error=0.002
            )


def test_session_estimates_are_exact_for_typical_users(spark, data_dir):
    estimates_df = users.approx_user_activity(spark, data_dir)
    exact = run_sql(data_dir, users_sql.USER_ACTIVITY)
    counts_df = estimates_df.withColumnRenamed("session_estimate", "session_count")
    assert_same_rows(counts_df.select(exact.column_names), exact)


def test_daily_reach_is_exact_at_low_cardinality(spark, data_dir):
    exact_sql = f"""WITH {TRAIN_CTES}, {TEST_CTES}
        SELECT instant::DATE AS event_date, count(*) AS row_count,
            count(DISTINCT user_session) AS session_estimate,
            count(DISTINCT user_id) AS user_estimate, count(DISTINCT product_id) AS product_estimate
        FROM (FROM train_log UNION ALL FROM test_log) GROUP BY ALL"""
    assert_same_rows(
        reports.approx_daily_reach(spark, data_dir), run_sql(data_dir, exact_sql)
    )
