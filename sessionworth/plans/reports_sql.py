"""DuckDB SQL equivalents of the exact queries in ``reports``."""

from sessionworth.plans.common_sql import (
    FOLDS_CTE,
    FUNNEL_COUNTS,
    FUNNEL_RATES,
    TEST_CTES,
    TRAIN_CTES,
)
from sessionworth.plans.features_sql import MATRIX_CTES

_FEATURES_BEFORE_TYPE_COUNTS = ["total_events", "unique_products", "unique_categories"]
_FEATURES_BETWEEN_TYPE_COUNTS = [
    "session_duration_sec",
    "events_per_sec",
    "view_to_cart_rate",
    "cart_to_buy_rate",
    "product_diversity",
    "category_diversity",
    "start_hour",
    "start_day_of_week",
    "start_month",
    "user_avg_events",
]

LOG_QUALITY = f"WITH {TRAIN_CTES}, {TEST_CTES} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS dataset, count(*) AS row_count,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name}_events)) AS repeated_rows,
        count(*) - count(event_time) AS null_times,
        count(*) - count(event_type) AS null_types,
        count(*) - count(product_id) AS null_products,
        count(*) - count(category_id) AS null_categories,
        count(*) - count(user_id) AS null_users,
        count(*) - count(user_session) AS null_sessions,
        count(event_time) - count(instant) AS unreadable_times,
        count(*) FILTER (event_type NOT IN ('view', 'add_to_cart', 'buy')
            AND regexp_full_match(event_type, '(?i) *(view|add_to_cart|buy) *'))
            AS misspelled_funnel_rows,
        count(DISTINCT user_session) AS session_count,
        (SELECT count(*) FROM {name}_sessions WHERE user_count > 1) AS shared_sessions,
        (SELECT count(*) FROM {name}_sessions WHERE start_time IS NULL) AS untimed_sessions,
        (SELECT count(*) FROM {name}_sessions WHERE labelled_events = 0) AS unlabelled_sessions
    FROM {name}_log""" for name in ("train", "test")
)

LOG_OVERLAP = " UNION ALL ".join(
    f"""SELECT '{name}' AS id_column,
        (SELECT count(DISTINCT {name}) FROM train_events) AS train_values,
        count(DISTINCT {name}) AS test_values,
        count(DISTINCT {name}) FILTER (known) AS shared_values,
        count({name}) AS test_rows,
        count({name}) FILTER (known) AS known_test_rows
    FROM (SELECT {name}, {name} IN (SELECT {name} FROM train_events) AS known FROM test_events)"""
    for name in ("user_id", "user_session", "product_id", "category_id")
)

FEATURE_DRIFT = f"WITH {TRAIN_CTES}, {TEST_CTES} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS feature,
        count({name}) AS train_present, count(*) - count({name}) AS train_missing,
        (SELECT count({name}) FROM test_features) AS test_present,
        (SELECT count(*) - count({name}) FROM test_features) AS test_missing,
        avg({name}) AS train_mean, (SELECT avg({name}) FROM test_features) AS test_mean,
        stddev_pop({name}) AS train_stddev,
        CASE WHEN min({name}) < max({name})
        THEN ((SELECT avg({name}) FROM test_features) - train_mean) / train_stddev END AS mean_shift
    FROM train_features"""
    for name in (
        *_FEATURES_BEFORE_TYPE_COUNTS,
        *_FEATURES_BETWEEN_TYPE_COUNTS,
        "prev_session_value",
    )
)

LABEL_CORRELATION = f"""
WITH {MATRIX_CTES},
names AS (
    SELECT {_FEATURES_BEFORE_TYPE_COUNTS} || types || {_FEATURES_BETWEEN_TYPE_COUNTS}
        || ['user_' || t || '_count' FOR t IN types] || ['prev_session_value'] AS names
    FROM train_types),
found AS (
    SELECT place, CASE WHEN min(x) < max(x) THEN corr(x, session_value) END AS correlation
    FROM (SELECT unnest(features) AS x, generate_subscripts(features, 1) AS place, session_value
        FROM matrix WHERE dataset = 'train')
    GROUP BY place)
SELECT (place - 1)::INT AS feature_index, feature, correlation
FROM (SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS place FROM names)
LEFT JOIN found USING (place)"""

LAG_ORDER_COMPARISON = f"""
WITH {TRAIN_CTES}
SELECT count(*) AS row_count, count(i.prev_session) AS id_source_rows,
    count(t.prev_session) AS time_source_rows,
    count(*) FILTER (i.prev_session IS DISTINCT FROM t.prev_session) AS differing_rows,
    count(*) FILTER (source.start_time > t.start_time) AS future_source_rows
FROM train_by_time t JOIN train_shared i USING (user_session)
LEFT JOIN train_sessions source ON source.user_session = i.prev_session"""

FOLD_LEAKAGE = f"""
WITH {TRAIN_CTES}, {FOLDS_CTE},
flagged AS (
    SELECT f.*,
        EXISTS (FROM folded o WHERE o.user_session = f.user_session AND o.fold <> f.fold)
            AS session_is_split,
        EXISTS (FROM folded o WHERE o.user_id = f.user_id AND o.fold <> f.fold) AS user_is_split,
        EXISTS (FROM folded o WHERE o.user_session = s.prev_session AND o.fold <> f.fold)
            AS lag_is_outside
    FROM folded f JOIN train_shared s USING (user_session))
SELECT fold, count(*) AS row_count, avg(session_value) AS mean_value,
    count(DISTINCT user_session) AS session_count, count(DISTINCT user_id) AS user_count,
    count(DISTINCT user_session) FILTER (session_is_split) AS split_sessions,
    count(DISTINCT user_id) FILTER (user_is_split) AS split_users,
    count(*) FILTER (lag_is_outside) AS outside_lag_rows
FROM flagged GROUP BY fold"""

VALUE_BY_START_TIME = f"""
WITH {TRAIN_CTES}
SELECT start_day_of_week, start_hour, count(*) AS session_count,
    count(*) FILTER (buy_count > 0) AS buying_sessions,
    count(session_value) AS labelled_sessions, avg(session_value) AS mean_value
FROM train_sessions GROUP BY ALL"""

CATEGORY_FUNNEL_RATES = f"""
SELECT category_id, {FUNNEL_COUNTS}, count(DISTINCT user_session) AS session_count,
    count(DISTINCT product_id) AS unique_products, {FUNNEL_RATES}
FROM train_events GROUP BY category_id"""
