"""DuckDB reference SQL for the queries in ``features``."""

from sessionworth.plans.common_sql import TEST_CTES, TRAIN_CTES, UNLABELLED_EVENTS, log

_IMPUTED_COLUMNS = (
    "session_duration_sec",
    "events_per_sec",
    "view_to_cart_rate",
    "cart_to_buy_rate",
    "product_diversity",
    "category_diversity",
    "user_avg_events",
    "prev_session_value",
)
_IMPUTE_EXPRS = ", ".join(
    f"coalesce({name}, (SELECT median({name}) FROM train_features)) AS {name}"
    for name in _IMPUTED_COLUMNS
)

MATRIX_CTES = f"""
{TRAIN_CTES}, {log("aligned", UNLABELLED_EVENTS, types_from="train_events")},
filled AS (
    SELECT * REPLACE ({_IMPUTE_EXPRS})
    FROM (SELECT 'train' AS dataset, * FROM train_features
        UNION ALL SELECT 'test', * FROM aligned_features)),
prepared AS (SELECT * REPLACE (ln(1 + session_duration_sec) AS session_duration_sec) FROM filled),
matrix AS (
    SELECT dataset, user_session, user_id,
        [coalesce(x, -1) FOR x IN
            [total_events, unique_products, unique_categories]::DOUBLE[]
            || coalesce(type_counts, gaps)
            || [session_duration_sec, events_per_sec, view_to_cart_rate, cart_to_buy_rate,
                product_diversity, category_diversity, start_hour, start_day_of_week, start_month,
                user_avg_events]
            || coalesce(user_type_counts, gaps)
            || [prev_session_value]] AS features,
        session_value
    FROM (SELECT *, (SELECT [-1 FOR t IN types] FROM train_types) AS gaps FROM prepared)
    WHERE dataset = 'test' OR session_value IS NOT NULL)"""

BASIC_FEATURES = (
    f"WITH {TRAIN_CTES} SELECT * EXCLUDE (prev_session_value) FROM train_features"
)

FULL_FEATURES = f"WITH {TRAIN_CTES} SELECT * FROM train_features"

UNLABELLED_FEATURES = (
    f"WITH {TEST_CTES} SELECT * EXCLUDE (session_value) FROM test_features"
)

PREPARED_FEATURES = f"WITH {MATRIX_CTES} SELECT * FROM prepared"

FEATURE_MATRIX = f"WITH {MATRIX_CTES} SELECT * FROM matrix"

FILL_MEDIANS = f"WITH {TRAIN_CTES} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, count({name}) AS present_rows,
        count(*) - count({name}) AS missing_rows, median({name}) AS median_value
    FROM train_features""" for name in _IMPUTED_COLUMNS
)

EVENT_TYPE_ALIGNMENT = f"""
WITH {TRAIN_CTES}
SELECT event_type, count(*) FILTER (in_train) AS train_rows,
    count(*) FILTER (NOT in_train) AS test_rows,
    CASE WHEN test_rows = 0 THEN 'train_only' WHEN train_rows = 0 THEN 'test_only' ELSE 'both' END
        AS status,
    list_position((FROM train_types), event_type) - 1 AS type_index
FROM (SELECT event_type, true AS in_train FROM train_events
    UNION ALL SELECT event_type, false FROM test_events)
WHERE event_type IS NOT NULL GROUP BY event_type"""
