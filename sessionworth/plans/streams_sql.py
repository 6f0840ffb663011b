"""DuckDB SQL for the final output tables of the queries in ``streams``."""

from sessionworth.plans.common_sql import (
    FUNNEL_COUNTS,
    FUNNEL_RATES,
    TEST_CTES,
    TRAIN_CTES,
)

DAILY_VOLUME = f"""
WITH {TRAIN_CTES}
SELECT instant::DATE AS event_date, count(*) AS row_count, count(product_id) AS product_events,
    count(label) AS labelled_rows, count(DISTINCT user_session) AS session_count
FROM train_log GROUP BY ALL"""

CURRENT_SESSIONS = f"""
WITH {TRAIN_CTES}
SELECT user_session, total_events, unique_products, unique_categories, start_time,
    session_duration_sec, view_to_cart_rate, cart_to_buy_rate, session_value
FROM train_sessions"""

CURRENT_USERS = f"WITH {TRAIN_CTES} SELECT * EXCLUDE (per_type) FROM train_users"

HOURLY_FUNNEL = f"""
WITH {TEST_CTES}
SELECT date_trunc('hour', instant) AS hour_start, count(*) AS row_count, {FUNNEL_COUNTS},
    {FUNNEL_RATES}
FROM test_log WHERE instant IS NOT NULL GROUP BY hour_start"""

LATEST_USER_VALUES = f"""
WITH {TRAIN_CTES}
SELECT user_id, user_session, start_time, session_value FROM train_pairs
WHERE user_id IS NOT NULL AND start_time IS NOT NULL AND session_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY start_time DESC, user_session DESC) = 1"""
