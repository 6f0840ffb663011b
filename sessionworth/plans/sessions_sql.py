"""DuckDB SQL equivalents of the queries in ``sessions``."""

from sessionworth.plans.common_sql import TRAIN_CTES

SESSION_ACTIVITY = f"""
WITH {TRAIN_CTES}
SELECT user_session, total_events, unique_products, unique_categories, product_diversity,
    category_diversity
FROM train_sessions"""

SESSION_TIMING = f"""
WITH {TRAIN_CTES}
SELECT user_session, start_time, end_time, session_duration_sec, events_per_sec, start_hour,
    start_day_of_week, start_month
FROM train_sessions"""

SESSION_TYPE_COUNTS = f"""
WITH {TRAIN_CTES}
SELECT user_session, event_type, coalesce(per_type[event_type], 0)::BIGINT AS event_count
FROM (SELECT *, unnest((FROM train_types)) AS event_type FROM train_sessions)
WHERE view_count IS NOT NULL"""

SESSION_FUNNEL_RATES = f"""
WITH {TRAIN_CTES}
SELECT user_session, view_count, add_to_cart_count, buy_count, view_to_cart_rate, cart_to_buy_rate
FROM train_sessions"""

SESSION_LABELS = f"""
WITH {TRAIN_CTES}
SELECT user_session, labelled_events, session_value, min_value, max_value,
    coalesce(min_value < max_value, false) AS conflicting
FROM train_sessions"""

SESSION_USER_PAIRS = """
SELECT user_session, user_id, count(*) AS event_rows,
    count(*) OVER (PARTITION BY user_session) AS session_pairs,
    count(user_id) OVER (PARTITION BY user_session) > 1 AS is_shared
FROM train_events WHERE user_session IS NOT NULL GROUP BY user_session, user_id"""
