"""DuckDB SQL equivalents of the queries in ``users``."""

from sessionworth.plans.common_sql import TRAIN_CTES

USER_ACTIVITY = f"""
WITH {TRAIN_CTES} SELECT user_id, session_count, product_events, user_avg_events FROM train_users"""

USER_TYPE_COUNTS = f"""
WITH {TRAIN_CTES}
SELECT user_id, event_type, 'user_' || event_type || '_count' AS feature_name,
    coalesce(per_type[event_type], 0)::BIGINT AS event_count
FROM (SELECT *, unnest((FROM train_types)) AS event_type FROM train_users)
WHERE view_count IS NOT NULL"""

USER_SESSION_PAGES = """
SELECT user_id, page_no, list(user_session ORDER BY user_session) AS sessions,
    count(*) AS session_count
FROM (SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY user_session) + 99) // 100 page_no
    FROM (SELECT DISTINCT user_id, user_session FROM train_events)
    WHERE user_id IS NOT NULL AND user_session IS NOT NULL)
GROUP BY user_id, page_no"""

USER_FEATURES_AS_OF = f"""
WITH {TRAIN_CTES},
priors AS (
    SELECT p.user_session, p.user_id,
        count(DISTINCT e.user_session) AS prior_sessions,
        count(e.product_id) AS prior_product_events,
        count(*) FILTER (e.event_type = 'view') AS prior_views,
        count(*) FILTER (e.event_type = 'add_to_cart') AS prior_carts,
        count(*) FILTER (e.event_type = 'buy') AS prior_buys,
        prior_product_events / nullif(prior_sessions, 0) AS prior_avg_events
    FROM train_pairs p LEFT JOIN train_log e ON e.user_id = p.user_id AND e.instant < p.start_time
    WHERE p.user_id IS NOT NULL AND p.start_time IS NOT NULL
    GROUP BY p.user_session, p.user_id)
SELECT * FROM (SELECT user_session, user_id FROM train_pairs)
LEFT JOIN priors USING (user_session, user_id)"""

LINKED_USER_GROUPS = """
WITH RECURSIVE
pairs AS (SELECT DISTINCT user_session, user_id FROM train_events WHERE user_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM pairs a JOIN pairs b USING (user_session)),
reached(user_id, origin) AS (
    SELECT DISTINCT user_id, user_id FROM pairs
    UNION
    SELECT other, origin FROM reached JOIN links USING (user_id) WHERE origin < other),
members AS (SELECT user_id, min(origin) AS group_id FROM reached GROUP BY user_id),
sizes AS (
    SELECT group_id, count(DISTINCT user_id) AS group_users,
        count(DISTINCT user_session) AS group_sessions
    FROM members JOIN pairs USING (user_id) GROUP BY group_id)
SELECT user_id, group_id, group_users, group_sessions FROM members JOIN sizes USING (group_id)"""
