"""DuckDB reference SQL for ``late_events``, computed over the union of training and late events."""

from sessionworth.plans.common_sql import log

_MERGED_CTES = log(
    "merged",
    "(FROM train_events UNION ALL BY NAME FROM late_events)",
    types_from="train_events",
)


def _merge_action(key: str) -> str:
    return f"""
    CASE WHEN NOT EXISTS (FROM late_events e WHERE e.{key} = m.{key}) THEN 'kept'
        WHEN EXISTS (FROM train_events e WHERE e.{key} = m.{key}) THEN 'updated'
        ELSE 'inserted' END AS merge_action"""


MERGED_SESSIONS = f"""
WITH {_MERGED_CTES}
SELECT user_session, total_events, unique_products, unique_categories, start_time, end_time,
    session_value, {_merge_action("user_session")}
FROM merged_sessions m"""

MERGED_USERS = f"""
WITH {_MERGED_CTES} SELECT * EXCLUDE (per_type), {_merge_action("user_id")} FROM merged_users m"""

REFRESHED_FEATURES = f"""
WITH {_MERGED_CTES}
SELECT *, NOT EXISTS (
    FROM train_events e
    WHERE e.user_session = m.user_session AND e.user_id IS NOT DISTINCT FROM m.user_id) AS is_new
FROM merged_features m"""
