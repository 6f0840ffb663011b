"""DuckDB reference SQL for the queries in ``history``."""

from sessionworth.plans.common_sql import TEST_CTES, TRAIN_CTES

PREVIOUS_BY_ID = f"""
WITH {TRAIN_CTES} SELECT user_session, user_id, prev_session, prev_value FROM train_by_id"""

SHARED_PREVIOUS = f"WITH {TRAIN_CTES} SELECT * FROM train_shared"

PREVIOUS_BY_TIME = f"WITH {TRAIN_CTES} SELECT * FROM train_by_time"

PREVIOUS_FROM_HISTORY = f"""
WITH {TRAIN_CTES}, {TEST_CTES}
SELECT p.user_session, p.user_id, h.user_session AS prev_session, h.session_value AS prev_value
FROM test_pairs p
LEFT JOIN (FROM train_pairs WHERE session_value IS NOT NULL) h
    ON h.user_id = p.user_id AND h.user_session <> p.user_session
    AND (coalesce(h.start_time, 'infinity'), h.user_session)
        < (coalesce(p.start_time, 'infinity'), p.user_session)
QUALIFY 1 = row_number() OVER (
    PARTITION BY p.user_session, p.user_id
    ORDER BY h.start_time DESC NULLS FIRST, h.user_session DESC)"""
