"""DuckDB SQL equivalents of the queries in ``validation``."""

from sessionworth.plans.common_sql import (
    FOLDS_CTE,
    TEST_CTES,
    TRAIN_CTES,
    clip_and_round,
    least_squares_cte,
    log,
    select_training_folds,
)

_SPLIT_EXPR = "if(start_time >= TIMESTAMP '2024-04-10', 'holdout', 'fit')"
_FUNNEL_COUNT_EXPRS = [
    f"coalesce({step}_count, 0)" for step in ("view", "add_to_cart", "buy")
]
_PREDICTION_EXPR = "intercept + wa * {} + wb * {} + wc * {}".format(
    *_FUNNEL_COUNT_EXPRS
)

CONTIGUOUS_FOLDS = (
    f"WITH {TRAIN_CTES}, {FOLDS_CTE} SELECT user_session, user_id, fold FROM folded"
)

HOLDOUT_SPLIT = f"""
WITH {TRAIN_CTES}
SELECT user_session, start_time, {_SPLIT_EXPR} AS dataset, event_rows, session_value
FROM train_sessions"""

HOLDOUT_BASELINES = f"""
WITH {TRAIN_CTES},
labelled AS (
    SELECT {_SPLIT_EXPR} AS dataset, session_value AS y, coalesce(buy_count, 0) AS x
    FROM train_pairs WHERE session_value IS NOT NULL),
lines AS (
    SELECT 'mean' AS predictor, avg(y) AS intercept, 0 * avg(y) AS slope, count(*) AS fit_rows
    FROM labelled WHERE dataset = 'fit'
    UNION ALL BY NAME
    SELECT 'buy_line' AS predictor, if(min(x) = max(x), 0, regr_slope(y, x)) AS slope,
        avg(y) - slope * avg(x) AS intercept, count(*) AS fit_rows
    FROM labelled WHERE dataset = 'fit')
SELECT *,
    (SELECT count(*) FROM labelled WHERE dataset = 'holdout') AS holdout_rows,
    (SELECT avg((y - intercept - slope * x) ** 2) FROM labelled WHERE dataset = 'holdout') AS mse
FROM lines"""

WEEKLY_BACKTEST = f"""
WITH {TRAIN_CTES},
labelled AS (
    SELECT date_trunc('week', start_time)::DATE AS week_start, session_value AS y,
        coalesce(buy_count, 0) AS x
    FROM train_pairs WHERE session_value IS NOT NULL),
lines AS (
    SELECT w.week_start, count(*) AS fit_rows, avg(y) AS mean,
        if(min(x) = max(x), 0, regr_slope(y, x)) AS slope, mean - slope * avg(x) AS intercept
    FROM (SELECT DISTINCT week_start FROM labelled) w
    JOIN labelled earlier ON earlier.week_start < w.week_start GROUP BY w.week_start)
SELECT week_start, fit_rows, count(*) AS week_rows, avg((y - mean) ** 2) AS mean_mse,
    avg((y - intercept - slope * x) ** 2) AS buy_line_mse
FROM labelled JOIN lines USING (week_start) GROUP BY ALL"""

LINEAR_BASELINE_PREDICTIONS = f"""
WITH {TRAIN_CTES}, {TEST_CTES}, {FOLDS_CTE},
{least_squares_cte("line", "(SELECT *, 0 AS grp FROM folded)", *_FUNNEL_COUNT_EXPRS)}
SELECT user_session, {clip_and_round(_PREDICTION_EXPR)} AS session_value
FROM (SELECT *, 0 AS grp FROM test_sessions) LEFT JOIN line USING (grp)"""

_NEW_SESSION_EVENTS = """(
    FROM late_events ANTI JOIN train_events USING (user_session) WHERE user_session IS NOT NULL)"""

SUBMISSION_ERRORS = f"""
WITH {TRAIN_CTES}, {log("later", _NEW_SESSION_EVENTS)}, {FOLDS_CTE},
{least_squares_cte("line", "(SELECT *, 0 AS grp FROM folded)", *_FUNNEL_COUNT_EXPRS)},
submitted AS (
    SELECT session_value AS label, {clip_and_round(_PREDICTION_EXPR)} AS value,
        user_session IN (SELECT user_session FROM later_log SEMI JOIN train_log USING (user_id))
            AS is_known
    FROM (SELECT *, 0 AS grp FROM later_sessions) LEFT JOIN line USING (grp))
SELECT segment, count(value) AS session_count, count(label) AS scored_sessions,
    avg(value) FILTER (label IS NOT NULL) AS mean_prediction, avg(label) AS mean_label,
    avg((value - label) ** 2) AS mse
FROM (VALUES ('all'), ('known_user'), ('unknown_user')) segments(segment)
LEFT JOIN submitted ON segment IN ('all', if(is_known, 'known_user', 'unknown_user'))
GROUP BY segment"""

LINEAR_FOLD_ERRORS = f"""
WITH {TRAIN_CTES}, {FOLDS_CTE}, {least_squares_cte("lines", select_training_folds("folded"), *_FUNNEL_COUNT_EXPRS)}
SELECT *, avg(mse) OVER () AS cv_mse
FROM (SELECT fold, count(*) AS row_count, avg((session_value - ({_PREDICTION_EXPR})) ** 2) AS mse
    FROM folded LEFT JOIN lines ON grp = fold GROUP BY fold)"""
