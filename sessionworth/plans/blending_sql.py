"""DuckDB reference SQL for the queries in ``blending``."""

from sessionworth.plans.common_sql import (
    clip_and_round,
    least_squares_cte,
    select_training_folds,
)

_MODELS = ("leaf_capped", "subsampled", "regularized")
_BLEND = "(intercept + wa * leaf_capped + wb * subsampled + wc * regularized)"

_WEIGHTS_CTES = f"""
usable AS (
    FROM past_oof_scores WHERE isfinite(session_value) AND isfinite(leaf_capped)
        AND isfinite(subsampled) AND isfinite(regularized)),
{least_squares_cte("weights", "(SELECT *, 0 AS grp FROM usable)", *_MODELS)},
blended AS (
    SELECT *, {_BLEND} AS blend FROM (SELECT *, 0 AS grp FROM usable) JOIN weights USING (grp))"""

COMBINED_PREDICTIONS = """
SELECT user_session, user_id,
    avg(prediction) FILTER (model = 'leaf_capped' AND isfinite(prediction)) AS leaf_capped,
    avg(prediction) FILTER (model = 'subsampled' AND isfinite(prediction)) AS subsampled,
    avg(prediction) FILTER (model = 'regularized' AND isfinite(prediction)) AS regularized
FROM past_test_scores GROUP BY ALL"""

FOLD_ERRORS = """
WITH errors AS (
    SELECT model, fold, (session_value - prediction) ** 2 AS error,
        avg(error) OVER (PARTITION BY model) AS pooled
    FROM (UNPIVOT past_oof_scores ON leaf_capped, subsampled, regularized
        INTO NAME model VALUE prediction)
    WHERE isfinite(session_value) AND isfinite(prediction))
SELECT model, fold, count(*) AS row_count, avg(error) AS mse,
    avg(avg(error)) OVER (PARTITION BY model) AS cv_mse, any_value(pooled) AS pooled_mse
FROM errors GROUP BY model, fold"""

BLEND_WEIGHTS = f"""
WITH {_WEIGHTS_CTES}
SELECT any_value(intercept) AS intercept, any_value(wa) AS leaf_capped_weight,
    any_value(wb) AS subsampled_weight, any_value(wc) AS regularized_weight,
    count(*) AS row_count, avg((session_value - blend) ** 2) AS mse
FROM blended"""

BLENDED_SCORES = f"""
WITH {_WEIGHTS_CTES}
SELECT user_session, user_id, {_BLEND} AS blend
FROM (SELECT *, 0 AS grp FROM ({COMBINED_PREDICTIONS})) LEFT JOIN weights USING (grp)"""

SESSION_PREDICTIONS = f"""
SELECT model, user_session, count(mean) AS user_count, {clip_and_round("avg(mean)")} AS session_value
FROM (SELECT model, user_session, user_id, avg(prediction) FILTER (isfinite(prediction)) AS mean
    FROM past_test_scores GROUP BY ALL)
GROUP BY ALL"""

SUBMISSION = f"""
SELECT user_session, {clip_and_round("avg(blend)")} AS session_value
FROM ({BLENDED_SCORES}) GROUP BY ALL"""

_PREDICTORS = {
    "label_mean": ("(SELECT avg(session_value) FROM usable)", "usable"),
    **{model: (model, "usable") for model in _MODELS},
    "average": ("(leaf_capped + subsampled + regularized) / 3", "usable"),
    "stack": ("blend", "blended"),
    "stack_other_folds": (_BLEND, "usable JOIN fold_weights ON grp = fold"),
}
_PREDICTOR_ERRORS = " UNION ALL ".join(
    f"""SELECT '{name}' AS predictor, count(*) AS row_count,
        avg((session_value - {prediction_expr}) ** 2) AS mse FROM {source}"""
    for name, (prediction_expr, source) in _PREDICTORS.items()
)
STACKING_GAIN = f"""
WITH {_WEIGHTS_CTES}, {least_squares_cte("fold_weights", select_training_folds("usable"), *_MODELS)}
{_PREDICTOR_ERRORS}"""

RESIDUAL_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{a}' AS model_a, '{b}' AS model_b, count(*) AS row_count,
        nullif(corr(session_value - {a}, session_value - {b}), 'NaN') AS correlation
    FROM past_oof_scores WHERE isfinite(session_value) AND isfinite({a}) AND isfinite({b})"""
    for a in _MODELS
    for b in _MODELS
    if a < b
)

WORST_SESSIONS = f"""
WITH {_WEIGHTS_CTES},
sessions AS (
    SELECT user_session, avg(session_value) AS label, greatest(avg(blend), 0) AS prediction,
        (label - prediction) ** 2 AS squared_error
    FROM blended GROUP BY user_session)
SELECT user_session,
    (row_number() OVER (ORDER BY squared_error DESC, user_session))::INT AS error_rank,
    label AS session_value, prediction, squared_error,
    squared_error / nullif(sum(squared_error) OVER (), 0) AS error_share
FROM sessions QUALIFY error_rank <= 100"""

BLEND_CALIBRATION = f"""
WITH {_WEIGHTS_CTES},
banded AS (
    SELECT *, (row_number() OVER (ORDER BY blend, session_value) - 1) * 10 // count(*) OVER () AS b
    FROM blended)
SELECT b::INT AS band, count(*) AS row_count, avg(blend) AS mean_blend,
    avg(session_value) AS mean_value, mean_blend - mean_value AS bias,
    avg((session_value - blend) ** 2) AS mse
FROM banded GROUP BY b"""
