"""DuckDB SQL equivalents of the deterministic queries in ``searches``."""

_TRIALS_CTE = """
trials AS (
    SELECT DISTINCT search_id, model, trial_id, params,
        CASE WHEN len(fold_mse) = 5 AND len([e FOR e IN fold_mse IF isfinite(e)]) = 5
        THEN (fold_mse[1] + fold_mse[2] + fold_mse[3] + fold_mse[4] + fold_mse[5]) / 5 END AS mse
    FROM search_trials)"""

BEST_TRIALS = f"""
WITH {_TRIALS_CTE},
counts AS (
    SELECT search_id, model, count(mse) AS complete_trials, count(*) - count(mse) AS failed_trials
    FROM trials GROUP BY ALL),
best AS (
    SELECT search_id, model, trial_id, mse, params.* FROM trials WHERE mse IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY search_id, model ORDER BY mse, trial_id) = 1)
SELECT * FROM counts LEFT JOIN best USING (search_id, model)"""

SEARCH_PROGRESS = f"""
WITH {_TRIALS_CTE}
SELECT t.search_id, t.model, t.trial_id, t.mse, b.mse AS best_mse, b.trial_id AS best_trial_id,
    b.trial_id IS NOT DISTINCT FROM t.trial_id AS improved
FROM trials t
LEFT JOIN (FROM trials WHERE mse IS NOT NULL) b
    ON b.search_id = t.search_id AND b.model = t.model AND b.trial_id <= t.trial_id
QUALIFY 1 = row_number() OVER (
    PARTITION BY t.search_id, t.model, t.trial_id ORDER BY b.mse, b.trial_id)"""
