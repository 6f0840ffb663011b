"""Reports on label leakage into features and across folds."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionworth.features import history
from sessionworth.features.totals import LABEL_MEASURES, TIME_MEASURES
from sessionworth.features.visits import Visits, build_visit_rollup
from sessionworth.learning.folds import NUM_FOLDS, assign_contiguous_folds
from sessionworth.operators.skew import KeySample, salted_join
from sessionworth.schema import LABEL, VISIT_KEY


def lag_order_comparison(events: DataFrame) -> DataFrame:
    """Return one row counting ID-ordered lags that differ from time order or use a later session."""
    lagged_visits = history.add_session_lag_by_id(
        Visits.of(events, build_visit_rollup(LABEL_MEASURES + TIME_MEASURES))
    )
    lagged_visits = replace(
        lagged_visits, rows=lagged_visits.rows.withColumnRenamed("previous", "by_id")
    )
    return history.add_lag_by_time(lagged_visits).pairs.selectExpr(
        "count(*) AS row_count",
        "count(by_id) AS id_source_rows",
        "count(previous) AS time_source_rows",
        "count_if(by_id.user_session IS DISTINCT FROM previous.user_session) AS differing_rows",
        "count_if(by_id.start_time > start_time) AS future_source_rows",
    )


def fold_leakage(events: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Count the sessions, users and lagged labels that each tuning fold shares with other folds.

    Each session's or user's folds are stored as a bitmask, which is partially aggregated
    before the shuffle.
    """
    if num_folds > 63:
        raise ValueError("the report takes at most 63 folds")
    visits = history.add_session_lag_by_id(
        Visits.of(events, build_visit_rollup(LABEL_MEASURES))
    )
    visit_folds = assign_contiguous_folds(
        visits, "previous.user_session AS source", folds=num_folds
    )
    session_masks = _build_fold_masks(visit_folds, "user_session")
    user_masks = _build_fold_masks(visit_folds, "user_id")

    source_masks = session_masks.toDF("source", "mask")
    key_sample = KeySample.of(visit_folds.select("source"))
    row_flags = salted_join(
        visit_folds, source_masks, "source", key_sample, spread_by=VISIT_KEY
    ).selectExpr("fold", LABEL, "mask <> shiftleft(1L, fold) AS lag_is_outside")
    agg_exprs = [
        f"count({LABEL}) AS row_count",
        f"avg({LABEL}) AS mean_value",
        "count(session_is_split) AS session_count",
        "count(user_is_split) AS user_count",
        "count_if(session_is_split) AS split_sessions",
        "count_if(user_is_split) AS split_users",
        "count_if(lag_is_outside) AS outside_lag_rows",
    ]
    session_flags = _explode_fold_masks(session_masks, "session_is_split", num_folds)
    user_flags = _explode_fold_masks(user_masks, "user_is_split", num_folds)
    return (
        row_flags.unionByName(session_flags, allowMissingColumns=True)
        .unionByName(user_flags, allowMissingColumns=True)
        .groupBy("fold")
        .agg(*map(F.expr, agg_exprs))
    )


def _build_fold_masks(visit_folds: DataFrame, key: str) -> DataFrame:
    mask = F.expr("bit_or(shiftleft(1L, fold)) AS mask")
    return visit_folds.filter(F.isnotnull(key)).groupBy(key).agg(mask)


def _explode_fold_masks(
    masks: DataFrame, flag_column: str, num_folds: int
) -> DataFrame:
    """Explode each bitmask into one row per fold, flagging masks that span multiple folds."""
    return (
        masks.selectExpr("mask", f"explode(sequence(0, {num_folds - 1})) AS fold")
        .filter("getbit(mask, fold) = 1")
        .selectExpr("fold", f"bit_count(mask) > 1 AS {flag_column}")
    )
