"""Lag features: a user's previous session value by session id, by time, or from an earlier log.

Each lag function adds a ``previous`` struct with that session's ``user_session``, ``session_value``
and, if time measures were aggregated, ``start_time``. It is null for visits without a user. Window
aggregates passed in ``also`` are computed per user in the same shuffle.
"""

from collections.abc import Mapping
from dataclasses import replace
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionworth.features.totals import TIME_MEASURES
from sessionworth.features.visits import ORDER_BY_ID, ORDER_BY_TIME, Visits
from sessionworth.operators.skew import KeySample
from sessionworth.operators.windows import (
    WindowSummary,
    over_preceding_rows,
    over_all_rows,
)
from sessionworth.schema import LABEL, VISIT_KEY
from sessionworth.sources.scratch import materialize

_IS_LABELLED = f"user_id IS NOT NULL AND {LABEL} IS NOT NULL"
_NO_EXTRA_SUMMARIES: Mapping[str, WindowSummary] = MappingProxyType({})


def add_lag_by_id(
    visits: Visits, also: Mapping[str, WindowSummary] = _NO_EXTRA_SUMMARIES
) -> Visits:
    """Add the user's previous session in id order, whether or not it is labelled."""
    previous = over_preceding_rows(
        "last", f"if(user_session IS NULL, NULL, {_session_struct_sql(visits)})"
    )
    return visits.across_user({"previous": previous, **also}, ORDER_BY_ID)


def add_session_lag_by_id(
    visits: Visits, also: Mapping[str, WindowSummary] = _NO_EXTRA_SUMMARIES
) -> Visits:
    """Propagate the ``add_lag_by_id`` result of a session's highest user id to all its rows.

    That result is used even if it is null. For large tables, only sessions with multiple rows
    are reshuffled.
    """
    lagged = add_lag_by_id(visits, also)
    session_lag_sql = "if(user_id = deciding_user, previous, NULL)"
    session_aggs = {"previous": over_all_rows("max", session_lag_sql)}
    if visits.sample.table_is_small:
        return lagged.across_session(session_aggs)
    is_shared = F.expr("(session_pairs > 1) <=> true")
    unshared_df = lagged.rows.filter(~is_shared).withColumn(
        "previous", F.expr(session_lag_sql)
    )
    shared_visits = replace(lagged, rows=lagged.rows.filter(is_shared)).across_session(
        session_aggs
    )
    return replace(shared_visits, rows=shared_visits.rows.unionByName(unshared_df))


def add_lag_by_time(
    visits: Visits, also: Mapping[str, WindowSummary] = _NO_EXTRA_SUMMARIES
) -> Visits:
    """Add the user's most recent prior labelled session. Null start times sort last."""
    previous = over_preceding_rows(
        "last", f"if({LABEL} IS NULL, NULL, {_session_struct_sql(visits)})"
    )
    return visits.across_user({"previous": previous, **also}, ORDER_BY_TIME)


def build_labelled_history(visits: Visits) -> DataFrame:
    """Materialize each user's labelled sessions for use by ``add_lag_from_history``."""
    labelled_df = add_lag_by_time(visits).rows.filter(_IS_LABELLED)
    entry_sql = (
        f"struct({_session_struct_sql(visits)} AS this, previous AS before) AS entry"
    )
    return materialize(labelled_df.selectExpr(*VISIT_KEY, "start_order", entry_sql))


def add_lag_from_history(
    visits: Visits,
    history: DataFrame,
    also: Mapping[str, WindowSummary] = _NO_EXTRA_SUMMARIES,
) -> Visits:
    """Add the user's most recent prior session from ``build_labelled_history`` to new visits.

    This is an as-of join implemented as a union and a window. To prevent label leakage, a session
    present in both logs uses the preceding session in the history instead of itself.
    """
    timeline = replace(
        visits,
        rows=visits.rows.unionByName(history, allowMissingColumns=True),
        sample=visits.sample + KeySample.of(history.drop("entry")),
    )
    matched = timeline.across_user(
        {"entry": over_preceding_rows("last", "entry"), **also}, ORDER_BY_TIME
    )
    previous = F.expr(
        "if(entry.this.user_session = user_session, entry.before, entry.this)"
    )
    lagged_df = (
        matched.rows.filter("own_event_rows > 0")
        .withColumn("previous", previous)
        .drop("entry")
    )
    return replace(visits, rows=lagged_df, is_stored=False)


def latest_values(visits: Visits) -> DataFrame:
    """Return each user's latest labelled session with a start time, breaking ties by highest id."""
    return (
        visits.rows.filter(f"{_IS_LABELLED} AND start_time IS NOT NULL")
        .groupBy("user_id")
        .agg(F.expr(f"max(struct(start_time, user_session, {LABEL})) AS latest"))
        .select(
            "user_id", "latest.user_session", "latest.start_time", f"latest.{LABEL}"
        )
    )


def _session_struct_sql(visits: Visits) -> str:
    start_field = ", start_time" if visits.rollup.has(TIME_MEASURES) else ""
    return f"struct(user_session, {LABEL}{start_field})"
