"""Find the stored visits that depend on changed visits and recompute their results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sessionworth.features import history
from sessionworth.features.table import Lag, build_feature_table, build_session_features
from sessionworth.features.totals import Rollup
from sessionworth.features.visits import ORDER_BY_ID, Visits
from sessionworth.operators.key_filter import semi_join_by_keys
from sessionworth.operators.skew import KeySample
from sessionworth.operators.windows import over_preceding_rows, add_window_summaries
from sessionworth.schema import VISIT_KEY
from sessionworth.sources.scratch import materialize
from sessionworth.sources.store import TableStore

TOTALS = "totals"

# If one key is null, fall back to the other so that semi joins never drop the visit.
_SESSION_KEY_SQL = "coalesce(string(user_session), string(user_id))"
_USER_KEY_SQL = "coalesce(string(user_id), string(user_session))"

_CURRENT_AND_PREVIOUS_SQL = "explode(array(user_session, previous))"


class RecomputeScope:
    """The rows to recompute after ``changed_visits`` are upserted into a store's ``TOTALS``.

    Dependency traversal reads only the two key columns. The regular batch code then runs on the
    visits found, so the recomputed rows exactly match those of a full run.
    """

    def __init__(self, store: TableStore, rollup: Rollup, changed_visits: DataFrame):
        self._store = store
        self._rollup = rollup
        self._changed = changed_visits

    def features_to_score(
        self, lag_strategy: Lag, user_history: DataFrame | None = None
    ) -> DataFrame:
        """Return the feature rows for all unlabelled sessions of the changed users."""
        affected_visits = self._step(self._changed, _USER_KEY_SQL)
        session_visits = self._step(affected_visits, _SESSION_KEY_SQL)
        required_visits = self._load(
            self._step(session_visits, _USER_KEY_SQL), _SESSION_KEY_SQL
        )
        if user_history is not None:
            user_history = materialize(
                semi_join_by_keys(user_history, session_visits, _USER_KEY_SQL)
            )
        return semi_join_by_keys(
            build_feature_table(required_visits, lag_strategy, user_history),
            affected_visits,
            _SESSION_KEY_SQL,
        )

    def session_features(
        self, user_sessions_table: str, extra_exprs: Sequence[str] = ()
    ) -> DataFrame:
        """Recompute changed sessions and their successors by id, excluding user features.

        ``user_sessions_table`` names the stored table of all visits with both keys non-null. For a
        user's other sessions, only these keys are read, regardless of how many there are.
        """
        changed_visits = self._changed.filter("user_session IS NOT NULL")
        session_visits = materialize(
            self._store.lookup(TOTALS, changed_visits, *ORDER_BY_ID).select(*VISIT_KEY)
        )
        user_sessions = materialize(
            self._store.lookup(user_sessions_table, session_visits, "user_id")
        )
        lag_summary = {"previous": over_preceding_rows("last", "user_session")}
        with_previous = add_window_summaries(
            user_sessions,
            ["user_id"],
            ORDER_BY_ID,
            lag_summary,
            KeySample.of(user_sessions),
        )
        link_endpoints = with_previous.selectExpr(
            "struct(*) AS link", f"{_CURRENT_AND_PREVIOUS_SQL} AS user_session"
        )
        affected_links = materialize(
            semi_join_by_keys(link_endpoints, changed_visits, *ORDER_BY_ID).select(
                "link.*"
            )
        )

        session_ids = affected_links.selectExpr(
            f"{_CURRENT_AND_PREVIOUS_SQL} AS user_session"
        ).union(changed_visits.select(*ORDER_BY_ID))
        visits = self._load(
            session_ids.filter("user_session IS NOT NULL"), *ORDER_BY_ID
        )
        features = build_session_features(visits, [*extra_exprs, "deciding_user"])
        # A session's lag value comes from its deciding user, so only that user's link affects it.
        affected_keys = (
            affected_links.select(*VISIT_KEY)
            .union(session_visits)
            .toDF("user_session", "deciding_user")
        )
        return semi_join_by_keys(features, affected_keys, *affected_keys.columns).drop(
            "deciding_user"
        )

    def latest_values(self) -> DataFrame:
        """Return the latest session for every user who appears in a changed session."""
        affected_visits = self._step(self._changed, _SESSION_KEY_SQL)
        required_visits = self._load(
            self._step(affected_visits, _USER_KEY_SQL), *ORDER_BY_ID
        )
        return semi_join_by_keys(
            history.latest_values(required_visits), affected_visits, "user_id"
        )

    def _step(self, visits: DataFrame, join_key: str) -> DataFrame:
        """Return the keys of all stored visits that match ``visits`` on ``join_key``."""
        return materialize(
            semi_join_by_keys(
                self._store.keys(TOTALS).select(*VISIT_KEY), visits, join_key
            )
        )

    def _load(self, visits: DataFrame, session_key: str) -> Visits:
        """Load the current totals of all stored visits that match ``visits`` on ``session_key``."""
        totals = self._store.lookup(TOTALS, visits, session_key)
        return Visits.from_totals(materialize(totals), self._rollup)
