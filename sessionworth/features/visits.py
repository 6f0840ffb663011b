"""Aggregate an event log to one row per visit, i.e. per (session, user) pair.

Events are pre-aggregated before any shuffle and the totals are materialized to avoid rescanning the
log. A window pass by session then adds session totals to each visit, and a pass by user can do the
same for user totals, so no table is joined back to the visits. Events missing a session or a user
keep a row with a null key, because they still count toward their other key.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from sessionworth.features import formulas
from sessionworth.features.totals import (
    LABEL_MEASURES,
    ROWS,
    TIME_MEASURES,
    Measure,
    Rollup,
    own,
)
from sessionworth.features.vocabulary import type_totals
from sessionworth.functions.times import time_sort_key
from sessionworth.operators.distinct import partial_distinct_counts
from sessionworth.operators.skew import KeySample
from sessionworth.operators.windows import (
    WindowSummary,
    over_all_rows,
    add_window_summaries,
)
from sessionworth.schema import LABEL, VISIT_KEY
from sessionworth.sources.scratch import materialize

ORDER_BY_ID = ("user_session",)
ORDER_BY_TIME = ("start_order", "user_session")

_SESSION_USER_SUMMARIES = {
    "session_pairs": over_all_rows("sum", "if(event_rows > 0, 1L, 0L)"),
    "user_count": over_all_rows("sum", "if(user_id IS NULL, 0L, 1L)"),
    "deciding_user": over_all_rows("max", "user_id"),
}


def build_visit_rollup(measures: Sequence[Measure] = (), **options) -> Rollup:
    """Build a visit-level ``Rollup`` of the event count and the given measures."""
    return Rollup(VISIT_KEY, (*ROWS, *measures), **options)


@dataclass(frozen=True)
class Visits:
    """Visit-level aggregates of a log, with a key sample for detecting hot users and sessions.

    In ``rows``, each rollup measure holds the session-level total; per-visit measures also have
    their visit-level value in ``own_<name>``. Each row includes its session's ``session_pairs``,
    ``user_count`` and ``deciding_user`` (the maximum user id), plus the label, ``start_order`` and
    ``type_totals`` if the rollup covers them. ``totals`` is the materialized table with one row
    per rollup key; additional rows with null ``event_rows`` may hold distinct counts.
    """

    rollup: Rollup
    totals: DataFrame
    rows: DataFrame
    sample: KeySample
    is_stored: bool = False

    @classmethod
    def of(cls, events: DataFrame, rollup: Rollup) -> "Visits":
        """Build visits from a full event log."""
        totals = materialize(replace(rollup, distinct={}).total(events))
        if rollup.distinct:
            sample = KeySample.of_counted(totals, "user_session", "event_rows")
            distinct_counts = partial_distinct_counts(
                events, "user_session", rollup.distinct, sample
            )
            totals = totals.unionByName(
                materialize(distinct_counts), allowMissingColumns=True
            )
        return cls.from_totals(totals, rollup)

    @classmethod
    def from_totals(cls, totals: DataFrame, rollup: Rollup) -> "Visits":
        """Build visits from a materialized table of the rollup's totals."""
        rows = totals
        summaries = {
            measure.name: over_all_rows(measure.merge, measure.name)
            for measure in rollup.measures
        }
        summaries |= {
            name: over_all_rows("sum", name) for name in rollup.distinct
        } | _SESSION_USER_SUMMARIES
        if "event_type" in rollup.keys:
            rows = (
                rollup.merge(totals.filter("event_rows IS NOT NULL"), by=VISIT_KEY)
                .unionByName(totals.filter("event_rows IS NULL").drop("event_type"))
                .unionByName(
                    type_totals(totals, "user_session"), allowMissingColumns=True
                )
            )
            summaries["type_totals"] = over_all_rows("last", "type_totals")

        per_visit_exprs = (
            f"{measure.name} AS {own(measure.name)}"
            for measure in rollup.measures
            if measure.per_visit
        )
        # A row's start time approximates its session's closely enough to choose range boundaries.
        sort_columns = (
            [time_sort_key("start_time").alias("start_order")]
            if rollup.has(TIME_MEASURES)
            else []
        )
        sample = KeySample.of(totals.select(*VISIT_KEY, *sort_columns))
        visits = cls(
            rollup, totals, rows.selectExpr("*", *per_visit_exprs), sample
        ).across_session(summaries)
        derived_columns = formulas.mean_label() if rollup.has(LABEL_MEASURES) else {}
        if rollup.has(TIME_MEASURES):
            derived_columns["start_order"] = time_sort_key("start_time")
        return replace(
            visits,
            rows=visits.rows.filter("own_event_rows > 0").withColumns(derived_columns),
        )

    @property
    def pairs(self) -> DataFrame:
        """Rows with a non-null session, including those with a null user."""
        return self.rows.filter("user_session IS NOT NULL")

    @property
    def sessions(self) -> DataFrame:
        """One row per session, taken from its ``deciding_user``."""
        return self.pairs.filter("user_id <=> deciding_user")

    def stored(self) -> "Visits":
        """Return materialized visits, so that repeated reads do not recompute them."""
        if self.is_stored:
            return self
        return replace(self, rows=materialize(self.rows), is_stored=True)

    def across_session(self, summaries: Mapping[str, WindowSummary]) -> "Visits":
        """Add window summaries partitioned by session."""
        return self._across("user_session", ["user_id"], summaries)

    def across_user(
        self,
        summaries: Mapping[str, WindowSummary],
        order_by: Sequence[str] = ORDER_BY_ID,
    ) -> "Visits":
        """Add window summaries partitioned by user and sorted ascending by ``order_by``.

        Splitting a hot user's partition reads the rows twice, so in that case they are
        materialized first.
        """
        range_boundaries = self.sample.once_per(VISIT_KEY).cuts(["user_id"], order_by)
        return (self.stored() if range_boundaries else self)._across(
            "user_id", order_by, summaries
        )

    def with_user_rows(self, users: DataFrame) -> "Visits":
        """Append one null-session row per user, for ``across_user`` to propagate to visits."""
        visits = (
            self.stored()
            if self.sample.once_per(VISIT_KEY).hot_keys(["user_id"])
            else self
        )
        return replace(
            visits, rows=visits.rows.unionByName(users, allowMissingColumns=True)
        )

    def unlabelled(self, label_alias: str) -> "Visits":
        """Return a copy without label measures, with the true label renamed to ``label_alias``."""
        non_label_measures = [
            measure for measure in self.rollup.measures if measure not in LABEL_MEASURES
        ]
        rows = self.rows.drop(
            *(measure.name for measure in LABEL_MEASURES)
        ).withColumnRenamed(LABEL, label_alias)
        return replace(
            self, rollup=replace(self.rollup, measures=non_label_measures), rows=rows
        )

    def listing(self, event_types: Sequence[str]) -> "Visits":
        """Return a copy whose features count the given event types."""
        return replace(self, rollup=replace(self.rollup, event_types=event_types))

    def _across(
        self,
        partition_key: str,
        order_by: Sequence[str],
        summaries: Mapping[str, WindowSummary],
    ) -> "Visits":
        sample = self.sample.once_per(VISIT_KEY)
        rows = add_window_summaries(
            self.rows, [partition_key], order_by, summaries, sample
        )
        return replace(self, rows=rows, is_stored=False)
